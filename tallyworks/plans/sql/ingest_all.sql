WITH presidential AS ${clean_presidential_results}, municipal AS ${municipal_load_rows}
SELECT * FROM ${new_warehouse_facts}
