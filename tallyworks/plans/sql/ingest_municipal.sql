WITH municipal AS ${municipal_load_rows}, kept_turnout AS (SELECT * FROM scrutins_circonscriptions)
SELECT * FROM ${added_municipal_facts}
