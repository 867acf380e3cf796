"""Constraint validation and count reconciliation for the warehouse tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, to_json

from tallyworks.errors import IntegrityError
from tallyworks.functions.text import match_key
from tallyworks.operators.frames import union_all
from tallyworks.operators.joins import join_lookup
from tallyworks.warehouse.schema import (
    FOREIGN_KEYS,
    MAX_TEXT_LENGTH,
    SCHEMAS,
    TURNOUT,
    UNIQUE_KEYS,
    VOTES,
    Tables,
    text_columns,
)

KEY_RULES = ("primary_key", "unique", "foreign_key", "not_null")


def find_violations(tables: Tables) -> DataFrame:
    """Return ``table_name``, ``id``, ``rule`` and ``column_name`` for each constraint violation."""
    checks = (
        _find_invalid_values,
        _find_duplicate_ids,
        _find_duplicate_keys,
        _find_orphan_rows,
    )
    return union_all(check(tables) for check in checks).distinct()


def enforce_constraints(tables: Tables, rules: Sequence[str] = KEY_RULES) -> None:
    """Raise ``IntegrityError`` if any row violates one of ``rules``."""
    if _precheck_rules(tables).filter(col("rule").isin(*rules)).count() == 0:
        return
    violations = find_violations(tables).filter(col("rule").isin(*rules))
    counts = violations.groupBy("table_name", "rule", "column_name").count().collect()
    if counts:
        details = (
            f"{n} x {rule} on {table}({columns})" for table, rule, columns, n in counts
        )
        raise IntegrityError(
            f"The warehouse breaks its rules: {'; '.join(sorted(details))}"
        )


def unique_key(table: str) -> Column:
    """Return a table's unique key as an array column, with text normalized for comparison."""
    text_cols = text_columns(table)
    return array(
        *(match_key(c) if c in text_cols else col(c) for c in UNIQUE_KEYS[table])
    )


def find_unbalanced_turnout(tables: Tables) -> DataFrame:
    """Return turnout rows whose counts or vote totals do not reconcile.

    ``vote_gap`` is positive when votes are missing and negative when they were loaded twice.
    """
    vote_totals = (
        tables[VOTES]
        .groupBy(col("id_scrutin_circonscription").alias("id"))
        .agg(count("*").alias("n_facts"), F.sum("voix").alias("voix"))
    )
    return (
        tables[TURNOUT]
        .join(vote_totals, "id", "left")
        .selectExpr(
            "id",
            "id_scrutin",
            "id_circonscription",
            "coalesce(n_facts, 0) AS n_facts",
            "inscrits - abstentions - votants AS register_gap",
            "votants - exprimes - blancs_nuls AS ballot_gap",
            "exprimes - coalesce(voix, 0) AS vote_gap",
        )
        .filter("register_gap != 0 OR ballot_gap != 0 OR vote_gap != 0")
    )


def _precheck_rules(tables: Tables) -> DataFrame:
    """Return each ``rule`` that may be violated.

    This takes one shuffle, whereas identifying the offending rows takes many. Every primary,
    foreign and unique key value must match exactly one row.
    """

    def select_keys(table: str, owner: str, key: Column, n_rows: int) -> DataFrame:
        return tables[table].select(
            lit(owner).alias("owner"), key, lit(n_rows).alias("n_rows")
        )

    keys = union_all(
        [
            *(select_keys(name, name, col("id"), 1) for name in SCHEMAS),
            *(
                select_keys(fk.child, fk.parent, col(fk.column).alias("id"), 0)
                for fk in FOREIGN_KEYS
            ),
            *(
                select_keys(t, t, to_json(unique_key(t)).alias("key"), 1)
                for t in UNIQUE_KEYS
            ),
        ]
    )
    rule_expr = "IF(key IS NOT NULL, 'unique', IF(n_rows = 0, 'foreign_key', 'primary_key')) AS rule"
    key_counts = keys.groupBy("owner", "id", "key").agg(F.sum("n_rows").alias("n_rows"))
    return (
        key_counts.filter("n_rows != 1")
        .selectExpr(rule_expr)
        .union(_find_invalid_values(tables).select("rule"))
    )


def _find_invalid_values(tables: Tables) -> DataFrame:
    """Find nulls and strings over the length limit, in one scan per table."""
    violations = []
    for name, schema in SCHEMAS.items():
        checks = [("not_null", column, f"{column} IS NULL") for column in schema.names]
        checks += [
            ("length", c, f"length({c}) > {MAX_TEXT_LENGTH}")
            for c in text_columns(name)
        ]
        check_structs = ", ".join(
            f"struct('{rule}' AS rule, '{column}' AS column_name, {predicate} AS broken)"
            for rule, column, predicate in checks
        )
        violations.append(
            tables[name]
            .filter(" OR ".join(predicate for _, _, predicate in checks))
            .selectExpr(
                f"'{name}' AS table_name", "id", f"inline(array({check_structs}))"
            )
        )
    return union_all(violations).filter("broken").drop("broken")


def _find_duplicate_ids(tables: Tables) -> DataFrame:
    ids = union_all(
        tables[name].selectExpr(f"'{name}' AS table_name", "id") for name in SCHEMAS
    )
    return (
        ids.groupBy("table_name", "id")
        .count()
        .filter("count > 1 AND id IS NOT NULL")
        .selectExpr("table_name", "id", "'primary_key' AS rule", "'id' AS column_name")
    )


def _find_duplicate_keys(tables: Tables) -> DataFrame:
    violations = []
    for name, columns in UNIQUE_KEYS.items():
        normalized_df = tables[name].withColumns(
            {c: match_key(c) for c in text_columns(name)}
        )
        duplicate_keys = normalized_df.groupBy(*columns).count().filter("count > 1")
        duplicate_rows = join_lookup(
            normalized_df, duplicate_keys, columns, "left_semi"
        )
        violations.append(
            _as_violations(duplicate_rows, name, "unique", ",".join(columns))
        )
    return union_all(violations)


def _find_orphan_rows(tables: Tables) -> DataFrame:
    violations = []
    for fk in FOREIGN_KEYS:
        parent_df = tables[fk.parent].selectExpr(f"id AS {fk.column}")
        child_df = tables[fk.child].filter(f"{fk.column} IS NOT NULL")
        orphan_rows = child_df.join(parent_df, fk.column, "left_anti")
        violations.append(
            _as_violations(orphan_rows, fk.child, "foreign_key", fk.column)
        )
    return union_all(violations)


def _as_violations(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    return df.selectExpr(
        f"'{table}' AS table_name",
        "id",
        f"'{rule}' AS rule",
        f"'{column}' AS column_name",
    )
