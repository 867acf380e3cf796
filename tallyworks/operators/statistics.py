"""Exact medians, correlations and column profiles."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    expr,
    greatest,
    hll_sketch_estimate,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType

from tallyworks.operators.frames import quoted
from tallyworks.operators.joins import join_lookup
from tallyworks.operators.numbering import number_rows

# HyperLogLog sketches use 2 ** 14 registers, for a standard error of about 0.8%.
SKETCH_PRECISION = 14


def with_group_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, row_key: str
) -> DataFrame:
    """Add each group's exact ``median`` of a non-null column, and its ``group_size``.

    Spark's built-in median holds an entire group in one buffer. This uses a distributed sort
    instead and selects the middle one or two rows of each group by position. ``row_key`` breaks
    ties so that equal values can span multiple partitions.
    """
    ranked_df = number_rows(df, "_position", [*group_cols, value_col, row_key])
    group_ranges = ranked_df.groupBy(*group_cols).agg(
        F.min("_position").alias("_start"), count("*").alias("group_size")
    )
    median_positions = group_ranges.selectExpr(
        "group_size",
        "explode(array(_start + (group_size - 1) div 2, _start + group_size div 2)) AS _position",
    )
    medians = (
        ranked_df.join(median_positions, "_position")
        .groupBy(*group_cols)
        .agg(avg(value_col).alias("median"), F.max("group_size").alias("group_size"))
    )
    return join_lookup(ranked_df.drop("_position"), medians, group_cols)


def pearson(x: str, y: str) -> Column:
    """Return a Pearson correlation aggregate of non-null columns; null if either is constant."""
    # Compare min and max, since rounding error can give a constant column a nonzero variance.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(both_vary, greatest(lit(-1.0), least(lit(1.0), r)))


def correlate_columns(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows where both are non-null.

    Returns ``column_a``, ``column_b``, ``n_pairs`` and ``correlation``, which is null if either
    column is constant. Runs in a single pass; each task shuffles one set of moments per pair.
    """
    columns = sorted({column for pair in pairs for column in pair})
    index_pairs = ", ".join(
        f"struct({columns.index(a)} AS a, {columns.index(b)} AS b)" for a, b in pairs
    )
    pairs_sql = f"inline(cast(array({index_pairs}) AS array<struct<a: int, b: int>>))"
    values_sql = ", ".join(f"double({quoted(column)})" for column in columns)
    correlations = (
        df.selectExpr(f"cast(array({values_sql}) AS array<double>) AS numbers")
        .selectExpr("numbers", pairs_sql)
        .selectExpr("a", "b", "numbers[a] AS x", "numbers[b] AS y")
        .dropna()
        .groupBy("a", "b")
        .agg(count("*").alias("n_pairs"), pearson("x", "y").alias("correlation"))
    )
    names = lit(columns).cast("array<string>")
    return (
        df.sparkSession.sql(f"SELECT {pairs_sql}")
        .join(correlations, ["a", "b"], "left")
        .select(
            names[col("a")].alias("column_a"),
            names[col("b")].alias("column_b"),
            coalesce("n_pairs", lit(0)).alias("n_pairs"),
            "correlation",
        )
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return :func:`correlate_columns` for all ordered pairs by mirroring the upper triangle."""
    upper_triangle = correlate_columns(
        df, list(combinations_with_replacement(columns, 2))
    )
    return upper_triangle.selectExpr(
        """inline(array_distinct(array(
            struct(column_a, column_b), struct(column_b AS column_a, column_a AS column_b)
        )))""",
        "n_pairs",
        "correlation",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column in one pass: position, type, non-null count and min/max for integers."""
    fields = df.schema.fields
    stat_structs = []
    for field in fields:
        column = quoted(field.name)
        min_sql, max_sql = (
            (f"min({column})", f"max({column})")
            if isinstance(field.dataType, IntegralType)
            else ("NULL", "NULL")
        )
        stat_structs.append(
            f"struct(count({column}) AS n_filled,"
            f" bigint({min_sql}) AS min_value, bigint({max_sql}) AS max_value)"
        )
    names = lit([field.name for field in fields])
    types = lit([field.dataType.simpleString() for field in fields])
    return (
        df.selectExpr(
            "count(*) AS n_rows", f"array({', '.join(stat_structs)}) AS figures"
        )
        .selectExpr("n_rows", "posexplode(figures) AS (position, figure)")
        .select(
            names[col("position")].alias("column_name"),
            (col("position") + 1).alias("ordinal"),
            types[col("position")].alias("data_type"),
            "n_rows",
            "figure.*",
        )
    )


def estimate_cardinalities(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute exact non-null and approximate distinct counts per group and non-grouping column."""
    columns = [column for column in df.columns if column not in group_cols]
    # Hash the values first, because HLL sketches support few types and ignore empty strings.
    stat_structs = ", ".join(f"""struct(
            count({column}) AS n_filled,
            hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {SKETCH_PRECISION})
                AS sketch
        )""" for column in map(quoted, columns))
    return (
        df.groupBy(*group_cols)
        .agg(expr(f"array({stat_structs}) AS figures"))
        .selectExpr(*group_cols, "posexplode(figures) AS (position, figure)")
        .select(
            *group_cols,
            lit(columns)[col("position")].alias("column_name"),
            "figure.n_filled",
            hll_sketch_estimate("figure.sketch").alias("approx_distinct"),
        )
    )
