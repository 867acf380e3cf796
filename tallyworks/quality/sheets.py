"""Checks on municipal sheets, and on what a load of them would lose."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from tallyworks.cleaning.municipal import DISTRICT_KEY, SHEET_ROW_KEY
from tallyworks.functions.numbers import vote_count
from tallyworks.functions.text import candidate_name
from tallyworks.operators.joins import join_lookup
from tallyworks.warehouse.keys import NAME_KEY, with_name_key


def audit_sheets(stations: DataFrame) -> DataFrame:
    """Per file, counts of everything that would distort cleaning. Copies of a row count once."""
    bad_cells = F.filter(
        "candidate_cells",
        lambda c: c["header"].isNotNull()
        & c["cell"].isNotNull()
        & vote_count(c["cell"]).isNull(),
    )
    misfiled = "NOT startswith(file_path, concat('data/', annee, '/', tour, '/'))"
    row_figures = (
        stations.groupBy(
            *SHEET_ROW_KEY, *DISTRICT_KEY, size(bad_cells).alias("bad_cells")
        )
        .agg(count("*").alias("copies"))
        .groupBy("file_path")
        .agg(
            count("*").alias("n_rows"),
            expr("sum(copies - 1) AS repeated_rows"),
            expr(
                "count_if(annee IS NULL OR tour IS NULL OR num_circ IS NULL) AS unkeyed_rows"
            ),
            expr(f"count_if({misfiled}) AS misfiled_rows"),
            count_distinct("num_circ").alias("n_districts"),
            F.sum("bad_cells").alias("bad_cells"),
        )
    )
    return (
        row_figures.join(_compute_name_stats(stations), "file_path", "left")
        .fillna(0)
        .select(
            *row_figures.drop("bad_cells").columns,
            "n_names",
            "colliding_names",
            "bad_cells",
        )
    )


def _compute_name_stats(stations: DataFrame) -> DataFrame:
    """Per file, its distinct names and those that head two columns of one row."""
    layouts = (
        stations.selectExpr("file_path", "candidate_cells.header AS headers")
        .distinct()
        .select(
            "file_path", sort_array(transform("headers", candidate_name)).alias("names")
        )
    )
    # A plain explode implies a filter, which would have the names cleaned for every row as well.
    return (
        layouts.selectExpr(
            "file_path", "names", "posexplode_outer(names) AS (position, name)"
        )
        .filter("name IS NOT NULL")
        .groupBy("file_path", "name")
        .agg(expr("any(name = get(names, position - 1)) AS collides"))
        .groupBy("file_path")
        .agg(count("*").alias("n_names"), count_if("collides").alias("colliding_names"))
    )


def reconcile_votes(results: DataFrame, candidates: DataFrame) -> DataFrame:
    """Split each district's cleaned votes by what a load would do with them.

    *Mapped* votes have a party. *Recovered* votes have none, but their name matches a stored
    candidate or a mapped row. The rest are *lost*.
    """
    keyed = with_name_key(results)
    known = (
        keyed.filter("bord_pol IS NOT NULL")
        .select(*NAME_KEY)
        .union(with_name_key(candidates).select(*NAME_KEY))
        .distinct()
        .withColumn("is_known", lit(True))
    )
    kind = (
        when(col("bord_pol").isNotNull(), "mapped")
        .when(col("is_known"), "recovered")
        .otherwise("lost")
    )
    return (
        join_lookup(keyed, known, NAME_KEY, "left")
        .withColumn("kind", kind)
        .groupBy(*DISTRICT_KEY)
        .agg(
            F.sum("nb_voix").alias("input_votes"),
            *(
                expr(f"sum(IF(kind = '{name}', nb_voix, 0)) AS {name}_votes")
                for name in ("mapped", "recovered", "lost")
            ),
            expr("count(DISTINCT IF(kind = 'lost', candidate, NULL)) AS lost_names"),
        )
    )
