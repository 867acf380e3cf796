"""Consecutive row numbering without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallyworks.operators.joins import join_lookup
from tallyworks.storage import materialize


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str] = (),
    start: int = 0,
) -> DataFrame:
    """Add consecutive bigint row numbers as ``output_col``, from ``start`` in ``order_by`` order.

    Rows are range-partitioned, numbered within each partition and materialized, so the numbers
    stay stable if an executor is lost. Each partition is then offset by the row count of the
    preceding partitions. Without ``order_by``, rows are not shuffled and the order is arbitrary.
    """
    ordered_df = df.orderBy(*order_by) if order_by else df
    # The low 33 bits of monotonically_increasing_id() are the row index within the partition.
    local_index = monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    numbered_df = materialize(
        ordered_df.withColumns(
            {"_partition": spark_partition_id(), output_col: local_index}
        )
    )

    # Safe to collect: one count per partition, regardless of data volume.
    sizes = dict(numbered_df.groupBy("_partition").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    offset_expr = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_partition]"
    )
    return numbered_df.withColumn(output_col, col(output_col) + offset_expr).drop(
        "_partition"
    )


def number_rows_within_groups(
    df: DataFrame,
    output_col: str,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Number each group's rows from 0. Unlike with a window, a large group can span partitions.

    The group columns must not be null.
    """
    numbered_df = number_rows(df, output_col, [*group_cols, *order_by])
    group_offsets = numbered_df.groupBy(*group_cols).agg(
        F.min(output_col).alias("_start")
    )
    return (
        join_lookup(numbered_df, group_offsets, group_cols)
        .withColumn(output_col, col(output_col) - col("_start"))
        .drop("_start")
    )
