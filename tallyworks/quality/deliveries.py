"""File manifests for deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallyworks.operators.frames import union_all
from tallyworks.session import run_concurrently
from tallyworks.sources import station_files, workbooks
from tallyworks.sources.delivery import Delivery, path_matches
from tallyworks.storage import materialize


def build_manifest(delivery: Delivery) -> DataFrame:
    """List each file's ``status`` and size, plus row and candidate counts for parsed files."""
    file_stats = run_concurrently(
        delivery.files.sparkSession,
        lambda: station_files.read_station_files(delivery).sizes(),
        lambda: materialize(
            workbooks.compute_workbook_sizes(workbooks.read_workbooks(delivery))
        ),
    )
    status = (
        when(path_matches(station_files.FILE_PATTERN), "results_csv")
        .when(~path_matches(workbooks.file_pattern()), "ignored")
        .when(col("n_rows").isNull(), "unreadable")
        .otherwise("workbook")
    )
    count_exprs = (
        f"IF(status IN ('results_csv', 'workbook'), coalesce({column}, 0), NULL) AS {column}"
        for column in ("n_rows", "n_rejected", "n_candidates")
    )
    return (
        delivery.files.join(union_all(file_stats), "file_path", "left")
        .withColumn("status", status)
        .selectExpr("file_path", "status", "n_bytes", *count_exprs)
    )
