"""Tests for shared storage, versioned tables and exports."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import concat, lit

from tallyworks import storage
from tallyworks.errors import MissingColumnsError, NoDataError, TallyError
from tallyworks.plans.inputs import Inputs
from tallyworks.session import run_concurrently
from tallyworks.sources import exports
from tallyworks.sources.tables import read_table
from tallyworks.sources.versions import StoredTable, VersionedFolder
from tests.builders import make_data_folder
from tests.checks import assert_rows, configured, collect_sorted_rows


def make_stub_session(master: str, conf: dict | None = None) -> SimpleNamespace:
    """Build a minimal SparkSession stub for resolving the shared folder."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
    )
    return SimpleNamespace(sparkContext=context, conf=conf or {})


def test_materialize_writes_to_shared_folder(spark):
    (file,) = storage.materialize(spark.range(1).coalesce(1)).inputFiles()
    assert storage.shared_folder(spark).removeprefix("file:") in file


def test_scratch_context_cleans_up_only_its_own_folders(spark):
    def input_file_exists(df) -> bool:
        return storage.exists(spark, df.inputFiles()[0])

    folder = storage.create_scratch_folder(spark)
    with storage.short_lived_scratch():
        outer_df = storage.materialize(spark.range(2))
        with pytest.raises(RuntimeError), storage.short_lived_scratch():
            inner_df = storage.materialize(outer_df)
            raise RuntimeError("a made-up failure")
        assert input_file_exists(outer_df) and not input_file_exists(inner_df)
        result_df = storage.materialize(outer_df, folder)
    assert not input_file_exists(outer_df)
    assert collect_sorted_rows(storage.materialize(result_df)) == [(0,), (1,)]


def test_shared_folder_uses_configured_checkpoint_dir():
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///made-up"}
    )
    assert storage.shared_folder(cluster_session) == "hdfs:///made-up"
    assert cluster_session.sparkContext.getCheckpointDir() == "hdfs:///made-up"


def test_checkpoint_dir_is_optional_only_in_local_mode():
    local_session = make_stub_session("local[2]")
    assert storage.shared_folder(local_session) == storage.shared_folder(local_session)
    with pytest.raises(TallyError, match="spark.checkpoint.dir"):
        storage.shared_folder(make_stub_session("yarn"))


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_table_can_be_overwritten_from_its_own_rows(spark, out):
    table = StoredTable(spark, out, spark.range(0).schema)
    assert table.read().collect() == []
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.append(spark.range(2, 4))
    table.replace(table.read().filter("id > 0"))
    table.append(spark.range(9, 10))
    assert collect_sorted_rows(table.read()) == [(1,), (2,), (3,), (9,)]
    assert (
        collect_sorted_rows(snapshot_df)
        == collect_sorted_rows(table.read(before=1))
        == [(0,), (1,)]
    )


def test_failed_write_leaves_table_unchanged(spark, out):
    table = StoredTable(spark, out)
    table.replace(spark.range(2))
    with pytest.raises(RuntimeError), table.new_version() as path:
        spark.range(50).write.parquet(path)
        raise RuntimeError("a made-up failure before the commit")
    table.append(spark.range(2, 3))
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]


def test_errors_identify_missing_tables_and_columns(spark, frame, tmp_path):
    data_dir = make_data_folder(
        tmp_path, party_lookup=frame([("ORME Lise",)], "full_name string")
    )
    with pytest.raises(MissingColumnsError, match="party_lookup: party"):
        read_table(spark, data_dir, "party_lookup")
    with pytest.raises(NoDataError, match="votes"):
        Inputs(spark, data_dir).warehouse("votes")


def test_csv_round_trip_preserves_whitespace_quotes_and_newlines(spark, frame, out):
    rows = [(' D\'ÉRABLE, "Zoé" ', "1"), ("two\nlines \\", None)]
    exports.write_csv(frame([("earlier", "0")], "name string, n string"), out)
    path = exports.write_csv(frame(rows, "name string, n string").coalesce(1), out)
    assert VersionedFolder(spark, out).latest().endswith(path)
    assert_rows(exports.read_csv(spark, path), rows)
    (file,) = Path(path).glob("*.csv")
    with file.open(encoding="utf-8", newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [
            ["name", "n"],
            list(rows[0]),
            [rows[1][0], ""],
        ]


def test_current_pointer_file_resolves_to_latest_export(frame, out):
    for name in ("earlier", "later"):
        exports.write_name_list(frame([(name,)], "name string"), out)
    current_dir = Path(out, Path(out, "_CURRENT").read_text())
    assert "".join(file.read_text() for file in current_dir.glob("part-*")) == "later\n"


def test_name_list_is_sorted_across_part_files(spark, out):
    names_df = spark.range(500).select(concat(lit("É"), "id").alias("name"))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        files = sorted(Path(exports.write_name_list(names_df, out)).glob("part-*"))
    assert len(files) > 1
    lines = [
        line for file in files for line in file.read_text(encoding="utf-8").splitlines()
    ]
    assert lines == sorted(f"É{n}" for n in range(500))
