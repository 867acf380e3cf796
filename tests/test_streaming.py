"""Tests for streaming jobs with late, duplicate and out-of-order data, restarts and batch replays."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import rand, size

from tallyworks import storage
from tallyworks.plans import deliveries, streams
from tallyworks.plans.catalog import expected_sql, get_jobs
from tallyworks.plans.inputs import Inputs
from tallyworks.sources.versions import StoredTable
from tallyworks.streaming import municipal, presidential
from tallyworks.streaming.feeds import (
    MUNICIPAL_COLUMNS,
    PRESIDENTIAL_COLUMNS,
    split_by_arrival_time,
    read_landing_stream,
    with_slot_columns,
)
from tallyworks.streaming.sinks import STATE_SETTINGS, LiveTable, UpsertTable
from tests.builders import (
    LOOKUP_SCHEMA,
    RULES_SCHEMA,
    SHEET_ROWS_SCHEMA,
    STATIONS_SCHEMA,
    election_night_time,
    make_data_folder,
    make_delivery_folder,
    make_sheet_row,
    make_station_row,
    make_workbook,
)
from tests.checks import assert_rows, configured, connect_duckdb, collect_sorted_rows


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    """Limit shuffle partitions, since each opens and commits its own state store per micro-batch."""
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def deliver(spark, out):
    """Return a helper that appends rows to the landing folder and restarts a stream from its checkpoint."""

    def append_and_run(job, df):
        df.write.mode("append").parquet(f"{out}/landing")
        schema = MUNICIPAL_COLUMNS
        if "line_id" in df.columns:
            schema = with_slot_columns(PRESIDENTIAL_COLUMNS, range(1, 13))
        live_table = job(read_landing_stream(spark, f"{out}/landing", schema), out)
        live_table.catch_up()
        return live_table.read()

    return append_and_run


def build_streaming_cases(inputs: Inputs) -> dict:
    presidential_df = inputs.table("presidential_stations")
    municipal_df = inputs.table("municipal_stations")
    lookup_df = inputs.table("party_lookup")
    rules_df = inputs.table("surname_rules")
    turnout_job = partial(
        presidential.turnout_against_history, tables=inputs.warehouse()
    )
    municipal_job = partial(
        municipal.district_results, lookup=lookup_df, rules=rules_df
    )
    return {
        "district_totals": (presidential.district_totals, presidential_df),
        "latest_station_reports": (presidential.latest_reports, presidential_df),
        "district_leaders": (
            partial(presidential.district_leaders, rules=rules_df),
            presidential_df,
        ),
        "reporting_progress": (presidential.reporting_progress, presidential_df),
        "turnout_against_history": (turnout_job, presidential_df),
        "municipal_results": (municipal_job, municipal_df),
    }


@pytest.mark.parametrize(
    "name",
    [
        "district_totals",
        "latest_station_reports",
        "district_leaders",
        "reporting_progress",
        "turnout_against_history",
        "municipal_results",
    ],
)
def test_results_are_unaffected_by_arrival_order_and_redelivery(
    spark, small_data, deliver, name
):
    job, df = build_streaming_cases(Inputs(spark, small_data))[name]
    deliver(job, df.filter(rand(1) < 0.5))
    result_df = deliver(job, df)
    with connect_duckdb(small_data) as conn:
        assert_rows(result_df, conn.sql(expected_sql(f"stream_{name}")).fetchall())


def test_split_by_arrival_time_includes_each_row_once(frame):
    df = frame(
        [(n, election_night_time(min(n, 60))) for n in range(90)],
        "id int, received_at timestamp",
    )
    batches = [
        collect_sorted_rows(batch_df, "id") for batch_df in split_by_arrival_time(df, 4)
    ]
    assert len(batches) > 2
    assert sum(batches, []) == list(zip(range(90)))
    assert [batch_df.count() for batch_df in split_by_arrival_time(df.limit(0))] == [0]


def test_replay_is_idempotent(spark, small_data, out):
    first_run = collect_sorted_rows(
        streams.stream_unmapped_candidates(spark, small_data, out)
    )
    assert (
        collect_sorted_rows(streams.stream_unmapped_candidates(spark, small_data, out))
        == first_run
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in get_jobs()
        if name.startswith("stream_") and "workbook" not in name
    ],
)
def test_interrupted_replay_resumes_and_processes_new_source_rows(
    spark, small_data, tmp_path, out, monkeypatch, name
):
    inputs = Inputs(spark, small_data)
    lookup_tables = {
        table: inputs.table(table) for table in ("party_lookup", "surname_rules")
    }
    sampled_tables = {
        table: inputs.table(table).filter(rand(1) < 0.5)
        for table in ("presidential_stations", "municipal_stations")
    }
    partial_data_dir = make_data_folder(
        tmp_path / "earlier", **lookup_tables, **sampled_tables, **inputs.warehouse()
    )
    original_catch_up = LiveTable.catch_up

    def fail_on_second_delivery(live_table):
        if len(StoredTable(spark, f"{out}/landing").versions()) == 2:
            raise OSError("a made-up outage")
        original_catch_up(live_table)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(LiveTable, "catch_up", fail_on_second_delivery)
        get_jobs()[name](spark, partial_data_dir, out)
    with connect_duckdb(small_data) as conn:
        expected = conn.sql(expected_sql(name)).fetchall()
    assert_rows(get_jobs()[name](spark, small_data, out), expected)


def test_rows_are_pre_deduplicated_and_dedup_state_uses_rocksdb(
    spark, frame, out, capsys
):
    frame(
        [make_station_row(1)] * 5_000 + [make_station_row(2)], STATIONS_SCHEMA
    ).write.parquet(f"{out}/landing")
    stream_df = read_landing_stream(spark, f"{out}/landing", PRESIDENTIAL_COLUMNS)
    live_table = presidential.district_totals(stream_df, out)
    active_stream = live_table.follow("0 seconds")
    active_stream.wait_until_current()
    active_stream.stop()
    for query in active_stream.queries:
        query.explain()
    assert "Arrow" not in capsys.readouterr().out
    assert collect_sorted_rows(live_table.read(), "n_lines") == [(2,)]
    largest_batch = max(
        query.recentProgress, key=lambda progress: progress.numInputRows
    )
    (dedupe,) = [
        state
        for state in largest_batch.stateOperators
        if state.operatorName == "dedupe"
    ]
    assert dedupe.customMetrics["numDroppedDuplicateRows"] < 500
    assert "rocksdbPutCount" in dedupe.customMetrics
    assert not any(spark.conf.get(name, None) for name in STATE_SETTINGS)


def test_older_report_does_not_overwrite_newer_report(spark, frame, deliver, out):
    recount = make_station_row(5, code_bureau="1", inscrits=None)
    deliver(
        presidential.latest_reports,
        frame([recount, make_station_row(6, code_commune=None)], STATIONS_SCHEMA),
    )
    late_rows = [
        make_station_row(n, code_bureau="1", received_at=election_night_time(minute))
        for n, minute in [(4, 5), (9, 1)]
    ]
    reports_df = deliver(presidential.latest_reports, frame(late_rows, STATIONS_SCHEMA))
    assert collect_sorted_rows(reports_df, "line_id", "inscrits") == [(5, None)]
    assert collect_sorted_rows(
        StoredTable(spark, f"{out}/quarantine").read(), "line_id"
    ) == [(6,)]


def test_recount_retracts_previous_votes(frame, deliver):
    rules_df = frame([("ORME", None, "G"), ("LE SAULE", None, "D")], RULES_SCHEMA)

    def ingest_and_get_leaders(*rows: tuple) -> list[tuple]:
        job = partial(presidential.district_leaders, rules=rules_df)
        return collect_sorted_rows(
            deliver(job, frame(rows, STATIONS_SCHEMA)).drop("annee", "tour")
        )

    assert ingest_and_get_leaders(make_station_row(1, code_bureau="1")) == [
        (1, 1, "G", 100, 145)
    ]
    recount = make_station_row(
        2, ("ORME", "Lise", None), ("LE SAULE", "Noé", -4), code_bureau="1"
    )
    assert ingest_and_get_leaders(recount) == [(1, 1, "D", -4, -4)]
    reassigned_station = make_station_row(
        3, ("INCONNU", "Paul", 8), code_bureau="1", code_circonscription=2
    )
    assert ingest_and_get_leaders(
        reassigned_station, make_station_row(1, code_bureau="1")
    ) == [(2, 1, "Unknown", 8, 8)]


def test_stored_reports_omit_trailing_empty_slots(spark, frame, deliver, out):
    rules_df = frame([("ORME", None, "G"), ("LE SAULE", None, "D")], RULES_SCHEMA)
    rows = [
        make_station_row(1, ("ORME", "Lise", 7)),
        make_station_row(2, None, ("LE SAULE", "Noé", 9)),
        make_station_row(3, ("ORME", "Lise", None)),
    ]
    leaders_df = deliver(
        partial(presidential.district_leaders, rules=rules_df),
        frame(rows, STATIONS_SCHEMA),
    )
    assert collect_sorted_rows(leaders_df.drop("annee", "tour")) == [(1, 3, "D", 9, 16)]
    stored_df = StoredTable(spark, f"{out}/thinned/rows").read().select("report.*")
    assert collect_sorted_rows(stored_df.select("line_id", size("slots"))) == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]


@pytest.mark.parametrize("name", ["district_totals", "district_leaders"])
def test_batch_retry_after_post_write_failure_is_idempotent(
    spark, small_data, deliver, monkeypatch, name
):
    job, df = build_streaming_cases(Inputs(spark, small_data))[name]
    first_df, second_df, third_df = df.randomSplit([1.0] * 3, seed=1)
    deliver(job, first_df)

    original_upsert = UpsertTable.upsert

    def write_then_fail(*args):
        original_upsert(*args)
        raise OSError("a made-up outage")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", write_then_fail)
        deliver(job, second_df)
    with connect_duckdb(small_data) as conn:
        assert_rows(
            deliver(job, third_df), conn.sql(expected_sql(f"stream_{name}")).fetchall()
        )


def test_upsert_table_compacts_batches_periodically(spark, frame, out):
    table = UpsertTable(spark, out, ["key"], compact_after=2)
    for batch_id, rows in enumerate(
        [[(1, "a"), (2, "a")], [(1, "b")], [(3, "c")], [(2, None)]]
    ):
        table.upsert(frame(rows, "key int, value string"), batch_id)
    table.upsert(frame([(2, "replayed")], "key int, value string"), 3)
    assert collect_sorted_rows(table.read()) == [(1, "b"), (2, None), (3, "c")]
    assert [version.number for version in StoredTable(spark, out).current()] == [2, 3]


def test_window_start_is_inclusive_and_rows_are_late_after_one_hour(frame, deliver):
    rows = [
        make_station_row(
            1,
            counted_at=election_night_time(14.99),
            received_at=election_night_time(5_000),
            votants=None,
        ),
        make_station_row(
            2, counted_at=election_night_time(15), received_at=election_night_time(75)
        ),
        make_station_row(
            3,
            counted_at=election_night_time(15),
            received_at=election_night_time(75.01),
        ),
        make_station_row(4, counted_at=None),
    ]
    progress_df = deliver(presidential.reporting_progress, frame(rows, STATIONS_SCHEMA))
    assert_rows(
        progress_df.select(F.minute("window_start"), "n_lines", "n_late", "votants"),
        [(0, 1, 1, 0), (15, 2, 1, 300)],
    )


def test_unmapped_candidates_update_while_stream_runs(spark, frame, out):
    def append_and_wait(*rows: tuple) -> None:
        frame(rows, SHEET_ROWS_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{out}/landing"
        )
        active_stream.wait_until_current()

    stream_df = read_landing_stream(spark, f"{out}/landing", MUNICIPAL_COLUMNS)
    live_table = municipal.unmapped_candidates(
        stream_df, out, frame([("ORME Lise", "G")], LOOKUP_SCHEMA)
    )
    active_stream = live_table.follow("0 seconds")
    try:
        row = make_sheet_row(
            "a", 2, ("M. PIN Luc", "7"), ("Mme ORME Lise", "1"), (" ", "1")
        )
        append_and_wait(row)
        assert collect_sorted_rows(live_table.read().drop("first_seen")) == [
            ("PIN Luc", 1, 7, "data/2020/1/a")
        ]
        append_and_wait(
            row,
            make_sheet_row(
                "z", 2, ("PIN Luc ", None), received_at=election_night_time(-60)
            ),
        )
        assert collect_sorted_rows(live_table.read().drop("first_seen")) == [
            ("PIN Luc", 3, 14, "data/2020/1/z")
        ]
    finally:
        active_stream.stop()


def test_each_incoming_workbook_is_processed_once(spark, frame, tmp_path, out):
    def ingest_and_get_results(files: dict[str, bytes]) -> list[tuple]:
        landing_dir = make_delivery_folder(Path(tmp_path, "landing"), files)
        live_table = municipal.stream_workbook_results(
            landing_dir, out, frame([], LOOKUP_SCHEMA), frame([], RULES_SCHEMA)
        )
        live_table.catch_up()
        return collect_sorted_rows(live_table.read(), "file_path", "nb_voix")

    content = make_workbook(["ANNEE", "TOUR", "NUM_CIRC", "PIN Luc"], [2020, 1, 1, 7])
    first_path = "data/2020/1/a.xlsx"
    copy_path = "data/2020/2/a [copy].xlsx"
    assert (
        ingest_and_get_results(
            {"notes.txt": b"nothing yet", "data/2020/1/20:15.xlsx": b"?"}
        )
        == []
    )
    # The second file is deliberately truncated.
    assert ingest_and_get_results(
        {first_path: content, "data/2020/1/cut.xlsx": content[:99]}
    ) == [(first_path, 7)]
    assert ingest_and_get_results({first_path: content, copy_path: content}) == [
        (first_path, 7),
        (copy_path, 7),
    ]
    unreadable_df = StoredTable(spark, f"{out}/unreadable").read()
    assert collect_sorted_rows(unreadable_df, "file_path") == [
        ("data/2020/1/20:15.xlsx",),
        ("data/2020/1/cut.xlsx",),
    ]


def test_stream_matches_batch_for_workbooks_with_special_filenames(
    spark, frame, tmp_path, out
):
    content = make_workbook(["ANNEE", "TOUR", "NUM_CIRC", "PIN Luc"], [2020, 1, 1, 7])
    files = dict.fromkeys(("a", "_a", ".a", "a 20:15"), content) | {"empty": b""}
    rows = [
        (f"data/2020/1/{name}.xlsx", files[name], election_night_time(n))
        for n, name in enumerate(files)
    ]
    data_dir = make_data_folder(
        tmp_path,
        source_files=frame(
            rows, "file_path string, content binary, received_at timestamp"
        ),
        party_lookup=frame([], LOOKUP_SCHEMA),
        surname_rules=frame([], RULES_SCHEMA),
    )
    streamed_rows = collect_sorted_rows(
        streams.stream_workbook_arrivals(spark, data_dir, out)
    )
    assert len(streamed_rows) == 4
    assert streamed_rows == collect_sorted_rows(
        deliveries.clean_municipal_workbooks(spark, data_dir)
    )
    assert collect_sorted_rows(
        StoredTable(spark, f"{out}/unreadable").read(), "file_path"
    ) == [rows[-1][:1]]


def test_micro_batches_do_not_leak_scratch_folders_or_rescan_sink_tables(
    spark, frame, tmp_path, out, monkeypatch
):
    lookup_df = frame([], LOOKUP_SCHEMA)
    rules_df = frame([], RULES_SCHEMA)
    presidential_df = read_landing_stream(
        spark, f"{out}/lines", with_slot_columns(PRESIDENTIAL_COLUMNS, [1])
    )
    municipal_df = read_landing_stream(spark, f"{out}/rows", MUNICIPAL_COLUMNS)
    leaders = presidential.district_leaders(presidential_df, f"{out}/leaders", rules_df)
    unmapped = municipal.unmapped_candidates(municipal_df, f"{out}/unmapped", lookup_df)
    cleaned = municipal.stream_workbook_results(
        f"{tmp_path}/files", f"{out}/cleaned", lookup_df, rules_df
    )
    content = make_workbook(["ANNEE", "TOUR", "NUM_CIRC", "PIN Luc"], [2020, 1, 1, 7])

    versions_per_scan = []
    original_read_versions = StoredTable.read_versions

    def record_scan(table, versions):
        if table.path.endswith("/table"):
            versions_per_scan.append(len(versions))
        return original_read_versions(table, versions)

    monkeypatch.setattr(StoredTable, "read_versions", record_scan)
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path / "shared"))
    active_streams = [
        live_table.follow("100 milliseconds") for live_table in (leaders, unmapped)
    ]
    try:
        for n in range(25):
            station_row = make_station_row(n, ("PIN", "Luc", n), code_bureau=str(n % 5))
            frame([station_row], STATIONS_SCHEMA).write.mode("append").parquet(
                f"{out}/lines"
            )
            sheet_row = make_sheet_row("a", n, ("PIN Luc", "2"))
            frame([sheet_row], SHEET_ROWS_SCHEMA).write.mode("append").parquet(
                f"{out}/rows"
            )
            if n % 10 == 0:
                make_delivery_folder(
                    tmp_path / "files", {f"data/2020/1/{n}.xlsx": content}
                )
                cleaned.catch_up()
            for active_stream in active_streams:
                active_stream.wait_until_current()
    finally:
        for active_stream in active_streams:
            active_stream.stop()

    # Each of the two growing sink tables is read only once, to compact its first 20 versions.
    assert versions_per_scan == [20, 20]
    assert not (tmp_path / "shared").exists()
    assert collect_sorted_rows(leaders.read(), "n_stations", "total_votes") == [
        (5, sum(range(20, 25)))
    ]
    assert collect_sorted_rows(unmapped.read(), "n_cells", "votes") == [(25, 50)]
    assert cleaned.read().count() == 3
