"""Streaming queries over incoming presidential polling station records.

A record can be redelivered days later and must still count once, so no watermark is set. The state
holds one key per record or group, is evenly hash-partitioned, and only lasts for the election.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    current_timestamp,
    expr,
    lead,
    min_by,
    struct,
    window,
)

from tallyworks.analysis.stations import with_turnout
from tallyworks.cleaning import presidential
from tallyworks.cleaning.presidential import REPORT_ORDER, ROUND_KEY, STATION_KEY
from tallyworks.functions.numbers import safe_ratio, total
from tallyworks.operators.slots import (
    expand_slot_template,
    slot_columns,
    get_slot_numbers,
)
from tallyworks.session import run_concurrently
from tallyworks.sources.station_files import STATION_COUNTS
from tallyworks.sources.versions import StoredTable
from tallyworks.storage import materialize
from tallyworks.streaming.feeds import deduplicate_stream, pre_reduce_batches
from tallyworks.streaming.sinks import (
    LiveTable,
    TotalsTable,
    UpsertTable,
    append_batch,
    upsert_aggregate,
)
from tallyworks.warehouse.keys import keyed_turnout
from tallyworks.warehouse.schema import PRESIDENTIAL, Tables

DISTRICT = (*ROUND_KEY, "code_circonscription")
REPORT_KEY = (*ROUND_KEY, *STATION_KEY)

PROGRESS_WINDOW = "15 minutes"
LATE_AFTER = "1 hour"

_TALLY_COLUMNS = ("n_stations", "n_slots", "votes")


def district_totals(lines: DataFrame, folder: str) -> LiveTable:
    """Maintain running counts and turnout per district.

    A recount is a separate record, so it is counted again.
    """
    valid_lines = lines.filter("code_circonscription IS NOT NULL")
    deduplicated = deduplicate_stream(
        valid_lines, ["line_id"], [*DISTRICT, *STATION_COUNTS, "received_at"], folder
    )
    totals = (
        deduplicated.read()
        .groupBy(*DISTRICT)
        .agg(
            count("*").alias("n_lines"),
            *presidential.turnout_aggregates(),
            safe_ratio(total("votants"), total("inscrits")).alias("turnout"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    return upsert_aggregate(totals, DISTRICT, folder, deduplicated)


def reporting_progress(lines: DataFrame, folder: str) -> LiveTable:
    """Count records and late arrivals per department and 15-minute ``counted_at`` window."""
    group_key = (*ROUND_KEY, "code_departement")
    valid_lines = lines.dropna(subset=["counted_at", "code_departement"])
    columns = [*group_key, "counted_at", "received_at", "votants"]
    deduplicated = deduplicate_stream(valid_lines, ["line_id"], columns, folder)
    progress = (
        deduplicated.read()
        .groupBy(*group_key, window("counted_at", PROGRESS_WINDOW))
        .agg(
            count("*").alias("n_lines"),
            expr(
                f"count_if(received_at > counted_at + INTERVAL {LATE_AFTER}) AS n_late"
            ),
            total("votants").alias("votants"),
        )
        .selectExpr(
            *group_key, "window.start AS window_start", "n_lines", "n_late", "votants"
        )
    )
    return upsert_aggregate(
        progress, [*group_key, "window_start"], folder, deduplicated
    )


def latest_reports(lines: DataFrame, folder: str) -> LiveTable:
    """Upsert each station's latest report. Records with an incomplete key go to ``quarantine``."""
    spark = lines.sparkSession
    reports = UpsertTable(spark, f"{folder}/table", REPORT_KEY, REPORT_ORDER)
    quarantine = StoredTable(spark, f"{folder}/quarantine")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = presidential.get_latest_reports(
            batch_df, ["code_circonscription", *STATION_COUNTS]
        )
        null_key_df = batch_df.filter(
            " OR ".join(f"{column} IS NULL" for column in STATION_KEY)
        )
        run_concurrently(
            spark,
            lambda: reports.upsert(latest_df, batch_id),
            lambda: append_batch(quarantine, null_key_df, batch_id),
        )

    def read() -> DataFrame:
        return reports.read().select(
            *REPORT_KEY,
            "line_id",
            "received_at",
            "code_circonscription",
            *STATION_COUNTS,
        )

    return LiveTable(lines, process_batch, folder, read)


def turnout_against_history(lines: DataFrame, folder: str, tables: Tables) -> LiveTable:
    """Compare each record's turnout with its district's turnout in the previous stored election.

    Turnout is compared within the same round.
    """
    history = materialize(_turnout_history(tables))
    join_condition = expr("""code_circonscription = district_code AND tour = stored_tour
        AND annee > previous_year AND (annee <= next_year OR next_year IS NULL)""")
    table = StoredTable(lines.sparkSession, f"{folder}/table")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        comparison_df = batch_df.join(history, join_condition, "left").selectExpr(
            "line_id",
            *DISTRICT,
            "turnout",
            "previous_year",
            "previous_turnout",
            "turnout - previous_turnout AS turnout_change",
        )
        append_batch(table, comparison_df, batch_id)

    deduplicated = deduplicate_stream(
        with_turnout(lines), ["line_id"], [*DISTRICT, "turnout"], folder
    )
    return LiveTable(
        deduplicated.read(), process_batch, folder, table.read, deduplicated
    )


def _turnout_history(tables: Tables) -> DataFrame:
    """Return historical presidential turnout, each row valid through the next stored year."""
    history_window = Window.partitionBy("district_code", "stored_tour").orderBy(
        "previous_year"
    )
    return (
        keyed_turnout(tables)
        .filter((col("type") == PRESIDENTIAL) & (col("inscrits") > 0))
        .withColumnsRenamed({"tour": "stored_tour", "annee": "previous_year"})
        .groupBy("district_code", "stored_tour", "previous_year")
        .agg(min_by(safe_ratio("votants", "inscrits"), "id").alias("previous_turnout"))
        .withColumn("next_year", lead("previous_year").over(history_window))
    )


def district_leaders(lines: DataFrame, folder: str, rules: DataFrame) -> LiveTable:
    """Track the leading party in each district, counting only each station's latest report.

    Spark's keyed state holds each station's reports, at most one per batch. Each batch adds the
    votes from its new reports and retracts those from the reports they supersede, without reading
    any table. This requires ``rules`` to stay the same for the lifetime of the stream.
    """
    sum_exprs = (F.sum(column).alias(column) for column in _TALLY_COLUMNS)
    tallies = TotalsTable(
        lines.sparkSession, f"{folder}/table", [*DISTRICT, "party_label"], *sum_exprs
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tallies.upsert(_compute_tally_deltas(batch_df, rules), batch_id)

    reports = pre_reduce_batches(lines, _latest_station_reports, folder)
    changelog = _report_changelog(reports.read())
    return LiveTable(
        changelog,
        process_batch,
        folder,
        lambda: _compute_district_leaders(tallies.read()),
        reports,
    )


def _latest_station_reports(lines: DataFrame) -> DataFrame:
    """Return each station's latest ``report`` as a struct that sorts from oldest to newest.

    Trailing slots with null votes are trimmed, but the first slot is always kept.
    """
    slots = get_slot_numbers(lines, needed=("nom", "voix"))
    slot_exprs = expand_slot_template("struct({nom} AS nom, {voix} AS voix)", slots)
    vote_exprs = expand_slot_template("{voix}", slots)
    length_exprs = (
        f"IF({votes} IS NULL, 1, {position})"
        for position, votes in enumerate(vote_exprs, 1)
    )
    trimmed_slots = f"slice(array({', '.join(slot_exprs)}), 1, greatest(1, {', '.join(length_exprs)}))"
    report = struct(
        *REPORT_ORDER, "code_circonscription", expr(trimmed_slots).alias("slots")
    )
    latest_df = presidential.get_latest_district_reports(
        lines, slot_columns(("nom", "voix"), slots)
    )
    return latest_df.select(*REPORT_KEY, report.alias("report"))


def _report_changelog(reports: DataFrame) -> DataFrame:
    """Build a changelog of report slots, with ``sign`` 1 for new reports and -1 for retractions."""
    # In a stream, the current timestamp identifies the micro-batch and is stable across replays.
    previous_report = (
        "array_max(filter(seen, entry -> entry.batch != current_timestamp()).report)"
    )
    return (
        reports.withColumn("batch", current_timestamp())
        .groupBy(*REPORT_KEY)
        .agg(collect_set(struct("batch", "report")).alias("seen"))
        .selectExpr(
            *ROUND_KEY,
            "array_max(seen.report) AS latest",
            f"{previous_report} AS replaced",
        )
        .filter("latest IS DISTINCT FROM replaced")
        .selectExpr(*ROUND_KEY, "stack(2, latest, 1, replaced, -1) AS (report, sign)")
        .filter("report IS NOT NULL")
        .select(*ROUND_KEY, "report.code_circonscription", "report.slots", "sign")
    )


def _compute_tally_deltas(changelog: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute tally deltas by district and party. Each station is counted on its first slot."""
    deltas_by_name = (
        changelog.selectExpr(*DISTRICT, "sign", "posexplode(slots) AS (position, slot)")
        .groupBy(*DISTRICT, col("slot.nom").alias("nom"))
        .agg(
            expr("sum(IF(position = 0, sign, 0)) AS n_stations"),
            expr("sum(IF(slot.voix IS NULL, 0, sign)) AS n_slots"),
            total(expr("sign * slot.voix")).alias("votes"),
        )
    )
    return presidential.with_party_label(deltas_by_name, rules).drop("nom")


def _compute_district_leaders(tallies: DataFrame) -> DataFrame:
    leader_template = (
        "min_by({}, struct(-votes, party_label)) FILTER (WHERE n_slots > 0)"
    )
    return (
        tallies.groupBy(*DISTRICT)
        .agg(
            F.sum("n_stations").alias("n_stations"),
            expr(leader_template.format("party_label")).alias("leader"),
            expr(leader_template.format("votes")).alias("leader_votes"),
            F.sum("votes").alias("total_votes"),
        )
        .filter("leader IS NOT NULL")
    )
