"""Data quality checks for presidential station rows. Rows sharing a ``line_id`` are duplicates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    max_by,
    row_number,
    struct,
)

from tallyworks.analysis.stations import with_turnout
from tallyworks.cleaning import presidential
from tallyworks.cleaning.presidential import (
    LOCATION_COLUMNS,
    REPORT_ORDER,
    ROUND_KEY,
    STATION_KEY,
)
from tallyworks.errors import IntegrityError
from tallyworks.functions.numbers import decimal_comma, district_number
from tallyworks.operators.slots import (
    expand_slot_template,
    get_slot_numbers,
    unpivot_slots,
)
from tallyworks.operators.statistics import with_group_median
from tallyworks.sources.station_files import STATION_COUNTS


def with_rule_violations(stations: DataFrame) -> DataFrame:
    """Add ``broken_rules``: an array of ``(rule, gap)``, empty for a valid row.

    ``gap`` is the discrepancy in a failed sum check. Sums with a null term are not checked.
    """
    slots = get_slot_numbers(stations)
    count_exprs = [
        *STATION_COUNTS,
        *expand_slot_template("IF({used}, {voix}, 0)", slots),
    ]
    vote_sum = " + ".join(count_exprs[len(STATION_COUNTS) :])
    checks = {
        "missing_place": [
            f"{column} IS NULL"
            for column in dict.fromkeys([*LOCATION_COLUMNS, *STATION_KEY])
        ],
        "bad_district_label": ["libelle_circonscription NOT RLIKE '^[0-9]'"],
        "missing_name": expand_slot_template(
            "{used} AND ({nom} IS NULL OR {prenom} IS NULL)", slots
        ),
        "missing_count": [f"{expr} IS NULL" for expr in count_exprs],
        "negative_count": [f"least({', '.join(count_exprs)}) < 0"],
    }
    gap_exprs = {
        "register_sum": "inscrits - abstentions - votants",
        "ballot_sum": "votants - blancs - nuls - exprimes",
        "vote_sum": f"exprimes - ({vote_sum})",
    }
    rules = [
        (rule, " OR ".join(conditions), "bigint(NULL)")
        for rule, conditions in checks.items()
    ]
    rules += [(rule, f"{gap} != 0", gap) for rule, gap in gap_exprs.items()]
    violations_sql = ", ".join(
        f"IF({is_violated}, struct('{rule}' AS rule, {gap} AS gap), NULL)"
        for rule, is_violated, gap in rules
    )
    return stations.withColumn(
        "broken_rules", F.expr(f"array_compact(array({violations_sql}))")
    )


def find_invalid_percentages(stations: DataFrame) -> DataFrame:
    """Find slots whose published percentage is missing, unparseable, or off by more than 0.01."""
    computed_pct = "100D * voix / inscrits"
    # Most slots are well within tolerance, so filter them out before the exact decimal check.
    within_tolerance = rf"""pct_voix_ins RLIKE r'^[0-9]{{1,3}},[0-9]{{1,9}}\z'
        AND abs(try_cast(replace(pct_voix_ins, ',', '.') AS double) - {computed_pct}) < 0.009"""
    slots = (
        unpivot_slots(
            stations.filter("inscrits > 0"), ["line_id", "inscrits"], ["pct_voix_ins"]
        )
        .filter(f"voix IS NOT NULL AND ({within_tolerance}) IS NOT TRUE")
        .withColumn(
            "published", decimal_comma(col("pct_voix_ins"), "decimal(18, 9)", 9)
        )
    )
    # Compare integer billionths of a percent, multiplied by inscrits, to avoid rounding errors.
    problem_expr = """CASE
        WHEN pct_voix_ins IS NULL THEN 'missing'
        WHEN published IS NULL THEN 'unreadable'
        WHEN abs(cast(published * 1000000000BD AS decimal(18)) * cast(inscrits AS decimal(19))
                 - voix * 100000000000BD) > inscrits * 10000000BD THEN 'mismatch'
    END"""
    return (
        slots.selectExpr(
            "line_id",
            "slot",
            f"{problem_expr} AS problem",
            "pct_voix_ins AS published_text",
            "double(published) AS published_pct",
            f"{computed_pct} AS computed_pct",
        )
        .filter("problem IS NOT NULL")
        .distinct()
    )


def find_district_code_conflicts(stations: DataFrame) -> DataFrame:
    """The district codes that several departments claim, with each department's line count.

    The warehouse would merge them, since its districts carry no department.
    """
    line_counts = (
        stations.withColumn("district_code", district_number("libelle_circonscription"))
        .dropna(subset=["district_code", "code_departement"])
        .groupBy("district_code", "code_departement")
        .agg(count_distinct("line_id").alias("n_lines"))
    )
    district_window = Window.partitionBy("district_code")
    rank_window = district_window.orderBy(desc("n_lines"), "code_departement")
    return (
        line_counts.withColumn("is_main", row_number().over(rank_window) == 1)
        .withColumn("contested", count("*").over(district_window) > 1)
        .filter("contested")
        .drop("contested")
    )


def require_unshared_district_codes(stations: DataFrame) -> None:
    """Raise ``IntegrityError`` if :func:`find_district_code_conflicts` finds any conflict."""
    conflict = find_district_code_conflicts(stations).first()
    if conflict:
        raise IntegrityError(
            f"District codes such as {conflict.district_code} belong to several departments"
        )


def find_missing_reports(stations: DataFrame) -> DataFrame:
    """Find stations that reported in only one of a year's two rounds, with their latest values."""
    latest_report = max_by(
        struct("code_circonscription", "inscrits"), struct(*REPORT_ORDER)
    )
    return (
        stations.dropna(subset=STATION_KEY)
        .filter("tour IN (1, 2)")
        .groupBy("annee", *STATION_KEY)
        .agg(
            F.min("tour").alias("first"),
            F.max("tour").alias("last"),
            latest_report.alias("seen"),
        )
        .filter("first = last")
        .selectExpr(
            "annee", *STATION_KEY, "IF(first = 1, 2, 1) AS missing_tour", "seen.*"
        )
    )


def find_turnout_outliers(stations: DataFrame, max_gap: float) -> DataFrame:
    """Find stations whose latest turnout is more than ``max_gap`` from the district median."""
    district_key = [*ROUND_KEY, "code_circonscription"]
    reports = with_turnout(
        presidential.get_latest_district_reports(stations, ["inscrits", "votants"])
    )
    turnout_rates = reports.select("line_id", *district_key, "turnout")
    return (
        with_group_median(turnout_rates, district_key, "turnout", row_key="line_id")
        .filter(F.abs(col("turnout") - col("median")) > max_gap)
        .selectExpr(
            *turnout_rates.columns,
            "median AS district_median",
            "group_size AS n_stations",
        )
    )
