"""Input readers shared by several jobs. Nothing here writes job output."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyworks import storage
from tallyworks.analysis import results
from tallyworks.cleaning import municipal, presidential
from tallyworks.errors import NoDataError
from tallyworks.ml.features import Election, ElectionHistory
from tallyworks.operators.frames import collect_bounded
from tallyworks.sources.delivery import Delivery, open_delivery, unpack_delivery
from tallyworks.sources.tables import read_table
from tallyworks.warehouse import views
from tallyworks.warehouse.database import Database
from tallyworks.warehouse.schema import (
    ELECTIONS,
    MUNICIPAL,
    TABLE_LOAD_ORDER,
    PRESIDENTIAL,
    SCHEMAS,
    TURNOUT,
    Tables,
)
from tallyworks.warehouse.store import Warehouse

log = logging.getLogger(__name__)

DEFAULT_DEPARTMENT = "Paris"


@dataclass(frozen=True)
class Inputs:
    """A reader for the input tables at ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a station table or a manually maintained lookup table."""
        return read_table(self.spark, self.data_dir, name)

    def warehouse(self, *names: str) -> Tables:
        """Read the named tables of the stored warehouse, or all six by default."""
        return {name: self.warehouse_table(name) for name in names or TABLE_LOAD_ORDER}

    def warehouse_table(self, name: str) -> DataFrame:
        """Read one warehouse table from a data folder, a load's output folder or a JDBC URL."""
        spark, location = self.spark, str(self.data_dir)
        if location.startswith("jdbc:"):
            return Database(spark, location).read(name)
        if storage.exists(spark, f"{location}/{name}.parquet"):
            return spark.read.schema(SCHEMAS[name]).parquet(
                f"{location}/{name}.parquet"
            )
        warehouse = Warehouse(spark, location)
        if not warehouse.exists([name]):
            raise NoDataError(f"There is no table {name} in {location}")
        return warehouse.read(name)

    def delivery(self, delivery_dir: str | None = None) -> Delivery:
        """Open the raw files in ``delivery_dir``, or by default unpack ``source_files``."""
        if delivery_dir:
            if not storage.exists(self.spark, delivery_dir):
                log.warning(
                    "There is no folder %s, so the delivery is empty", delivery_dir
                )
            return open_delivery(self.spark, delivery_dir)
        folder = f"{storage.create_scratch_folder(self.spark)}/delivery"
        return open_delivery(
            self.spark, unpack_delivery(self.table("source_files"), folder)
        )

    def presidential_results(self, stations_df: DataFrame | None = None) -> DataFrame:
        """Return cleaned district results for the given station rows, or all rows by default."""
        stations_df = (
            self.table("presidential_stations") if stations_df is None else stations_df
        )
        return presidential.district_results(stations_df, self.table("surname_rules"))

    def municipal_results(self, stations_df: DataFrame | None = None) -> DataFrame:
        """Return cleaned district results for the given sheet rows, or all rows by default."""
        stations_df = (
            self.table("municipal_stations") if stations_df is None else stations_df
        )
        lookup_df = self.table("party_lookup")
        rules_df = self.table("surname_rules")
        return municipal.district_results(stations_df, lookup_df, rules_df)

    def party_results(self) -> DataFrame:
        """Return the party results from the stored warehouse."""
        return results.party_results(views.flat_votes(self.warehouse()))

    def latest_results(self, limits_by_type: Mapping[str, int | None]) -> DataFrame:
        """Return party results for the latest N elections of each given type, or all for ``None``.

        Elections are chosen using the turnout table, so other elections' votes are not aggregated
        or materialized. If an election has no results, the previous one is used instead.
        """
        tables = self.warehouse()
        all_results_df = results.party_results(views.flat_votes(tables))
        election_ids_df = tables[TURNOUT].selectExpr("id_scrutin AS id").distinct()
        elections_df = tables[ELECTIONS].join(election_ids_df, "id", "left_semi")
        elections = _collect_elections(elections_df.select("type", "annee"))
        while True:
            selected = []
            for election_type, limit in limits_by_type.items():
                selected += sorted(
                    (e for e in elections if e.type == election_type), reverse=True
                )[:limit]
            is_selected = reduce(
                or_, (election.matches() for election in selected), lit(False)
            )
            results_df = storage.materialize(all_results_df.filter(is_selected))
            empty_elections = set(selected) - _collect_elections(
                results_df.select(*results.ELECTION_KEY)
            )
            if not empty_elections:
                return results_df
            elections -= empty_elections

    def history(
        self,
        target_type: str = PRESIDENTIAL,
        secondary_type: str = MUNICIPAL,
        all_years: bool = False,
    ) -> ElectionHistory:
        """Return the history used to build features: each type's last two elections, or all."""
        limits_by_type = dict.fromkeys(
            (target_type, secondary_type), None if all_years else 2
        )
        return ElectionHistory(self.latest_results(limits_by_type))


def _collect_elections(election_keys_df: DataFrame) -> set[Election]:
    return {
        Election(*row)
        for row in collect_bounded(election_keys_df.distinct(), "elections")
    }
