"""Job context: the landed tables of one folder and the derived frames jobs share.

``Fleet`` builds each derived DataFrame lazily and at most once per job, so a
job that needs, say, flows and settlement reuses one logical plan for both.
Nothing is collected: the properties are plain lazy DataFrames.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflex.operators import curves, settlement
from gridflex.operators.site_hours import HourInputs, site_hour_inputs
from gridflex.sources import assets, market, plans
from gridflex.sources.tables import read_table

# The planning period the landed tables cover (UTC, end exclusive).
PERIOD_START = "2024-10-01 00:00:00"
PERIOD_END = "2024-12-01 00:00:00"

# Units whose hours one task works on.
UNITS_A_TASK = 32


class Fleet:
    """Tables under ``root`` plus the shared derived frames of the fleet jobs."""

    def __init__(self, spark: SparkSession, root: str, start: str = PERIOD_START, end: str = PERIOD_END,
                 step_minutes: int = 60):
        self.spark = spark
        self.root = root
        self.start = start
        self.end = end
        self.step_minutes = step_minutes

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    # Market ---------------------------------------------------------------

    @cached_property
    def current_records(self) -> DataFrame:
        return market.current_records(self.table("market_records"))

    @cached_property
    def inputs(self) -> HourInputs:
        return HourInputs.build(
            self.current_records, self.table("tariff_versions"), self.table("weather_observations"),
            self.start, self.end,
        )

    # Assets ---------------------------------------------------------------

    @cached_property
    def services(self) -> DataFrame:
        return self.table("reserve_services")

    @cached_property
    def site_attrs(self) -> DataFrame:
        return assets.site_attributes(self.table("sites"))

    @cached_property
    def assets(self) -> DataFrame:
        return assets.asset_table(self.table("units"), self.table("sites"))

    @cached_property
    def curves(self) -> DataFrame:
        return curves.segment_curves(self.table("unit_points"), self.step_minutes)

    @cached_property
    def envelopes(self) -> DataFrame:
        return curves.unit_envelopes(self.curves)

    @cached_property
    def unit_services(self) -> DataFrame:
        return settlement.unit_services(self.assets, self.table("units"), self.services, self.envelopes)

    @cached_property
    def service_maps(self) -> DataFrame:
        return settlement.unit_service_maps(self.unit_services)

    def dealt_out(self, unit_rows: DataFrame) -> DataFrame:
        """Rows of units in as many partitions as their hours need.

        A unit's row is small, but becomes one row per hour of the period. Left
        to itself, Spark would put all units into one task. All hours of a unit
        stay together, so grouping them by unit needs no further shuffle.
        """
        tasks = -(-self.table("units").count() // UNITS_A_TASK)
        return unit_rows.repartition(max(tasks, 1), "site_id", "unit")

    @cached_property
    def site_hours(self) -> DataFrame:
        return site_hour_inputs(self.site_attrs, self.inputs)

    # Plans ----------------------------------------------------------------

    @cached_property
    def current(self) -> DataFrame:
        return plans.current_plans(
            self.table("dispatch_plans"), self.start, self.end, self.table("sites"), self.table("units")
        )

    def of_kind(self, kind: str) -> Fleet:
        """The same fleet with the plans of one kind of unit only, so that no others are shuffled."""
        units = self.assets.filter(F.col("kind") == kind).select("site_id", "unit").distinct()
        landed = self.table("dispatch_plans")
        some = Fleet(self.spark, self.root, self.start, self.end, self.step_minutes)
        some.current = plans.current_plans(landed, self.start, self.end, units=units)
        return some

    @cached_property
    def current_unchecked(self) -> DataFrame:
        return plans.current_plans(self.table("dispatch_plans"), self.start, self.end)

    @cached_property
    def enriched_with_stores(self) -> DataFrame:
        return settlement.enrich_unit_hours(
            self.current, self.assets, self.site_attrs, self.curves, self.envelopes, self.service_maps, self.inputs
        )

    @cached_property
    def enriched(self) -> DataFrame:
        return self.enriched_with_stores.filter(F.col("unit") != plans.STORE)

    @cached_property
    def flows(self) -> DataFrame:
        return settlement.with_flows(self.enriched)

    @cached_property
    def costed_with_stores(self) -> DataFrame:
        df = settlement.with_costs(settlement.with_flows(self.enriched_with_stores))
        df = settlement.with_soc(df)
        df = settlement.with_wear(df)
        df = df.withColumns(settlement.headroom_columns())
        return df.withColumns(settlement.revenue_columns())

    @cached_property
    def costed(self) -> DataFrame:
        """Flows with starts, costs, state of charge, wear, headroom and revenue."""
        return self.costed_with_stores.filter(F.col("unit") != plans.STORE)

    @cached_property
    def store_levels(self) -> DataFrame:
        return settlement.heat_store_levels(self.current, self.site_attrs)

    @cached_property
    def net_position(self) -> DataFrame:
        return settlement.net_position(self.flows)

    @cached_property
    def settlement(self) -> DataFrame:
        return settlement.site_settlement(self.costed_with_stores.filter(F.col("in_inputs")))
