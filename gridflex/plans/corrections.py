"""Jobs on what changed afterwards: corrected prices and plans revised during the day."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflex.operators.joins import join_small
from gridflex.operators.planning import day_start
from gridflex.operators.settlement import SITE_HOUR
from gridflex.plans.fleet import Fleet
from gridflex.sources import market, plans

# Smallest difference in DKK or MW that counts as a change; sums in another order differ by less.
LEAST_CHANGE = 1e-6


class FirstPublished(Fleet):
    """The fleet with market prices as they were first published."""

    @cached_property
    def current_records(self) -> DataFrame:
        return market.first_records(self.table("market_records"))


class KnownAtMidnight(Fleet):
    """The fleet with each hour's plans as they stood when its Danish calendar day began."""

    @cached_property
    def current(self) -> DataFrame:
        return plans.current_plans(
            self.table("dispatch_plans").filter("scenario_id = 0"), self.start, self.end, self.table("sites"),
            self.table("units"), plans.known_by(day_start("ts")),
        )


def _differ(before, after):
    """Whether two amounts differ noticeably or exactly one of them is NULL."""
    return F.coalesce(F.abs(after - before) > LEAST_CHANGE, before.isNull() != after.isNull())


def corrected_hours(records: DataFrame) -> DataFrame:
    """Hours in which some price differs from the one first published: ``ts``."""
    first = market.first_records(records).select(*market.SERIES, "ts", "fields")
    final = market.current_records(records).select(*market.SERIES, "ts", "fields")
    return final.exceptAll(first).select("ts").distinct()


def settlement_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Plan hours whose settlement changed because a price was corrected, with the money to pay or get back.

    Both settlements use the same plans, tariffs and weather. A price only
    counts in its own hour, so only hours with a correction are compared.
    """
    fleet = Fleet(spark, root)
    hours = corrected_hours(fleet.table("market_records"))
    total = lambda f, name: join_small(
        f.settlement.select(*SITE_HOUR, F.col("total").alias(name)), hours, "ts", "left_semi"
    )
    both = total(fleet, "final_total").join(total(FirstPublished(spark, root), "first_total"), SITE_HOUR, "full")
    return both.filter(_differ(F.col("first_total"), F.col("final_total"))).select(
        *SITE_HOUR, "first_total", "final_total", (F.col("final_total") - F.col("first_total")).alias("difference")
    )


def intraday_position_changes(spark: SparkSession, root: str) -> DataFrame:
    """Volume each site must still sell (positive) or buy because its plan changed after the day began.

    The volume is valued at the spot price of the site's area.
    """
    fleet = Fleet(spark, root)
    final = fleet.net_position.filter("scenario_id = 0").select("site_id", "ts", F.col("net_p").alias("final_p"))
    known = KnownAtMidnight(spark, root).net_position.select("site_id", "ts", F.col("net_p").alias("known_p"))
    changed = final.join(known, ["site_id", "ts"], "left").filter(_differ(F.col("known_p"), F.col("final_p")))
    spot = market.spot_prices(fleet.current_records).select(F.col("price_area").alias("area"), "ts", "spot")
    change = F.col("final_p") - F.col("known_p")
    return (
        join_small(changed, fleet.site_attrs.select("site_id", "area"), "site_id", "left")
        .join(spot, ["area", "ts"], "left")
        .select(
            "site_id", "ts", day_start("ts").alias("known_at"), "known_p", "final_p", change.alias("change"), "spot",
            (change * F.col("spot")).alias("value"),
        )
    )
