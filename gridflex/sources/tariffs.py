"""Grid tariff versions: hourly expansion, latest versions and overlap checks.

A version holds 24 hourly prices (DKK/kWh by Danish local hour) valid over a
local wall-clock interval. The tariff table does not grow with the fleet, and
each version is clamped to the requested period before it is expanded, so the
expansion is bounded by versions x period hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflex.functions.scalar import local_time, parse_wall_time, utc_time

PRICE_COLUMNS = [f"price{i}" for i in range(1, 25)]
OWNER_KEY = ["charge_owner", "charge_type_code"]

# A far-future stand-in for an open-ended version when ordering versions.
_OPEN_END = "9999-12-31 00:00:00"


def versions(tariffs: DataFrame) -> DataFrame:
    """Distinct versions with parsed local bounds and a ``prices`` array."""
    return tariffs.dropDuplicates().select(
        *OWNER_KEY,
        parse_wall_time("valid_from").alias("valid_from"),
        parse_wall_time("valid_to").alias("valid_to"),
        F.array(*PRICE_COLUMNS).alias("prices"),
        F.xxhash64(*tariffs.columns).alias("version_id"),
    )


def tariff_hours(tariffs: DataFrame, start: str, end: str) -> DataFrame:
    """One DKK/MWh tariff per (charge_owner, charge_type_code, UTC hour) of ``[start, end)``.

    A version covers the hours whose local start lies in ``[valid_from, valid_to)``.
    Overlaps go to the newest ``valid_from``, then the later ``valid_to`` (open
    latest), then the higher tariff. The price index is the local hour, so both
    UTC hours of a repeated autumn hour use the same price.
    """
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    n_hours = F.timestamp_diff("HOUR", lo, hi)
    v = versions(tariffs).filter(F.col("valid_from").isNotNull())
    # Hour indexes around the UTC image of the local bounds, widened by two hours
    # so the exact local-time filter below decides the edges.
    first = F.greatest(F.lit(0), F.timestamp_diff("HOUR", lo, utc_time("valid_from")) - 2)
    last = F.least(
        n_hours - 1,
        F.coalesce(F.timestamp_diff("HOUR", lo, utc_time("valid_to")) + 2, n_hours - 1),
    )
    hours = (
        v.filter(first <= last)
        .select("*", F.explode(F.sequence(first, last)).alias("i"))
        .withColumn("ts", F.timestamp_add("HOUR", F.col("i"), lo))
        .withColumn("ts_local", local_time("ts"))
        .filter(
            (F.col("ts_local") >= F.col("valid_from"))
            & (F.col("valid_to").isNull() | (F.col("ts_local") < F.col("valid_to")))
        )
        .withColumn("tariff", F.get("prices", F.hour("ts_local")) * 1000.0)
    )
    order = F.struct(
        "valid_from",
        F.coalesce("valid_to", F.lit(_OPEN_END).cast("timestamp_ntz")).alias("valid_to_key"),
        "tariff",
        "version_id",
    )
    best = hours.groupBy(*OWNER_KEY, "ts").agg(
        F.max_by(F.struct("ts_local", "valid_from", "tariff"), order).alias("w")
    )
    return best.select(
        *OWNER_KEY, "ts", F.col("w.ts_local").alias("ts_local"), F.col("w.valid_from").alias("valid_from"),
        F.col("w.tariff").alias("tariff"),
    )


def latest_versions(tariffs: DataFrame, as_of: str, n: int = 20) -> DataFrame:
    """The newest ``n`` versions per operator and charge code with ``valid_from <= as_of``.

    Equal ``valid_from`` values share a rank (dense ranking), so more than
    ``n`` rows can be returned for one operator.
    """
    v = versions(tariffs).filter(F.col("valid_from") <= F.lit(as_of).cast("timestamp_ntz"))
    w = Window.partitionBy(*OWNER_KEY).orderBy(F.col("valid_from").desc())
    return (
        v.withColumn("rank", F.dense_rank().over(w).cast("int"))
        .filter(F.col("rank") <= n)
        .select(*OWNER_KEY, "valid_from", "valid_to", "rank", "prices")
    )


def version_overlaps(tariffs: DataFrame, bucket: str = "MONTH") -> DataFrame:
    """Pairs of distinct versions of one operator and charge code whose intervals intersect.

    Versions are bucketed by calendar ``bucket`` and joined on (owner, code,
    bucket); a pair is reported only in the bucket where its intersection
    starts, so each pair appears once and only near-overlapping versions are
    ever compared. Open-ended versions are bucketed up to the group's latest
    start, where any intersection with them must begin.
    """
    v = versions(tariffs).filter(F.col("valid_from").isNotNull())
    group_last = v.groupBy(*OWNER_KEY).agg(F.max("valid_from").alias("last_from"))
    v = v.join(group_last, OWNER_KEY)
    b_first = F.date_trunc(bucket, "valid_from").cast("timestamp_ntz")
    end = F.coalesce(
        F.timestamp_add("SECOND", F.lit(-1), F.col("valid_to")), F.col("last_from")
    )
    b_last = F.date_trunc(bucket, F.greatest(end, F.col("valid_from"))).cast("timestamp_ntz")
    step = F.expr(f"INTERVAL 1 {bucket}")
    expanded = v.select(
        *OWNER_KEY, "valid_from", "valid_to", "version_id",
        F.explode(F.sequence(b_first, b_last, step)).alias("bucket"),
    )
    a = expanded.alias("a")
    b = expanded.alias("b")
    open_key = F.lit(_OPEN_END).cast("timestamp_ntz")
    ka = F.struct(F.col("a.valid_from"), F.coalesce(F.col("a.valid_to"), open_key), F.col("a.version_id"))
    kb = F.struct(F.col("b.valid_from"), F.coalesce(F.col("b.valid_to"), open_key), F.col("b.version_id"))
    start = F.greatest(F.col("a.valid_from"), F.col("b.valid_from"))
    stop = F.least(F.col("a.valid_to"), F.col("b.valid_to"))  # least skips NULL: open ends
    pairs = a.join(
        b,
        (F.col("a.charge_owner") == F.col("b.charge_owner"))
        & (F.col("a.charge_type_code") == F.col("b.charge_type_code"))
        & (F.col("a.bucket") == F.col("b.bucket")),
    ).filter(
        (ka < kb)
        & (stop.isNull() | (start < stop))
        & (F.date_trunc(bucket, start).cast("timestamp_ntz") == F.col("a.bucket"))
    )
    return pairs.select(
        F.col("a.charge_owner").alias("charge_owner"),
        F.col("a.charge_type_code").alias("charge_type_code"),
        F.col("a.valid_from").alias("valid_from_a"),
        F.col("a.valid_to").alias("valid_to_a"),
        F.col("b.valid_from").alias("valid_from_b"),
        F.col("b.valid_to").alias("valid_to_b"),
        F.timestamp_diff("HOUR", start, stop).alias("overlap_hours"),
    )
