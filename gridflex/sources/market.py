"""Market feeds: typed current records and the hourly price views built on them.

Landed records are re-delivered (exact copies share a ``record_id``) and
corrected (a later ``published_at`` replaces a record). ``current_records``
keeps one winning record per feed series and hour with a single hash
aggregate (``max_by``), which Spark combines map-side before the shuffle.
The feeds do not grow with the fleet, so every view here stays small; the
views keyed by area and hour are the bounded dimension tables that fleet-wide
jobs broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflex.functions.scalar import field_value, local_time, parse_wall_time

# Euro to Danish krone rate used to convert the DK2 FCR auction prices.
EUR_DKK = 7.45

SERIES = ["dataset", "price_area", "auction_type", "product_name"]

# DK2 FCR auction products and the service-name part each one maps to.
FCR_DK2_PRODUCTS = {"FCR-N": "FCR-N", "FCR-D upp": "FCR-D_Up", "FCR-D ned": "FCR-D_Down"}

AREAS = ["DK1", "DK2"]


def parsed_records(records: DataFrame) -> DataFrame:
    """Records with ``ts`` (UTC) and ``ts_local`` parsed; unparseable hours have NULL ts."""
    return records.withColumn("ts", parse_wall_time("hour_utc")).withColumn(
        "ts_local", parse_wall_time("hour_dk")
    )


def unparseable_records(records: DataFrame) -> DataFrame:
    """Quarantine: records whose ``hour_utc`` parses in neither accepted form."""
    return parsed_records(records).filter(F.col("ts").isNull()).withColumn(
        "reason", F.lit("unparseable_hour")
    )


def current_records(records: DataFrame) -> DataFrame:
    """One winning record per (series, ts): latest ``published_at``, then highest ``record_id``.

    Exact re-deliveries carry the same record and so cannot change the winner.
    Columns: dataset, price_area, auction_type, product_name, ts, ts_local,
    fields, record_id, published_at.
    """
    return _winning_records(records, F.max_by)


def first_records(records: DataFrame) -> DataFrame:
    """The records as first published: earliest ``published_at``, then lowest ``record_id``.

    Columns as in ``current_records``.
    """
    return _winning_records(records, F.min_by)


def _winning_records(records: DataFrame, pick) -> DataFrame:
    parsed = parsed_records(records).filter(F.col("ts").isNotNull())
    win = parsed.groupBy(*SERIES, "ts").agg(
        pick(
            F.struct("record_id", "published_at", "ts_local", "fields"),
            F.struct("published_at", "record_id"),
        ).alias("w")
    )
    return win.select(
        *SERIES,
        "ts",
        F.col("w.ts_local").alias("ts_local"),
        F.col("w.fields").alias("fields"),
        F.col("w.record_id").alias("record_id"),
        F.col("w.published_at").alias("published_at"),
    )


def latest_deliveries(records: DataFrame) -> DataFrame:
    """The landed records that ``current_records`` would choose, in their landed form."""
    hour = parse_wall_time("hour_utc")
    row = F.struct(*records.columns)
    winners = records.filter(hour.isNotNull()).groupBy(*SERIES, hour.alias("ts")).agg(
        F.max_by(row, F.struct("published_at", "record_id")).alias("w")
    )
    return winners.select("w.*")


def feed_load(records: DataFrame) -> DataFrame:
    """Typed hourly price table: one row per field of each current record."""
    cur = current_records(records)
    return cur.select(
        *SERIES,
        "ts",
        "ts_local",
        F.inline("fields"),
        "record_id",
        "published_at",
    ).select(
        *SERIES,
        "ts",
        "ts_local",
        F.col("name").alias("field"),
        "value",
        "record_id",
        "published_at",
    )


def _dataset(cur: DataFrame, name: str) -> DataFrame:
    return cur.filter(F.col("dataset") == name)


def spot_prices(cur: DataFrame, areas=AREAS) -> DataFrame:
    """Hourly spot price per area: price_area, ts, ts_local, spot (DKK/MWh)."""
    return _dataset(cur, "spot").filter(F.col("price_area").isin(list(areas))).select(
        "price_area", "ts", "ts_local", field_value("fields", "SpotPriceDKK").alias("spot")
    )


def _for_all_areas(cur: DataFrame, name: str, *series: str) -> DataFrame:
    """Records of a feed whose prices hold in every area: one per hour and ``series``, the latest published.

    Some records name no area, beside one that does for the same hour.
    """
    latest = F.max_by("fields", F.struct("published_at", "record_id"))
    return _dataset(cur, name).groupBy("ts", *series).agg(latest.alias("fields"))


def fcr_dk1_prices(cur: DataFrame) -> DataFrame:
    """Hourly DK1 FCR price in DKK: ts, service, price."""
    return _for_all_areas(cur, "fcr_dk1").select(
        "ts", F.lit("FCR").alias("service"), field_value("fields", "FCRdk_DKK").alias("price")
    )


def fcr_dk2_auction_prices(cur: DataFrame, eur_dkk: float = EUR_DKK) -> DataFrame:
    """Six DK2 FCR prices per hour (early and late auctions), EUR converted to DKK."""
    mapping = F.create_map(*[x for kv in FCR_DK2_PRODUCTS.items() for x in map(F.lit, kv)])
    part = F.try_element_at(mapping, F.col("product_name"))
    auction = F.element_at(F.split(F.col("auction_type"), " "), -1)
    return (
        _for_all_areas(cur, "fcr_dk2", "auction_type", "product_name")
        .filter(F.col("product_name").isin(list(FCR_DK2_PRODUCTS)) & F.col("auction_type").isNotNull())
        .select(
            "ts",
            F.concat_ws("_", part, auction).alias("service"),
            (field_value("fields", "PriceTotalEUR") * F.lit(eur_dkk)).alias("price"),
        )
    )


def ffr_prices(cur: DataFrame) -> DataFrame:
    """Hourly FFR price in DKK with the purchased volume, for all areas."""
    return _for_all_areas(cur, "ffr").select(
        "ts",
        F.lit("FFR").alias("service"),
        field_value("fields", "FFR_PriceDKK").alias("price"),
        field_value("fields", "FFR_PurchasedMW").alias("purchased_mw"),
    )


def _two_way(cur, dataset, areas, up_service, up_field, down_service, down_field):
    return (
        _dataset(cur, dataset)
        .filter(F.col("price_area").isin(list(areas)))
        .select(
            "price_area",
            "ts",
            F.inline(
                F.array(
                    F.struct(F.lit(up_service).alias("service"), field_value("fields", up_field).alias("price")),
                    F.struct(F.lit(down_service).alias("service"), field_value("fields", down_field).alias("price")),
                )
            ),
        )
    )


def afrr_prices(cur: DataFrame, areas=AREAS) -> DataFrame:
    """Hourly aFRR up and down capacity prices in DKK per area."""
    return _two_way(cur, "afrr", areas, "aFRR_Up", "aFRR_UpCapPriceDKK", "aFRR_Down", "aFRR_DownCapPriceDKK")


def mfrr_prices(cur: DataFrame, areas=AREAS) -> DataFrame:
    """Hourly mFRR up and down capacity prices in DKK per area."""
    return _two_way(cur, "mfrr", areas, "mFRR_Up", "mFRR_UpPriceDKK", "mFRR_Down", "mFRR_DownPriceDKK")


def area_service_prices(cur: DataFrame, areas=AREAS) -> DataFrame:
    """Every reserve price per (area, ts, service), the feed-wide ones copied to each area.

    FCR (DK1 feed), the DK2 FCR auctions and FFR carry no area of their own, so
    they are listed under every area; which areas may sell them is decided by
    the service rules, not here. Columns: area, ts, service, price, feed.
    """
    area_arr = F.array(*[F.lit(a) for a in areas])
    wide = (
        fcr_dk1_prices(cur).withColumn("feed", F.lit("fcr_dk1"))
        .unionByName(fcr_dk2_auction_prices(cur).withColumn("feed", F.lit("fcr_dk2")))
        .unionByName(ffr_prices(cur).drop("purchased_mw").withColumn("feed", F.lit("ffr")))
        .withColumn("area", F.explode(area_arr))
    )
    local = (
        afrr_prices(cur, areas).withColumn("feed", F.lit("afrr"))
        .unionByName(mfrr_prices(cur, areas).withColumn("feed", F.lit("mfrr")))
        .withColumnRenamed("price_area", "area")
    )
    return wide.unionByName(local).select("area", "ts", "service", "price", "feed")


def period_hours(spark, start: str, end: str) -> DataFrame:
    """UTC hours ``[start, end)`` with their Danish wall time: ts, ts_local."""
    return spark.range(1).select(
        F.explode(
            F.sequence(
                F.lit(start).cast("timestamp_ntz"),
                F.timestamp_add("HOUR", F.lit(-1), F.lit(end).cast("timestamp_ntz")),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("ts")
    ).withColumn("ts_local", local_time("ts"))


def gap_report(records: DataFrame, start: str, end: str) -> DataFrame:
    """Every hour of ``[start, end)`` missing from each feed series.

    Gaps are found from each series' own sorted hours (``lead``), so the work
    is proportional to the records plus the gaps, never series x hours.
    """
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    parsed = parsed_records(records)
    series = parsed.select(*SERIES).distinct()
    present = parsed.filter((F.col("ts") >= lo) & (F.col("ts") < hi)).select(*SERIES, "ts").distinct()
    w = Window.partitionBy(*SERIES).orderBy("ts")
    inner = present.select(
        *SERIES,
        F.timestamp_add("HOUR", F.lit(1), F.col("ts")).alias("gap_lo"),
        F.timestamp_add("HOUR", F.lit(-1), F.coalesce(F.lead("ts").over(w), hi)).alias("gap_hi"),
    )
    first = present.groupBy(*SERIES).agg(F.min("ts").alias("first"))
    head = series.join(first, on=[series[c].eqNullSafe(first[c]) for c in SERIES], how="left").select(
        *[series[c] for c in SERIES],
        lo.alias("gap_lo"),
        F.timestamp_add("HOUR", F.lit(-1), F.coalesce(first["first"], hi)).alias("gap_hi"),
    )
    gaps = inner.unionByName(head).filter(F.col("gap_lo") <= F.col("gap_hi"))
    return gaps.select(
        *SERIES, F.explode(F.sequence("gap_lo", "gap_hi", F.expr("INTERVAL 1 HOUR"))).alias("ts")
    )


def local_wall_times(records: DataFrame) -> DataFrame:
    """Danish wall time of every spot hour, checked against the feed's own local time."""
    spot = parsed_records(records).filter((F.col("dataset") == "spot") & F.col("ts").isNotNull())
    expected = local_time("ts")
    return (
        spot.groupBy("ts")
        .agg(F.bool_and(F.coalesce(F.col("ts_local") == expected, F.lit(False))).alias("feed_matches"))
        .select(
            "ts",
            local_time("ts").alias("ts_local"),
            F.timestamp_diff("HOUR", F.col("ts"), local_time("ts")).cast("int").alias("offset_hours"),
            "feed_matches",
        )
    )


def price_forecast(spot: DataFrame, first_day: str, days: int = 3) -> DataFrame:
    """Forecast of each local day's hourly prices, made at its midnight: price_area, ts, spot, forecast.

    The forecast is the median price of the same local hour over the last
    ``days`` days: prices follow the level of the last few days, and the median
    ignores single spikes. Where all of those are missing, the mean of all the
    area's earlier prices stands in, then that of all areas, then 0.
    """
    day, hour = F.to_date("ts_local"), F.hour("ts_local")
    rows = spot.withColumns({"day": F.unix_date(day), "hour": hour})
    by_hour = rows.groupBy("price_area", "day", "hour").agg(F.avg("spot").alias("price"))
    recent = Window.partitionBy("price_area", "hour").orderBy("day").rowsBetween(-days, -1)
    earlier = Window.orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    in_area = Window.partitionBy("price_area").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    last, n = F.array_sort(F.collect_list("price").over(recent)), F.count("price").over(recent)
    low, high = F.floor((n - 1) / 2).cast("int"), F.floor(n / 2).cast("int")
    forecast = F.coalesce(
        F.when(n > 0, (F.get(last, low) + F.get(last, high)) / 2), F.avg("price").over(in_area), F.avg("price").over(earlier), F.lit(0.0)
    )
    known = by_hour.select("price_area", "day", "hour", forecast.alias("forecast"))
    return (
        rows.filter(day >= F.lit(first_day).cast("date"))
        .join(known, ["price_area", "day", "hour"])
        .select("price_area", "ts", "spot", "forecast")
    )
