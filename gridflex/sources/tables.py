"""Fixed schemas of the landed tables and a reader that enforces them.

Reading with a declared schema (rather than inferring it) keeps every job's
plan stable when a file is missing a column or a producer changes a type, and
lets the Parquet scan prune columns and push filters from the first stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "reserve_services": (
        "service string, active int, clearing_order int, up int, down int, nem double, "
        "load_factor double, running int, energy_res double, area string"
    ),
    "market_records": (
        "record_id bigint, dataset string, hour_utc string, hour_dk string, price_area string, "
        "auction_type string, product_name string, "
        "fields array<struct<name:string,value:double>>, published_at timestamp_ntz"
    ),
    "tariff_versions": (
        "charge_owner string, gln_number string, charge_type string, charge_type_code string, "
        "description string, note string, valid_from string, valid_to string, "
        "transparent_invoicing boolean, tax_indicator boolean, resolution_duration string, "
        "vat_class string, "
        + ", ".join(f"price{i} double" for i in range(1, 25))
    ),
    "weather_observations": "station_id string, parameter_id string, observed string, value double",
    "weather_forecasts": "lat double, lon double, issued_at string, step string, temperature_0m double",
    "sites": (
        "site_id bigint, site_name string, area string, dso string, charge_code string, "
        "station_id string, lat double, lon double, store_size double, store_charge_mw double, "
        "store_discharge_mw double, store_initial double, "
        "soc_bands array<struct<lower:double,upper:double,cost:double>>"
    ),
    "units": (
        "site_id bigint, unit string, kind string, start_cost double, capacity double, "
        "initial double, plot_color string, shares array<struct<service:string,share:double>>"
    ),
    "unit_points": (
        "site_id bigint, unit string, segment string, node int, p double, e double, q double, "
        "f double, ramp_up double, ramp_down double, cv double, bypass double, "
        "temperature double, p_mc double, q_mc double, f_mc double, anc_cost double"
    ),
    "sold_capacity": "site_id bigint, product string, ts timestamp_ntz, mw double",
    "dispatch_plans": (
        "site_id bigint, scenario_id int, unit string, ts timestamp_ntz, segment string, "
        "p_line double, q_line double, bypass double, condens double, charge double, "
        "discharge double, reserves array<struct<service:string,mw:double>>, revision int, "
        "submitted_at timestamp_ntz"
    ),
}


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``: ``name.parquet`` file or folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
