"""gridflex: Spark DataFrame jobs for energy-market and flexible-asset fleets.

The package turns landed market feeds, grid tariffs, weather, asset sheets and
submitted dispatch plans into aligned hourly tables, then settles, audits,
schedules and bids those plans for many sites and price scenarios at once.

Layout:
    sources/    readers and intake of the raw tables (market, tariffs, weather,
                assets, plans, sold capacity) and the run writer
    functions/  column expressions (temperature curves, local time, bins, rules)
    operators/  DataFrame -> DataFrame operators (curves, site hours,
                settlement, audit, reserves, horizon, bids, reports, scheduling)
    plans/      end-to-end jobs that read a table folder and compose operators
    streaming/  Structured Streaming versions of plan and market intake
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
