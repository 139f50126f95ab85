"""hostalytics: restaurant and hospitality analytics on Spark.

Raw till, tip, sales, booking, weather, invoice and review exports become
audited bronze, silver and gold tables, leakage-safe feature tables,
backtests, batch forecasts and review analytics, all as DataFrame jobs that
scale with the number of venues.
"""

__version__ = "0.1.0"
