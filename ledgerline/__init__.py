"""Spark jobs for interest-rate series, stablecoin transfers, exchange wallets and fiat markets.

Every job is a function from DataFrames (or a folder of Parquet tables) to DataFrames, built only
from Spark's DataFrame API so the same code runs on a laptop or on a cluster.
"""

__all__ = ["session", "functions", "sources", "sinks", "operators", "plans", "streaming"]
