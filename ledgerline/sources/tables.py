"""Readers for the landed Parquet tables.

Each table lives at ``{root}/{name}.parquet``. Readers return lazy DataFrames, so column pruning and
filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession



def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The landed table ``name`` under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def observations(spark: SparkSession, root: str) -> DataFrame:
    """Interest-rate observations as delivered, one row per series, date and vintage."""
    return read_table(spark, root, "observations")


def transfers(spark: SparkSession, root: str) -> DataFrame:
    """Token transfers, one row per transfer event, with redelivered copies."""
    return read_table(spark, root, "transfers")


def address_labels(spark: SparkSession, root: str) -> DataFrame:
    """The address label dimension."""
    return read_table(spark, root, "address_labels")


def chain_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Native chain transactions, one row per transaction."""
    return read_table(spark, root, "chain_transactions")


def wallet_registry(spark: SparkSession, root: str) -> DataFrame:
    """The exchange-wallet registry."""
    return read_table(spark, root, "wallet_registry")


def markets(spark: SparkSession, root: str) -> DataFrame:
    """The exchange market catalogue."""
    return read_table(spark, root, "markets")


def trades(spark: SparkSession, root: str) -> DataFrame:
    """Executed trades as pulled from exchanges, with redelivered copies."""
    return read_table(spark, root, "trades")


def candles(spark: SparkSession, root: str) -> DataFrame:
    """Hourly OHLCV bars per market."""
    return read_table(spark, root, "candles")


def market_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requested market summaries, one row per request."""
    return read_table(spark, root, "market_requests")


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table at ``path``, or an empty frame of ``schema`` when nothing is stored there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # an absent table is treated as empty
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


__all__ = [
    "read_table", "observations", "transfers", "address_labels", "chain_transactions",
    "wallet_registry", "markets", "trades", "candles", "market_requests", "read_or_empty",
]
