"""Declared schemas of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


AUDIT_LOG = _struct(
    ("project_id", StringType()), ("dataset_id", StringType()), ("table_name", StringType()),
    ("start_date", StringType()), ("end_date", StringType()), ("row_count", LongType()),
    ("status", StringType()), ("error_message", StringType()), ("load_time", TimestampType()),
)

# The flow table: eight declared columns plus the transfer time itself.
FLOW_TABLE = _struct(
    ("date", TimestampType()), ("date_UTC", StringType()), ("tx_hash", StringType()),
    ("from_address", StringType()), ("from_entity", StringType()), ("to_address", StringType()),
    ("to_entity", StringType()), ("usdt_amount", DoubleType()), ("label", StringType()),
)

BARS = _struct(
    ("exchange", StringType()), ("symbol", StringType()), ("date", TimestampType()), ("open", DoubleType()),
    ("high", DoubleType()), ("low", DoubleType()), ("close", DoubleType()), ("volume", DoubleType()),
)

MARKET_TABLE = _struct(
    ("date", TimestampType()), ("open", DoubleType()), ("high", DoubleType()), ("low", DoubleType()),
    ("close", DoubleType()), ("volume", DoubleType()), ("vwap", DoubleType()),
    ("exchange", StringType()), ("symbol", StringType()), ("adjusted_pair", StringType()),
    ("label", StringType()), ("usdt_volume", DoubleType()), ("fiat_volume", DoubleType()),
)

WALLET_REGISTRY = _struct(("address", StringType()), ("entity", StringType()), ("label", StringType()))

TRANSFERS = _struct(
    ("block_timestamp", TimestampType()), ("tx_hash", StringType()), ("event_index", IntegerType()),
    ("from_address", StringType()), ("to_address", StringType()), ("symbol", StringType()),
    ("amount", DoubleType()), ("inserted_at", TimestampType()),
)

TRADES = _struct(
    ("exchange", StringType()), ("symbol", StringType()), ("trade_id", LongType()),
    ("timestamp", LongType()), ("price", DoubleType()), ("amount", DoubleType()), ("side", StringType()),
)

CHAIN_TRANSACTIONS = _struct(
    ("tx_hash", StringType()), ("block_timestamp", TimestampType()), ("from_address", StringType()),
    ("to_address", StringType()), ("value", DoubleType()), ("status", StringType()),
)

OBSERVATIONS = _struct(
    ("series_id", StringType()), ("date", StringType()), ("value", StringType()),
    ("realtime_start", StringType()),
)

__all__ = [
    "AUDIT_LOG", "FLOW_TABLE", "BARS", "MARKET_TABLE", "WALLET_REGISTRY", "TRANSFERS", "TRADES",
    "CHAIN_TRANSACTIONS", "OBSERVATIONS",
]
