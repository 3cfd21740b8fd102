"""Learned jobs: exchange deposit-wallet scoring and next-day spread forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import learn
from ledgerline.operators import series as S
from ledgerline.session import use_utc
from ledgerline.sources import tables


def exchange_wallet_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Deposit-wallet scores of every address seen in transfers, with the held-out split marked."""
    use_utc(spark)
    return learn.classify_deposit_wallets(tables.transfers(spark, root), tables.address_labels(spark, root))


def spread_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-day forecast of the 10-year minus 2-year spread from its recent values."""
    use_utc(spark)
    curve = S.yield_curve(tables.observations(spark, root)).frame
    return learn.spread_forecast(curve)

# Jobs runnable by name from the command line, each taking (spark, tables folder).
JOBS = (
    "exchange_wallet_classifier",
    "spread_forecast",
)
