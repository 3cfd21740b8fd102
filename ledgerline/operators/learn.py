"""Learned jobs: a deposit-wallet classifier over transfer behaviour and a next-day spread forecast.

Both train with Spark ML on DataFrames; features are built with built-in expressions and
aggregations, so feature extraction and scoring scale with the fact tables.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import usable
from ledgerline.operators.flows import dedup_transfers

FEATURES = (
    "log_out", "log_in", "log_receivers", "log_senders", "log_amount_out", "log_amount_in",
    "out_in_ratio", "receiver_popularity", "top_receiver_share", "log_span_hours", "usdt_share",
)


def address_features(transfers: DataFrame) -> DataFrame:
    """Behavioural features of every lower-cased address, from deduplicated transfers only."""
    t = dedup_transfers(transfers, ["from_address", "to_address", "block_timestamp", "symbol", "amount"]).select(
        F.lower("from_address").alias("src"), F.lower("to_address").alias("dst"), "block_timestamp", "symbol",
        F.when(usable("amount"), F.col("amount")).otherwise(F.lit(0.0)).alias("amount"))
    in_degree = (t.where(F.col("dst").isNotNull()).groupBy("dst")
                 .agg(F.count_distinct("src").alias("dst_senders")))
    out_edges = (t.where(F.col("dst").isNotNull()).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
                 .join(in_degree, "dst"))
    per_out_edge = out_edges.groupBy("src").agg(
        F.avg(F.log1p("dst_senders")).alias("receiver_popularity"),
        (F.max("n") / F.sum("n")).alias("top_receiver_share"))
    sides = F.array(
        F.struct(F.col("src").alias("address"), F.lit(1).alias("out"), F.lit(0).alias("inc"),
                 F.col("amount").alias("a_out"), F.lit(0.0).alias("a_in"), F.col("dst").alias("peer_out"),
                 F.lit(None).cast("string").alias("peer_in")),
        F.struct(F.col("dst").alias("address"), F.lit(0).alias("out"), F.lit(1).alias("inc"),
                 F.lit(0.0).alias("a_out"), F.col("amount").alias("a_in"),
                 F.lit(None).cast("string").alias("peer_out"), F.col("src").alias("peer_in")))
    s = t.select("block_timestamp", "symbol", F.explode(sides).alias("s")).where(F.col("s.address").isNotNull())
    per = s.groupBy(F.col("s.address").alias("address")).agg(
        F.sum("s.out").alias("n_out"), F.sum("s.inc").alias("n_in"),
        F.count_distinct("s.peer_out").alias("receivers"), F.count_distinct("s.peer_in").alias("senders"),
        F.sum("s.a_out").alias("amount_out"), F.sum("s.a_in").alias("amount_in"),
        F.min("block_timestamp").alias("first"), F.max("block_timestamp").alias("last"),
        F.avg(F.when(F.col("symbol") == "USDT", 1.0).otherwise(0.0)).alias("usdt_share"))
    span_h = (F.unix_seconds("last") - F.unix_seconds("first")) / 3600.0
    return (per.join(per_out_edge.withColumnRenamed("src", "address"), "address", "left")
            .select("address",
                    F.log1p("n_out").alias("log_out"), F.log1p("n_in").alias("log_in"),
                    F.log1p("receivers").alias("log_receivers"), F.log1p("senders").alias("log_senders"),
                    F.log1p("amount_out").alias("log_amount_out"), F.log1p("amount_in").alias("log_amount_in"),
                    ((F.col("n_out") + 1) / (F.col("n_in") + 1)).alias("out_in_ratio"),
                    F.coalesce("receiver_popularity", F.lit(0.0)).alias("receiver_popularity"),
                    F.coalesce("top_receiver_share", F.lit(0.0)).alias("top_receiver_share"),
                    F.log1p(span_h).alias("log_span_hours"), "usdt_share"))


def deposit_wallet_targets(labels: DataFrame) -> DataFrame:
    """Per lower-cased labelled address: whether any label row marks it an exchange deposit wallet."""
    positive = (F.col("label_type") == F.lit("cex")) & (F.col("label_subtype") == F.lit("deposit_wallet"))
    return (labels.where(F.col("address").isNotNull())
            .groupBy(F.lower("address").alias("address"))
            .agg(F.max(F.coalesce(positive, F.lit(False)).cast("double")).alias("target")))


def held_out(address) -> F.Column:
    """Evaluation split: labelled addresses whose text ends in '0' or '8' are held out."""
    return F.substring(address, -1, 1).isin("0", "8")


def classify_deposit_wallets(transfers: DataFrame, labels: DataFrame, seed: int = 7) -> DataFrame:
    """Score every address seen in transfers with the probability that it is a deposit wallet.

    Trained on labelled addresses outside the held-out split; ``held_out`` marks the evaluation rows.
    """
    feats = address_features(transfers)
    data = (feats.join(deposit_wallet_targets(labels), "address", "left")
            .withColumn("labelled", F.col("target").isNotNull())
            .withColumn("held_out", F.col("labelled") & held_out(F.col("address"))))
    # Features are read once per boosting round; keep them cut from the transfer scan.
    data = data.checkpoint(eager=True)
    train = data.where(F.col("labelled") & ~F.col("held_out"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        GBTClassifier(labelCol="target", featuresCol="features", maxIter=20, maxDepth=4, seed=seed),
    ]).fit(train)
    scored = model.transform(data)
    return scored.select("address", vector_to_array("probability")[1].alias("score"), "labelled", "held_out")


def spread_forecast(curve: DataFrame, column: str = "DGS10_DGS2_spread", lags: int = 5,
                    train_fraction: float = 0.8, reg: float = 0.1) -> DataFrame:
    """Next-day forecast of a spread: today's value plus a learned change.

    The change to the next observed value is regressed on the last ``lags`` day-to-day changes and
    on the distance from the trailing ``lags``-value mean, so the model can only improve on carrying
    today's value forward where the history shows momentum or mean reversion. The spread is one
    calendar-bounded sequence (one row per date), so the ordered window over it is small. The model
    is fitted on the first ``train_fraction`` of dates; every date gets a forecast, marked 'train'
    or 'test'.
    """
    s = curve.where(F.col(column).isNotNull()).select("date", F.col(column).alias("spread"))
    w = Window.orderBy("date")
    feats = s.withColumn("next_spread", F.lead("spread", 1).over(w)).withColumn("_pos", F.percent_rank().over(w))
    for k in range(lags):
        feats = feats.withColumn(f"d{k}", F.lag("spread", k).over(w) - F.lag("spread", k + 1).over(w))
    trailing = F.avg("spread").over(w.rowsBetween(-(lags - 1), Window.currentRow))
    feats = feats.withColumn("dev", F.col("spread") - trailing).withColumn("target", F.col("next_spread") - F.col("spread"))
    inputs = [f"d{k}" for k in range(lags)] + ["dev"]
    complete = feats.dropna(subset=inputs)
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    train = assembler.transform(complete.where((F.col("_pos") <= train_fraction) & F.col("target").isNotNull()))
    model = LinearRegression(featuresCol="features", labelCol="target", regParam=reg).fit(train)
    scored = model.transform(assembler.transform(complete))
    return scored.select("date", "spread", "next_spread", (F.col("spread") + F.col("prediction")).alias("forecast"),
                         F.when(F.col("_pos") <= train_fraction, F.lit("train")).otherwise(F.lit("test")).alias("split"))
