"""Wallets of all exchanges in one registry load, and raw answers with damage."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from pathlib import Path

from ledgerline import schemas
from ledgerline.operators import wallets as W
from ledgerline.plans import landing, wallets
from tests.compare import assert_same, rows_of_duck, rows_of_spark
from tests.conftest import duck


def test_the_longest_exchange_name_counts(spark):
    # Made-up labels: nested names, both separators, other types, and names that only look alike.
    rows = [("0xA", "Binance US 5", "binance us", "cex"), ("0xb", "BINANCE-us 1", "Binance", "cex"), ("0xc", "binanceus 1", "x", "dex"),
            ("0xD", "binance", None, "cex"), ("0xe", " binance 1", "  ", "cex"), ("0xf", None, "kraken", "cex"), (None, "kraken 1", "kraken", "cex"),
            ("0xa", "Kraken-9 " + "long name " * 2000, "kraken", None), ("0xa", "binance us 5", "binance us", "cex")]
    labels = spark.createDataFrame(rows, "address string, address_name string, label string, label_type string")
    found = {(r["address"], r["name"][:14], r["exchange"]) for r in W.named_exchanges(labels).collect()}
    assert found == {("0xa", "binance us 5", "binance us"), ("0xb", "binance-us 1", "binance"), ("0xa", "kraken-9 long ", "kraken")}
    times = [("0x1", dt.datetime(2023, 1, 1), "0xs", a, 1.0, "SUCCESS") for a in ("0xA", "0xB")]
    active = W.active_exchange_wallets(labels, spark.createDataFrame(times, schemas.CHAIN_TRANSACTIONS))
    assert sorted(tuple(r)[:3] for r in active.collect()) == [("0xa", "binance us", "binance us 5"), ("0xb", "binance", "binance-us 1")]


def test_wallets_of_all_exchanges_are_registered_once(spark, sf001):
    registry = f"{tempfile.mkdtemp()}/registry"
    spark.read.parquet(f"{sf001}/wallet_registry.parquet").to(schemas.WALLET_REGISTRY).write.parquet(registry)
    before = spark.read.parquet(registry).count()
    added = wallets.all_exchanges_registry_load(spark, sf001, registry)
    assert_same(rows_of_spark(added), rows_of_duck(duck(sf001), wallets.ALL_EXCHANGES_REGISTRY_LOAD_SQL))
    assert spark.read.parquet(registry).count() == before + added.count() > before
    assert wallets.all_exchanges_registry_load(spark, sf001, registry).count() == 0


def test_damaged_answers_are_set_aside(spark):
    # Made-up answers: one whole, copies cut at every kind of place, an empty line, and other JSON.
    good = {"units": "lin", "observations": [{"date": "2024-01-02", "value": "."}, {"date": "2024-02-30", "value": " 1.5 ", "realtime_start": "2024-01-03"},
                                             {"value": "7"}, {"date": None, "value": "8"}]}
    text = json.dumps(good)
    base = Path(tempfile.mkdtemp())
    cuts = [text[:n] for n in (1, 20, 40, 62, len(text) - 1)]
    for name, lines in {"Ab +1": [text, *cuts], "007": ["", "[1]", text, text]}.items():
        (base / "in" / f"series_id={name}").mkdir(parents=True)
        (base / "in" / f"series_id={name}" / "answers.json").write_text("\n".join(lines) + "\n")
    rows = sorted(map(tuple, landing.land_series(spark, str(base / "in"), str(base / "out")).collect()), key=str)
    one = [("2024-01-02", ".", None), ("2024-02-30", " 1.5 ", "2024-01-03")]
    assert rows == sorted([(s, *r) for s, n in (("Ab +1", 1), ("007", 2)) for r in one * n], key=str)
    records = landing.landed(spark, str(base / "out"), landing.RECORD).select("series_id", "record.value").collect()
    assert sorted(map(tuple, records)) == [("007", "7")] * 2 + [("007", "8")] * 2 + [("Ab +1", "7"), ("Ab +1", "8")]
    documents = landing.landed(spark, str(base / "out"), landing.DOCUMENT)
    assert sorted(r["text"] for r in documents.collect()) == sorted([*cuts, "", "[1]"])
    assert all("series_id=" in r["file"] for r in documents.collect())
