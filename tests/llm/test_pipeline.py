"""The stages of the corpus pipeline, one after another, on documents with planted cases and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_root

PLAIN = "a calm walk along the river with old friends and a basket of bread cheese and ripe plums "


def stages(spark, docs, root):
    """What each stage keeps, by its name."""
    kept = {"documents": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root).cache()
        kept[name] = docs
    return kept


def test_each_stage_takes_out_its_own_cases_and_keeps_clean_documents(spark):
    root = f"{data_root()}/sf0.01"
    docs, labels, items = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels", "benchmark"))
    passage = items.where("size(split(text, ' ')) >= 20").orderBy("item_id").first()["text"]
    # Made-up documents; the credential is no real one.
    planted = [(-1, PLAIN), (-2, PLAIN.upper()), (-3, f"{PLAIN} as follows: {passage}"), (-4, "note password=hunter2hunter2 " + PLAIN[::-1]),
               (-5, None), (-6, ""), (-7, "long words " * 40_000)]
    rows = spark.createDataFrame(planted, "doc_id long, text string").withColumns(
        {"lang": F.lit("en"), "source": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long")})
    everything = docs.unionByName(rows.select(*[F.col(f.name).cast(f.dataType) for f in docs.schema])) \
        .withColumns({"score": F.lit("x"), "component_id": F.lit(1), "ids": F.lit("y")})
    kept = stages(spark, everything, root)
    ids = {name: {r[0] for r in df.select("doc_id").collect()} for name, df in kept.items()}
    assert all(kept[name].columns == everything.columns for name in list(kept)[:-1])
    toxic = {r[0] for r in labels.where("toxic = 1").select("doc_id").collect()} & ids["documents"]
    clean = {r[0] for r in labels.where("toxic = 0").select("doc_id").collect()} & ids["documents"]
    assert len(toxic - ids["toxicity"]) >= 0.8 * len(toxic) and len(clean & ids["toxicity"]) >= 0.98 * len(clean)
    assert {-1, -3, -4, -7} <= ids["toxicity"]
    assert -1 in ids["toxicity"] and len({-1, -2} & ids["near_duplicates"]) == 1
    assert -3 in ids["near_duplicates"] and -3 not in ids["decontamination"]
    masked = kept["secrets"].where("doc_id = -4").first()["text"]
    assert "hunter2" not in masked and masked.endswith(PLAIN[::-1])
    assert ids["tokens"] == ids["secrets"] == ids["decontamination"]


def test_stages_take_an_empty_table(spark):
    root = f"{data_root()}/sf0.01"
    none = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    assert all(df.isEmpty() for df in stages(spark, none, root).values())
