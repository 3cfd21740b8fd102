"""Classifiers on held-out labels, chats and web archives against plain versions."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from ledgerline.llm import chat, quality, toxicity, warc
from tests.conftest import data_root


@pytest.mark.parametrize("module, label, least", [(quality, "quality", 0.97), (toxicity, "toxic", 0.95)])
def test_held_out_accuracy(spark, module, label, least):
    folder = f"{data_root()}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = module.score_documents(docs, labels)
    hits = scored.where("held_out").join(labels, "doc_id").selectExpr(f"avg(int(predicted = {label}))").first()[0]
    assert hits >= least
    assert scored.where("score is null or score < 0 or score > 1").count() == 0 and scored.count() == docs.count()


@pytest.mark.parametrize("module", [quality, toxicity])
def test_odd_rows_have_scores(spark, module):
    docs = spark.createDataFrame([(1, None, 1), (None, "x", 1), (2, "", 1), (2, "", 1), (3, "y " * 60_000, 1)], "doc_id long, text string, label int")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = module.score_documents(docs, none).collect()
    assert len(rows) == 5 and all(0 <= r["score"] <= 1 for r in rows)
    assert module.score_documents(docs.limit(0), none).count() == 0


def test_disguised_words_are_folded():
    assert toxicity.fold("An ІDІ0T, l0ser!! ｃｌöwn $cum 2024 3 cats") == " an idiot loser clown scum 2024 3 cats "
    lexicon = toxicity.Lexicon({"idiot": 5.0, "trash": 4.0}, [("trash", "can", False)])
    assert toxicity.total_weight(toxicity.fold("1d10t idiots trash can"), lexicon.automaton()) == 10.0


# Made-up chats.
TALK = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "")]


def test_only_maximal_conversations_stay(spark, monkeypatch):
    monkeypatch.setattr(chat, "STRETCH_TURNS", 2)
    talks = {1: TALK[:1], 2: TALK[:3], 3: TALK, 4: TALK, 5: [("user", "hi"), ("assistant", "no")], 6: [(None, "hi")], 7: TALK[:2] * 40}
    rows = [(c, t, role, text, "x") for c, talk in talks.items() for t, (role, text) in enumerate(talk)]
    rows += [rows[0], (None, 0, "user", "hi", "x"), (8, None, "user", "hi", "x")]
    logs = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, h1 string")
    kept = {(r["conv_id"], r["turns"], r["copies"]) for r in chat.maximal_conversations(logs).collect()}
    assert kept == {(3, 4, 2), (5, 2, 1), (6, 1, 1), (7, 80, 1), (8, 1, 1)}
    texts = {r["conv_id"]: r["text"] for r in chat.format_conversations(logs).collect()}
    assert texts.keys() == {3, 5, 6, 7, 8}
    assert texts[3] == "".join(f"<|{role}|>\n{text or ''}\n<|end|>\n" for role, text in TALK)
    assert texts[7].count("<|end|>") == 80 and chat.format_conversations(logs.limit(0)).count() == 0


def test_long_chats_are_one_text_unless_parts_are_asked_for(spark):
    # Turn numbers as times, far apart.
    logs = spark.createDataFrame([(1, 1_700_000_000 + 1000 * t, "user", f"turn {t}") for t in range(300)],
                                 "conv_id long, turn long, role string, text string")
    whole = chat.format_conversations(logs).collect()
    assert [(r["part"], r["turns"], r["copies"]) for r in whole] == [(0, 300, 1)]
    parts = chat.format_conversations(logs, part_turns=120).orderBy("part").collect()
    assert [(r["part"], r["turns"]) for r in parts] == [(0, 120), (1, 120), (2, 60)]
    assert "".join(r["text"] for r in parts) == whole[0]["text"]


def test_lexicon_size_is_the_callers_choice(spark):
    # Made-up words, each in three toxic documents, with fillers that keep the documents apart.
    names = [f"{a}{b}{c}zz" for a in "bdfgk" for b in "aeiou" for c in "lmnpqrstvwxhjkbcdfgz"]
    toxic = [(f"{name} filler{i}x{copy}", 1) for i, name in enumerate(names) for copy in range(3)]
    rows = [(i, *row) for i, row in enumerate([*toxic, *((f"plain{i} words{i}", 0) for i in range(1500))])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    few, every = (toxicity.fit(docs, docs, size=size).weights for size in (7, None))
    assert len(few) == 7 and len(every) > 0 and few.keys() <= every.keys()


def test_archives_of_other_tools_are_read(spark, tmp_path):
    # Made-up records in the styles of several crawlers.
    page = b"HTTP/1.1 200 OK\r\n\r\n\xff\x00 quotes WARC/1.0\r\n\r\nWARC/1.1 and goes on"

    def record(version: str, headers: list[str], block: bytes) -> bytes:
        return "\r\n".join([f"WARC/{version}", *headers, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"

    records = [record("1.0", ["WARC-Type: warcinfo", "WARC-Record-ID: <i>"], b"software: x\r\n"),
               record("1.0", ["warc-type:response", "WARC-Record-ID: <r>", "WARC-Target-URI: http://e.example/a", "\tb"], page),
               record("1.1", ["Content-Type: x", "WARC-Type: request", "WARC-Concurrent-To: <r>", "WARC-Record-ID: <q>"], b"GET /"),
               record("1.0", ["WARC-Type: metadata", "WARC-Record-ID: <m>", "WARC-Concurrent-To: <q>"], b"")]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "b.warc").write_bytes(records[0])
    found = warc.read_any_archives(spark, str(tmp_path))
    assert found.count() == 5
    capture, = warc.assemble(found.where("record_type != 'warcinfo'")).collect()
    assert (capture["record_id"], capture["target_uri"], bytes(capture["block"])) == ("<r>", "http://e.example/a b", page)
    assert [(r["record_id"], bytes(r["block"])) for r in [*capture["requests"], *capture["metadata"]]] == [("<q>", b"GET /"), ("<m>", b"")]
    own = str(tmp_path / "own")
    warc.write_archives(found, own)
    assert sorted(map(str, warc.read_any_archives(spark, own).collect())) == sorted(map(str, found.collect()))
    (tmp_path / "cut").mkdir()
    (tmp_path / "cut" / "c.warc").write_bytes(records[1][:-40])
    with pytest.raises(Exception, match="damaged WARC record"):
        warc.read_any_archives(spark, str(tmp_path / "cut")).collect()


def test_pages_come_back_from_archives(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    big = "<p>é\r\n\r\nWARC/1.1\r\nWARC-Type: response</p>" * 40
    html = {1: big, 5: big, 3: big, 2: "small", 4: "small", 6: None, 7: "", 8: "x" * 200_000}
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://e.example/é{i}\r\n", h, "x") for i, h in html.items()],
                                  "page_id long, url string, html string, sha1 string")
    rows = {r["page_id"]: r for r in warc.archive_pages(pages.union(pages.where("page_id = 4"))).collect()}
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows.keys() == html.keys()
    for i, text in html.items():
        data = (text or "").encode()
        assert (rows[i]["payload_bytes"], rows[i]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert (rows[i]["record_type"], rows[i]["refers_to"]) == (("revisit", 5) if i in (1, 3) else ("response", None))
        assert [bytes(r["block"]) for r in rows[i]["metadata"]] == [f"page-id: {i}\r\n".encode()] and len(rows[i]["requests"]) == 1
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_pages_without_id_are_told_apart_by_url(spark):
    big = "<p>text</p>" * 200
    rows = [(None, url, html) for html in (None, big) for url in ("http://a.example/", "http://b.example/", None)]
    pages = spark.createDataFrame([*rows, rows[0], (4, "http://c.example/", big)], "page_id long, url string, html string")
    found = [(r["page_id"], r["url"], r["payload_bytes"], r["refers_to"]) for r in warc.archive_pages(pages).collect()]
    expected = [(None, url, len(html or ""), 4 if html else None) for _, url, html in rows] + [(4, "http://c.example/", len(big), None)]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_captures_gather_records_in_either_direction(spark):
    rows = [("r1", "response", None), ("q1", "request", "r1"), ("m1", "metadata", "r1"), ("m2", "metadata", "q1"), ("m2", "metadata", "q1"),
            ("r2", "revisit", "q2"), ("q2", "request", None), ("m3", "metadata", "q2"), ("q3", "request", "lost"), ("r4", "response", None)]
    records = spark.createDataFrame(rows, "record_id string, record_type string, concurrent_to string") \
        .selectExpr("*", "'' as target_uri", "'' as date", "'' as content_type", "cast('' as binary) as block")
    found = {r["record_id"]: tuple([x["record_id"] for x in r[k] or []] for k in ("requests", "metadata"))
             for r in warc.assemble(records).collect()}
    assert found == {"r1": (["q1"], ["m1", "m2"]), "r2": (["q2"], ["m3"]), "lost": (["q3"], []), "r4": ([], [])}
