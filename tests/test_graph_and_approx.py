"""Graph jobs against brute force, and approximate jobs against exact answers within their bounds."""

from __future__ import annotations

import math
from collections import defaultdict, deque

import numpy as np
from pyspark.sql import functions as F

import pytest

from ledgerline.operators import flows as FL
from ledgerline.operators import graph as G
from ledgerline.operators import markets as M
from ledgerline.plans import flows, markets, rates
from ledgerline.sources import tables


def usdt_edges(spark, root):
    t = tables.transfers(spark, root)
    return [(r[0], r[1]) for r in G.address_edges(t).collect()]


def test_components_match_union_find(spark, odd):
    edges = usdt_edges(spark, odd)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r["address"]: (r["component"], r["size"]) for r in flows.transfer_components(spark, odd).collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(spark, odd):
    t = (FL.dedup_transfers(FL.token_transfers(tables.transfers(spark, odd)))
         .where("from_address IS NOT NULL AND to_address IS NOT NULL AND amount > 0 AND NOT isnan(amount)"))
    w = defaultdict(float)
    for r in t.select(F.lower("from_address"), F.lower("to_address"), "amount").collect():
        w[(r[0], r[1])] += r[2]
    nodes = sorted({a for a, _ in w} | {b for _, b in w})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (a, b), x in w.items():
        m[idx[b], idx[a]] += x
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nr = 0.15 / n + 0.85 * (m @ r + r[dangling].sum() / n)
        if np.abs(nr - r).max() < 1e-15:
            break
        r = nr
    got = {row["address"]: row["rank"] for row in flows.flow_pagerank(spark, odd).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert all(math.isclose(got[k], r[idx[k]], rel_tol=1e-3) for k in nodes)


def test_upstream_hops_match_breadth_first_search(spark, sf001):
    edges = usdt_edges(spark, sf001)
    labels = tables.address_labels(spark, sf001)
    targets = {r[0] for r in FL.members(labels, "binance").collect()}
    into = defaultdict(set)
    for a, b in edges:
        into[b].add(a)
    dist = {x: 0 for x in targets}
    queue = deque(targets)
    while queue:
        x = queue.popleft()
        if dist[x] == 3:
            continue
        for p in into[x]:
            if p not in dist:
                dist[p] = dist[x] + 1
                queue.append(p)
    expected = {k: v for k, v in dist.items() if v > 0}
    got = {r["address"]: r["hops"] for r in flows.exchange_upstream_hops(spark, sf001).collect()}
    assert got == expected


def assert_rank_within(values_by_group, approx_by_group, probs):
    for key, values in values_by_group.items():
        values = sorted(values)
        n = len(values)
        for p, got in zip(probs, approx_by_group[key]):
            exact_rank = max(1, math.ceil(p * n))
            lo = np.searchsorted(values, got, side="left") + 1
            hi = np.searchsorted(values, got, side="right")
            assert got in values
            assert min(abs(lo - exact_rank), abs(hi - exact_rank)) <= 0.01 * n or lo <= exact_rank <= hi


def test_amount_quantiles_within_one_percent(spark, sf001):
    t = FL.dedup_transfers(tables.transfers(spark, sf001)).where(
        "amount IS NOT NULL AND NOT isnan(amount) AND symbol IS NOT NULL")
    values = defaultdict(list)
    for r in t.select("symbol", F.to_date("block_timestamp"), "amount").collect():
        values[(r[0], r[1])].append(r[2])
    got = {(r["symbol"], r["day"]): (r["p50"], r["p90"], r["p99"]) for r in flows.transfer_amount_quantiles(spark, sf001).collect()}
    counts = {(r["symbol"], r["day"]): r["n"] for r in flows.transfer_amount_quantiles(spark, sf001).collect()}
    assert set(got) == set(values) and all(counts[k] == len(v) for k, v in values.items())
    assert_rank_within(values, got, (0.5, 0.9, 0.99))


def test_series_quantiles_within_one_percent(spark, sf001):
    from ledgerline.operators import series as S
    vals = defaultdict(list)
    for r in S.clean_observations(tables.observations(spark, sf001)).where("value IS NOT NULL").collect():
        vals[r["series_id"]].append(r["value"])
    out = rates.series_value_quantiles(spark, sf001).collect()
    got = {r["series_id"]: (r["p01"], r["p25"], r["p50"], r["p75"], r["p99"]) for r in out}
    assert {r["series_id"]: r["n"] for r in out} == {k: len(v) for k, v in vals.items()}
    assert_rank_within(vals, got, (0.01, 0.25, 0.5, 0.75, 0.99))


def test_trade_size_quantiles_within_one_percent(spark, sf001):
    trades = M.dedup_trades(tables.trades(spark, sf001), ["timestamp", "amount"])
    values, counts = defaultdict(list), defaultdict(int)
    day = F.to_date(F.timestamp_millis("timestamp"))
    for exchange, symbol, when, amount in trades.select("exchange", "symbol", day, "amount").collect():
        counts[exchange, symbol, when] += 1
        if amount is not None:
            values[exchange, symbol, when].append(amount)
    out = {(r["exchange"], r["symbol"], r["day"]): r for r in markets.trade_size_quantiles(spark, sf001).collect()}
    assert {key: r["n"] for key, r in out.items()} == counts
    assert_rank_within(values, {key: (r["p50"], r["p99"]) for key, r in out.items()}, (0.5, 0.99))


def test_approx_distinct_senders_within_bounds(spark, sf001):
    t = FL.token_transfers(tables.transfers(spark, sf001))
    exact = {r[0]: (r[1], r[2], r[3]) for r in t.groupBy(F.to_date("block_timestamp")).agg(
        F.count(F.lit(1)), F.count_distinct(F.lower("from_address")), F.count_distinct(F.lower("to_address"))).collect()}
    got = {r["day"]: (r["transfers"], r["senders"], r["receivers"]) for r in flows.approx_daily_senders(spark, sf001).collect()}
    assert set(got) == set(exact)
    errors = []
    for day, (n, s, rcv) in exact.items():
        assert got[day][0] == n
        errors += [abs(got[day][1] - s) / s, abs(got[day][2] - rcv) / rcv]
    assert max(errors) <= 0.10 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_pagerank_rounds_leave_the_edges_in_place(spark):
    edges = spark.createDataFrame([("hub", i % 4, f"n{i}", 0.01) for i in range(100)],
                                  "src string, share int, dst string, p double")
    edges = edges.checkpoint().repartition(8, "src", "share").persist()
    assert edges.count() == 100
    ranks = spark.createDataFrame([("hub", 4, 1.0)], "node string, shares int, rank double")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        passed = G.passed_ranks(edges, ranks)
        plan = passed._jdf.queryExecution().executedPlan().toString().splitlines()
        # The join shuffles one side only, the ranks.
        assert sum("Exchange hashpartitioning(src" in line and "ENSURE_REQUIREMENTS" in line for line in plan) == 1
        assert passed.agg(F.sum("inc")).first()[0] == pytest.approx(1.0)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        edges.unpersist()


def test_pagerank_is_the_same_with_a_spread_hub(spark):
    # Made-up payments of one sender to many receivers, some of which pay on.
    rows = [(f"0x{i}", 0, "hub", f"n{i}", "USDT", 1.0 + i) for i in range(30)] + \
           [(f"1x{i}", 0, f"n{i}", "hub" if i % 2 else "n1", "USDT", 2.0) for i in range(0, 30, 3)]
    transfers = spark.createDataFrame(rows, "tx_hash string, event_index int, from_address string, to_address string, "
                                            "symbol string, amount double")
    whole, spread = ({r["address"]: r["rank"] for r in G.pagerank(transfers, tolerance=1e-3, share_edges=n).collect()}
                     for n in (1000, 4))
    assert whole.keys() == spread.keys() and sum(spread.values()) == pytest.approx(1.0)
    assert all(spread[a] == pytest.approx(r) for a, r in whole.items())


def test_pagerank_rounds_shuffle_numbers_not_addresses(spark, monkeypatch):
    seen, passed = [], G.passed_ranks
    monkeypatch.setattr(G, "passed_ranks", lambda edges, ranks: seen.extend(edges.dtypes + ranks.dtypes) or passed(edges, ranks))
    transfers = spark.createDataFrame([("t1", 0, "A", "b", "USDT", 1.0), ("t2", 0, "b", "a", "USDT", 2.0)],
                                      "tx_hash string, event_index int, from_address string, to_address string, symbol string, amount double")
    found = {r["address"]: r["rank"] for r in G.pagerank(transfers).collect()}
    assert found == pytest.approx({"a": 0.5, "b": 0.5})
    assert seen and all(kind != "string" for _, kind in seen)


def test_trace_rounds_leave_the_transfers_in_place(spark):
    edges = spark.range(100).selectExpr("'hub' AS src", "int(id % 4) AS share", "concat('n', id % 50) AS dst",
                                        "timestamp_seconds(id) AS at").checkpoint().repartition(8, "src", "share").persist()
    assert edges.count() == 100
    moved = spark.createDataFrame([("hub", None)], "src string, since timestamp")
    busy = spark.createDataFrame([("hub", 4)], "src string, shares int")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        offers = G.carried_funds(edges, moved, busy)
        plan = offers._jdf.queryExecution().executedPlan().toString().splitlines()
        # The join shuffles one side only, the senders.
        assert sum("Exchange hashpartitioning(src" in line and "ENSURE_REQUIREMENTS" in line for line in plan) == 1
        assert {r["node"]: int(r["offer"]["at"].timestamp()) for r in offers.collect()} == {f"n{i}": i for i in range(50)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        edges.unpersist()


def test_trace_is_the_same_with_a_spread_sender(spark):
    # Made-up payments of one sender to many receivers, some of which pay on, twice at the same time.
    rows = [("hub", f"n{i}", i % 7) for i in range(30)] + [(f"n{i}", f"m{i % 4}", 9) for i in range(0, 30, 3)] + [("m1", "n6", 10)]
    transfers = spark.createDataFrame(rows, "from_address string, to_address string, day int").selectExpr(
        "*", "timestamp_seconds(day * 86400) AS block_timestamp", "'USDT' AS symbol", "1.0D AS amount")
    labels = spark.createDataFrame([("n3", "Okx", "cex")], "address string, label string, label_type string")
    whole, spread = (sorted(map(tuple, G.funds_trace(transfers, labels, "hub", share_edges=n).collect())) for n in (1000, 4))
    assert whole == spread and len(whole) == 34
    assert {r[0]: r[2] for r in whole if r[0][0] == "m"} == {"m0": "n0", "m1": "n21", "m2": "n18", "m3": "n15"}
