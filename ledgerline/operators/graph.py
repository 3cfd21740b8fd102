"""Graph jobs over the token transfer graph: components, PageRank, upstream hops and attribution.

The graph is held as DataFrames of nodes and edges. Iterative jobs cut their lineage with
``checkpoint()`` (reliable, in the shared checkpoint folder) every round, or every third round for
PageRank whose rounds are cached in between, so a lost executor recomputes a few rounds, not the
whole history. An exchange hub can own a large share of all edges;
joins against per-node state are many-to-one and AQE splits the hub's partition.
"""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import sum_usable, usable
from ledgerline.operators.flows import DEFAULT_TOKEN, dedup_transfers, members, token_transfers
from ledgerline.session import shared_dir

_LOG = logging.getLogger(__name__)
#: Edges of one sender that PageRank keeps together; a sender with more is spread over several tasks.
SHARE_EDGES = 100_000


def _ensure_checkpoint_dir(df: DataFrame) -> None:
    shared_dir(df.sparkSession)


def _checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage of a frame by writing it to the shared checkpoint folder."""
    return df.checkpoint(eager=True)


def address_edges(transfers: DataFrame, token: str = DEFAULT_TOKEN) -> DataFrame:
    """Directed token edges ``(src, dst)`` between lower-cased addresses, both non-NULL."""
    return (token_transfers(transfers, token)
            .where(F.col("from_address").isNotNull() & F.col("to_address").isNotNull())
            .select(F.lower("from_address").alias("src"), F.lower("to_address").alias("dst")))


def component_labels(links: DataFrame) -> DataFrame:
    """Every node of the links ``(src, dst)`` with the smallest node of its component as ``label``.

    Minimum-label propagation with pointer jumping: each round a node takes the smallest label
    among itself and its neighbours, then the label of its label. Labels only fall and stay
    inside the component, so the rounds end, and the fixed point labels each component with its
    smallest node.
    """
    _ensure_checkpoint_dir(links)
    links = links.select("src", "dst")
    edges = links.union(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    edges = edges.transform(_checkpointed)
    # The first round needs no join: a node's neighbours still carry their own names.
    labels = (edges.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("_low"))
              .select("node", F.least("node", "_low").alias("label")).transform(_checkpointed))
    changed = True
    while changed:
        offered = (edges.join(labels.withColumnRenamed("node", "src"), "src")
                   .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("offer")))
        stepped = labels.join(offered, "node").select("node", F.least("label", "offer").alias("label"),
                                                      F.col("label").alias("old"))
        jumped = (stepped.alias("a").join(labels.alias("b"), F.col("a.label") == F.col("b.node"))
                  .select(F.col("a.node").alias("node"), F.least("a.label", "b.label").alias("label"),
                          F.col("a.old").alias("old")))
        updated = jumped.transform(_checkpointed)
        changed = not updated.where(F.col("label") != F.col("old")).isEmpty()
        labels = updated.select("node", "label")
    return labels


def connected_components(transfers: DataFrame, token: str = DEFAULT_TOKEN) -> DataFrame:
    """Every address with the smallest address of its undirected component and the component size."""
    labels = component_labels(address_edges(transfers, token))
    sizes = labels.groupBy(F.col("label").alias("component")).agg(F.count(F.lit(1)).alias("size"))
    return labels.select(F.col("node").alias("address"), F.col("label").alias("component")) \
        .join(sizes, "component").select("address", "component", "size")


def pagerank(transfers: DataFrame, token: str = DEFAULT_TOKEN, damping: float = 0.85,
             tolerance: float = 1e-5, checkpoint_every: int = 3, share_edges: int = SHARE_EDGES) -> DataFrame:
    """Amount-weighted PageRank of addresses; dangling mass is spread evenly and ranks sum to 1.

    Edges are deduplicated transfers with a positive amount, weighted by summed amount (self-loops
    kept). Power iteration stops when no rank moves by more than ``tolerance`` of its value.
    Its rounds name addresses by numbers, which take far less room in a shuffle than their text.
    """
    spark = transfers.sparkSession
    _ensure_checkpoint_dir(transfers)
    t = (dedup_transfers(token_transfers(transfers, token), ["from_address", "to_address", "amount"])
         .where(F.col("from_address").isNotNull() & F.col("to_address").isNotNull()
                & usable("amount") & (F.col("amount") > 0)))
    weights = (t.groupBy(F.lower("from_address").alias("src"), F.lower("to_address").alias("dst"))
               .agg(F.sum("amount").alias("w")).transform(_checkpointed))
    names = (weights.select(F.col("src").alias("address")).union(weights.select(F.col("dst").alias("address")))
             .distinct().withColumn("node", F.monotonically_increasing_id()).transform(_checkpointed))
    for end in ("src", "dst"):
        weights = weights.join(names.select(F.col("address").alias(end), "node"), end).drop(end).withColumnRenamed("node", end)
    weights = weights.transform(_checkpointed)
    senders = weights.groupBy("src").agg(
        F.sum("w").alias("out_w"), F.ceil(F.count(F.lit(1)) / F.lit(share_edges)).cast("int").alias("shares"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = (shared_edges(weights, senders).repartition(parts, "src", "share")
             .sortWithinPartitions("src", "share").persist())
    nodes = (names.select("node").join(senders.select(F.col("src").alias("node"), "shares"), "node", "left")
             .select("node", F.col("shares").isNull().alias("dangling"), F.coalesce("shares", F.lit(1)).alias("shares"))
             .transform(_checkpointed))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "address string, rank double")
    ranks = nodes.withColumn("rank", F.lit(1.0 / n))
    dangling_mass = ranks.where("dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    cached = []
    for round_no in count(1):
        incoming = passed_ranks(edges, ranks)
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = (ranks.join(incoming, "node", "left")
               .select("node", "dangling", "shares", F.col("rank").alias("old"),
                       (F.lit(base) + F.lit(damping) * F.coalesce("inc", F.lit(0.0))).alias("rank")))
        # Each round's plan holds the previous round twice, so rounds are cached and the lineage is
        # cut by a checkpoint every few rounds; a lost executor recomputes at most those rounds.
        if round_no % checkpoint_every == 0:
            new = new.checkpoint(eager=True)
            for df in cached:
                df.unpersist()
            cached = []
        else:
            new = new.persist()
            cached.append(new)
        stats = new.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("delta"),
                        F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)).alias("dm")
                        ).first()
        ranks = new.drop("old")
        dangling_mass = stats["dm"]
        if stats["delta"] < tolerance:
            break
    _LOG.info("pagerank stopped after %d rounds", round_no)
    result = ranks.join(names, "node").select("address", "rank").transform(_checkpointed)
    for df in (edges, *cached):
        df.unpersist()
    return result


def shared_edges(weights: DataFrame, senders: DataFrame) -> DataFrame:
    """Edges ``(src, share, dst, p)``: ``p`` is the part of the sender's amount that goes to ``dst``.

    The edges of a sender with very many receivers are dealt over its ``shares``.
    """
    return weights.join(senders, "src").select(
        "src", F.pmod(F.xxhash64("dst"), F.col("shares")).cast("int").alias("share"), "dst",
        (F.col("w") / F.col("out_w")).alias("p"))


def passed_ranks(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """The rank that each node receives over the edges: ``(node, inc)``.

    The edges are cached by sender and share, so only the ranks, once per share, are shuffled to them.
    """
    given = ranks.select(F.col("node").alias("src"), "rank",
                         F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
    return (edges.join(given, ["src", "share"]).groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("inc")))


def upstream_hops(transfers: DataFrame, labels: DataFrame, entity: str = "binance", max_hops: int = 3,
                  token: str = DEFAULT_TOKEN) -> DataFrame:
    """Non-target addresses with a directed path of at most ``max_hops`` into the entity's addresses.

    Breadth-first search backwards from the targets; each round joins the distinct edges with the
    current frontier and removes addresses already reached.
    """
    _ensure_checkpoint_dir(transfers)
    edges = address_edges(transfers, token).distinct().transform(_checkpointed)
    targets = members(labels, entity).select(F.col("address").alias("node"))
    reached = targets.select("node", F.lit(0).alias("hops")).transform(_checkpointed)
    frontier = reached
    for hop in range(1, max_hops + 1):
        preds = (edges.join(frontier.select(F.col("node").alias("dst")), "dst")
                 .select(F.col("src").alias("node")).distinct()
                 .join(reached, "node", "left_anti"))
        frontier = preds.select("node", F.lit(hop).alias("hops")).transform(_checkpointed)
        reached = reached.union(frontier).transform(_checkpointed)
    return reached.where(F.col("hops") > 0).select(F.col("node").alias("address"), F.col("hops").cast("int"))


def deposit_attribution(transfers: DataFrame, labels: DataFrame, min_sweeps: int = 2,
                        token: str = DEFAULT_TOKEN) -> DataFrame:
    """Unlabelled senders whose every outgoing transfer goes to hot wallets of one single entity.

    A receiver that is a hot wallet of two entities attributes to neither.
    """
    hot = (labels.where((F.col("label_subtype") == F.lit("hot_wallet")) & F.col("address").isNotNull())
           .groupBy(F.lower("address").alias("to"))
           .agg(F.min(F.lower("label")).alias("lo"), F.max(F.lower("label")).alias("hi"))
           .select("to", F.when(F.col("lo") == F.col("hi"), F.col("lo")).alias("hot_entity")))
    known = labels.where(F.col("address").isNotNull()).select(F.lower("address").alias("address"))
    t = dedup_transfers(token_transfers(transfers, token), ["from_address", "to_address", "amount"]).select(
        F.lower("from_address").alias("address"), F.lower("to_address").alias("to"), "amount")
    candidates = t.join(known, "address", "left_anti")
    per = (candidates.join(hot, "to", "left").groupBy("address").agg(
        F.count(F.lit(1)).alias("sweeps"), F.count("hot_entity").alias("to_hot"),
        F.min("hot_entity").alias("entity"), F.max("hot_entity").alias("entity_hi"),
        sum_usable("amount").alias("amount")))
    return (per.where((F.col("sweeps") >= min_sweeps) & (F.col("to_hot") == F.col("sweeps"))
                      & (F.col("entity") == F.col("entity_hi")))
            .select("address", "entity", "sweeps", "amount"))


def largest_unlabelled_sender(transfers: DataFrame, labels: DataFrame, token: str = DEFAULT_TOKEN) -> str | None:
    """The unlabelled sender of the token's largest transfer, the smallest address if several; None if none."""
    known = labels.where(F.col("address").isNotNull()).select(F.lower("address").alias("src"))
    row = (_payments(transfers, token).groupBy("src").agg(F.max("amount").alias("amount"))
           .join(known, "src", "left_anti").orderBy(F.desc("amount"), "src").first())
    return None if row is None else row["src"]


def _payments(transfers: DataFrame, token: str) -> DataFrame:
    """Transfers of the token that move a positive amount between two known addresses."""
    return (token_transfers(transfers, token)
            .where(F.col("from_address").isNotNull() & F.col("to_address").isNotNull()
                   & usable("amount") & (F.col("amount") > 0))
            .select(F.lower("from_address").alias("src"), F.lower("to_address").alias("dst"),
                    F.col("block_timestamp").alias("at"), "amount"))


def funds_trace(transfers: DataFrame, labels: DataFrame, source: str, token: str = DEFAULT_TOKEN,
                share_edges: int = SHARE_EDGES) -> DataFrame:
    """Addresses that funds of ``source`` could have reached, when at the earliest, and through whom.

    A transfer carries funds on if its sender is the source or was reached strictly before it. Exchange
    wallets can be reached but carry nothing on, since funds mix there, unless the source is one. Each
    round follows the transfers of the addresses whose earliest time has just fallen; times only fall, so
    the rounds end with the earliest time of every reachable address, however many transfers away.
    The transfers are shuffled once, before the rounds, and stay cached by sender.
    """
    spark = transfers.sparkSession
    _ensure_checkpoint_dir(transfers)
    source = source.lower()
    named = (labels.where(F.col("address").isNotNull()).groupBy(F.lower("address").alias("address"))
             .agg(F.min(F.lower("label")).alias("entity"),
                  F.coalesce(F.max(F.col("label_type") == F.lit("cex")), F.lit(False)).alias("exchange")))
    mixing = named.where("exchange").select(F.col("address").alias("src"))
    payments = (_payments(transfers, token).where((F.col("dst") != F.lit(source)) & F.col("at").isNotNull())
                .select("src", "dst", "at"))
    # At most one row for every ``share_edges`` transfers, so broadcasting it is safe.
    busy = (payments.groupBy("src").agg(F.ceil(F.count(F.lit(1)) / F.lit(share_edges)).cast("int").alias("shares"))
            .where(F.col("shares") > 1).transform(_checkpointed))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = (payments.join(F.broadcast(busy), "src", "left")
             .select("src", F.pmod(F.xxhash64("dst", "at"), F.coalesce("shares", F.lit(1))).cast("int").alias("share"), "dst", "at")
             .repartition(parts, "src", "share").sortWithinPartitions("src", "share").persist())
    start = spark.range(1).select(F.lit(source).alias("src"), F.lit(None).cast("timestamp").alias("since"))
    reached = (carried_funds(edges, start, busy).select("node", F.col("offer").alias("first"), F.lit(True).alias("fell"))
               .transform(_checkpointed))
    while not reached.where("fell").isEmpty():
        moved = (reached.where("fell").select(F.col("node").alias("src"), F.col("first.at").alias("since"))
                 .join(mixing, "src", "left_anti"))
        earlier = F.col("first").isNull() | (F.col("offer.at") < F.col("first.at"))
        reached = reached.drop("fell").join(carried_funds(edges, moved, busy), "node", "full").select(
            "node", F.least("first", "offer").alias("first"), F.coalesce(earlier, F.lit(False)).alias("fell")
        ).transform(_checkpointed)
    edges.unpersist()
    found = reached.select(F.col("node").alias("address"), F.col("first.at").alias("reached_at"), F.col("first.src").alias("via"))
    return found.join(named, "address", "left").select(
        "address", "reached_at", "via", "entity", F.coalesce("exchange", F.lit(False)).alias("exchange"))


def carried_funds(edges: DataFrame, moved: DataFrame, busy: DataFrame) -> DataFrame:
    """The earliest transfer to each ``node`` that carries funds of ``moved`` on, as ``offer``: its time and sender.

    ``moved`` has senders and the time ``since`` which they hold funds, NULL for always. The edges are cached
    by sender and share, so only the senders, once per share, are shuffled to them.
    """
    holders = (moved.join(F.broadcast(busy), "src", "left")
               .select("src", "since", F.explode(F.sequence(F.lit(0), F.coalesce("shares", F.lit(1)) - 1)).alias("share")))
    return (edges.join(holders, ["src", "share"]).where(F.col("since").isNull() | (F.col("at") > F.col("since")))
            .groupBy(F.col("dst").alias("node")).agg(F.min(F.struct("at", "src")).alias("offer")))
