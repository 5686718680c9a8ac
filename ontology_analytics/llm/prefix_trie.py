"""The trie of conversation prefixes, with subtree totals by parallel tree contraction.

Conversations that open with the same turns share work when a model reads them.
The trie has a node for each distinct opening. Totals over subtrees would take one
step for each level of the trie; contraction takes about the logarithm of its size,
even where one conversation has millions of turns. Each round removes all unary
chains and all leaves. A chain is first shortened by doubling: each of its nodes
learns the sum down to the first node below the chain. When nothing is left, removed
chains get their totals in reverse order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontology_analytics.llm.ordering import SUM, XOR, with_running
from ontology_analytics.llm.storage import saved
from ontology_analytics.operators.skew import salted_join

TOTALS = "n_leaves", "saved"


def _path(depth: Column | str, high: Column | str, low: Column | str) -> Column:
    return F.struct(*[(F.col(x) if isinstance(x, str) else x).cast("bigint").alias(n) for x, n in zip((depth, high, low), ("depth", "high", "low"))])


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie of ``conv_id, turn, role, text``, and the ``path`` at which each conversation ends.

    A node stands for the first ``path.depth`` turns of all conversations that open
    with them; the root has depth 0. ``conv_id`` is the smallest of these conversations,
    ``parent_conv_id`` that of the parent, ``n_convs`` their number, ``n_children`` the
    number of longer nodes right below, and ``n_leaves`` that of nodes without children
    in the subtree, the node itself included. ``saved`` adds up over the subtree how many
    bytes of text are read again for each conversation but the first.

    Turns stand by ``turn``, nulls first, and those with equal numbers in an order that
    depends only on their role and text. A null role or text counts as empty, repeated
    rows are turns of their own, and rows without a ``conv_id`` are ignored. The
    ``conv_id`` of ``conversations``, also repeated ones, name all conversations, those
    without turns included; without any, there are no nodes. Openings are told apart by
    128 bits of hashes.
    """
    everyone = conversations.select("conv_id").where("conv_id is not null").distinct()
    said = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    slim = turns.where("conv_id is not null").select(
        "conv_id",
        F.col("turn").cast("bigint").alias("turn"),
        F.xxhash64(F.lit(1), *said).alias("one"),
        F.xxhash64(F.lit(2), *said).alias("two"),
        F.octet_length(said[1]).cast("bigint").alias("size"),
    )
    order = "conv_id", "turn", ["one", "two"]
    placed = with_running(saved(slim, "turns"), *order, SUM, depth=F.lit(1))
    placed = saved(placed.withColumns({k: F.xxhash64(F.lit(k), "depth", "one", "two") for k in ("high", "low")}), "placed-turns")
    steps = with_running(placed.withColumnsRenamed({"high": "own_high", "low": "own_low"}), *order, XOR, high=F.col("own_high"), low=F.col("own_low"))
    steps = saved(
        steps.select(
            "conv_id",
            _path("depth", "high", "low").alias("path"),
            _path(F.col("depth") - 1, F.col("high").bitwiseXOR(F.col("own_high")), F.col("low").bitwiseXOR(F.col("own_low"))).alias("parent"),
            "size",
        ),
        "openings",
    )
    start = _path(F.lit(0), F.lit(0), F.lit(0))
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(start.alias("path"), F.lit(None).cast(steps.schema["parent"].dataType).alias("parent"), "conv_id", "n_convs", F.lit(0).cast("bigint").alias("size"))
    nodes = steps.groupBy("path").agg(
        F.min("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("size").alias("size")
    )
    nodes = saved(_with_children(nodes.unionByName(root)), "trie")
    own = nodes.select(
        "path", "parent", "n_children", "child",
        F.when(F.col("n_children") == 0, 1).otherwise(0).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
    )
    parents = nodes.where("n_children > 0").select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    named = salted_join(nodes.select("path", "parent", "conv_id", "n_convs", "n_children"), parents, "parent", "path", how="left")
    ends = steps.groupBy("conv_id").agg(F.max("path").alias("path"))
    ends = everyone.join(ends, "conv_id", "left").select("conv_id", F.coalesce("path", start).alias("path"))
    return named.join(subtree_totals(own), "path").drop("parent"), ends


def _with_children(nodes: DataFrame) -> DataFrame:
    """Add how many nodes name each as their ``parent``, and one of them as ``child``."""
    below = nodes.where("parent is not null").groupBy(F.col("parent").alias("path")).agg(F.count("*").alias("n_children"), F.min("path").alias("child"))
    return nodes.join(below, "path", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))


def _plus(*others: str) -> dict[str, Column]:
    return {x: reduce(Column.__add__, [F.coalesce(f"{o}{x}", F.lit(0)) for o in others], F.col(x)) for x in TOTALS}


def _shortened(chains: DataFrame) -> DataFrame:
    """Let every node of a chain point past its end, with the totals of the chain from there on."""
    while True:
        further = chains.select(F.col("path").alias("child"), F.col("child").alias("_child"), *[F.col(x).alias(f"_{x}") for x in TOTALS])
        chains = saved(
            chains.join(further, "child", "left").select(
                "path", "parent", F.coalesce("_child", "child").alias("child"), *[x.alias(n) for n, x in _plus("_").items()], F.col("_child").isNotNull().alias("moved")
            ),
            "chains",
        )
        if chains.where("moved").isEmpty():
            return chains.drop("moved")


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """``path`` and the sums of ``TOTALS`` over its subtree, for a forest of ``path, parent, n_children, child``."""
    done, removed = [], []
    while not nodes.isEmpty():
        chains = _shortened(nodes.where("n_children = 1").select("path", "parent", "child", *TOTALS))
        removed.append(chains.select("path", "child", *TOTALS))
        tops = chains.groupBy(F.col("child").alias("path")).agg(F.min_by(F.struct("parent", *TOTALS), "path").alias("top"))
        rest = saved(
            nodes.where("n_children != 1")
            .join(tops, "path", "left")
            .select("path", F.when(F.col("top").isNull(), F.col("parent")).otherwise(F.col("top.parent")).alias("parent"), "n_children", *TOTALS),
            "nodes-without-chains",
        )
        leaves = rest.where("n_children = 0")
        done.append(leaves.select("path", *TOTALS))
        gifts = leaves.select("parent", *TOTALS).unionByName(tops.select("top.*")).where("parent is not null")
        gifts = gifts.groupBy(F.col("parent").alias("path")).agg(*[F.sum(x).alias(f"_{x}") for x in TOTALS])
        inner = rest.where("n_children > 0").join(gifts, "path", "left").select("path", "parent", *[x.alias(n) for n, x in _plus("_").items()])
        nodes = saved(_with_children(inner), "nodes-without-leaves")
    for chains in reversed(removed):
        below = reduce(DataFrame.unionByName, done).select(F.col("path").alias("child"), *[F.col(x).alias(f"_{x}") for x in TOTALS])
        done.append(saved(chains.join(below, "child").select("path", *[x.alias(n) for n, x in _plus("_").items()]), "chain-totals"))
    return reduce(DataFrame.unionByName, done) if done else nodes.select("path", *TOTALS)
