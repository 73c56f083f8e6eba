"""The prefix tree of conversations, and what sharing its branches saves.

A node is a sequence of turns that one or more conversations start with.  Trained or
served as a tree, each shared turn is processed once instead of once per conversation.

Figures of whole subtrees come from an Euler tour: every node is entered once and left
once, and the tour's links form one list over the whole tree.  Ranking the list puts all
arcs in order; running totals along it then give each subtree's sum as a difference
between two arcs, however deep or wide the tree is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.llm.ranking import links_to_end
from pricecast.llm.running import with_running_totals
from pricecast.session import reliable_checkpoint

#: Children of one node that meet it in the same task, at most.
_SIBLINGS = 10_000
#: A prefix is told by its depth and these sums over its turns, of 32 bits each.
_SUMS = ("s0", "s1", "s2", "s3")
_KEY = ("depth", *_SUMS)


def _sums(turn: Column, depth: Column) -> list[Column]:
    """128 bits that depend on a turn and its place, in four numbers."""
    halves = [F.xxhash64(F.lit(salt), depth, turn) for salt in (1, 2)]
    return [part for h in halves for part in (h.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(h, 32))]


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row for every turn: its ``conv_id``, the prefix that it ends, the prefix before, and its bytes."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    told = turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"),
        F.monotonically_increasing_id().alias("copy"),
        F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text)).alias("content"),
        F.octet_length(text).cast("bigint").alias("bytes"),
    )
    order = ["turn", "role", "text", "copy"]
    placed = with_running_totals(told, order, {"depth": F.lit(1)}, by=["conv_id"], drop=order)
    own = [value.alias(f"own_{s}") for s, value in zip(_SUMS, _sums(F.col("content"), F.col("depth")))]
    narrow = placed.select("conv_id", "depth", "bytes", *own)
    summed = with_running_totals(narrow, ["depth"], {s: F.col(f"own_{s}") for s in _SUMS}, by=["conv_id"])
    before = [(F.col(s) - F.col(f"own_{s}")).alias(f"parent_{s}") for s in _SUMS]
    return summed.select("conv_id", *_KEY, "bytes", *before)


def _last_members(prefixes: DataFrame, ids: DataFrame) -> DataFrame:
    """Per prefix the digest of the conversations that end with it, ids ascending and comma-joined.

    Ids are joined in pieces, range by range, so that a prefix with very many brings a
    few long texts together instead of all its rows.
    """
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*_KEY)).alias("end")).select("conv_id", "end.*")
    without = ids.join(last, "conv_id", "left_anti").select("conv_id", *[F.lit(0).cast("bigint").alias(c) for c in _KEY])
    pieces = (
        last.union(without)
        .repartitionByRange(*_KEY, "conv_id")
        .groupBy(F.spark_partition_id().alias("range"), *_KEY)
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("piece"))
    )
    joined = F.array_join(F.sort_array(F.collect_list(F.struct("range", "piece"))).getField("piece"), ",")
    return pieces.groupBy(*_KEY).agg(F.sha2(joined.cast("binary"), 256).alias("ends_sha256"))


def _numbered_nodes(prefixes: DataFrame, ids: DataFrame) -> DataFrame:
    """All nodes, numbered from 1 so that the children of a node follow each other, by ``conv_id``."""
    parents = [f"parent_{s}" for s in _SUMS]
    nodes = prefixes.groupBy(*_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("bytes").alias("bytes"),
        *[F.first(p).alias(p) for p in parents],
    )
    zero, none = F.lit(0).cast("bigint"), F.lit(None).cast("bigint")
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0").select(
        *[zero.alias(c) for c in _KEY], "conv_id", "n_convs", zero.alias("bytes"), *[none.alias(p) for p in parents]
    )
    return reliable_checkpoint(
        with_running_totals(nodes.union(root), ["depth", *parents, "conv_id"], {"node": F.lit(1)})
    )


def _with_family(nodes: DataFrame) -> DataFrame:
    """Add the numbers of each node's first and last child and its ``n_children``."""
    families = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), *[F.col(f"parent_{s}").alias(s) for s in _SUMS])
    children = families.agg(
        F.min("node").alias("first_child"), F.max("node").alias("last_child"), F.count(F.lit(1)).alias("n_children")
    )
    return reliable_checkpoint(nodes.join(children, list(_KEY), "left").fillna(0, ["n_children"]))


def _tour(nodes: DataFrame) -> DataFrame:
    """The links of the Euler tour: node v is entered by arc 2v and left by arc 2v + 1."""
    last_born = nodes.filter("n_children > 0").select(F.col("last_child").alias("node"), F.col("node").alias("parent"))
    v = F.col("node")
    entered = F.struct((2 * v).alias("id"), F.coalesce(2 * F.col("first_child"), 2 * v + 1).alias("next"))
    onward = F.when(v == 1, -1).when(F.col("parent").isNotNull(), 2 * F.col("parent") + 1).otherwise(2 * v + 2)
    left = F.struct((2 * v + 1).alias("id"), onward.alias("next"))
    return nodes.join(last_born, "node", "left").select("conv_id", "depth", F.inline(F.array(entered, left)))


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """``node`` with ``n_leaves`` and ``saved_tokens`` of its subtree, itself included."""
    ranked = links_to_end(_tour(nodes), ["conv_id", "depth"])
    arcs = ranked.select(F.floor(F.col("id") / 2).alias("node"), (F.col("id") % 2 == 0).alias("enters"), (-F.col("left")).alias("at"))
    own = nodes.select(
        "node", (F.col("n_children") == 0).cast("bigint").alias("leaf"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saving")
    )
    gains = {name: F.when(F.col("enters"), F.col(value)).otherwise(0) for name, value in (("leaves", "leaf"), ("saved", "saving"))}
    along = with_running_totals(arcs.join(own, "node"), ["at"], gains)
    # From the arc that enters a node to the one that leaves it, plus what entering it gave.
    return along.groupBy("node").agg(
        (F.max("leaves") - F.min("leaves") + F.first("leaf")).alias("n_leaves"),
        (F.max("saved") - F.min("saved") + F.first("saving")).alias("saved_tokens"),
    )


def _parents(nodes: DataFrame) -> DataFrame:
    """``node`` and its parent's ``conv_id``; a node with many children meets them in blocks."""
    block = lambda node: F.floor(F.col(node) / _SIBLINGS)
    above = nodes.filter("n_children > 0").select(
        "first_child", "last_child", F.col("conv_id").alias("parent_conv_id"),
        F.col("depth").alias("above"), *[F.col(s).alias(f"parent_{s}") for s in _SUMS],
        F.explode(F.sequence(block("first_child"), block("last_child"))).alias("block"),
    )
    below = nodes.filter("depth > 0").select(
        "node", (F.col("depth") - 1).alias("above"), *[f"parent_{s}" for s in _SUMS], block("node").alias("block")
    )
    return below.join(above, ["above", *[f"parent_{s}" for s in _SUMS], "block"]).select("node", "parent_conv_id")


def prefix_tree(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Every node of the prefix tree of (``conv_id``, ``turn``, ``role``, ``text``) rows.

    Turns are ordered by ``turn``, null first, then by role and text; repeated rows are
    turns of their own, and a null role or text is an empty one.  Rows without a
    ``conv_id`` belong to no conversation and other columns are ignored.  ``ids`` lists
    all conversations where some have no turn; those belong to the root alone.

    A node has the smallest ``conv_id`` that starts with it, its ``depth`` in turns,
    ``parent_conv_id`` (null for the root), ``n_convs`` that start with it,
    ``n_children``, and over its subtree ``n_leaves`` and ``saved_tokens``: the UTF-8
    bytes of text that repeat what another conversation has already said.
    ``ends_sha256`` is the SHA-256 of the ids of conversations that end there.  Without
    conversations there is no node.
    """
    turns = turns.filter("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text")
    ids = reliable_checkpoint((turns if ids is None else ids).select("conv_id").filter("conv_id IS NOT NULL").distinct())
    prefixes = reliable_checkpoint(_prefixes(turns))
    nodes = _with_family(_numbered_nodes(prefixes, ids))
    return (
        nodes.join(_subtree_sums(nodes), "node")
        .join(_parents(nodes), "node", "left")
        .join(_last_members(prefixes, ids), list(_KEY), "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
