"""The trie of conversation beginnings, with what training on it once would save.

Conversations that begin with the same turns share nodes, so a model can read those turns once.
Figures of whole subtrees come from an Euler tour. Every node has an arc where the tour enters it
and one where it leaves; each arc knows only the next, and ranking this linked list over the cluster
gives all their places. Running sums at these places then turn figures of nodes into figures of
subtrees: the sum where a node is left less that where it was entered.

No step follows the depth of the trie, and nodes with many children or conversations are split.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.llm.list_ranking import ranks
from ludex.operators.ordered import running_sums
from ludex.session import checkpoint_dir, ship_package

TURNS_PER_PIECE = 1_000
SIBLINGS_PER_PIECE = 100_000
ARCS_PER_PIECE = 1 << 16
IDS_PER_PIECE = 1 << 12
NO_MEMBERS = sha256(b"").hexdigest()
_DECIMAL = "decimal(38,0)"


def _key(sums: tuple[Column, Column]) -> Column:
    """The key of a beginning, 128 bits from the sums of its turns' hashes."""
    return F.struct(*(F.xxhash64(s.cast(_DECIMAL), F.lit(i)).alias(f"k{i}") for i, s in enumerate(sums)))


def _beginnings(turns: DataFrame) -> DataFrame:
    """One row for each turn: ``conv_id``, ``depth`` (its place), ``size`` of its text in characters, and the
    keys of the beginning that ends with it (``node``) and of the one before (``parent``)."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        "conv_id",
        "turn",
        F.coalesce(F.floor(F.col("turn") / TURNS_PER_PIECE), F.lit(-(2**62))).alias("piece"),
        F.length(text).cast("long").alias("size"),
        F.lit(1).cast("long").alias("depth"),
        *(F.xxhash64(F.lit(i), role, text).alias(f"h{i}") for i in (0, 1)),
    )
    order = [F.asc_nulls_first("turn"), "h0", "h1"]
    rows = running_sums(rows, "conv_id", "piece", order, ["depth"]).drop("depth").withColumnRenamed("depth_running", "depth")
    rows = rows.select("conv_id", "piece", "depth", "size", *(F.xxhash64("depth", f"h{i}").cast("decimal(20,0)").alias(f"h{i}") for i in (0, 1)))
    rows = running_sums(rows, "conv_id", "piece", ["depth"], ["h0", "h1"])
    upto = F.col("h0_running"), F.col("h1_running")
    return rows.select("conv_id", "depth", "size", _key(upto).alias("node"), _key((upto[0] - F.col("h0"), upto[1] - F.col("h1"))).alias("parent"))


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's list, whose parts come one after another."""
    node, digest = None, None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["node"] != node:
                if digest:
                    out.append({"node": node, "ends_sha256": digest.hexdigest()})
                node, digest = row["node"], sha256(row["ids"].encode())
            else:
                digest.update(b"," + row["ids"].encode())
        yield pa.RecordBatch.from_pylist(out, _LISTS)
    if digest:
        yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}], _LISTS)


_LISTS = pa.schema({"node": pa.struct({"k0": pa.int64(), "k1": pa.int64()}), "ends_sha256": pa.string()})


def _ends(members: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, from the ids of the conversations that end there in ascending order."""
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    parts = members.groupBy("node", F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece")).agg(ids.alias("ids"))
    ordered = parts.repartition("node").sortWithinPartitions("node", "piece")
    return ordered.mapInArrow(_hash_lists, "node struct<k0: long, k1: long>, ends_sha256 string")


def _tour(nodes: DataFrame) -> DataFrame:
    """The arcs of an Euler tour as a linked list: ``id`` (twice the node's, plus 1 where it is left) and ``next``."""
    pieces = -(-nodes.count() // SIBLINGS_PER_PIECE) or 1
    nodes = nodes.select("id", "parent_id", F.pmod(F.xxhash64("id"), F.lit(pieces)).alias("piece"))
    following = F.lead("id").over(Window.partitionBy("parent_id", "piece").orderBy("id"))
    firsts = nodes.where("parent_id is not null").groupBy("parent_id", "piece").agg(F.min("id").alias("first"))
    later = F.lead("first").over(Window.partitionBy("parent_id").orderBy("piece"))
    children = firsts.groupBy(F.col("parent_id").alias("id")).agg(F.min_by("first", "piece").alias("child"))
    rows = nodes.withColumn("sibling", following).join(firsts.withColumn("later", later).drop("first"), ["parent_id", "piece"], "left").join(children, "id", "left")
    enter, leave = F.col("id") * 2, F.col("id") * 2 + 1
    arcs = F.array(
        F.struct(enter.alias("id"), F.coalesce(F.col("child") * 2, leave).alias("next")),
        F.struct(leave.alias("id"), F.coalesce(F.coalesce("sibling", "later") * 2, F.col("parent_id") * 2 + 1).alias("next")),
    )
    return rows.select(F.explode(arcs).alias("arc")).select("arc.*")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A conversation's turns are ordered by ``turn`` (null first; equal ones in an order that follows
    from their content), and a beginning is its first ``depth`` roles and texts, null as empty. The
    root is the empty beginning of all conversations, also of those that only ``conversations``
    (``conv_id``, each once) names. Rows without ``conv_id`` are left out; without any conversation the result is empty.

    ``conv_id`` is the smallest conversation with this beginning, ``n_convs`` the number of them and
    ``parent_conv_id`` the ``conv_id`` of the beginning one turn shorter. ``n_children`` counts the
    beginnings one turn longer and ``n_leaves`` those in the subtree (itself included) that none continues.
    ``saved_tokens`` is what the subtree's turns have in characters beyond one copy of each.
    ``ends_sha256`` is the SHA-256 of the ids, ascending with commas between, of the conversations that
    end here.
    """
    spark = turns.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    begun = _beginnings(turns).checkpoint()
    zero = F.lit(0).cast(_DECIMAL)
    root = _key((zero, zero))
    last = begun.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    if conversations is not None:
        named = conversations.where("conv_id is not null").select("conv_id").distinct()
        last = last.join(named, "conv_id", "full_outer").select("conv_id", F.coalesce("node", root).alias("node"))
    last = last.checkpoint()

    figures = F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    top = last.agg(*figures).where("n_convs > 0").select("conv_id", "n_convs", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("size"), root.alias("node"), F.lit(None).cast("struct<k0: long, k1: long>").alias("parent"))
    below = begun.groupBy("node").agg(*figures, *(F.first(c).alias(c) for c in ("depth", "size", "parent")))
    nodes = top.unionByName(below).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    parents = nodes.select(F.col("node").alias("parent"), F.col("id").alias("parent_id"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(parents, "parent", "left").drop("parent").checkpoint()

    children = nodes.where("parent_id is not null").groupBy(F.col("parent_id").alias("id")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "id", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))
    entered = nodes.select(
        (F.col("id") * 2).alias("id"), (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved")
    )
    places = ranks(_tour(nodes)).join(entered, "id", "left").na.fill(0, ["leaves", "saved"])
    places = places.withColumn("tour", F.lit(0)).withColumn("piece", F.floor(F.col("rank") / ARCS_PER_PIECE))
    summed = running_sums(places, "tour", "piece", ["rank"], ["leaves", "saved"])
    inside = lambda c: F.sum(F.when(F.col("id") % 2 == 1, F.col(f"{c}_running")).otherwise(F.col(c) - F.col(f"{c}_running")))
    subtrees = summed.groupBy(F.shiftright("id", 1).alias("id")).agg(inside("leaves").alias("n_leaves"), inside("saved").alias("saved_tokens"))
    return (
        nodes.join(subtrees, "id")
        .join(_ends(last), "node", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256")
        )
    )
