"""The prefix trie of conversations: which openings are shared, by whom, and what sharing saves.

A node stands for one sequence of first turns. Conversations are cut into
blocks of a few turns, named by a digest of everything up to their end, and
grouped by these digests first. A block without siblings holds one node a turn,
all with the same members. Only where several blocks follow the same turns are
they taken apart, to find the turn at which they diverge.

Sums over subtrees need no walk through the levels: every node belongs to the
smallest conversation that passes through it, whose own path names all the
node's ancestors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonal.session import checkpoint_root

BLOCK_TURNS = 4
DIGEST_BYTES = 16
ROOT = b""
BLOCKS = "conv_id long, number long, parent binary, turns array<struct<digest:binary,bytes:long>>, last boolean"


def _chained(batches: Iterator[pa.RecordBatch], block_turns: int) -> Iterator[pa.RecordBatch]:
    """Blocks of conversations whose turns come in order; a conversation may be longer than memory."""
    current, number, parent, turns = None, 0, ROOT, []
    out: list[tuple] = []

    def written() -> pa.RecordBatch:
        offsets = np.cumsum([0] + [len(block) for *_, block, _ in out], dtype="int32")
        flat = [turn for *_, block, _ in out for turn in block]
        struct = pa.StructArray.from_arrays(
            [pa.array([d for d, _ in flat], pa.binary()), pa.array([b for _, b in flat], pa.int64())], ["digest", "bytes"]
        )
        turns_column = pa.ListArray.from_arrays(pa.array(offsets), struct)
        ids, numbers, parents = (pa.array([row[i] for row in out], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.binary())))
        last = pa.array([row[4] for row in out], pa.bool_())
        return pa.RecordBatch.from_arrays([ids, numbers, parents, turns_column, last], ["conv_id", "number", "parent", "turns", "last"])

    for batch in batches:
        for conv, digest, size in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "digest", "bytes"))):
            if turns and (conv != current or len(turns) == block_turns):
                out.append((current, number, parent, turns, conv != current))
                number, parent, turns = number + 1, turns[-1][0], []
            if conv != current:
                current, number, parent = conv, 0, ROOT
            before = turns[-1][0] if turns else parent
            turns.append((hashlib.blake2b(before + digest, digest_size=DIGEST_BYTES).digest(), size))
        if out:
            yield written()
            out = []
    if turns:
        out = [(current, number, parent, turns, True)]
        yield written()


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each digest; rows come in order of digest and id."""
    current, hasher = None, None
    for batch in batches:
        done: list[tuple[bytes, str]] = []
        for digest, conv in zip(batch.column("digest").to_pylist(), batch.column("conv_id").to_pylist()):
            if digest == current:
                hasher.update(b",%d" % conv)
            else:
                if hasher:
                    done.append((current, hasher.hexdigest()))
                current, hasher = digest, hashlib.sha256(b"%d" % conv)
        yield pa.RecordBatch.from_arrays([pa.array([d for d, _ in done], pa.binary()), pa.array([h for _, h in done], pa.string())], ["of", "ends_sha256"])
    if hasher:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([hasher.hexdigest()])], ["of", "ends_sha256"])


def conversation_blocks(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Each conversation as rows of ``block_turns`` turns; a turn's digest covers all turns up to it."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    content = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    ordered = (
        turns.where("conv_id is not null")
        .select("conv_id", "turn", F.unhex(content).alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "digest")
    )
    return ordered.select("conv_id", "digest", "bytes").mapInArrow(lambda batches: _chained(batches, block_turns), BLOCKS)


def _nodes(blocks: DataFrame, block_turns: int) -> DataFrame:
    """(digest, parent, depth, bytes, conv_id, n_convs, n_ended) for every node but the root."""
    distinct = blocks.groupBy(F.element_at("turns", -1)["digest"].alias("end")).agg(
        F.any_value("number").alias("number"),
        F.any_value("parent").alias("parent"),
        F.any_value("turns").alias("turns"),
        F.count("*").alias("n_convs"),
        F.count_if("last").alias("n_ended"),
        F.min("conv_id").alias("conv_id"),
    ).checkpoint()
    single = distinct.groupBy("parent").count().where("count = 1").select("parent")

    def taken_apart(some: DataFrame) -> DataFrame:
        placed = some.select("*", F.posexplode("turns").alias("at", "turn"))
        before = F.when(F.col("at") == 0, F.col("parent")).otherwise(F.get("turns", F.col("at") - 1)["digest"])
        return placed.select(
            "turn.digest",
            before.alias("parent"),
            (F.col("number") * block_turns + F.col("at") + 1).alias("depth"),
            "turn.bytes",
            "conv_id",
            "n_convs",
            F.when(F.col("turn.digest") == F.col("end"), F.col("n_ended")).otherwise(0).alias("n_ended"),
        )

    alone = taken_apart(distinct.join(single, "parent", "left_semi"))
    diverging = taken_apart(distinct.join(single, "parent", "left_anti")).groupBy("digest").agg(
        *[F.any_value(c).alias(c) for c in ("parent", "depth", "bytes")],
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        F.sum("n_ended").alias("n_ended"),
    )
    return alone.unionByName(diverging)


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns of the conversations.

    ``turns`` has conv_id, turn, role, text and any other columns. Null roles
    and texts count as empty; turns are in order of their numbers, null first,
    and turns with the same number, repeated rows too, in an arbitrary but fixed
    order. Turns without conv_id are left out. ``conv_ids`` may add the ids of
    conversations that have no turns. Without any conversation there is no row.

    Columns: conv_id (the smallest member) and depth, which name the node;
    parent_conv_id (null for the root, which has depth 0); n_convs (members:
    conversations that start with these turns); n_children; n_leaves (nodes
    without children in its subtree, itself included); saved_bytes (bytes of
    text that its subtree stores once instead of once for each member);
    ends_sha256 (digest of the sorted, comma-joined ids that end here).
    """
    checkpoint_root(turns.sparkSession)
    blocks = conversation_blocks(turns, block_turns).checkpoint()
    with_turns = blocks.where("number = 0").select("conv_id")
    without = with_turns.limit(0) if conv_ids is None else conv_ids.select("conv_id").distinct().join(with_turns, "conv_id", "left_anti")
    without = without.where("conv_id is not null").checkpoint()
    members = with_turns.withColumn("ended", F.lit(0)).union(without.withColumn("ended", F.lit(1)))
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum("ended").alias("n_ended")).where("n_convs > 0")
    root = root.select(
        F.lit(ROOT).alias("digest"),
        F.lit(None).cast("binary").alias("parent"),
        F.lit(0).cast("long").alias("depth"),
        F.lit(0).cast("long").alias("bytes"),
        "conv_id",
        "n_convs",
        "n_ended",
    )
    nodes = _nodes(blocks, block_turns).unionByName(root).checkpoint()

    own = nodes.select(
        "conv_id",
        "depth",
        F.lit(None).cast("binary").alias("digest"),
        (F.col("n_ended") == F.col("n_convs")).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"),
    )
    zero = F.lit(0).cast("long")
    path = blocks.select("conv_id", "number", F.posexplode("turns").alias("at", "turn")).select(
        "conv_id", (F.col("number") * block_turns + F.col("at") + 1).alias("depth"), "turn.digest", zero.alias("leaves"), zero.alias("saved")
    )
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    along = path.union(own.where("depth > 0")).select("digest", *[F.sum(c).over(deeper).alias(c) for c in ("leaves", "saved")])
    below = along.where("digest is not null and leaves + saved > 0").groupBy("digest").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    whole = own.agg(F.lit(ROOT).alias("digest"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    sums = below.union(whole).select(F.col("digest").alias("summed"), "leaves", "saved")

    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("above")).agg(F.count("*").alias("n_children"))
    ended = blocks.where("last").select(F.element_at("turns", -1)["digest"].alias("digest"), "conv_id")
    ended = ended.union(without.select(F.lit(ROOT), "conv_id"))
    ends = ended.repartition("digest").sortWithinPartitions("digest", "conv_id").mapInArrow(_id_digests, "of binary, ends_sha256 string")

    parents = nodes.select(F.col("digest").alias("upper"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(sums, F.col("digest") == F.col("summed"), "left")
        .join(children, F.col("digest") == F.col("above"), "left")
        .join(ends, F.col("digest") == F.col("of"), "left")
        .join(parents, F.col("parent") == F.col("upper"), "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", zero).alias("n_children"),
            F.coalesce("leaves", zero).alias("n_leaves"),
            F.coalesce("saved", zero).alias("saved_bytes"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
