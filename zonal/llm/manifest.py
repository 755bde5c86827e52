"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row has a leaf digest. The leaves of a source are hashed in runs of three,
the results again, until one subroot remains; the subroots give the root in the
same way. A row's proof is the list of digests beside its path to the root, so
anyone who holds the root can check a row without the others.

The tree is built in blocks of six levels. A row's rank in its source, written
in base three, says where it hangs in its block: grouping away one digit after
another nests child structs in their parents. Afterwards each block is unfolded
once, which emits the proofs. Only whole blocks are joined with their own proofs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonal.llm.broadcast import small
from zonal.session import checkpoint_root

RUN = 3
LEVELS = 6
BLOCK = RUN**LEVELS


def row_digest(*values: Column) -> Column:
    """SHA-256 of values as text, each with its length in bytes in front; null is a dash."""
    text = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its proof lead to; equal to the true root if the leaf is."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_digest(siblings: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def ranked(leaves: DataFrame) -> DataFrame:
    """(tree, rank, n, digest, node): each leaf with its place among the n leaves of its source.

    Leaves are dealt by ranges of source and doc_id, so that a source with most
    of the rows is numbered by many tasks.
    """
    rows = leaves.select(F.col("source").alias("tree"), "doc_id", F.col("leaf").alias("digest"), F.struct("*").alias("node"))
    dealt = rows.repartitionByRange("tree", "doc_id", "digest").withColumn("part", F.spark_partition_id()).checkpoint()
    parts = dealt.groupBy("tree", "part").count()
    whole = Window.partitionBy("tree")
    before = F.sum("count").over(whole.orderBy("part")) - F.col("count")
    offsets = parts.select(F.col("tree").alias("of"), F.col("part").alias("at"), before.alias("before"), F.sum("count").over(whole).alias("n"))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy("doc_id", "digest"))
    numbered = dealt.withColumn("place", place)
    found = numbered.join(small(offsets), F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
    return found.select("tree", (F.col("before") + F.col("place") - 1).alias("rank"), "n", "digest", "node")


def _blocks(nodes: DataFrame) -> DataFrame:
    """(tree, rank, n, height, digest, children): up to six levels of each tree, nested in one row a block.

    ``height`` is the number of levels that the block really has: a tree with
    one node left has none and passes it on.
    """
    digits = [f"digit{level}" for level in range(LEVELS, 0, -1)]
    powers = F.array(*[F.lit(RUN**level) for level in range(LEVELS)])
    placed = nodes.select(
        "tree",
        F.expr(f"rank div {BLOCK}").alias("block"),
        F.expr(f"(n + {BLOCK - 1}) div {BLOCK}").alias("above"),
        F.size(F.filter(powers, lambda p: p < F.col("n"))).alias("height"),
        *[F.expr(f"rank div {RUN ** (LEVELS - 1 - at)} % {RUN}").alias(digit) for at, digit in enumerate(digits)],
        "digest",
        F.col("node").alias("children"),
    ).repartition("tree", "block")
    for level in range(1, LEVELS + 1):
        digit = digits.pop()
        child = F.struct("digest", "children")
        run = F.array_compact(F.array(*[F.first(F.when(F.col(digit) == d, child), True) for d in range(RUN)]))
        placed = placed.groupBy("tree", "block", "above", "height", *digits).agg(run.alias("children"))
        hashed = F.sha2(F.array_join(F.transform("children", lambda c: c["digest"]), ""), 256)
        digest = F.when(F.col("height") >= level, hashed).otherwise(F.col("children")[0]["digest"])
        placed = placed.withColumn("digest", digest)
    return placed.select("tree", F.col("block").alias("rank"), F.col("above").alias("n"), "height", "digest", "children")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """Tables of blocks, from the leaves up, until every tree has one node."""
    tables = []
    while not tables or not tables[-1].where("n > 1").isEmpty():
        tables.append(_blocks(nodes).checkpoint())
        nodes = tables[-1].select("tree", "rank", "n", "digest", F.struct("rank").alias("node"))
    return tables


def _unfolded(children: Column, siblings: Column, level: int) -> Column:
    """All nodes at the bottom of a block, each with the digests beside its path to the root."""
    digests = F.transform(children, lambda c: c["digest"])

    def below(child: Column, at: Column) -> Column:
        beside = F.struct(
            F.array_join(F.slice(digests, F.lit(1), at), "").alias("before"),
            F.array_join(F.slice(digests, at + 2, F.lit(RUN)), "").alias("after"),
        )
        path = F.when(F.col("height") >= level, F.concat(F.array(beside), siblings)).otherwise(siblings)
        if level > 1:
            return _unfolded(child["children"], path, level - 1)
        return F.array(F.struct(child["children"].alias("node"), path.alias("siblings")))

    return F.flatten(F.transform(children, below))


def _proofs(tables: list[DataFrame], above: DataFrame) -> DataFrame:
    """(tree, node, siblings) of the lowest table's nodes; ``above`` has of, at and siblings for the highest one's."""
    for blocks in reversed(tables):
        joined = blocks.join(small(above), F.col("tree").eqNullSafe(F.col("of")) & (F.col("rank") == F.col("at")))
        found = joined.select("tree", F.explode(_unfolded(F.col("children"), F.col("siblings"), LEVELS)).alias("found"))
        found = found.select("tree", "found.*")
        above = found.select(F.col("tree").alias("of"), F.col("node")["rank"].alias("at"), "siblings") if blocks is not tables[0] else found
    return above


def merkle_proofs(leaves: DataFrame) -> DataFrame:
    """Each row with its proof: ``row`` (a struct of all columns), siblings, subroot and root.

    ``leaves`` has source, doc_id, leaf (a digest) and any other columns; rows
    travel with their block, so leave long texts out. ``siblings`` goes from the
    leaf to the root; each entry holds the digests before and after the path's
    own, joined. Leaves are in order of doc_id, null first; repeated ids are in
    order of their digests. Null is a source of its own, the first. An empty
    table has no root and gives no rows.
    """
    checkpoint_root(leaves.sparkSession)
    documents = _levels(ranked(leaves))
    by_name = Window.partitionBy(F.lit(0)).orderBy("tree")  # one row for each source
    sources = _levels(
        documents[-1].select(
            F.lit(0).alias("tree"),
            (F.row_number().over(by_name) - 1).cast("long").alias("rank"),
            F.count("*").over(Window.partitionBy(F.lit(0))).alias("n"),
            "digest",
            F.struct(F.lit(0).cast("long").alias("rank"), F.col("tree").alias("source"), F.col("digest").alias("subroot")).alias("node"),
        )
    )
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    root = sources[-1].select(F.col("digest").alias("root"))
    tops = _proofs(sources, sources[-1].select(F.col("tree").alias("of"), F.col("rank").alias("at"), nothing.alias("siblings")))
    tops = tops.select("node.*", "siblings").checkpoint()
    found = _proofs(documents, tops.select(F.col("source").alias("of"), F.col("rank").alias("at"), "siblings"))
    subroots = tops.select("source", "subroot").join(F.broadcast(root))
    return found.join(small(subroots), F.col("tree").eqNullSafe(F.col("source"))).select(
        F.col("node").alias("row"), "siblings", "subroot", "root"
    )


def document_digest(text: Column | None = None) -> Column:
    """The leaf digest of a document, over doc_id, source, lang, n_chars and its text, or another text in its place."""
    return row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], F.col("text") if text is None else text)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of a folder's ``documents``: doc_id, source, leaf, siblings, subroot and root."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    leaves = documents.select("doc_id", "source", document_digest().alias("leaf"))
    return merkle_proofs(leaves).select("row.*", "siblings", "subroot", "root")
