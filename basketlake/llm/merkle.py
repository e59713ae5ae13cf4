"""A Merkle manifest of a dataset: one root digest, and for each row a proof that it belongs.

The rows of a group, in the order of their ids, are the leaves of a tree in which every three
neighbours have one parent. The roots of the groups, in order, are the leaves of a last tree.
A row's proof holds the digests of the siblings on the way to the root; with the row's own
digest they give the root again. So a reader who knows the root can check any row alone.

Proofs grow by pointer jumping. First every node knows its siblings, the segment up to its
parent. A join of the nodes with themselves puts a segment and that of the node above it
together and doubles the distance. Twenty levels, enough for three billion rows, take five
joins, and only the nodes that a leaf will meet are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlake.llm.stored import stored

FANOUT = 3
#: The digests before and after a node among its siblings.
_STEP = "array<struct<before: binary, after: binary>>"


def row_digest(*values: Column) -> Column:
    """The SHA-256 of a row as lower-case hexadecimal text: of each value a ``-`` if it is null,
    else its size in UTF-8 bytes, a colon and the value. The sizes keep neighbouring values apart."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts]), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def fold(digest: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to."""
    return F.aggregate(proof, digest, lambda below, step: F.sha2(
        F.concat(_hex(step["before"]), below, _hex(step["after"])), 256))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings of a proof, from the leaf's level up."""
    return F.sha2(F.array_join(F.transform(
        proof, lambda step: F.concat(_hex(step["before"]), _hex(step["after"]))), ""), 256)


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with ``at``, 0, 1, 2, ... by ``order`` within each ``tree``, nulls first, and the
    number ``n`` of leaves in the tree.

    Rows are sorted in ranges, so a tree may span any number of tasks; a running sum over the few
    counts of each range gives the positions at which its trees start.
    """
    width = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = stored(leaves.repartitionByRange(width, "tree", *order)
                    .sortWithinPartitions("tree", *order)
                    .withColumn("range", F.spark_partition_id())
                    .withColumn("row", F.monotonically_increasing_id()), "sorted-leaves")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(ranges.groupBy("tree", "range").agg(F.min("row").alias("first"),
                                                        F.count("*").alias("rows"))
                    .select("tree", "range", F.sum("rows").over(tree).alias("n"),
                            (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first"))
                            .alias("shift")), "range-starts")
    return (ranges.join(starts, ["tree", "range"]).withColumn("at", F.col("row") + F.col("shift"))
            .drop("range", "row", "shift"))


def _level(nodes: DataFrame) -> DataFrame:
    """``nodes`` (``tree``, ``at``, ``n``, ``digest`` and others) with the digest ``above`` each and the
    ``proof`` of one step that leads there. A tree with one node left stays as it is."""
    members = F.transform("family", lambda node: node["digest"])
    joined = lambda start, length: F.aggregate(
        F.slice(members, start, length), F.lit(b""), lambda all_before, x: F.concat(all_before, x))
    several = F.col("n") > 1
    step = F.array(F.struct(joined(F.lit(1), F.col("i")).alias("before"),
                            joined(F.col("i") + 2, F.lit(FANOUT)).alias("after")))
    others = [c for c in nodes.columns if c != "tree"]
    return (nodes.groupBy("tree", F.floor(F.col("at") / FANOUT).alias("up"))
            .agg(F.array_sort(F.collect_list(F.struct("at", *[c for c in others if c != "at"])))
                 .alias("family"))
            .select("tree", "family", F.posexplode("family").alias("i", "node"))
            .select("tree", "family", "i", "node.*")
            .select("tree", *others,
                    F.when(several, F.unhex(F.sha2(_hex(joined(F.lit(1), F.lit(FANOUT))), 256)))
                    .otherwise(F.col("digest")).alias("above"),
                    F.when(several, step).otherwise(F.array()).cast(_STEP).alias("proof")))


def _prove(leaves: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """``leaves`` (``tree``, ``digest`` and others) with the ``root`` of their tree and a ``proof``; and
    the ``root`` of each ``tree``."""
    nodes = _numbered(leaves, order)
    largest = nodes.agg(F.max("n")).first()[0] or 0
    segments: dict[int, DataFrame] = {}
    while largest > 1 or not segments:
        segments[len(segments)] = level = stored(_level(nodes), "tree-level")
        nodes = level.where(F.col("at") % FANOUT == 0).select(
            "tree", F.floor(F.col("at") / FANOUT).alias("at"),
            F.ceil(F.col("n") / FANOUT).alias("n"), F.col("above").alias("digest"))
        largest = -(-largest // FANOUT)
    height, distance = len(segments), 1
    roots = stored(nodes.select("tree", F.col("digest").alias("root")), "tree-roots")
    while distance < height:
        for low in range(0, height, 2 * distance):
            if low + distance < height:
                above = segments[low + distance].select(
                    "tree", F.col("at").alias("ancestor"), F.col("proof").alias("further"))
                longer = (segments[low]
                          .withColumn("ancestor", F.floor(F.col("at") / FANOUT ** distance))
                          .join(above, ["tree", "ancestor"])
                          .withColumn("proof", F.concat("proof", "further")).drop("ancestor", "further"))
                segments[low] = stored(longer, "proof-segments") if low else longer
        distance *= 2
    return segments[0].join(roots, "tree").drop("at", "n", "above"), roots


def manifest(docs: DataFrame, digest: Column, id_col: str = "doc_id", group_col: str = "source",
             carry: list[str] | None = None) -> DataFrame:
    """``id_col``, the columns in ``carry``, ``leaf``, ``subroot``, ``root`` and ``proof`` of each row.

    ``digest`` is a row's digest, see :func:`row_digest`. Groups are ordered by their UTF-8 bytes, a
    null group first; rows within them by id, null ids first, then by digest. A tree of one leaf
    is that leaf. Repeated rows are leaves of their own. An empty table has no rows and no root.
    Digests are hexadecimal text; :func:`fold` and :func:`proof_digest` read the proof.
    """
    carry = carry or []
    leaves = stored(docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group_col)), F.lit("")).alias("tree"),
        F.col(id_col).alias("id"), F.unhex(digest).alias("digest"),
        F.struct(F.lit(0), *carry).alias("carried")), "leaves")
    rows, subroots = _prove(leaves, ["id", "digest"])
    rows = rows.withColumnRenamed("root", "subroot")
    top, _ = _prove(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"),
                                    F.col("root").alias("digest")), ["group"])
    top = stored(top.select(F.col("group").alias("tree"), "root", F.col("proof").alias("further")),
                 "group-proofs")
    return rows.join(top, "tree").select(
        F.col("id").alias(id_col), *[F.col(f"carried.`{c}`") for c in carry],
        _hex(F.col("digest")).alias("leaf"), _hex(F.col("subroot")).alias("subroot"),
        _hex(F.col("root")).alias("root"), F.concat("proof", "further").alias("proof"))
