"""A manifest of hash trees: one digest for a whole dataset, and a short proof for each row.

The rows of each group are the leaves of a tree, in the order of their keys; the roots of the
groups are the leaves of one more tree. Up to FAN neighbours form a run, and the digest of a run
is a node of the next level.

All levels are built by self-joins: the first node of each run asks for the nodes at the places
that follow its own, and becomes their parent. On the way back down, each node hands its children
the digests that stand beside its path to the root. With these and its row, any reader can compute
the root again and see whether the row was altered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.tables import documents, stored

FAN = 16
#: The type of a path: at each level, the digests before and after the one on the path.
PATH = "array<struct<before: string, after: string>>"


def row_digest(*values: Column) -> Column:
    """The digest of some values: each is `-` if null, else its length in bytes, a colon and its text."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Rows with their `place` within their tree, from 0, and the tree's `size`.

    Rows are dealt out by ranges, so that a tree with very many leaves is spread over many tasks;
    these number their own rows and add how many come before.
    """
    dealt = stored(nodes.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()))
    counts = dealt.groupBy("tree", "part").agg(F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("tree", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"), F.sum("n").over(tree).alias("size"))
    own = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    placed = dealt.withColumn("own", own).join(counts, ["tree", "part"])
    return placed.withColumn("place", F.col("first") + F.col("own")).drop("part", "own", "first")


def next_level(nodes: DataFrame) -> DataFrame:
    """The runs of a level, named by their parent: tree, place, size, digests.

    Takes tree, place, size and digest. The first node of a run shifts its place by 0, 1, ... to
    get those of its siblings, and is joined with them.
    """
    first = nodes.where((F.col("place") % FAN == 0) & (F.col("size") > 1))
    last = F.least(F.col("place") + FAN, "size") - 1
    wanted = first.select("tree", "size", F.col("place").alias("first"), F.explode(F.sequence("place", last)).alias("place"))
    siblings = wanted.join(nodes.select("tree", "place", "digest"), ["tree", "place"]).groupBy("tree", "first", "size")
    in_order = F.array_sort(F.collect_list(F.struct("place", "digest")))["digest"]
    return siblings.agg(in_order.alias("digests")).select(
        "tree", F.expr(f"first div {FAN}").alias("place"), F.ceil(F.col("size") / FAN).alias("size"), "digests"
    )


def grown(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels above some leaves, as next_level gives them, and the roots: tree, digest, height."""
    levels, nodes = [], leaves.select("tree", "place", "size", "digest")
    most = nodes.agg(F.max("size")).first()[0] or 0
    roots = nodes.where("size = 1").select("tree", "digest", F.lit(0).alias("height"))
    while most > 1:
        levels.append(stored(next_level(nodes)))
        nodes = levels[-1].select("tree", "place", "size", F.sha2(F.array_join("digests", ""), 256).alias("digest"))
        roots = roots.union(nodes.where("size = 1").select("tree", "digest", F.lit(len(levels))))
        most = -(-most // FAN)
    return levels, roots


def step(digests: Column, slot: Column) -> Column:
    """The siblings before and after a node of a run."""
    before = F.array_join(F.slice(digests, F.lit(1), slot), "")
    return F.struct(before.alias("before"), F.array_join(F.slice(digests, slot + 2, F.size(digests)), "").alias("after"))


def with_paths(leaves: DataFrame, levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves with `path`, which ends with that of their tree's root, and the root as `top`.

    Takes the levels above the leaves and tree, digest, height and path of each root.
    """

    def roots_at(height: int) -> DataFrame:
        chosen = roots.where(F.col("height") == height)
        return chosen.select("tree", F.lit(0).cast("long").alias("place"), F.col("digest").alias("top"), "path")

    above = roots_at(len(levels))
    for height in range(len(levels), 1, -1):
        runs = levels[height - 1].join(above, ["tree", "place"])
        nodes = runs.select("*", F.explode(F.sequence(F.lit(0), F.size("digests") - 1)).alias("slot"))
        path = F.concat(F.array(step(F.col("digests"), F.col("slot"))), "path").alias("path")
        above = nodes.select("tree", (F.col("place") * FAN + F.col("slot")).alias("place"), "top", path).union(roots_at(height - 1))
    none = F.lit(None).cast("array<string>").alias("digests")
    if levels:
        # The leaves are the most, so the digests of a run are sent once, not once for each of them.
        runs = levels[0].drop("size").join(above, ["tree", "place"]).select("tree", "place", "top", "path", "digests")
        runs = runs.union(roots_at(0).select("*", none))
    else:
        runs = above.select("*", none)
    joined = leaves.withColumn("run", F.expr(f"place div {FAN}")).join(runs.withColumnRenamed("place", "run"), ["tree", "run"])
    own = F.array(step(F.col("digests"), (F.col("place") % FAN).cast("int")))
    return joined.withColumn("path", F.when(F.col("digests").isNull(), F.col("path")).otherwise(F.concat(own, "path"))).drop("run", "digests")


def manifest(leaves: DataFrame, group: str, key: str) -> DataFrame:
    """The hash trees over some rows: all their columns, subroot, root, path.

    `leaves` has the digest of each row as `leaf`. Per value of `group`, which is text, the leaves
    stand in the order of `key`, then of their digests; null comes first in both. Runs of FAN
    neighbours, the last maybe shorter, get a digest each until one is left, the `subroot`; a lone
    leaf is one itself. Subroots in the order of the groups give the `root` likewise. `path` lists
    what stands beside the row on its way up. Repeated rows are leaves of their own; an empty table
    gives an empty one. Columns of `leaves` with the names of the new ones give way to them.
    """
    names = [n for n in leaves.columns if n not in ("subroot", "root", "path")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))  # null is no text of its own
    nodes = leaves.select(tree.alias("tree"), F.col(key).alias("key"), F.col("leaf").alias("digest"), F.struct(*names).alias("row"))
    nodes = numbered(nodes, "key", "digest")
    levels, roots = grown(nodes)
    roots = stored(roots)

    groups = roots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest", F.col("height").alias("own_height"))
    groups = numbered(groups, "group")
    top_levels, top = grown(groups)
    top = top.withColumn("path", F.array().cast(PATH))
    placed = with_paths(groups, top_levels, top)
    found = stored(placed.select(F.col("group").alias("tree"), "digest", F.col("own_height").alias("height"), "path", F.col("top").alias("root")))
    root = found.select("root").first()
    out = with_paths(nodes, levels, found.drop("root"))
    return out.select("row.*", F.col("top").alias("subroot"), F.lit(root and root.root).cast("string").alias("root"), "path")


def proof(path: Column) -> Column:
    """All digests beside a path, joined from the row up."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a row's digest and its path; another one than the root if the row was altered."""
    return F.aggregate(path, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of the `documents` table, and whether it finds rows whose text was altered.

    A fifth of the rows, drawn by checksum of their ids, is checked with capitals A-Z made small.
    """
    docs = documents(spark, folder)
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, small).otherwise(F.col("text"))
    digest = lambda text: row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    leaves = docs.select("doc_id", "source", digest(F.col("text")).alias("leaf"), digest(altered).alias("found"))
    rows = manifest(leaves, "source", "doc_id").withColumn("folded_root", folded(F.col("found"), F.col("path")))
    return rows.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof(F.col("path")), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
