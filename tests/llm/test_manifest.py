"""Hash trees against a plain recursive version."""

from hashlib import sha256

from pyspark.sql import functions as F

from paddock.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(leaves):
    """The root of some digests and the proof of each, in plain Python."""
    if len(leaves) < 2:
        return leaves[0], [[] for _ in leaves]
    runs = [leaves[i : i + manifest.FAN] for i in range(0, len(leaves), manifest.FAN)]
    root, above = tree([digest("".join(run)) for run in runs])
    return root, [["".join(run[:i] + run[i + 1 :])] + above[n] for n, run in enumerate(runs) for i in range(len(run))]


def check(rows, found):
    leaves = [(s, i, digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, s, t)))) for i, s, t in rows]
    order = lambda pair: (pair[0] is not None, (pair[0] or "").encode(), pair[1] is not None, pair[1] or 0, pair[2])
    groups = {}
    for leaf in sorted(leaves, key=order):
        groups.setdefault(leaf[0], []).append(leaf)
    built = [tree([leaf[2] for leaf in group]) for group in groups.values()]
    root, tops = tree([subroot for subroot, _ in built])
    expected = []
    for group, (subroot, proofs), top in zip(groups.values(), built, tops):
        expected += [(i, leaf, subroot, root, "".join(p + top)) for (_, i, leaf), p in zip(group, proofs)]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_manifest_against_plain_trees(spark):
    rows = [(i * 7 % 700, "hot", f"tëxt {i}") for i in range(600)]
    rows += [(i, f"s{i % 20}", None if i % 3 else "A") for i in range(1000, 1060)]
    rows += [(1, None, "x"), (2, "", ""), (3, "Z", "lone"), (None, "hot", "no id"), rows[5], rows[5]]
    for chosen in (rows, rows[:1], rows[:17], [(1, "a", "x"), (2, "b", "y")]):
        docs = spark.createDataFrame(chosen, "id long, source string, text string").withColumn("path", F.lit("clash"))
        leaves = docs.withColumn("leaf", manifest.row_digest(F.col("id"), F.col("source"), F.col("text")))
        made = manifest.manifest(leaves, "source", "id")
        intact, wrong = (manifest.folded(leaf, F.col("path")) == F.col("root") for leaf in (F.col("leaf"), F.sha2("leaf", 256)))
        found = made.select("id", "leaf", "subroot", "root", manifest.proof(F.col("path")).alias("proof"), intact.alias("i"), wrong.alias("w")).collect()
        assert all(r.i and not r.w for r in found)
        check(chosen, [tuple(r)[:5] for r in found])


def test_empty_table(spark):
    leaves = spark.createDataFrame([], "id long, source string, leaf string")
    assert manifest.manifest(leaves, "source", "id").columns == ["id", "source", "leaf", "subroot", "root", "path"]
    assert manifest.manifest(leaves, "source", "id").count() == 0
