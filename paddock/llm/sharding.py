"""Shards laid out along a Hilbert curve through several metadata columns.

Neighbours on the curve are alike in every column at once, so each shard, and each file in it,
covers a small range of all of them, and a reader that filters on any of the columns can skip
most files by their minimum and maximum.

Everything is built-in DataFrame functions. Rows get their rank on the curve without a global
sort: cells of the curve are counted first, cells with many rows are split by hash, and the
rows of one part are numbered on their own.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.tables import documents, shared_folder

#: Bits of the curve per column; a curve over three columns has 32,768 cells.
BITS = 5


def sort_number(df: DataFrame, names: list[str]) -> dict[str, Column]:
    """A number for each column that orders its values; null stays null.

    Text counts by the seven bytes after what all its values have in common.
    """
    kinds = dict(df.dtypes)
    texts = [n for n in names if kinds[n] == "string"]
    ends = df.agg(F.lit(1), *(f(n) for n in texts for f in (F.min, F.max))).first()[1:]
    numbers = {n: F.col(n).cast("double") for n in names if n not in texts}
    for n, low, high in zip(texts, ends[::2], ends[1::2]):
        shared = len(os.path.commonprefix([(low or "").encode(), (high or "").encode()]))
        part = F.rpad(F.substring(F.encode(n, "UTF-8"), shared + 1, 7), 7, F.lit(b"\0"))
        numbers[n] = F.conv(F.hex(part), 16, 10).cast("double")
    return numbers


def quantised(df: DataFrame, names: list[str]) -> list[Column]:
    """Each column as a number below 2**BITS: its place among the column's quantiles."""
    steps = 1 << BITS
    numbers = sort_number(df, names)
    shares = [i / steps for i in range(1, steps)]
    cuts = df.agg(*(F.percentile_approx(numbers[n], shares).alias(n) for n in names)).first()
    return [
        sum(
            (F.coalesce(numbers[n] >= F.lit(cut), F.lit(False)).cast("int") for cut in sorted(set(cuts[n] or []))),
            F.lit(0),
        )
        for n in names
    ]


def hilbert_index(places: list[Column]) -> Column:
    """The position of a cell on the Hilbert curve, by Skilling's bit transform."""
    last = len(places) - 1
    turns = [(1 << bit, axis) for bit in range(BITS - 1, 0, -1) for axis in range(last + 1)]
    steps = F.array(*(F.struct(F.lit(q).alias("q"), F.lit(i).alias("i")) for q, i in turns))

    def turn(x: Column, step: Column) -> Column:
        low, first, other = step["q"] - 1, x[0], x[step["i"]]
        inverted = other.bitwiseAND(step["q"]) != 0
        swap = first.bitwiseXOR(other).bitwiseAND(low)
        new_first = F.when(inverted, first.bitwiseXOR(low)).otherwise(first.bitwiseXOR(swap))
        return F.transform(
            x,
            lambda v, i: F.when(i == 0, new_first)
            .when((i == step["i"]) & ~inverted, v.bitwiseXOR(swap))
            .otherwise(v),
        )

    def untwist(x: Column) -> Column:
        done = [x[0]]
        for axis in range(1, last + 1):
            done.append(done[-1].bitwiseXOR(x[axis]))
        flip = F.lit(0)
        for bit in range(BITS - 1, 0, -1):
            q = 1 << bit
            flip = flip.bitwiseXOR(F.when(done[last].bitwiseAND(q) != 0, q - 1).otherwise(0))
        bits = [
            F.shiftleft(F.shiftright(d.bitwiseXOR(flip), bit).bitwiseAND(1), bit * (last + 1) + last - axis)
            for axis, d in enumerate(done)
            for bit in range(BITS)
        ]
        return sum(bits[1:], bits[0])

    turned = F.aggregate(steps, F.array(*places), turn)
    return F.transform(F.array(turned), untwist)[0]


def write_shards(
    docs: DataFrame, path: str, by: list[str], shards: int = 8, key: str = "doc_id", rows_per_file: int = 20_000
) -> DataFrame:
    """Write all rows to `path` as Parquet, one folder per shard, and return the written table.

    Shards are consecutive runs of the curve through the columns `by`; their row counts differ
    by at most one. `slot` numbers the rows of a shard along the curve from 0, and files hold
    consecutive slots. Rows with equal keys and repeated rows are kept. Nulls sort first. Columns
    of `docs` named shard or slot give way to the new ones. An empty table gives an empty one.
    """
    docs = docs.drop("shard", "slot")
    cell = hilbert_index(quantised(docs, by))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(key).alias("hash"), cell.alias("cell"))

    # Parts: whole cells, or hashed shares of cells with more rows than the mean. There are at
    # most twice as many parts as cells on the curve, so their table may be broadcast.
    cells = 1 << (BITS * len(by))
    counts = rows.groupBy("cell").count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    splits = counts.select("cell", F.ceil(F.col("count") / F.lit(total // cells + 1000)).alias("splits"))
    in_parts = rows.join(F.broadcast(splits), "cell").withColumn("part", F.pmod("hash", "splits"))
    along = Window.orderBy("cell", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = in_parts.groupBy("cell", "part").count()
    starts = starts.select("cell", "part", F.coalesce(F.sum("count").over(along), F.lit(0)).alias("first"))
    placed = in_parts.join(F.broadcast(starts), ["cell", "part"])
    placed = placed.withColumn("file", F.expr(f"first div {rows_per_file}"))

    files = total // rows_per_file + 1
    order = Window.partitionBy("file", "cell", "part").orderBy("hash", "row." + key)
    rank = F.col("first") + F.row_number().over(order) - 1
    ranked = placed.repartition(files, "file").select("row", rank.alias("rank"))
    ranked = ranked.withColumn("shard", F.expr(f"int(rank * {shards} div {max(total, 1)})"))
    first_rank = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    out = ranked.select("row.*", "shard", (F.col("rank") - first_rank).alias("slot"))
    out = out.sortWithinPartitions("shard", "slot")
    out.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(out.schema).parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the `documents` table as 8 shards along language, source and length; list the rows.

    `size` is the UTF-8 length of a text plus one, `text_crc32` its checksum as written.
    """
    docs = documents(spark, folder)
    written = write_shards(docs, shared_folder(spark), ["lang", "source", "n_chars"])
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
