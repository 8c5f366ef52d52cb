"""A quality classifier: documents that a language model of trusted text finds unlikely go.

The model is an interpolated Kneser-Ney model of word pairs with modified discounts. Words are
told apart by 16 bits of their checksum, so what belongs to single words fits fixed vectors, while
the counts of pairs grow with the corpus. These are never brought together in one place: they are
sharded by pair, and so are the pairs that documents ask for. Each shard joins the two and
returns what its pairs add to each document's log-probability. The most frequent pairs, which
nearly every document has, are few and are looked up where the documents are.

Pairs travel in packets: the sorted pairs of a block of documents, as differences, compressed.

A document is rejected if its perplexity is above a high quantile of that of trusted documents in
its language which the model was not trained on.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import documents, release_memory, stored, unused

WORDS = 1 << 16
#: Pairs that are sent to every task instead of being joined in shards.
FREQUENT = 1 << 16
#: Documents per shard, on average.
PER_SHARD = 10_000
#: An odd factor that spreads pairs evenly over 32 bits, and its inverse.
SPREAD = 0x9E3779B1
GATHER = pow(SPREAD, -1, 1 << 32)
#: Bytes of text whose pairs are sorted together; bounds the memory of a task.
BLOCK_BYTES = 4_000_000
#: Bits of the map of trusted documents that spares others a shuffle; it takes 4 MB.
TRUST_BITS = 1 << 25
#: One trusted document in so many is held back from training, to set the thresholds.
HELD_BACK = 5
#: Documents of all languages that count towards a language's mean surprise.
MEAN_WEIGHT = 5
#: Words of average text added to each document, so that short ones aren't judged by a few words.
PRIOR_WORDS = 30


def word_codes(text: str | None) -> np.ndarray:
    words = (text or "").encode().split()
    return np.fromiter(map(zlib.crc32, words), np.uint32, len(words)).astype(np.uint16)


def text_blocks(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """A batch in slices of about BLOCK_BYTES of text each, or of one longer text."""
    sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes.astype(np.int64)) // BLOCK_BYTES
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        for at in range(start, end, WORDS):
            yield batch.slice(at, min(WORDS, end - at))


def pairs_of(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of successive words in some texts, spread over 32 bits, and the text of each.

    Word 0 stands before each text.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    words = np.concatenate([np.empty(0, np.uint16), *texts]).astype(np.uint64)
    before = np.concatenate([[0], words[:-1]]).astype(np.uint64)[: len(words)]
    starts = np.cumsum(sizes) - sizes
    before[starts[sizes > 0]] = 0
    pairs = ((before << 16 | words) * SPREAD & 0xFFFFFFFF).astype(np.uint64)
    return pairs, np.repeat(np.arange(len(texts)), sizes)


def words_of(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    plain = pairs.astype(np.uint64) * GATHER & 0xFFFFFFFF
    return (plain >> 16).astype(np.int64), (plain & 0xFFFF).astype(np.int64)


def packed(pairs: np.ndarray, *others: np.ndarray) -> bytes:
    """Sorted pairs and numbers that belong to them, compressed byte plane by byte plane."""
    gaps = np.diff(pairs.astype(np.int64), prepend=0).astype(np.uint32)
    planes = [a.view(np.uint8).reshape(len(a), a.itemsize).T.tobytes() for a in (gaps, *others)]
    return pa.compress(b"".join(planes), "zstd", asbytes=True)


def unpacked(data: bytes, n: int, *types: type) -> list[np.ndarray]:
    width = [np.dtype(t).itemsize for t in (np.uint32, *types)]
    raw = np.frombuffer(pa.decompress(data, n * sum(width), "zstd", asbytes=True), np.uint8)
    out, at = [], 0
    for size, kind in zip(width, (np.uint32, *types)):
        planes = raw[at : at + n * size].reshape(size, n)
        out.append(np.ascontiguousarray(planes.T).view(kind).ravel())
        at += n * size
    out[0] = np.cumsum(out[0], dtype=np.int64)
    return out


def shard_edges(pairs: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's share of sorted pairs begins, and the end."""
    return np.searchsorted(pairs, (np.arange(shards + 1, dtype=np.int64) << 32) // shards)


def summed(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def pair_counts(docs: DataFrame, trusted: DataFrame, shards: int) -> DataFrame:
    """How often each pair occurs in the trusted documents: shard, n, data (pairs and counts).

    `trusted` lists their doc_id. A bitmap of fixed size keeps most other documents out of the
    join; only word codes are shuffled.
    """
    slot = lambda doc: F.pmod(F.xxhash64(doc), F.lit(TRUST_BITS))
    bits = trusted.groupBy(F.bitmap_bucket_number(slot("doc_id")).alias("bucket"))
    bits = bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot("doc_id"))).alias("bits"))
    known = np.zeros(TRUST_BITS // 8 + 4096, np.uint8)
    rows = bits.collect()  # at most TRUST_BITS / 32768 rows
    offset = int(docs.sparkSession.range(1).select(F.bitmap_bucket_number(F.lit(0))).first()[0])
    for bucket, data in rows:
        known[(bucket - offset) * 4096 : (bucket - offset + 1) * 4096] = np.frombuffer(data, np.uint8)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket = batch.column(0).to_numpy() - offset
            bit = batch.column(1).to_numpy()
            maybe = np.flatnonzero(known[bucket * 4096 + bit // 8] >> (bit % 8).astype(np.uint8) & 1)
            batch = batch.take(pa.array(maybe))
            codes = pa.array([word_codes(text.as_py()).tobytes() for text in batch.column(3)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(2), codes], ["doc_id", "codes"])
        release_memory()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def ready() -> pa.RecordBatch:
            pairs = np.sort(pairs_of(held)[0]).astype(np.int64)
            pairs, counts = summed(pairs, np.ones(len(pairs), np.uint32))
            edges = shard_edges(pairs, shards)
            rows = [
                (s, b - a, packed(pairs[a:b], counts[a:b].astype(np.uint32)))
                for s, (a, b) in enumerate(zip(edges, edges[1:]))
                if b > a
            ]
            held.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.binary())],
                ["shard", "n", "data"],
            )

        for batch in batches:
            for part in text_blocks(batch, 0):
                held.extend(np.frombuffer(codes.as_py(), np.uint16) for codes in part.column(0))
                if sum(map(len, held)) > BLOCK_BYTES // 2:
                    yield ready()
        yield ready()
        release_memory()

    def merge(table: pa.Table) -> pa.Table:
        parts = [unpacked(d.as_py(), n.as_py(), np.uint32) for n, d in zip(table["n"], table["data"])]
        pairs, counts = summed(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]).astype(np.int64))
        data = packed(pairs, np.minimum(counts, 2**32 - 1).astype(np.uint32))
        return pa.table({"shard": table["shard"][:1], "n": pa.array([len(pairs)]), "data": pa.array([data], pa.binary())})

    place = slot("doc_id")
    codes = docs.select(
        F.bitmap_bucket_number(place), F.bitmap_bit_position(place), F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).mapInArrow(encode, "doc_id long, codes binary")
    packets = codes.join(trusted, "doc_id", "left_semi").select("codes").mapInArrow(count, "shard int, n long, data binary")
    return stored(packets.groupBy("shard").applyInArrow(merge, "shard int, n long, data binary"))


class PairModel:
    """What the model needs besides the counts of rare pairs; its size is fixed."""

    def __init__(self, counts: DataFrame):
        totals, discounts = word_totals(counts)
        n1, n2, n3 = totals["n1"], totals["n2"], totals["n3"]
        self.discounts = discounts
        self.total = np.maximum(totals["total"], 1.0)
        left = (discounts[1] * n1 + discounts[2] * n2 + discounts[3] * n3) / self.total
        self.backoff = np.where(totals["total"] > 0, left, 1.0)
        follows = totals["follows"] + 0.5
        self.single = follows / follows.sum()
        top = frequent_pairs(counts)
        self.pairs = np.array([r[0] for r in top], np.int64)
        self.gains = self.gain(self.pairs, np.array([r[1] for r in top], np.int64))

    def unseen(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The log-probability of words after words that they never followed in trusted text."""
        return np.log(self.backoff[before] * self.single[word])

    def gain(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What having been seen so often adds to a pair's log-probability."""
        before, word = words_of(pairs)
        seen = (counts - self.discounts[np.minimum(counts, 3)]) / self.total[before]
        return np.log1p(seen / (self.backoff[before] * self.single[word]))


def word_totals(counts: DataFrame) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Per word: pairs that it starts (in all, and how many types occur once, twice, more) and ends.

    Also the discounts of Chen and Goodman for counts of 0, 1, 2, and 3 or more.
    """
    names = ["total", "n1", "n2", "n3", "follows", "types3", "types4"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(names), WORDS))
        for batch in batches:
            for n, data in zip(batch.column(0), batch.column(1)):
                pairs, count = unpacked(data.as_py(), n.as_py(), np.uint32)
                before, word = words_of(pairs)
                for row, chosen in enumerate((count, count == 1, count == 2, count >= 3)):
                    sums[row] += np.bincount(before, chosen, WORDS)
                sums[4] += np.bincount(word, minlength=WORDS)
                sums[5] += np.bincount(before, count == 3, WORDS)
                sums[6] += np.bincount(before, count == 4, WORDS)
        used = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, sums[:, used])], ["word", *names])

    ddl = "word long, " + ", ".join(f"{n} double" for n in names)
    rows = counts.select("n", "data").mapInArrow(add, ddl).groupBy("word").agg(*(F.sum(n).alias(n) for n in names))
    rows = rows.toPandas()  # at most WORDS rows
    out = {n: np.zeros(WORDS) for n in names}
    for n in names:
        out[n][rows["word"].to_numpy(np.int64)] = rows[n]
    t1, t2, t3, t4 = (max(1.0, out[n].sum()) for n in ("n1", "n2", "types3", "types4"))
    y = t1 / (t1 + 2 * t2)
    found = [0.0, 1 - 2 * y * t2 / t1, 2 - 3 * y * t3 / t2, 3 - 4 * y * t4 / t3]
    return out, np.array([0.0, *(min(max(d, 0.1), k - 0.1) for k, d in enumerate(found[1:], 1))])


def count_level(counts: np.ndarray) -> np.ndarray:
    """Eight levels for each doubling of a count."""
    return (8 * np.log2(counts)).astype(np.int64)


def frequent_pairs(counts: DataFrame) -> list[tuple[int, int]]:
    """The most frequent pairs and their counts, at most FREQUENT, sorted by pair.

    Pairs are first counted by level, so that only those to be returned leave their tasks.
    """

    def by_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(8 * 32 + 1, np.int64)
        for batch in batches:
            for n, data in zip(batch.column(0), batch.column(1)):
                pairs += np.bincount(count_level(unpacked(data.as_py(), n.as_py(), np.uint32)[1]), minlength=len(pairs))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(pairs))), pa.array(pairs)], ["level", "pairs"])

    levels = counts.select("n", "data").mapInArrow(by_level, "level long, pairs long").groupBy("level").agg(F.sum("pairs"))
    least, total = 8 * 32 + 1, 0
    for level, pairs in sorted(levels.collect(), reverse=True):
        total += pairs
        if total > FREQUENT:
            break
        least = level

    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, data in zip(batch.column(0), batch.column(1)):
                pairs, count = unpacked(data.as_py(), n.as_py(), np.uint32)
                most = count_level(count) >= least
                yield pa.RecordBatch.from_arrays([pa.array(pairs[most]), pa.array(count[most].astype(np.int64))], ["pair", "count"])

    return sorted(map(tuple, counts.select("n", "data").mapInArrow(top, "pair long, count long").collect()))


#: What is known of each document besides its pairs.
ABOUT = {"doc_id": "long", "lang": "string", "words": "long", "log_p": "double"}


def one_list(column: pa.Array) -> pa.Array:
    """A column as a single row that lists its values."""
    return pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column)


def scores(docs: DataFrame, counts: DataFrame, model: PairModel, shards: int) -> DataFrame:
    """The log-probability of each document: doc_id, lang, words, log_p."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_blocks(batch, 2):
                block += 1
                texts = [word_codes(text.as_py()) for text in part.column(2)]
                pairs, doc = pairs_of(texts)
                log_p = np.bincount(doc, model.unseen(*words_of(pairs)), len(texts)).astype(float)
                entries = np.sort(pairs << 16 | doc.astype(np.uint64))
                first = np.flatnonzero(np.diff(entries, prepend=np.uint64(2**64 - 1)))
                times = np.diff(np.append(first, len(entries)))
                pairs, doc = (entries[first] >> 16).astype(np.int64), (entries[first] & 0xFFFF).astype(np.uint16)
                if len(model.pairs):
                    near = np.minimum(np.searchsorted(model.pairs, pairs), len(model.pairs) - 1)
                    frequent = model.pairs[near] == pairs
                    log_p += np.bincount(doc[frequent], model.gains[near[frequent]] * times[frequent], len(texts))
                    pairs, doc, times = pairs[~frequent], doc[~frequent], times[~frequent]
                edges = shard_edges(pairs, shards)
                rows = [
                    (s, block, b - a, packed(pairs[a:b], doc[a:b], times[a:b].astype(np.uint32)))
                    for s, (a, b) in enumerate(zip(edges, edges[1:]))
                    if b > a
                ]
                # The documents themselves pass through a shard too, with what is known so far.
                rows.append((block % shards, block, len(texts), None))
                about = [part.column(0), part.column(1), pa.array(list(map(len, texts)), pa.int64()), pa.array(log_p)]
                none = pa.nulls(len(rows) - 1)
                lists = [pa.concat_arrays([none.cast(pa.list_(c.type)), one_list(c)]) for c in about]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([*columns, *lists], ["shard", "block", "n", "data", *ABOUT])
        release_memory()

    def answer(key: tuple, asked: pa.Table, held: pa.Table) -> pa.Table:
        pairs, gains = np.array([-1]), np.zeros(1)
        if held.num_rows:
            pairs, count = unpacked(held["data"][0].as_py(), held["n"][0].as_py(), np.uint32)
            gains = model.gain(pairs, count.astype(np.int64))
        sizes, answers = [], []
        for n, data in zip(asked["n"], asked["data"]):
            if not data.is_valid:
                sizes.append(n.as_py())
                answers.append(None)
                continue
            wanted, doc, times = unpacked(data.as_py(), n.as_py(), np.uint16, np.uint32)
            near = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
            found = pairs[near] == wanted
            added = np.bincount(doc[found], gains[near[found]] * times[found])
            docs_found = np.flatnonzero(added)
            sizes.append(len(docs_found))
            answers.append(packed(docs_found, added[docs_found]))
        del pairs, gains
        release_memory()
        columns = [asked["block"], pa.array(sizes, pa.int64()), pa.array(answers, pa.binary())]
        return pa.table([*columns, *(asked[name] for name in ABOUT)], names=["block", "n", "data", *ABOUT])

    def total(parts: pa.Table) -> pa.Table:
        own = parts.filter(pa.compute.is_null(parts["data"]))
        columns = {name: own[name].combine_chunks().flatten() for name in ABOUT}
        log_p = columns["log_p"].to_numpy(zero_copy_only=False).copy()
        for n, data in zip(parts["n"], parts["data"]):
            if data.is_valid:
                doc, added = unpacked(data.as_py(), n.as_py(), np.float64)
                log_p[doc] += added
        return pa.table(columns | {"log_p": pa.array(log_p)})

    texts = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("string"))
    lists = ", ".join(f"{name} array<{kind}>" for name, kind in ABOUT.items())
    asked = texts.mapInArrow(ask, f"shard int, block long, n long, data binary, {lists}").groupBy("shard")
    answers = asked.cogroup(counts.groupBy("shard")).applyInArrow(answer, f"block long, n long, data binary, {lists}")
    return answers.groupBy("block").applyInArrow(total, ", ".join(f"{name} {kind}" for name, kind in ABOUT.items()))


def thresholds(judged_on: DataFrame, quantile: float) -> tuple[DataFrame, float | None]:
    """The most surprise allowed per language (own_lang, most), and over all languages.

    Takes lang and surprise of trusted documents that the model hasn't seen. A language's limit is
    its mean plus a quantile of the distances from it. Both lean on those of all languages, the
    more so the fewer documents it has, so small languages have limits of their own as well.
    """
    enough = 2 / (1 - quantile)  # documents that tell the quantile of a language
    far = lambda name: F.percentile_approx(name, quantile, 10_000)
    mean, overall = judged_on.agg(F.avg("surprise"), far("surprise")).first()
    if mean is None:
        return judged_on.selectExpr("lang AS own_lang", "surprise AS most"), None
    means = judged_on.groupBy(F.col("lang").alias("own_lang")).agg(F.sum("surprise").alias("sum"), F.count("*").alias("n"))
    means = means.select("own_lang", "n", ((F.col("sum") + MEAN_WEIGHT * mean) / (F.col("n") + MEAN_WEIGHT)).alias("mean"))
    apart = judged_on.join(means, F.col("lang").eqNullSafe(F.col("own_lang"))).withColumn("apart", F.col("surprise") - F.col("mean"))
    shared = apart.agg(far("apart")).first()[0]
    own = apart.groupBy("own_lang").agg(F.first("n").alias("n"), F.first("mean").alias("mean"), far("apart").alias("own"))
    leaning = (F.col("n") * F.col("own") + enough * shared) / (F.col("n") + enough)
    return own.select("own_lang", (F.col("mean") + leaning).alias("most")), overall


def classify(docs: DataFrame, labels: DataFrame, quantile: float = 0.998) -> DataFrame:
    """Perplexity and verdict of every document: doc_id, lang, words, perplexity, kept.

    `labels` has doc_id and quality; documents with quality 1 are trusted. `quantile` is the share
    of unseen trusted documents of a language that stay below its threshold, see `thresholds`.
    Languages (null is one) without such documents use the threshold of all. Documents without
    words, null texts among them, are not kept. Repeated rows each get a verdict. Without trusted documents all
    others are kept. `docs` should be read from storage, so that repeated tasks see equal rows.
    """
    trusted = labels.where("quality = 1").select(F.col("doc_id").cast("long")).distinct()
    held = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_BACK)) == 0
    shards = docs.count() // PER_SHARD + 1
    counts = pair_counts(docs, trusted.where(~held), shards)
    table = stored(scores(docs, counts, PairModel(counts), shards))

    judged_on = table.where("words > 0").join(trusted.where(held), "doc_id", "left_semi")
    mean = judged_on.agg(F.sum("log_p") / F.sum("words")).first()[0] or 0.0
    surprise = -(F.col("log_p") + mean * PRIOR_WORDS) / (F.col("words") + PRIOR_WORDS)
    limits, overall = thresholds(judged_on.select("lang", surprise.alias("surprise")), quantile)
    out = table.withColumn("surprise", surprise).join(limits, F.col("lang").eqNullSafe(F.col("own_lang")), "left")
    below = F.col("surprise") <= F.coalesce("most", F.lit(overall), F.lit(float("inf")))
    out = out.withColumn("perplexity", F.exp("surprise"))
    return out.select("doc_id", "lang", "words", "perplexity", ((F.col("words") > 0) & below).alias("kept"))


def keep_likely(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` whose document is kept; all rows of a doc_id go if one does."""
    name = unused(docs, "gone_id")
    gone = classify(docs, labels).where("NOT kept").select(F.col("doc_id").alias(name)).distinct()
    return docs.join(gone, F.col("doc_id").cast("long") == F.col(name), "left_anti")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity and verdict for every row of the `documents` table."""
    return classify(documents(spark, folder), documents(spark, folder, "labels"))
