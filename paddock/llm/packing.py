"""Packing of documents into fixed-length training sequences.

Documents become token ids, are cut only where they are longer than a sequence, and the pieces
are combined so that few sequences are needed. Which lengths go together is decided on the
histogram of lengths alone, whose size is bounded by the sequence length:

1. enumerate patterns of up to three lengths that fill a sequence exactly,
2. fit how often each pattern is repeated to the histogram by non-negative least squares,
3. round the counts down, and pack what is left by best fit, longest pieces first.

Pieces then look up their place by length and by rank among pieces of their length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.tables import documents, stored
from paddock.llm.wordcache import word_encoder

#: Pieces ranked in one window, on average; hot lengths are split into many such groups.
RANKED_TOGETHER = 50_000


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, with_ids: bool) -> DataFrame:
    """One row per piece of at most `capacity` tokens: doc_id, piece, start, length, ids_crc32.

    `end_id` closes each document. A null text counts as empty. `with_ids` adds the ids
    themselves as little-endian unsigned 32-bit integers.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    row = (doc, piece, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, part) if with_ids else row)
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), schema.types)]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64())]
    fields += [("length", pa.int64()), ("ids_crc32", pa.int64())] + [("ids", pa.binary())] * with_ids
    schema = pa.schema(fields)
    ddl = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, ddl)


def length_patterns(histogram: np.ndarray, fillers: int = 24) -> np.ndarray:
    """Triples of lengths that add up to the capacity, longest first; 0 stands for no third piece.

    Every pair is listed. Triples use one of the `fillers` most frequent short lengths.
    """
    capacity = len(histogram) - 1
    short = np.arange(1, capacity // 3 + 1)
    short = short[np.argsort(-histogram[short], kind="stable")][:fillers]
    found = {(capacity, 0, 0)}
    for third in (0, *short.tolist()):
        rest = capacity - third
        for first in range((rest + 1) // 2, rest):
            found.add(tuple(sorted((first, rest - first, third), reverse=True)))
    patterns = np.array(sorted(found, reverse=True), dtype=np.int64)
    return patterns[((histogram[patterns] > 0) | (patterns == 0)).all(axis=1)]


def fit_repeats(histogram: np.ndarray, patterns: np.ndarray, steps: int = 400) -> np.ndarray:
    """Repeat counts x >= 0 that minimise |A x - histogram|, by accelerated projected gradient.

    Column p of A counts the pieces of each length in pattern p.
    """
    size = len(histogram)
    target = histogram.astype(float)
    target[0] = 0.0
    used = patterns > 0

    def lengths_of(x: np.ndarray) -> np.ndarray:
        return np.bincount(patterns.ravel(), (x[:, None] * used).ravel(), minlength=size)

    # The largest row sum of A'A bounds its largest eigenvalue, so this step size converges.
    bound = (lengths_of(np.ones(len(patterns)))[patterns] * used).sum(axis=1).max(initial=1.0)
    x = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(steps):
        gradient = ((lengths_of(ahead) - target)[patterns] * used).sum(axis=1)
        new = np.maximum(ahead - gradient / bound, 0.0)
        grown = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = new + (momentum - 1) / grown * (new - x)
        x, momentum = new, grown
    return x


def best_fit(left: np.ndarray) -> list[tuple[int, list[int]]]:
    """Pack counts of lengths by best fit, longest first: (sequences, lengths in each).

    Equal sequences stay one group, so the work depends on the number of lengths, not of pieces.
    """
    capacity = len(left) - 1
    open_groups: dict[int, list[tuple[int, list[int]]]] = {}
    for length in range(capacity, 0, -1):
        count = int(left[length])
        for room in range(length, capacity):
            while count and open_groups.get(room):
                times, lengths = open_groups[room].pop()
                fit = min(room // length, max(1, count // times))
                taken = min(times, count // fit)
                if taken < times:
                    open_groups[room].append((times - taken, lengths))
                open_groups.setdefault(room - fit * length, []).append((taken, lengths + [length] * fit))
                count -= taken * fit
        fit = capacity // length
        for times, each in ((count // fit, fit), (1, count % fit)):
            if times and each:
                open_groups.setdefault(capacity - each * length, []).append((times, [length] * each))
    return [group for room in sorted(open_groups) for group in open_groups[room]]


def packing_plan(histogram: np.ndarray) -> np.ndarray:
    """Where pieces go: rows of length, first rank, first sequence, offset, sorted.

    The piece of a length with rank r belongs to the last row with first rank <= r, and to the
    sequence r - first rank after that row's first.
    """
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    groups: list[tuple[int, list[int]]] = []
    patterns = length_patterns(left)
    repeats = np.floor(fit_repeats(left, patterns) + 0.5).astype(np.int64)
    for p in np.argsort(-repeats, kind="stable"):
        if not repeats[p]:
            break
        lengths = [int(n) for n in patterns[p] if n]
        times = min(int(repeats[p]), *(int(left[n]) // lengths.count(n) for n in lengths))
        if times:
            groups.append((times, lengths))
            for n in lengths:
                left[n] -= times
    groups += best_fit(left)
    rows, rank, sequence = [], np.zeros(len(histogram), np.int64), 0
    for times, lengths in groups:
        offset = 0
        for n in lengths:
            rows.append((n, rank[n], sequence, offset))
            rank[n] += times
            offset += n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False
) -> DataFrame:
    """Pack all documents into sequences of at most `capacity` tokens.

    Takes doc_id and text; other columns are ignored. Returns one row per piece with its
    sequence_id and its offset there; see `token_pieces` for the other columns. Null and empty
    texts are documents of one token, `end_id`. Repeated rows are packed as often as they occur,
    an empty table gives an empty result.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id, with_ids))
    counts = pieces.groupBy("length").count().collect()  # at most `capacity` rows
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in counts:
        histogram[length] = count
    plan = packing_plan(histogram)
    keys = plan[:, 0] << 44 | plan[:, 1]

    groups = int(histogram.sum()) // RANKED_TOGETHER + 1
    split = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    pieces = pieces.withColumn("part", split)
    sizes = pieces.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = pieces.withColumn("rank", F.row_number().over(within) - 1).join(sizes, ["length", "part"])
    ranked = ranked.select(*pieces.drop("part").columns, (F.col("rank") + F.col("before")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False)
            rank = batch.column("rank").to_numpy(zero_copy_only=False)
            row = plan[np.searchsorted(keys, length << 44 | rank, side="right") - 1]
            columns = batch.columns[:-1] + [pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema[:-1])
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from pieces packed `with_ids`: sequence_id, ids.

    A group holds one sequence, so its size is bounded by the capacity.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the `documents` table into sequences of 2048 tokens of the 49k word vocabulary."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(documents(spark, folder), tokenizer)
