"""Near-duplicate documents by SimHash fingerprints.

Documents are linked where their 64-bit fingerprints differ in few bits, and linked documents
form groups. Candidates come from the generalised pigeonhole principle: the bits are dealt into
parts, each with its own distance, such that two close fingerprints must agree within that
distance on at least one part. Correlated bits share a part, and the distances are chosen by
dynamic programming for the fewest candidates, as estimated on a sample of fingerprints; the
sample affects speed only. All candidates are verified on all 64 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.components import components
from paddock.llm.tables import documents, release_memory, stored

BITS = 64
#: Fingerprints on which the parts are fitted.
SAMPLE = 3000
#: Buckets with more fingerprints are split by further bits.
BUCKET = 20_000


def fingerprint(text: str | None, words: int) -> int:
    """The SimHash of a text's shingles: a bit is set if over half of the shingles' hashes have it.

    ASCII letters are lower-cased and words split at ASCII white space. Shorter texts are one
    shingle; texts without words have fingerprint 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    size = min(words, len(found))
    spans = zip(starts[: len(found) - size + 1].tolist(), (ends[size - 1 :] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], 42) for s, e in spans), "<u8", len(found) - size + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 100_000):  # bits take 64 bytes for each word
        part = hashes[at : at + 100_000].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = 2 * ones > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and fingerprint (a signed 64-bit number) of each row."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])
        release_memory()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(add, "doc_id long, fingerprint long")


def group_bits(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the columns of a bit matrix into parts of near-equal size, correlated ones together."""
    spread = bits - bits.mean(axis=0)
    norm = np.sqrt((spread**2).sum(axis=0)) + 1e-9
    alike = np.abs(spread.T @ spread) / np.outer(norm, norm)
    free, groups = set(range(bits.shape[1])), []
    for part in range(parts):
        group = [min(free)]
        free.remove(group[0])
        while free and len(group) < len(free | set(group)) / (parts - part):
            best = max(sorted(free), key=lambda b: alike[b, group].mean())
            group.append(best)
            free.remove(best)
        groups.append(sorted(group))
    return groups


def choose_parts(sample: np.ndarray, total: int, distance: int) -> list[tuple[int, int]]:
    """Parts as (bit mask, distance within the part) that find all pairs within `distance`.

    With m parts, distances that add up to distance - m + 1 suffice; -1 leaves a part out. The
    cost of a part is its candidate pairs among `total` fingerprints plus its index rows.
    """
    bits = np.unpackbits(sample.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    pairs = total * (total - 1) / 2
    best: tuple[float, list[tuple[int, int]]] = (math.inf, [])
    for m in range(2, distance + 3):
        plans: dict[int, tuple[float, list[tuple[int, int]]]] = {0: (0.0, [])}
        for group in group_bits(bits, m):
            part = bits[:, group]
            ones = part.sum(axis=1)
            apart = (ones[:, None] + ones - 2 * part @ part.T)[np.triu_indices(len(part), 1)]
            mask = sum(1 << b for b in group)
            costs = {-1: 0.0}
            for near in (0, 1):
                keys = 1 + near * len(group)
                least = keys / 2.0 ** len(group)
                share = max(least, float((apart <= near).mean()) if len(apart) else 0.0)
                costs[near] = pairs * share + 20.0 * total * keys
            merged: dict[int, tuple[float, list[tuple[int, int]]]] = {}
            for spent, (cost, chosen) in plans.items():
                for near, extra in costs.items():
                    option = (cost + extra, chosen + [(mask, near)])
                    merged[spent + near] = min(merged.get(spent + near, (math.inf, [])), option)
            plans = merged
        best = min(best, plans.get(distance - m + 1, (math.inf, [])))
    return [(mask, near) for mask, near in best[1] if near >= 0]


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def bucket_rows(prints: DataFrame, parts: list[tuple[int, int]]) -> DataFrame:
    """One row per fingerprint and key that it may share with a close one: key, rest, fingerprint, root.

    `rest` masks the bits that the key doesn't cover.
    """
    keys: list[Column] = []
    for number, (mask, near) in enumerate(parts):
        own = F.col("fingerprint").bitwiseAND(F.lit(signed(mask)))
        flips = [1 << b for b in range(BITS) if mask >> b & 1] if near else []
        for flip in (0, *flips):
            key = F.xxhash64(F.lit(number), own.bitwiseXOR(F.lit(signed(flip))))
            keys.append(F.struct(key.alias("key"), F.lit(signed(~mask & (1 << BITS) - 1)).alias("rest")))
    return prints.select(F.inline(F.array(*keys)), "fingerprint", "root")


def split_large(rows: DataFrame, distance: int) -> DataFrame:
    """Split buckets with too many fingerprints by more bits.

    Close fingerprints agree on at least one of distance + 1 shares of the remaining bits, so no
    pair is lost. Three rounds leave only fingerprints that agree on most bits.
    """
    done = None
    for level in range(3):
        large = rows.groupBy("key").count().where(F.col("count") > BUCKET).select("key", F.lit(True).alias("large"))
        large = stored(large)
        if large.isEmpty():
            break
        marked = rows.join(large, "key", "left")
        small = marked.where("large IS NULL").select(*rows.columns)
        shares = []
        for share in range(distance + 1):
            mask = sum(1 << b for b in range(BITS) if b // (distance + 1) ** level % (distance + 1) == share)
            bits = F.col("rest").bitwiseAND(F.lit(signed(mask)))
            key = F.xxhash64("key", F.lit(share), F.col("fingerprint").bitwiseAND(bits))
            shares.append(F.struct(key.alias("key"), F.col("rest").bitwiseXOR(bits).alias("rest")))
        parts = marked.where("large").select(F.inline(F.array(*shares)), "fingerprint", "root")
        done = small if done is None else done.union(small)
        rows = stored(parts)
    return rows if done is None else done.union(rows)


def near_links(prints: np.ndarray, roots: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect all fingerprints of a bucket within reach of each other: (root, roots).

    Each found fingerprint leaves the search, so a bucket of near copies takes one pass.
    """
    left = np.arange(len(prints))
    while len(left) > 1:
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= distance
            if near.any():
                yield roots[at], roots[left[near]]
                frontier.extend(left[near].tolist())
                left = left[~near]


def verified_links(rows: DataFrame, distance: int) -> DataFrame:
    """Links a, b between the roots of fingerprints that share a key and lie within `distance`."""

    def bucket_links(key: np.ndarray, prints: np.ndarray, roots: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        prints = prints.view(np.uint64)  # of signed numbers, only the magnitude's bits are counted
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        sizes = np.diff(np.append(starts, len(key)))
        found = []
        size_of = np.repeat(sizes, sizes)
        for step in range(1, 16):  # buckets of up to 16 at once, neighbours by neighbours
            near = (key[step:] == key[:-step]) & (size_of[step:] <= 16)
            near &= np.bitwise_count(prints[step:] ^ prints[:-step]) <= distance
            if near.any():
                found.append((roots[:-step][near], roots[step:][near]))
        for start, size in zip(starts[sizes > 16], sizes[sizes > 16]):
            own = slice(start, start + size)
            for root, others in near_links(prints[own], roots[own], distance):
                found.append((np.full(len(others), root), others))
        return found

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            if not held.shape[1] or held[0, 0] == held[0, -1]:
                continue
            cut = np.searchsorted(held[0], held[0, -1])  # the last bucket may go on in the next batch
            ready, held = held[:, :cut], held[:, cut:]
            for a, b in bucket_links(*np.ascontiguousarray(ready)):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
        if held.shape[1]:
            for a, b in bucket_links(*np.ascontiguousarray(held)):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    ordered = rows.select("key", "fingerprint", "root").repartition("key").sortWithinPartitions("key")
    return ordered.mapInArrow(links, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """The fingerprint and group of every document: doc_id, fingerprint (signed long), component_id.

    Fingerprints of shingles of `words` words that differ in at most `distance` bits are linked;
    component_id is the smallest doc_id reachable over links. Null, empty and blank texts have
    fingerprint 0 and link like any other. Rows with the same doc_id count as one document.
    An empty table gives an empty result.
    """
    table = stored(fingerprints(docs, words))
    prints = stored(table.groupBy("fingerprint").agg(F.min("doc_id").alias("root")))
    sample = prints.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).select("fingerprint").collect()
    parts = choose_parts(np.array([r[0] for r in sample], np.int64), prints.count(), distance)
    groups = components(verified_links(split_large(bucket_rows(prints, parts), distance), distance))
    roots = prints.join(groups, prints["root"] == groups["node"], "left")
    roots = roots.select("fingerprint", F.coalesce("component", "root").alias("component_id"))
    return table.join(roots, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_each(docs: DataFrame) -> DataFrame:
    """One row of each group of near-duplicates, that with the smallest doc_id.

    Of rows with the same doc_id one stays.
    """
    groups = near_duplicates(docs.select("doc_id", "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(first, docs["doc_id"] == first["kept_id"], "left_semi").dropDuplicates(["doc_id"])


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the `documents` table; fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(documents(spark, folder).select("doc_id", "text"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
