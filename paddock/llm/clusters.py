"""Clusters of vectors around centroids, with exact whole-number arithmetic on bit planes.

Vectors have 64 whole-number components. Bit p of all of them makes plane p, one unsigned 64-bit
number, and the last plane is that of the signs. The inner product of two vectors is then the sum
of 2**(p + q) times the ones that plane p of one and plane q of the other share, so distances are
exact, and a vector takes a few numbers instead of 64.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import documents, stored

SIZE = 64
#: Bits of a component besides its sign. Squared distances of larger ones would not fit 64 bits.
MOST_BITS = 27
#: Vectors compared with all centroids at once.
BLOCK = 4096


def to_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """The bit planes of rows of whole numbers, the signs last."""
    places = np.arange(bits + 1, dtype=np.int64)
    ones = (values[:, None, :] >> places[:, None] & 1).astype(np.uint8)
    return np.packbits(ones, axis=2, bitorder="little").view("<u8").reshape(len(values), bits + 1)


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The whole numbers behind rows of bit planes."""
    bytes_ = np.ascontiguousarray(planes).view(np.uint8).reshape(*planes.shape, 8)
    ones = np.unpackbits(bytes_, axis=2, bitorder="little").astype(np.int64)
    return np.einsum("p,npc->nc", weights(planes.shape[1]), ones)


def weights(planes: int) -> np.ndarray:
    found = 1 << np.arange(planes, dtype=np.int64)
    found[-1] *= -1
    return found


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows of `left` with all rows of `right`, or row by row if shaped so."""
    total = np.int64(0)
    for p, up in enumerate(weights(left.shape[-1])):
        for q, down in enumerate(weights(right.shape[-1])):
            total = total + up * down * np.bitwise_count(left[..., p] & right[..., q]).astype(np.int64)
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row, the first of equally near ones, and its squared distance."""
    apart = products(centroids, centroids) - 2 * products(planes[:, None], centroids[None])
    cluster = apart.argmin(axis=1)
    return cluster, apart[np.arange(len(planes)), cluster] + products(planes, planes)


def plane_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches in blocks, with the bit planes of their last column."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            flat = part.column(part.num_columns - 1).flatten().to_numpy().view(np.uint64)
            yield part, flat.reshape(part.num_rows, -1)


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """The usable vectors as bit planes: vec_id, planes."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select(F.col("vec_id").cast("long"), values.alias("values")).where((F.size(values) == SIZE) & finite)
    ends = kept.select(F.array_max("values").alias("high"), F.array_min("values").alias("low")).agg(F.max("high"), F.min("low")).first()
    bits = max(int(np.floor(scale * (end or 0.0))).bit_length() for end in ends)
    if bits > MOST_BITS:
        raise ValueError(f"components must stay below {2**MOST_BITS // scale}; scale the vectors down")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy().reshape(-1, SIZE)
            planes = to_planes(np.floor(scale * values).astype(np.int64), bits)
            ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * (bits + 1))
            lists = pa.ListArray.from_arrays(ends, pa.array(planes.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["vec_id", "planes"])

    return stored(kept.mapInArrow(pack, "vec_id long, planes array<long>"))


def clusters(vectors: DataFrame, first: Column, k: int = 40, rounds: int = 5, scale: int = 256) -> tuple[DataFrame, DataFrame]:
    """Each vector's nearest centroid, and the centroids.

    Takes vec_id and embedding. Components count as floor(scale * x). The centroids start as the k
    vectors for which `first`, an expression on vec_id, is smallest; equal values are ordered by
    the vectors, and null comes last. In each round every vector goes to the nearest centroid by
    Euclidean distance, the smaller number if two are equally near; then each centroid moves to the
    mean of its vectors, rounded down, or stays if it has none.

    Returns (vec_id, cluster, distance) and (cluster, centroid, size, inertia): distances are
    squared, and inertia is their sum over a cluster. Vectors that are null, have other than 64
    components, or hold null or non-finite ones take no part. Repeated rows count each. With fewer
    than k vectors there are fewer centroids; with none, both tables are empty.
    """
    spark = vectors.sparkSession
    planes = whole_vectors(vectors, scale)
    chosen = stored(planes.orderBy(first.asc_nulls_last(), "planes").limit(k).select(first.alias("first"), "planes"))
    start = chosen.orderBy(F.col("first").asc_nulls_last(), "planes").collect()  # k rows
    if not start:
        nothing = spark.createDataFrame([], "cluster int, centroid array<long>, size long, inertia long")
        return planes.selectExpr("vec_id", "0 AS cluster", "0L AS distance"), nothing
    bits = len(start[0].planes) - 1
    centroids = from_planes(np.array([row.planes for row in start], np.int64).view(np.uint64))

    for _ in range(rounds):
        about = to_planes(centroids, bits)

        def add(batches: Iterator[pa.RecordBatch], about: np.ndarray = about) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(about), SIZE + 1), np.int64)
            for _, rows in plane_rows(batches):
                cluster = nearest(rows, about)[0]
                order = np.argsort(cluster, kind="stable")
                found, starts, counts = np.unique(cluster[order], return_index=True, return_counts=True)
                sums[found, :SIZE] += np.add.reduceat(from_planes(rows[order]), starts)
                sums[found, SIZE] += counts
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(about))), pa.array(sums.tolist())], ["cluster", "sums"])

        parts = planes.select("planes").mapInArrow(add, "cluster long, sums array<long>")
        sums = parts.groupBy("cluster").agg(F.array(*(F.sum(F.col("sums")[i]) for i in range(SIZE + 1))).alias("sums"))
        for cluster, (*total, count) in sums.collect():  # k rows
            if count:
                centroids[cluster] = [value // count for value in total]

    about = to_planes(centroids, bits)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in plane_rows(batches):
            cluster, distance = nearest(rows, about)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = stored(planes.mapInArrow(assign, "vec_id long, cluster int, distance long"))
    centres = spark.createDataFrame([(i, c) for i, c in enumerate(centroids.tolist())], "cluster int, centroid array<long>")
    sizes = assigned.groupBy("cluster").agg(F.count("*").alias("size"), F.sum("distance").alias("inertia"))
    return assigned, centres.join(sizes, "cluster", "left").na.fill(0, ["size", "inertia"])


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """40 clusters of the `embeddings` table, started from vectors drawn by a hash of their ids."""
    draw = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    assigned, centres = clusters(documents(spark, folder, "embeddings"), draw)
    rows = centres.select("cluster", "inertia", "centroid").collect()  # one per centroid
    total = sum(row.inertia for row in rows)
    about = [(r.cluster, r.inertia, total, hashlib.sha256(",".join(map(str, r.centroid)).encode()).hexdigest()) for r in rows]
    table = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
