"""Exact top-k search by inner product, reading sorted lists without random access.

Candidates are taken in blocks. In a block every component has its sorted list of candidates,
which is read from the end that adds most to a query's score, all lists equally deep. What has
been read gives each candidate a lower and an upper bound of its score. Reading stops when only
few candidates can still reach the k best, or when all lists are read; the scores of those left
are then resolved. All queries of a batch are advanced together with matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.tables import documents

#: Queries searched in one pass over the candidates: about 1 MB is sent to every task.
QUERIES_AT_ONCE = 1024
#: Candidates whose lists are sorted together.
BLOCK = 2048
#: Shares of the lists after which the bounds are compared.
DEPTHS = (0.375, 0.5, 0.625, 1.0)
SCALE = 1024


def whole_numbers(vectors: list) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Scaled and rounded-down vectors by their length: (rows, matrix). Null or not finite: left out."""
    found: dict[int, tuple[list, list]] = {}
    for row, vector in enumerate(vectors):
        if vector is not None and None not in vector:
            rows, values = found.setdefault(len(vector), ([], []))
            rows.append(row)
            values.append(vector)
    out = {}
    for size, (rows, values) in found.items():
        matrix = np.array(values, np.float64).reshape(len(rows), size)
        finite = np.isfinite(matrix).all(axis=1)
        out[size] = np.array(rows)[finite], np.floor(SCALE * matrix[finite])
    return out


def search_block(
    candidates: np.ndarray, own: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Candidates that may be among the k best: (query, candidate, score).

    `own` marks pairs that don't count. `least` is the score that each query has k times already.
    """
    n, up, down = len(candidates), np.maximum(queries, 0).T, np.minimum(queries, 0).T
    order = np.argsort(candidates, axis=0, kind="stable")
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.arange(n)[:, None], axis=0)
    ascending = np.take_along_axis(candidates, order, axis=0)
    for depth in DEPTHS:
        read = int(np.ceil(depth * n))
        top, bottom = (place >= n - read).astype(float), (place < read).astype(float)
        score = (candidates * top) @ up + (candidates * bottom) @ down
        if read < n:
            # What lists not read so far can add to a score: from the last value read to the other end.
            most = up * ascending[n - read][:, None], down * ascending[read - 1][:, None]
            fewest = up * ascending[0][:, None], down * ascending[-1][:, None]
            upper = score + (1 - top) @ most[0] + (1 - bottom) @ most[1]
            lower = score + (1 - top) @ fewest[0] + (1 - bottom) @ fewest[1]
        else:
            upper = lower = score
        lower = np.where(own, -np.inf, lower)
        if n > k:
            least = np.maximum(least, np.partition(lower, n - k, axis=0)[n - k])
        open_pairs = (upper >= least) & ~own
        if read == n or open_pairs.sum() <= 0.02 * open_pairs.size + k * len(queries):
            break
    candidate, query = np.nonzero(open_pairs)
    if read < n:
        exact = np.empty(len(candidate))
        for at in range(0, len(candidate), 100_000):
            part = slice(at, at + 100_000)
            exact[part] = np.einsum("ij,ij->i", candidates[candidate[part]], queries[query[part]])
    else:
        exact = score[candidate, query]
    return query, candidate, exact


def best_k(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best of each query: highest score, then smallest id."""
    order = np.lexsort((ids, -score, query))
    ranked = query[order]
    first = np.searchsorted(ranked, ranked)
    return order[np.arange(len(order)) - first < k]


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k candidates with the highest inner product for each query: query_id, rank, vec_id, score.

    Components count as floor(1024 * x). Takes vec_id and embedding; `is_query` selects the
    queries, all rows are candidates but those with the query's own vec_id. Equal scores rank by
    vec_id. Vectors that are null or hold null or non-finite components take no part, and only
    vectors of equal length meet. Repeated rows are candidates of their own; of query rows with
    the same vec_id one counts. With fewer than k candidates all are returned.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    queries = vectors.where(is_query).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    batches = -(-queries.count() // QUERIES_AT_ONCE)
    numbered = queries.withColumn("batch", F.pmod(F.xxhash64("vec_id"), F.lit(max(batches, 1))))
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    for number in range(batches):
        rows = numbered.where(F.col("batch") == number).orderBy("vec_id").toPandas()
        ids = rows["vec_id"].to_numpy()
        asked = {n: (ids[at], matrix) for n, (at, matrix) in whole_numbers(rows["embedding"].tolist()).items()}

        def search(parts: Iterator[pa.RecordBatch], asked: dict = asked) -> Iterator[pa.RecordBatch]:
            best = {n: [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)] for n in asked}
            for part in parts:
                for at in range(0, part.num_rows, BLOCK):
                    block = part.slice(at, BLOCK)
                    vec_ids = block.column(0).to_numpy(zero_copy_only=False)
                    for size, (place, matrix) in whole_numbers(block.column(1).to_pylist()).items():
                        if size not in asked or not len(place):
                            continue
                        query_ids, query_matrix = asked[size]
                        kept = best[size]
                        count = np.bincount(kept[0], minlength=len(query_ids))
                        least = np.full(len(query_ids), np.inf)
                        np.minimum.at(least, kept[0], kept[2])
                        least[count < k] = -np.inf
                        own = vec_ids[place][:, None] == query_ids
                        query, candidate, score = search_block(matrix, own, query_matrix, least, k)
                        pooled = [np.concatenate(x) for x in zip(kept, (query, vec_ids[place][candidate], score))]
                        top = best_k(*pooled, k)
                        best[size] = [x[top] for x in pooled]
            for size, (query, vec_id, score) in best.items():
                columns = [asked[size][0][query], vec_id, score.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

        found = found.union(vectors.mapInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best matches of every hundredth vector of the `embeddings` table."""
    return top_k(documents(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
