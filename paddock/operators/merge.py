"""Pure merge operators: the row-level meaning of an upsert, without storage.

``upsert_rows`` and ``merge_selective`` describe one merge of a batch into a
target. ``latest_per_key`` and ``first_and_last_per_key`` give the final state
of a whole sequence of such merges in one pass, which is how analytics read
"the table after every drop" without replaying the drops one by one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def upsert_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows replace target rows with the same key; other target rows stay.

    Keys must be unique in ``source`` (see ``operators.keys``); NULL matches NULL.
    """
    new = source.select(*(F.col(k).alias(f"_new_{k}") for k in keys))
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys))
    keep = target.join(new, same, "left_anti")
    return keep.unionByName(source.select(*target.columns))


def merge_selective(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: Mapping[str, Column],
    insert: Mapping[str, Column],
) -> DataFrame:
    """A MERGE with explicit update and insert clauses.

    Matched rows take ``update[c]`` for the listed columns and keep the others;
    unmatched source rows are inserted with ``insert[c]`` (NULL when absent);
    unmatched target rows stay. Expressions refer to the sides as ``t.<col>``
    and ``s.<col>``. Presence flags, not ``coalesce``, decide the branch, so an
    update that sets a value to NULL is kept.
    """
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s = source.withColumn("_in_s", F.lit(True)).alias("s")
    cond = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]
    joined = t.join(s, cond, "full_outer")
    matched = F.col("t._in_t").isNotNull() & F.col("s._in_s").isNotNull()
    only_s = F.col("t._in_t").isNull()
    out = []
    for c in target.columns:
        tc = F.col(f"t.{c}")
        expr = (
            F.when(matched, update.get(c, tc))
            .when(only_s, insert.get(c, F.lit(None)).cast(target.schema[c].dataType))
            .otherwise(tc)
        )
        out.append(expr.cast(target.schema[c].dataType).alias(c))
    return joined.select(*out)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str = "file_date") -> DataFrame:
    """The row with the greatest ``order_col`` per key: the state after upserting
    every batch in ``order_col`` order. One shuffle on the key."""
    last = F.max(order_col).over(Window.partitionBy(*keys))
    return df.withColumn("_last", last).where(F.col(order_col) == F.col("_last")).drop("_last")


def first_and_last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    first_cols: Sequence[str],
    last_cols: Sequence[str],
    order_col: str = "file_date",
) -> DataFrame:
    """Per key: ``first_cols`` from the earliest batch, ``last_cols`` from the latest,
    plus ``_batches`` (how many batches held the key), ``_first`` and ``_last``.

    This is the final state of a selective merge replayed batch by batch, where an
    insert sets every column and a match rewrites only ``last_cols``. Computed as
    one aggregation with ``min_by``/``max_by``.
    """
    aggs = [F.min_by(F.col(c), F.col(order_col)).alias(c) for c in first_cols]
    aggs += [F.max_by(F.col(c), F.col(order_col)).alias(c) for c in last_cols]
    aggs += [
        F.count(F.lit(1)).alias("_batches"),
        F.min(order_col).alias("_first"),
        F.max(order_col).alias("_last"),
    ]
    return df.groupBy(*keys).agg(*aggs)


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate (such as a grand total) to every row.

    ``totals`` must be a global aggregate (exactly one row); it is broadcast and
    matched on a constant key, so the plan is a hash join against one row.
    """
    one = F.broadcast(totals.withColumn("_one", F.lit(0)))
    return df.withColumn("_one", F.lit(0)).join(one, "_one").drop("_one")
