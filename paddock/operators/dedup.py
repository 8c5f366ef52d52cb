"""Deduplication operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def mark_lowest(df: DataFrame, group_cols: Sequence[str], order_col: str) -> DataFrame:
    """Add ``_is_lowest``, whether a row holds its group's smallest ``order_col``, and
    ``_is_repeat``, whether an identical row comes before it.

    NULLs in ``group_cols`` group together. One sort by group serves both.
    """
    rest = [c for c in df.columns if c != order_col and c not in group_cols]
    group = Window.partitionBy(*group_cols)
    row = F.struct(*df.columns)
    same = F.lag(row).over(group.orderBy(order_col, *rest)).eqNullSafe(row)
    marked = df.withColumn("_is_repeat", same)
    return marked.withColumn("_is_lowest", F.col(order_col).eqNullSafe(F.min(order_col).over(group)))


def keep_lowest(df: DataFrame, group_cols: Sequence[str], order_col: str) -> DataFrame:
    """Keep, per group, the rows holding the smallest ``order_col``; exact repeats count once.

    NULLs in ``group_cols`` group together. Rows whose ``order_col`` is NULL never
    survive, so reject NULL keys before calling this.
    """
    marked = mark_lowest(df.where(F.col(order_col).isNotNull()), group_cols, order_col)
    return marked.where("_is_lowest AND NOT _is_repeat").select(*df.columns)
