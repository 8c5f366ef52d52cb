"""Competition ranks and top-k with ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], name: str
) -> DataFrame:
    """Add a competition rank (ties share a rank and leave a gap) as INT column ``name``.

    An empty ``partition_by`` ranks globally; use it only on aggregated input
    (one row per driver or team), since a global window runs in one task.
    """
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(name, F.rank().over(window).cast("int"))


def top_k(
    df: DataFrame,
    order_by: Sequence[Column],
    k: int,
    name: str = "rank",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Rows whose competition rank is at most ``k``; ties at the cut add rows.

    Filtering on the rank lets Spark insert a per-partition group limit before
    the final window, so only candidate rows reach it.
    """
    return with_rank(df, partition_by, order_by, name).where(F.col(name) <= k)
