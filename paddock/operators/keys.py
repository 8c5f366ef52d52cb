"""Merge-key checks: NULL parts and keys shared by different rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MergeKeyError(ValueError):
    """A batch holds NULL or repeated merge keys and must not be written."""


def any_null(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def key_text(keys: Sequence[str]) -> Column:
    """Key parts as decimal text joined by ``|``, NULL written as empty."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def key_stats(df: DataFrame, keys: Sequence[str]) -> dict[str, int]:
    """Rows, rows with a NULL key part, and keys held by two or more distinct rows.

    Collapse exact repeats first where they are allowed: a merge source holding
    the same key twice, even in identical rows, is rejected.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    row = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(any_null(keys), F.col("n"))), F.lit(0)).alias("null_rows"),
        F.count_if(~any_null(keys) & (F.col("n") > 1)).alias("d"),
    ).first()
    return {"rows": row["rows"], "null_rows": row["null_rows"], "duplicate_keys": row["d"]}


def require_valid_keys(df: DataFrame, keys: Sequence[str], what: str = "batch") -> dict[str, int]:
    """Raise ``MergeKeyError`` when ``df`` has a NULL or repeated merge key."""
    stats = key_stats(df, keys)
    if stats["null_rows"] or stats["duplicate_keys"]:
        raise MergeKeyError(
            f"{what}: {stats['null_rows']} rows with a NULL key and "
            f"{stats['duplicate_keys']} keys shared by different rows in {list(keys)}"
        )
    return stats


def conflicting_scopes(df: DataFrame, keys: Sequence[str], scope: str = "file_date") -> list[str]:
    """Values of ``scope`` (drops) in which two rows share a non-NULL key.

    Pass cleaned batches (exact repeats already collapsed). The answer is one
    value per failing drop, so it is small whatever the data size.
    """
    rows = (
        df.where(~any_null(keys))
        .groupBy(scope, *keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(scope)
        .distinct()
        .collect()
    )
    return sorted(r[scope] for r in rows)


def key_problems(
    df: DataFrame, keys: Sequence[str], scope: Sequence[str] = ("file_date",)
) -> DataFrame:
    """One row per (scope, key) with a NULL part or shared by different rows.

    Columns: scope columns, ``key_text``, ``problem`` ('null_key' or
    'duplicate_key') and ``rows``, the raw rows (repeats included) involved.
    """
    scope = list(scope)
    row = F.struct(*[F.col(c) for c in df.columns])
    per_key = df.groupBy(*scope, *keys).agg(
        F.count(F.lit(1)).alias("rows"), (~F.min(row).eqNullSafe(F.max(row))).alias("_differ")
    )
    problem = F.when(any_null(keys), "null_key").when(F.col("_differ"), "duplicate_key")
    found = per_key.select(*scope, key_text(keys).alias("key_text"), problem.alias("problem"), "rows")
    # Different keys can read alike, as NULL and empty text do.
    found = found.where("problem IS NOT NULL").groupBy(*scope, "key_text", "problem")
    return found.agg(F.sum("rows").alias("rows"))
