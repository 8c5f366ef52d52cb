"""The lake's tables as they stand after every drop, computed straight from the
raw drops in one pass instead of replaying the drops one by one.

Replaying N drops through keyed upserts ends in a simple state: per key, the
row of the newest drop that delivered it (``latest_per_key``). A selective
merge ends in first-drop values for the columns it never updates and last-drop
values for the others (``first_and_last_per_key``). Dimension snapshots are the
newest drop's rows. Analytics read these views, so a question about "the
current results" costs one scan and one shuffle, not a replay with writes.

A drop of results or qualifying whose cleaned rows share a merge key is rejected
whole by the loader; the same drops are left out here, so both paths agree.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import clock
from paddock.operators.keys import any_null, conflicting_scopes
from paddock.operators.merge import first_and_last_per_key, latest_per_key
from paddock.operators.storage import LAYOUTS
from paddock.plans import marts
from paddock.plans.ingest import CONFLICTS_SET_ASIDE, DATA_SOURCE, clean
from paddock.sources.readers import RawSource


def accepted(
    batches: DataFrame, keys: list[str] | tuple[str, ...], scope: str = "file_date",
    reject_null: bool = False,
) -> DataFrame:
    """Rows of the drops a keyed load accepts: drops in which two rows share a key
    (or, with ``reject_null``, a key part is NULL) are left out whole.

    The rejected drops are found inside the same plan; they are at most one row
    per drop, so that side is broadcast.
    """
    keys = list(keys)
    clash = (
        batches.where(~any_null(keys))
        .groupBy(scope, *keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(scope)
    )
    if reject_null:
        clash = clash.unionByName(batches.where(any_null(keys)).select(scope))
    kept = batches.join(F.broadcast(clash.distinct()), scope, "left_anti")
    return kept.select(*batches.columns)


class FeedState:
    """Current tables derived from a raw source; every method returns a lazy DataFrame."""

    def __init__(
        self,
        spark: SparkSession,
        source: RawSource,
        now: dt.datetime | None = None,
        data_source: str = DATA_SOURCE,
    ):
        self.spark = spark
        self.source = source
        self.now = clock(now)
        self.data_source = data_source
        self._failed: dict[str, list[str]] = {}

    # ------------------------------------------------------------ drop lists
    @cached_property
    def drops(self) -> list[str]:
        """Every drop date in the feed, oldest first."""
        return self.source.drops()

    def dataset_drops(self, dataset: str) -> list[str]:
        return self.source.drops(dataset)

    def newest(self, dataset: str, as_of: str | None = None) -> str | None:
        dates = [d for d in self.dataset_drops(dataset) if as_of is None or d <= as_of]
        return dates[-1] if dates else None

    # ------------------------------------------------------------ dimensions
    def snapshot(self, dataset: str, as_of: str | None = None) -> DataFrame:
        """The processed dimension as loaded from the newest drop up to ``as_of``."""
        date = self.newest(dataset, as_of)
        raw = self.source.read(dataset, date if date is not None else "")
        return clean(dataset, raw, now=self.now, data_source=self.data_source)

    def snapshots_by_drop(self, dataset: str) -> DataFrame:
        """Dimension rows tagged ``as_of`` with every drop they are current for.

        The tag table has one row per drop (a bounded, tiny side), so joining it
        replicates each snapshot once per drop that uses it.
        """
        own = self.dataset_drops(dataset)
        pairs = []
        for d in self.drops:
            snap = [s for s in own if s <= d]
            if snap:
                pairs.append((snap[-1], d))
        tags = self.spark.createDataFrame(pairs, "_snap string, as_of string")
        raw = self.source.read(dataset).join(
            F.broadcast(tags), F.col("file_date") == F.col("_snap")
        )
        return clean(dataset, raw, now=self.now, extra=["as_of"], data_source=self.data_source)

    def _remember(self, key: str, compute):
        """Memoize a drop-level fact derived from several datasets."""
        remember = getattr(self.source, "remember", None)
        return remember(key, None, compute) if remember else compute()

    # ----------------------------------------------------------------- facts
    def failed_drops(self, dataset: str) -> list[str]:
        """Drops the loader rejects because two different cleaned rows share a key.

        A short list (at most one entry per drop), found with one job and
        remembered for as long as the raw files stay the same. Laps and pit stops
        lose only the rows of such keys, so none of their drops is rejected.
        """
        if dataset in CONFLICTS_SET_ASIDE:
            return []
        if dataset not in self._failed:

            def scan() -> list[str]:
                batches = clean(dataset, self.source.read(dataset), now=self.now)
                return conflicting_scopes(batches.drop("ingestion_date"), LAYOUTS[dataset].keys)

            remember = getattr(self.source, "remember", None)
            self._failed[dataset] = (
                remember("failed_drops", dataset, scan) if remember else scan()
            )
        return self._failed[dataset]

    def fact_batches(self, dataset: str) -> DataFrame:
        """Cleaned rows of every accepted drop, tagged by ``file_date``."""
        failed = self.failed_drops(dataset)
        raw = self.source.read(dataset)
        if failed:
            raw = raw.where(~F.col("file_date").isin(failed))
        return clean(dataset, raw, now=self.now)

    def fact(self, dataset: str) -> DataFrame:
        """The processed fact table after upserting every drop in date order."""
        return latest_per_key(self.fact_batches(dataset), LAYOUTS[dataset].keys)

    # ----------------------------------------------------------------- marts
    def race_results(self) -> DataFrame:
        return marts.race_results(
            self.fact("results"),
            self.snapshot("races"),
            self.snapshot("circuits"),
            self.snapshot("drivers"),
            self.snapshot("constructors"),
            self.now,
        )

    def driver_standings(self) -> DataFrame:
        return marts.driver_standings(self.race_results())

    def constructor_standings(self) -> DataFrame:
        return marts.constructor_standings(self.race_results())

    def scored_batches(self) -> DataFrame:
        """``calculated_results`` of every drop, each with the dimensions as of it."""
        results = self.fact_batches("results").withColumn("as_of", F.col("file_date"))
        drivers, constructors, races = (
            self.snapshots_by_drop(d) for d in ("drivers", "constructors", "races")
        )
        # Each drop's results meet that drop's dimensions: the drop date is part
        # of every join key.
        return marts.calculated_results(
            results, drivers, constructors, races, extra_keys=["as_of"]
        )

    def scored_batch(self, file_date: str) -> DataFrame:
        """``calculated_results`` of one drop: the results it delivered (if the
        drop was accepted) with the newest dimensions up to it."""
        results = self.fact_batches("results").where(F.col("file_date") == F.lit(file_date))
        return marts.calculated_results(
            results,
            self.snapshot("drivers", file_date),
            self.snapshot("constructors", file_date),
            self.snapshot("races", file_date),
        ).drop("file_date")

    def scored_counts(self) -> DataFrame:
        """Per drop: scores staged from it and scored-table rows right after merging it.

        ``target_rows`` is the number of keys first inserted by that drop or an
        earlier accepted one; a running sum over the (few) drops.
        """
        batches = self.scored_batches()
        staged = batches.groupBy("file_date").agg(F.count(F.lit(1)).alias("staged_rows"))
        kept = accepted(batches, ["driver_id", "race_id"])
        firsts = kept.groupBy("driver_id", "race_id").agg(F.min("file_date").alias("first"))
        new = firsts.groupBy(F.col("first").alias("file_date")).agg(
            F.count(F.lit(1)).alias("new_keys")
        )
        drops = self.spark.createDataFrame([(d,) for d in self.drops], "file_date string")
        order = Window.orderBy("file_date").rowsBetween(Window.unboundedPreceding, 0)
        out = (
            drops.join(staged, "file_date", "left")
            .join(new, "file_date", "left")
            .fillna(0, ["staged_rows", "new_keys"])
            .withColumn("target_rows", F.sum("new_keys").over(order))
        )
        return out.select(
            "file_date",
            F.col("staged_rows").cast("long"),
            F.col("target_rows").cast("long"),
            F.col("new_keys").cast("long").alias("inserted"),
            (F.col("staged_rows") - F.col("new_keys")).cast("long").alias("matched"),
        ).orderBy("file_date")

    def race_results_batches(self) -> DataFrame:
        """race_results rows built from each accepted drop's results with that
        drop's dimensions, tagged by ``result_file_date``."""
        results = self.fact_batches("results").withColumn("as_of", F.col("file_date"))
        dims = {d: self.snapshots_by_drop(d) for d in ("races", "circuits", "drivers", "constructors")}
        r = results.alias("r")
        ra = dims["races"].alias("ra")
        c = dims["circuits"].alias("c")
        d = dims["drivers"].alias("d")
        co = dims["constructors"].alias("co")
        joined = (
            r.join(ra, (F.col("r.race_id") == F.col("ra.race_id")) & (F.col("r.as_of") == F.col("ra.as_of")))
            .join(c, (F.col("ra.circuit_id") == F.col("c.circuit_id")) & (F.col("r.as_of") == F.col("c.as_of")))
            .join(d, (F.col("r.driver_id") == F.col("d.driver_id")) & (F.col("r.as_of") == F.col("d.as_of")))
            .join(
                co,
                (F.col("r.constructor_id") == F.col("co.constructor_id"))
                & (F.col("r.as_of") == F.col("co.as_of")),
            )
        )
        return marts.race_results_columns(joined, self.now)

    def race_results_table(self, as_of: str | None = None) -> DataFrame:
        """The race_results table kept by drop-by-drop upserts keyed by
        (driver_name, result_race_id), as it stands after drop ``as_of``.

        A drop whose rows break that key (NULL or repeated) is rejected whole.
        """
        batches = self.race_results_batches()
        if as_of is not None:
            batches = batches.where(F.col("result_file_date") <= F.lit(as_of))
        keys = ["driver_name", "result_race_id"]
        kept = accepted(batches, keys, scope="result_file_date", reject_null=True)
        return latest_per_key(kept, keys, "result_file_date")

    def scored(self) -> DataFrame:
        """The scored table after merging every drop's scores in date order.

        An insert sets every column; a match rewrites position, points and
        calculated_points and stamps ``updated_date``. A drop whose scores repeat
        a (driver_id, race_id) key is rejected by the loader and skipped here.
        """
        batches = self.scored_batches()
        failed = self._remember(
            "scored_failed", lambda: conflicting_scopes(batches, ["driver_id", "race_id"])
        )
        if failed:
            batches = batches.where(~F.col("file_date").isin(failed))
        state = first_and_last_per_key(
            batches,
            ["driver_id", "race_id"],
            ["race_year", "team_name", "driver_name"],
            ["position", "points", "calculated_points"],
        )
        stamp = F.lit(self.now).cast("timestamp")
        return state.select(
            "race_year",
            "team_name",
            "driver_id",
            "driver_name",
            "race_id",
            "position",
            "points",
            "calculated_points",
            stamp.alias("created_date"),
            F.when(F.col("_batches") > 1, stamp).cast("timestamp").alias("updated_date"),
        )
