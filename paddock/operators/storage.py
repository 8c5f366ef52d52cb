"""Table storage for the lake: snapshot overwrites, keyed upserts and selective
merges on plain Parquet, staged so that an interrupted write can be redone.

Every write goes through two steps:

1. **stage** - the rows the table must hold in the partitions being written are
   computed once and written to ``<root>/_staging/<table>/<tag>/``;
2. **commit** - the staged partitions take the places of the table's, whose old
   files are kept in the staging folder; a table without partitions is written anew.

A journal of marker files (``<root>/_journal/<table>/<tag>/<phase>``) records
``staged``, ``committed`` or ``rejected`` per table and tag (the drop date). A restarted replay redoes a staged-but-uncommitted write
from the staged copy, so no partition is left half written and no drop is
applied twice. Assumes one writer per lake.

A batch that is small next to its table waits as staged, and reads lay it over the table's
files. ``settle`` brings all waiting batches of a table into its partitions at once, so a
small drop with rows of many races doesn't write the table anew.

Partitioned fact tables are partitioned by a bucket of race ids, a function of
the merge key, so a merge only has to read and rewrite the buckets
its batch touches.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from paddock.operators import files
from paddock.operators.keys import MergeKeyError, any_null
from paddock.operators.merge import latest_per_key, merge_selective, upsert_rows
from paddock.sources.schemas import TABLE_SCHEMAS

BUCKET = "race_bucket"

#: Partitions of a race-keyed table, at most, unless the lake's width is chosen.
MOST_BUCKETS = 64

#: A batch waits if its table has this many times its rows, and if fewer batches than this wait.
WAITING = 8


@dataclass(frozen=True)
class Layout:
    """Where a table lives and how it is keyed and partitioned."""

    layer: str
    keys: tuple[str, ...] = ()
    partition: str | None = None  # a table column, or BUCKET
    bucket_of: str | None = None  # the column BUCKET is derived from
    null_keys: tuple[str, ...] = ()  # key parts that may hold NULL


LAYOUTS: dict[str, Layout] = {
    "circuits": Layout("processed"),
    "races": Layout("processed"),
    "constructors": Layout("processed"),
    "drivers": Layout("processed"),
    "results": Layout("processed", ("result_id", "race_id"), BUCKET, "race_id"),
    "pit_stops": Layout("processed", ("race_id", "driver_id", "stop"), BUCKET, "race_id"),
    "lap_times": Layout("processed", ("race_id", "driver_id", "lap"), BUCKET, "race_id"),
    "qualifying": Layout("processed", ("qualify_id", "race_id"), BUCKET, "race_id"),
    "race_results": Layout(
        "presentation", ("driver_name", "result_race_id"), BUCKET, "result_race_id"
    ),
    "driver_standings": Layout("presentation", ("driver_name", "race_year"), "race_year"),
    "constructors_standings": Layout(
        "presentation", ("team", "race_year"), "race_year", null_keys=("team",)
    ),
    "calculated_race_results": Layout(
        "presentation", ("driver_id", "race_id"), BUCKET, "race_id"
    ),
    "driver_history": Layout("history", ("driver_id", "valid_from"), BUCKET, "driver_id"),
    # Tables kept by the streaming jobs.
    "lap_leaders": Layout(
        "live", ("race_id", "lap", "driver_id"), BUCKET, "race_id", null_keys=("lap",)
    ),
    "stop_log": Layout(
        "live", ("race_id", "driver_id", "stop"), BUCKET, "race_id", null_keys=("stop",)
    ),
    "stop_bursts": Layout(
        "live", ("race_id", "late", "first_stop", "driver_id"), BUCKET, "race_id", null_keys=("driver_id",)
    ),
    "pit_stop_counts": Layout(
        "live", ("race_id", "constructor_id"), BUCKET, "race_id", null_keys=("constructor_id",)
    ),
    "lap_log": Layout("live", ("race_id", "driver_id", "lap"), BUCKET, "race_id"),
    "race_progress": Layout("live", ("race_id", "driver_id"), BUCKET, "race_id"),
    "race_first_drop": Layout("live", ("race_id",), BUCKET, "race_id"),
    "late_data": Layout("live", ("dataset", "race_id", "file_date"), BUCKET, "race_id"),
}


@dataclass
class WriteStats:
    table: str
    tag: str
    rows_in: int = 0
    rows_written: int = 0
    extra: dict = field(default_factory=dict)


class Lake:
    """The processed and presentation layers under one root folder.

    ``bucket_width`` is the number of consecutive race ids per partition of the
    race-keyed tables; size it so a bucket holds a few hundred MB at the target
    scale. By default, runs of ids are dealt in turn to ``MOST_BUCKETS`` partitions, so
    the number of files doesn't grow with the races. The runs have 64 ids, or more if
    ``races`` says that the ids span more: then each partition holds neighbouring
    races, and a drop of new races touches few partitions.
    A new lake stores it; opening the lake with another width raises ``ValueError``,
    as rows would be looked for in the wrong partitions.

    With ``database``, every write also brings the catalog table ``<database>.<table>`` up to
    date: its first write creates the table anew, later ones add their new partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        bucket_width: int | None = None,
        database: str | None = None,
        races: int = 0,
    ):
        self.spark = spark
        self.database = database
        self._registered: set[str] = set()
        self._stored_rows: dict[str, int] = {}
        self.root = root.rstrip("/")
        marker = f"{self.root}/_bucket_width"
        stored = files.read_text(spark, marker)
        if not stored:
            stored = str(bucket_width) if bucket_width else f"{max(64, -(-races // MOST_BUCKETS))} {MOST_BUCKETS}"
            files.touch(spark, marker, stored)
        width, *most = map(int, stored.split())
        if bucket_width not in (None, width):
            raise ValueError(f"{self.root} has {width} race ids per partition, not {bucket_width}")
        self.bucket_width = width
        self.buckets = most[0] if most else None  # None: as many as the ids need
        self._journal: set[tuple[str, str, str]] | None = None

    @classmethod
    def current(cls, spark: SparkSession, root: str) -> Lake:
        """The lake that was last made current under ``root``, or the one at ``root`` itself."""
        build = files.read_text(spark, f"{root.rstrip('/')}/_current")
        return cls(spark, f"{root.rstrip('/')}/{build}".rstrip("/"))

    def make_current(self, root: str, build: str) -> None:
        """From now on ``current(spark, root)`` opens this lake, which lies in ``<root>/<build>``."""
        files.touch(self.spark, f"{root}/_current", build)

    # ------------------------------------------------------------------ paths
    def path(self, table: str) -> str:
        return f"{self.root}/{LAYOUTS[table].layer}/{table}"

    def staging(self, table: str, tag: str, part: str) -> str:
        return f"{self.root}/_staging/{table}/{tag}/{part}"

    def _stored_schema(self, table: str) -> StructType:
        schema = TABLE_SCHEMAS[table]
        if LAYOUTS[table].partition == BUCKET:
            schema = StructType(list(schema.fields) + [StructField(BUCKET, LongType(), True)])
        return schema

    def with_partition(self, table: str, df: DataFrame) -> DataFrame:
        """Add the physical bucket column a partitioned table is written with."""
        layout = LAYOUTS[table]
        if layout.partition == BUCKET:
            bucket = F.expr(f"{layout.bucket_of} div {self.bucket_width}")
            df = df.withColumn(BUCKET, F.pmod(bucket, F.lit(self.buckets).cast("long")) if self.buckets else bucket)
        return df

    # ------------------------------------------------------------------ reads
    def exists(self, table: str) -> bool:
        return files.exists(self.spark, self.path(table))

    def read(self, table: str, keep_partition: bool = False) -> DataFrame:
        """The table with its declared columns and order (the bucket column hidden).

        A table that has never been written reads as empty.
        """
        schema = self._stored_schema(table)
        if not self.exists(table):
            df = self.spark.createDataFrame([], schema)
        else:
            df = self._with_waiting(table, self.spark.read.schema(schema).parquet(self.path(table)))
        cols = schema.fieldNames() if keep_partition else TABLE_SCHEMAS[table].fieldNames()
        return df.select(*cols)

    def _read_staged(self, table: str, tag: str, part: str) -> DataFrame:
        return self.spark.read.schema(self._stored_schema(table)).parquet(
            self.staging(table, tag, part)
        )

    def _match_on(self, table: str) -> list[str]:
        """The merge key and the partition: a function of the key, so matching on it too changes
        nothing but lets both sides share the partitioning."""
        layout = LAYOUTS[table]
        return list(dict.fromkeys([*layout.keys, layout.partition]))

    # ---------------------------------------------------------------- waiting
    def waiting(self, table: str) -> list[str]:
        """Tags of the committed batches that are not in the table's partitions yet, oldest first."""
        phases: dict[str, list[str]] = {}
        for path in files.glob(self.spark, f"{self._journal_path()}/{table}/*/*"):
            tag, phase = path.rstrip("/").split("/")[-2:]
            phases.setdefault(tag, []).append(phase)
        found = []
        for tag, known in phases.items():
            places = [p for p in known if p.startswith("waiting-")]
            if places and "committed" in known and "settled" not in known:
                found.append((max(places), tag))
        return [tag for _, tag in sorted(found)]

    def batch(self, table: str, tags: list[str]) -> DataFrame:
        """The newest row per key of some waiting batches."""
        schema = StructType([*self._stored_schema(table).fields, StructField("_place", LongType())])
        rows = self.spark.read.schema(schema).parquet(*[self.staging(table, tag, "batch") for tag in tags])
        return latest_per_key(rows, self._match_on(table), "_place").drop("_place")

    def _with_waiting(self, table: str, stored: DataFrame, partitions: list | None = None) -> DataFrame:
        """Stored rows, of some partitions or all, with the waiting batches upserted into them."""
        tags = self.waiting(table)
        if not tags:
            return stored
        rows = self.batch(table, tags)
        if partitions is not None:
            part = F.col(LAYOUTS[table].partition)
            rows = rows.where(part.isin([p for p in partitions if p is not None]) | (part.isNull() & F.lit(None in partitions)))
        return upsert_rows(stored, rows, self._match_on(table))

    def _may_wait(self, table: str, rows: int) -> bool:
        settling = any(
            t == table and tag.startswith("settling-") and phase == "staged" and not self.is_done(t, tag)
            for t, tag, phase in list(self.journal())
        )
        if self.database or settling or len(self.waiting(table)) >= WAITING:
            return False
        if table not in self._stored_rows:
            self._stored_rows[table] = self.spark.read.schema(self._stored_schema(table)).parquet(self.path(table)).count()
        return rows * WAITING <= self._stored_rows[table]

    def _stage_batch(self, table: str, tag: str, rows: DataFrame, touched: list) -> None:
        place = sum(t == table and phase.startswith("waiting-") for t, _, phase in list(self.journal()))
        rows = rows.withColumn("_place", F.lit(place).cast("long"))
        rows.hint("rebalance").write.mode("overwrite").parquet(self.staging(table, tag, "batch"))
        self.mark(table, tag, f"waiting-{place:09d}")
        self.mark(table, tag, "staged", touched)

    def settle(self, table: str) -> None:
        """Bring the waiting batches into the table's partitions; an interrupted settling is finished."""
        tags = self.waiting(table)
        if not tags:
            return
        step = f"settling-{tags[-1]}"
        if not self.is_staged(table, step):
            touched = list({part for tag in tags for part in self.touched(table, tag) or []})
            self._stage(table, step, self.read_partitions(table, touched, keep_partition=True), touched)
        self.commit(table, step)
        for tag in tags:
            self.mark(table, tag, "settled")

    # ---------------------------------------------------------------- journal
    def _journal_path(self) -> str:
        return f"{self.root}/_journal"

    def journal(self) -> set[tuple[str, str, str]]:
        """Recorded (table, tag, phase) entries: marker files
        ``_journal/<table>/<tag>/<phase>``, listed once, then kept in memory."""
        if self._journal is None:
            entries = set()
            for path in files.glob(self.spark, f"{self._journal_path()}/*/*/*"):
                table, tag, phase = path.rstrip("/").split("/")[-3:]
                entries.add((table, tag, phase))
            self._journal = entries
        return self._journal

    def mark(self, table: str, tag: str, phase: str, touched: list | None = None) -> None:
        """Record a phase; a committed write also records the partitions it wrote."""
        if phase == "committed" and self.database:
            self._publish(table, touched)
        text = json.dumps(sorted(touched)) if touched is not None else ""
        files.touch(self.spark, f"{self._journal_path()}/{table}/{tag}/{phase}", text)
        self.journal().add((table, tag, phase))

    def _publish(self, table: str, touched: list | None) -> None:
        """Let the catalog table show what was just written."""
        name = f"{self.database}.{table}"
        if table not in self._registered:
            if register(self, self.database, [table]):
                self._registered.add(table)
            return
        if touched:
            part = LAYOUTS[table].partition
            specs = " ".join(f"PARTITION ({part} = {partition_literal(v)})" for v in touched)
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {specs}")
        self.spark.catalog.refreshTable(name)

    def touched(self, table: str, tag: str) -> list | None:
        """Partitions written by a committed step, or None when not recorded."""
        text = files.read_text(self.spark, f"{self._journal_path()}/{table}/{tag}/committed")
        return json.loads(text) if text else None

    def is_done(self, table: str, tag: str) -> bool:
        """Committed, or rejected for a broken merge key: either way, finished."""
        entries = self.journal()
        return (table, tag, "committed") in entries or (table, tag, "rejected") in entries

    def is_staged(self, table: str, tag: str) -> bool:
        return (table, tag, "staged") in self.journal()

    # ----------------------------------------------------------------- writes
    def _write_partitioned(self, table: str, df: DataFrame, path: str) -> None:
        """Write rows in their partitions, those of a partition brought together first."""
        part = LAYOUTS[table].partition
        df.hint("rebalance", part).write.mode("overwrite").partitionBy(part).parquet(path)

    def _stage(self, table: str, tag: str, df: DataFrame, touched: list | None = None) -> None:
        path = self.staging(table, tag, "merged")
        if LAYOUTS[table].partition:
            self._write_partitioned(table, df, path)
        else:
            df.write.mode("overwrite").parquet(path)
        self.mark(table, tag, "staged", touched)

    def commit(self, table: str, tag: str, touched: list | None = None) -> None:
        """Publish the staged rows: replace the touched partitions, or the whole
        table when it is not partitioned. Safe to redo after an interruption."""
        if touched is None:
            text = files.read_text(self.spark, f"{self._journal_path()}/{table}/{tag}/staged")
            touched = json.loads(text) if text else None
        if any((t, g) == (table, tag) and phase.startswith("waiting-") for t, g, phase in list(self.journal())):
            pass  # reads find the staged batch from now on
        elif LAYOUTS[table].partition:
            self._publish_partitions(table, tag)
            self._stored_rows.pop(table, None)
        else:
            self._read_staged(table, tag, "merged").write.mode("overwrite").parquet(self.path(table))
        self.mark(table, tag, "committed", touched)

    def _publish_partitions(self, table: str, tag: str) -> None:
        """Move the staged partitions into the table, and those that they replace out of it.

        No row is written again. A redo moves what is still staged.
        """
        replaced = self.staging(table, tag, f"replaced-{uuid.uuid4().hex[:12]}")
        staged = self.staging(table, tag, "merged")
        for folder in files.glob(self.spark, f"{staged}/{LAYOUTS[table].partition}=*"):
            name = folder.rstrip("/").rsplit("/", 1)[-1]
            target = f"{self.path(table)}/{name}"
            if files.exists(self.spark, target):
                files.move(self.spark, target, f"{replaced}/{name}")
            files.move(self.spark, folder, target)
        self.spark.catalog.refreshByPath(self.path(table))

    def _profile(self, table: str, source: DataFrame) -> tuple[int, list]:
        """Validate a batch's merge keys and list the partitions it touches, in one job.

        Raises ``MergeKeyError`` for a NULL or repeated key. The partition list
        has one value per partition written, a bounded list.
        """
        layout = LAYOUTS[table]
        keys = list(layout.keys)
        strict = [k for k in keys if k not in layout.null_keys]
        # One aggregation per key, then one over the keys: the partition value is
        # a function of the key, so it rides along.
        per_key = source.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_n"), F.first(layout.partition).alias("_part")
        )
        row = per_key.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(any_null(strict), F.col("_n"))), F.lit(0)).alias("null_rows"),
            F.count_if(F.col("_n") > 1).alias("dup_keys"),
            F.collect_set("_part").alias("touched"),
        ).first()
        if row["null_rows"] or row["dup_keys"]:
            raise MergeKeyError(
                f"{table} batch: {row['null_rows']} rows with a NULL key and "
                f"{row['dup_keys']} keys held by several rows in {keys}"
            )
        return row["rows"], list(row["touched"])

    def read_partitions(self, table: str, values: list, keep_partition: bool = False) -> DataFrame:
        """Only the given partitions of a table, read from their own folders (no
        listing of the rest of the table)."""
        col = LAYOUTS[table].partition
        schema = self._stored_schema(table)
        base = self.path(table)
        dirs = [f"{base}/{col}={v}" for v in values]
        present = [d for d in dirs if files.exists(self.spark, d)]
        if not present:
            df = self.spark.createDataFrame([], schema)
        else:
            df = self.spark.read.schema(schema).option("basePath", base).parquet(*present)
        df = self._with_waiting(table, df, values)
        cols = schema.fieldNames() if keep_partition else TABLE_SCHEMAS[table].fieldNames()
        return df.select(*cols)

    def _target_in(self, table: str, values: list) -> DataFrame:
        return self.read_partitions(table, values, keep_partition=True)

    def overwrite(self, table: str, df: DataFrame, tag: str) -> WriteStats:
        """Replace the whole table with ``df`` (a dimension snapshot).

        The snapshot is derived from an immutable raw drop, so it is written in
        place: an interrupted overwrite is redone from the drop itself.
        """
        stats = WriteStats(table, tag)
        if self.is_done(table, tag):
            return stats
        df.select(*TABLE_SCHEMAS[table].fieldNames()).write.mode("overwrite").parquet(
            self.path(table)
        )
        self.mark(table, tag, "committed")
        return stats

    def upsert(self, table: str, df: DataFrame, tag: str, held: bool = False) -> WriteStats:
        """Source rows replace stored rows with the same key, or are added.

        Fails with ``MergeKeyError`` before writing anything when the batch has a
        NULL or repeated key. An empty batch leaves the table unchanged.
        ``held`` says that ``df`` reads rows that are persisted, so they aren't persisted again.
        """
        return self._merge(table, df, tag, None, None, held)

    def merge(
        self,
        table: str,
        df: DataFrame,
        tag: str,
        update: Mapping[str, Column],
        insert: Mapping[str, Column],
    ) -> WriteStats:
        """Selective merge: matched rows get ``update``, new rows get ``insert``."""
        return self._merge(table, df, tag, update, insert)

    def _merge(self, table, df, tag, update, insert, held=False) -> WriteStats:
        stats = WriteStats(table, tag)
        if self.is_done(table, tag):
            return stats
        if not self.is_staged(table, tag):
            cols = TABLE_SCHEMAS[table].fieldNames()
            source = self.with_partition(table, df.select(*cols))
            if not held:
                source.persist()
            try:
                stats.rows_in, touched = self._profile(table, source)
                if stats.rows_in == 0:
                    self.mark(table, tag, "committed", [])
                    return stats
                on = self._match_on(table)
                if not self.exists(table):
                    # First batch: written straight to the table. An interrupted
                    # write leaves a subset of this batch, which a redo upserts over.
                    if update is not None:
                        source = merge_selective(source.limit(0), source, on, update, insert)
                    self._write_partitioned(table, source, self.path(table))
                    self.mark(table, tag, "committed", touched)
                    stats.rows_written = stats.rows_in
                    return stats
                waits = self._may_wait(table, stats.rows_in)
                if not waits:
                    self.settle(table)
                target = self._target_in(table, touched)
                if waits:
                    if update is not None:
                        met = target.join(source.select(*on), on, "left_semi").select(*target.columns)
                        source = merge_selective(met, source, on, update, insert)
                    self._stage_batch(table, tag, source, touched)
                elif update is None:
                    self._stage(table, tag, upsert_rows(target, source, on), touched)
                else:
                    self._stage(table, tag, merge_selective(target, source, on, update, insert), touched)
            finally:
                if not held:
                    source.unpersist()
            stats.rows_written = stats.rows_in
        self.commit(table, tag)
        return stats

    def replace_groups(self, table: str, df: DataFrame, tag: str, group_col: str) -> WriteStats:
        """Every ``group_col`` value in the batch (a race) loses all its stored rows
        and gets the batch's rows; other groups keep theirs. Only the partitions
        holding those groups are rewritten."""
        stats = WriteStats(table, tag)
        if self.is_done(table, tag):
            return stats
        if not self.is_staged(table, tag):
            cols = TABLE_SCHEMAS[table].fieldNames()
            source = self.with_partition(table, df.select(*cols)).persist()
            try:
                stats.rows_in, touched = self._profile(table, source)
                if stats.rows_in == 0:
                    self.mark(table, tag, "committed", [])
                    return stats
                merged = source
                if self.exists(table):
                    self.settle(table)
                    target = self._target_in(table, touched)
                    keep = target.join(
                        source.select(group_col).distinct(), group_col, "left_anti"
                    )
                    merged = keep.unionByName(source)
                self._stage(table, tag, merged, touched)
            finally:
                source.unpersist()
            stats.rows_written = stats.rows_in
        self.commit(table, tag)
        return stats


def partition_literal(value: int | None) -> str:
    return "NULL" if value is None else str(int(value))


def register(lake: Lake, database: str, tables=None) -> list[str]:
    """Expose the lake's tables in the session catalog as ``<database>.<table>``.

    The tables are external (their files stay where the lake keeps them), so
    dropping them never deletes data. Returns the registered names.
    """
    spark = lake.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = []
    for table in tables or LAYOUTS:
        if not lake.exists(table):
            continue
        lake.settle(table)
        schema = lake._stored_schema(table)
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        part = LAYOUTS[table].partition
        parted = f" PARTITIONED BY (`{part}`)" if part else ""
        name = f"{database}.{table}"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(
            f"CREATE TABLE {name} ({cols}) USING parquet{parted} LOCATION '{lake.path(table)}'"
        )
        if part:
            spark.catalog.recoverPartitions(name)
        spark.catalog.refreshTable(name)
        names.append(name)
    return names


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder on storage that driver and executors share.

    It lies under the session's checkpoint folder (``spark.checkpoint.dir``), or
    in the warehouse where none is set; checkpoints then go there too.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        base = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
