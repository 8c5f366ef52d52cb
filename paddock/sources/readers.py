"""Readers for raw racing drops and stored tables.

Two raw layouts are supported:

* ``DatedFolders``: the feed as delivered, ``<raw_root>/<file_date>/<file>``,
  CSV and JSON files read with the declared schema (no inference).
* ``DropTables``: one columnar table per dataset holding every drop, with a
  ``file_date`` column. Reading one drop is a filter that Spark pushes into
  the Parquet scan.

Both yield the raw columns plus ``file_date``, so every job downstream is the
same whatever the layout.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paddock.operators import files
from paddock.sources.schemas import RAW_SCHEMAS, with_file_date

# Drop-level facts memoized per session, keyed on the fingerprint of their files.
_FACTS: dict[tuple, object] = {}


# Quoted text keeps line breaks, quotes and backslashes, and empty text differs from NULL.
CSV_OPTIONS = {"multiLine": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": ""}


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, header: bool = True, breaks: bool = True
) -> DataFrame:
    """Read CSV bound to ``schema`` by position.

    With ``schema=None`` every column is a string, named from the header or
    ``_c0, _c1, ...`` when there is none. Short rows are padded with NULL and
    a value that does not fit its declared type becomes NULL. Without ``breaks``
    no value holds a line break, and Spark may split large files.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("header", header).option("multiLine", breaks)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_json(
    spark: SparkSession, path: str, schema: StructType | str, multiline: bool = False
) -> DataFrame:
    """Read JSON Lines (or one multi-line document per file) with a declared schema.

    ``schema`` may be a ``StructType`` or a DDL string. Fields bind by name;
    a top-level array in multi-line mode gives one row per element.
    """
    return spark.read.schema(schema).option("multiLine", multiline).json(path)


def read_lines(spark: SparkSession, paths: list[str], schema: StructType, fmt: str) -> DataFrame:
    """Read files of one record per line without losing what can't be read.

    ``fmt`` is ``json`` or ``csv`` (without a header). Returns the columns of ``schema``, ``file``
    and ``broken_line``. A readable line has its values and no ``broken_line``. A line that is no
    whole JSON object, lacks fields, or holds a value that does not fit its column has its text
    there, and no values. Blank lines are passed over. Large files are read in parts.
    """
    broken = StructType([*schema.fields, StructField("broken_line", StringType())])
    lines = spark.read.text(paths).select("value", F.col("_metadata.file_path").alias("file")).where("trim(value) <> ''")
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "broken_line"}
    if fmt == "csv":
        csv = {k: v for k, v in CSV_OPTIONS.items() if k != "multiLine"}
        row = F.from_csv("value", ddl(broken), options | csv)
    else:
        row = F.from_json("value", broken, options)
    rows = lines.select("value", "file", row.alias("row"))
    unread = F.col("row").isNull() | F.col("row.broken_line").isNotNull()
    values = [F.when(~unread, F.col(f"row.{name}")).alias(name) for name in schema.fieldNames()]
    return rows.select(*values, "file", F.when(unread, F.col("value")).alias("broken_line"))


@dataclass(frozen=True)
class FileLayout:
    """How one dataset is delivered inside a dated drop folder."""

    name: str
    fmt: str
    header: bool = False
    multiline: bool = False
    breaks: bool = True  # whether CSV text may hold line breaks


# The file (or folder) each dataset arrives as, and its text format.
FILE_LAYOUTS: dict[str, FileLayout] = {
    "circuits": FileLayout("circuits.csv", "csv", header=True),
    "races": FileLayout("races.csv", "csv", header=True),
    "constructors": FileLayout("constructors.json", "json"),
    "drivers": FileLayout("drivers.json", "json"),
    "results": FileLayout("results.json", "json"),
    "pit_stops": FileLayout("pit_stops.json", "json", multiline=True),
    "lap_times": FileLayout("lap_times", "csv", breaks=False),
    "qualifying": FileLayout("qualifying", "json", multiline=True),
}


def read_batch(spark: SparkSession, raw_root: str, file_date: str, dataset: str) -> DataFrame:
    """Read one dataset of the drop ``<raw_root>/<file_date>/`` with its declared schema."""
    layout = FILE_LAYOUTS[dataset]
    path = f"{raw_root.rstrip('/')}/{file_date}/{layout.name}"
    schema = RAW_SCHEMAS[dataset]
    if layout.fmt == "csv":
        df = read_csv(spark, path, schema, header=layout.header, breaks=layout.breaks)
    else:
        df = read_json(spark, path, schema, multiline=layout.multiline)
    return df.withColumn("file_date", F.lit(file_date))


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored Parquet table by location with its declared schema.

    Declaring the schema keeps an empty partitioned table readable and pins the
    column order, whatever the partition layout on disk.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


class RawSource:
    """Where raw drops come from; ``read`` returns raw columns plus ``file_date``."""

    def read(self, dataset: str, file_date: str | None = None) -> DataFrame:
        raise NotImplementedError

    def drops(self, dataset: str | None = None) -> list[str]:
        raise NotImplementedError


class DropTables(RawSource):
    """Raw datasets stored as one table each, every drop tagged by ``file_date``.

    ``path_for`` maps a dataset name to its table location.
    """

    def __init__(self, spark: SparkSession, path_for: Callable[[str], str]):
        self.spark = spark
        self.path_for = path_for

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> DropTables:
        """Tables stored as ``<folder>/raw_<dataset>.parquet``."""
        root = folder.rstrip("/")
        return cls(spark, lambda dataset: f"{root}/raw_{dataset}.parquet")

    def read(self, dataset: str, file_date: str | None = None) -> DataFrame:
        schema = with_file_date(RAW_SCHEMAS[dataset])
        df = self.spark.read.schema(schema).parquet(self.path_for(dataset))
        if file_date is not None:
            df = df.where(F.col("file_date") == F.lit(file_date))
        return df

    def fingerprint(self, dataset: str | None = None) -> tuple:
        """Files (name, size, modification time) behind one dataset or all of them."""
        names = [dataset] if dataset else list(RAW_SCHEMAS)
        return tuple(files.fingerprint(self.spark, self.path_for(n)) for n in names)

    def remember(self, key: str, dataset: str | None, compute: Callable[[], object]):
        """Memoize a drop-level fact (drop lists, rejected drops) for the session,
        keyed on the files it was derived from, so it is recomputed only when
        the data changes."""
        memo_key = (key, dataset, self.fingerprint(dataset))
        if memo_key not in _FACTS:
            _FACTS[memo_key] = compute()
        return _FACTS[memo_key]

    def drop_index(self) -> dict[str, list[str]]:
        """Sorted drop dates of every dataset, found in one job.

        The answer is metadata (one string per delivered drop and dataset), so
        it is safe to bring to the driver whatever the data volume. Memoized on
        the files' fingerprint.
        """
        if getattr(self, "_index", None) is None:
            self._index = self.remember("drop_index", None, self._scan_drop_index)
        return self._index

    def _scan_drop_index(self) -> dict[str, list[str]]:
        frames = [
            self.read(n).select(F.lit(n).alias("dataset"), "file_date").distinct()
            for n in RAW_SCHEMAS
        ]
        union = frames[0]
        for frame in frames[1:]:
            union = union.unionByName(frame)
        index: dict[str, list[str]] = {n: [] for n in RAW_SCHEMAS}
        for r in union.where(F.col("file_date").isNotNull()).collect():
            index[r.dataset].append(r.file_date)
        return {k: sorted(v) for k, v in index.items()}

    def drops(self, dataset: str | None = None) -> list[str]:
        """Sorted drop dates present in one dataset, or in any dataset."""
        index = self.drop_index()
        if dataset:
            return list(index[dataset])
        return sorted({d for dates in index.values() for d in dates})


class WithoutDrop(RawSource):
    """Another source as if the drop of one date had never arrived."""

    def __init__(self, source: RawSource, file_date: str):
        self.spark = source.spark
        self.source = source
        self.file_date = file_date

    def read(self, dataset: str, file_date: str | None = None) -> DataFrame:
        rows = self.source.read(dataset, file_date)
        return rows.where(~F.col("file_date").eqNullSafe(F.lit(self.file_date)))

    def drops(self, dataset: str | None = None) -> list[str]:
        return [d for d in self.source.drops(dataset) if d != self.file_date]


class DatedFolders(RawSource):
    """Raw drops as delivered: ``<raw_root>/<file_date>/<file>`` per dataset."""

    def __init__(self, spark: SparkSession, raw_root: str, drop_dates: list[str]):
        self.spark = spark
        self.raw_root = raw_root
        self.drop_dates = sorted(drop_dates)

    def read(self, dataset: str, file_date: str | None = None) -> DataFrame:
        dates = [file_date] if file_date is not None else self.drop_dates
        frames = [read_batch(self.spark, self.raw_root, d, dataset) for d in dates]
        union = frames[0]
        for frame in frames[1:]:
            union = union.unionByName(frame)
        return union

    def drops(self, dataset: str | None = None) -> list[str]:
        return list(self.drop_dates)


def ddl(schema: StructType) -> str:
    """A SQL column list for ``schema``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_external(
    spark: SparkSession,
    name: str,
    fmt: str,
    path: str,
    schema: StructType,
    replace: bool = False,
    **options: str,
) -> None:
    """Expose files as a SQL table without copying them.

    ``replace`` drops any earlier definition first (the table's files are not
    touched: the table is external). Otherwise an existing table is kept.
    """
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    opts = {"path": path, **{k: str(v) for k, v in options.items()}}
    rendered = ", ".join(f"{k} '{v}'" for k, v in opts.items())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl(schema)}) USING {fmt} OPTIONS ({rendered})"
    )
