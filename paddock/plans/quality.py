"""Data-quality reports on raw drops and processed tables: what a load sets aside,
which keys break a merge, which references dangle, what changed between
snapshots and which results were corrected later."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.keys import any_null, key_problems
from paddock.plans.ingest import RAW_KEYS, compared, usable
from paddock.sources.readers import FILE_LAYOUTS, RawSource, read_lines
from paddock.sources.schemas import DIMENSIONS, RAW_SCHEMAS


def results_quarantine(raw: DataFrame, results: DataFrame | None = None) -> DataFrame:
    """Every raw result row the results load does not keep, with the reason.

    'null_key' (resultId or raceId NULL), then 'repeat' (an identical row was
    kept), then 'dedup' (a row of the same drop, race and driver has a smaller
    resultId). Kept rows plus these rows are exactly the drop's raw rows.
    ``results`` are the rows as ``compared`` returns them, if that was done before.
    """
    out = ["resultId", "raceId", "driverId", "positionOrder", "points", "file_date", "reason"]
    nulls = raw.where(any_null(RAW_KEYS["results"])).withColumn("reason", F.lit("null_key"))
    faulty = compared(raw if results is None else results, "results").where("_fault IS NOT NULL")
    return nulls.select(*out).unionByName(faulty.withColumnRenamed("_fault", "reason").select(*out))


# Merge keys of each fact dataset, in raw column names.
RAW_MERGE_KEYS = {
    "results": ("resultId", "raceId"),
    "pit_stops": ("raceId", "driverId", "stop"),
    "lap_times": ("raceId", "driverId", "lap"),
    "qualifying": ("qualifyId", "raceId"),
}


def merge_key_validation(source: RawSource) -> DataFrame:
    """Per fact dataset and drop, every merge key that is NULL or shared by
    different rows (results are checked after the per-drop dedup)."""
    frames = []
    for dataset, keys in RAW_MERGE_KEYS.items():
        raw = source.read(dataset)
        if dataset == "results":
            nulls = key_problems(raw.where(any_null(keys)), keys)
            # The rows that the dedup by race and driver keeps, repeats included.
            lowest = F.min("resultId").over(Window.partitionBy("file_date", "raceId", "driverId"))
            kept = usable(raw, dataset).withColumn("_lowest", lowest).where("resultId = _lowest")
            checked = key_problems(kept.drop("_lowest"), keys)
            problems = nulls.unionByName(checked.where(F.col("problem") == "duplicate_key"))
        else:
            problems = key_problems(raw, keys)
        frames.append(problems.select(F.lit(dataset).alias("dataset"), "*"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("dataset", "file_date", "key_text", "problem", "rows")


# The id column identifying a row of each raw dataset.
ID_COLUMNS = {
    "circuits": "circuitId",
    "races": "raceId",
    "constructors": "constructorId",
    "drivers": "driverId",
    "results": "resultId",
    "pit_stops": "raceId",
    "lap_times": "raceId",
    "qualifying": "qualifyId",
}


def raw_drop_inventory(read: Callable[[str], DataFrame]) -> DataFrame:
    """Rows, rows with a NULL first id and distinct whole rows per dataset and drop.

    ``read(dataset)`` returns the raw rows of every drop (for instance a catalog
    table registered over the raw files).
    """
    frames = []
    for dataset in RAW_SCHEMAS:
        raw = read(dataset)
        row = F.struct(*[F.col(c) for c in raw.columns if c != "file_date"])
        frames.append(
            raw.groupBy("file_date").agg(
                F.lit(dataset).alias("dataset"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col(ID_COLUMNS[dataset]).isNull()).alias("null_key_rows"),
                F.count_distinct(row).alias("distinct_rows"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("dataset", "file_date", "rows", "null_key_rows", "distinct_rows")


def orphan_references(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
) -> DataFrame:
    """Results whose race, driver, team or race's circuit is missing (NULL counts
    as missing): exactly the rows the race_results join drops."""
    r = results.select("result_id", "race_id", "driver_id", "constructor_id", "file_date")
    race_ids = races.select(F.col("race_id").alias("_rid"), "circuit_id").dropDuplicates(["_rid"])
    known_circuits = circuits.select(F.col("circuit_id").alias("_cid")).distinct()
    race_circuit = race_ids.join(
        known_circuits, F.col("circuit_id") == F.col("_cid"), "left"
    ).select("_rid", F.col("_cid").isNotNull().alias("_has_circuit"))
    with_race = r.join(race_circuit, F.col("race_id") == F.col("_rid"), "left")
    known_drivers = drivers.select(F.col("driver_id").alias("_did")).distinct()
    known_teams = constructors.select(F.col("constructor_id").alias("_tid")).distinct()
    flagged = (
        with_race.join(known_drivers, F.col("driver_id") == F.col("_did"), "left")
        .join(known_teams, F.col("constructor_id") == F.col("_tid"), "left")
    )
    missing = F.array_compact(
        F.array(
            F.when(F.col("_rid").isNull(), F.lit("race")),
            F.when(F.col("_rid").isNotNull() & ~F.col("_has_circuit"), F.lit("circuit")),
            F.when(F.col("_did").isNull(), F.lit("driver")),
            F.when(F.col("_tid").isNull(), F.lit("constructor")),
        )
    )
    return flagged.select(
        "result_id", "race_id", F.explode(missing).alias("missing"), "file_date"
    )


def late_corrections(batches: DataFrame) -> DataFrame:
    """Results whose finish changed when a later drop resent them.

    ``batches`` are the cleaned results of every drop. Each version is compared
    with the version of the previous drop that had the key (NULLs equal).
    """
    w = Window.partitionBy("result_id", "race_id").orderBy("file_date")
    prev = batches.select(
        "result_id",
        "race_id",
        "file_date",
        "position",
        "points",
        "position_order",
        F.lag("position").over(w).alias("old_position"),
        F.lag("points").over(w).alias("old_points"),
        F.lag("position_order").over(w).alias("old_order"),
        F.lag("file_date").over(w).alias("_prev_drop"),
    )
    changed = (
        ~F.col("position").eqNullSafe(F.col("old_position"))
        | ~F.col("points").eqNullSafe(F.col("old_points"))
        | ~F.col("position_order").eqNullSafe(F.col("old_order"))
    )
    return prev.where(F.col("_prev_drop").isNotNull() & changed).select(
        "result_id",
        "race_id",
        "file_date",
        "old_position",
        F.col("position").alias("new_position"),
        "old_points",
        F.col("points").alias("new_points"),
    )


def snapshot_changes(source: RawSource) -> DataFrame:
    """Dimension rows added, removed or changed between consecutive drops.

    Rows are matched on their id; an id present twice in either drop is
    'ambiguous'. The comparison covers every column (NULLs equal, exact text).
    """
    drops = source.drops()
    pairs = [(drops[i - 1], drops[i]) for i in range(1, len(drops))]
    spark = source.spark
    steps = spark.createDataFrame(pairs, "prev string, cur string")
    frames = []
    for dataset in DIMENSIONS:
        raw = source.read(dataset)
        id_col = ID_COLUMNS[dataset]
        body = [c for c in raw.columns if c not in ("file_date",)]
        per_id = raw.groupBy("file_date", id_col).agg(
            F.count(F.lit(1)).alias("n"), F.first(F.struct(*body)).alias("row")
        )
        cur = per_id.join(F.broadcast(steps), F.col("file_date") == F.col("cur")).select(
            F.col("cur").alias("d"), F.col(id_col).alias("id"), F.col("n").alias("n_cur"),
            F.col("row").alias("row_cur"),
        )
        prev = per_id.join(F.broadcast(steps), F.col("file_date") == F.col("prev")).select(
            F.col("cur").alias("d"), F.col(id_col).alias("id"), F.col("n").alias("n_prev"),
            F.col("row").alias("row_prev"),
        )
        both = cur.join(prev, ["d", "id"], "full_outer")
        change = (
            F.when((F.col("n_cur") > 1) | (F.col("n_prev") > 1), "ambiguous")
            .when(F.col("n_prev").isNull(), "added")
            .when(F.col("n_cur").isNull(), "removed")
            .when(~F.col("row_cur").eqNullSafe(F.col("row_prev")), "changed")
        )
        frames.append(
            both.select(
                F.lit(dataset).alias("dataset"),
                F.col("d").alias("file_date"),
                "id",
                change.alias("change"),
            ).where(F.col("change").isNotNull())
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def standings_drift(standings: str, stored: DataFrame, current: DataFrame, keys: dict[str, str | None]) -> DataFrame:
    """Where stored standings disagree with current ones: 'stale', 'missing' or 'changed' rows.

    ``keys`` names the columns that match rows: race_year, name and nationality (None where the
    standings have no nationality). Deleting the stale rows and writing the current values of
    the others brings the stored table up to date.
    """
    values = ("total_points", "wins", "rank")

    def side(df: DataFrame, name: str) -> DataFrame:
        found = [(F.col(c) if c else F.lit(None).cast("string")).alias(f"{name}_{k}") for k, c in keys.items()]
        return df.select(*found, F.struct(*values).alias(name))

    same = [F.col(f"stored_{k}").eqNullSafe(F.col(f"current_{k}")) for k in keys]
    both = side(stored, "stored").join(side(current, "current"), same, "full_outer")
    points = [F.col(f"{s}.total_points") for s in ("stored", "current")]
    equal = F.coalesce(F.abs(points[0] - points[1]) <= 1e-6, points[0].isNull() & points[1].isNull())
    for value in values[1:]:
        equal &= F.col(f"stored.{value}").eqNullSafe(F.col(f"current.{value}"))
    problem = (
        F.when(F.col("current").isNull(), "stale").when(F.col("stored").isNull(), "missing").when(~equal, "changed")
    )
    is_stored = F.col("stored").isNotNull()
    return both.withColumn("problem", problem).where("problem IS NOT NULL").select(
        F.lit(standings).alias("standings"),
        *(F.when(is_stored, F.col(f"stored_{k}")).otherwise(F.col(f"current_{k}")).alias(k) for k in keys),
        "problem",
        *(F.col(f"{s}.{v}").alias(f"{s}_{v.removeprefix('total_')}") for v in values for s in ("stored", "current")),
    )


def column_fill(name: str, table: DataFrame) -> DataFrame:
    """What each column of a table received: table_name, column_name, data_type, row_count, filled."""
    counts = table.agg(F.count(F.lit(1)).alias("_rows"), *(F.count(c).alias(c) for c in table.columns))
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("data_type"), F.col("_rows").alias("row_count"), F.col(c).alias("filled"))
        for c, kind in table.dtypes
    ]
    return counts.select(F.inline(F.array(*rows))).select(F.lit(name).alias("table_name"), "*")


def race_feed_coverage(read: Callable[[str], DataFrame]) -> DataFrame:
    """What has arrived for each race: distinct results, laps, stops and qualifying entries.

    ``read(dataset)`` returns raw rows with their ``file_date``, for instance an external table
    over delivered files. Rows that were repeated or sent again count once; those with a NULL
    part don't count. The first and last drop are those of the race's rows outside races.
    """
    parts = {
        "results": ("results", ["driverId"]),
        "laps": ("lap_times", ["driverId", "lap"]),
        "pit_stops": ("pit_stops", ["driverId", "stop"]),
        "qualifying": ("qualifying", ["driverId"]),
    }
    frames = [read("races").select(F.col("raceId").alias("race_id")).distinct()]
    for name, (dataset, cols) in parts.items():
        entries = read(dataset).groupBy("raceId", *cols).agg(F.min("file_date").alias("first"), F.max("file_date").alias("last"))
        frames.append(
            entries.groupBy(F.col("raceId").alias("race_id")).agg(
                F.count_if(~any_null(cols)).alias(name), F.min("first").alias("first"), F.max("last").alias("last")
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.where("race_id IS NOT NULL").groupBy("race_id").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in parts),
        F.min("first").alias("first_drop"),
        F.max("last").alias("last_drop"),
    )


def load_lines(spark: SparkSession, raw_root: str, dates: list[str], datasets: Sequence[str], target: str) -> DataFrame:
    """Load datasets delivered as one record per line, and keep every line that can't be read.

    Files lie in ``<raw_root>/<date>/``. Readable rows go to ``<target>/<dataset>``, unchanged and
    with their ``file_date``; broken lines go to ``<target>/broken_lines`` with dataset, file_date and
    file. Returns each different broken line: dataset, file_date, line, and how often it occurs.
    """
    quarantine = f"{target}/broken_lines"
    for dataset in datasets:
        layout = FILE_LAYOUTS[dataset]
        rows = read_lines(spark, [f"{raw_root}/{date}/{layout.name}" for date in dates], RAW_SCHEMAS[dataset], layout.fmt)
        date = F.regexp_extract("file", f"([^/]+)/{layout.name}(?:/[^/]*)?$", 1)
        rows = rows.withColumn("file_date", date)
        rows.where("broken_line IS NULL").drop("broken_line", "file").write.partitionBy("file_date").parquet(f"{target}/{dataset}")
        broken = rows.where("broken_line IS NOT NULL")
        broken = broken.select(F.lit(dataset).alias("dataset"), "file_date", "file", F.col("broken_line").alias("line"))
        broken.write.mode("append").parquet(quarantine)
    lines = spark.read.schema("dataset string, file_date string, file string, line string").parquet(quarantine)
    return lines.groupBy("dataset", "file_date", "line").agg(F.count(F.lit(1)).alias("lines"))
