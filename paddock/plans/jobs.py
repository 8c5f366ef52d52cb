"""Runnable jobs: each takes a Spark session and the folder holding the raw drop
tables (``raw_<dataset>.parquet``) and returns its result as a DataFrame.

Jobs that only read derive the current tables with ``FeedState`` (no writes).
Jobs that maintain tables run the incremental pipeline (``plans.pipeline``) in a
lake: ``lake_root`` when given, a folder or an open ``Lake`` (which sets how many
races share a partition), else a new folder under the session's checkpoint directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import clock
from paddock.operators import files
from paddock.operators.storage import Lake, scratch_folder
from paddock.plans import alike, analytics, features, graphs, laps, marts, model, pace, pipeline, quality, ratings, reports, spans
from paddock.plans.ingest import dedup_results as dedup_raw_results
from paddock.plans.state import FeedState
from paddock.sources.readers import DropTables, register_external
from paddock.sources.schemas import RAW_SCHEMAS, TABLE_SCHEMAS, with_file_date


def source(spark: SparkSession, raw_dir: str) -> DropTables:
    return DropTables.in_folder(spark, raw_dir)


def feed(spark: SparkSession, raw_dir: str) -> FeedState:
    return FeedState(spark, source(spark, raw_dir))


def _lake(spark: SparkSession, name: str, lake_root: str | Lake | None, raw_dir: str | None = None) -> Lake:
    """The lake to write to; a new one is laid out for the races of ``raw_dir``, if given."""
    if isinstance(lake_root, Lake):
        return lake_root
    races = pipeline.race_span(source(spark, raw_dir)) if raw_dir else 0
    return Lake(spark, lake_root or scratch_folder(spark, name), races=races)


# --------------------------------------------------------------------- ingest
def _ingest_dimension(spark, raw_dir, dataset, lake_root, file_date) -> DataFrame:
    src = source(spark, raw_dir)
    date = file_date or src.drops(dataset)[-1]
    lake = _lake(spark, f"ingest_{dataset}", lake_root)
    # A step of its own, so a drop can be loaded again; only a resumed replay skips finished ones.
    pipeline.ingest(lake, src, dataset, pipeline.Batch(date, clock()), tag=f"{date}@{uuid.uuid4().hex}")
    return lake.read(dataset)


def ingest_circuits(spark, raw_dir, lake_root=None, file_date=None) -> DataFrame:
    """Load one drop's circuits (default: the newest) as the processed circuits table."""
    return _ingest_dimension(spark, raw_dir, "circuits", lake_root, file_date)


def ingest_races(spark, raw_dir, lake_root=None, file_date=None) -> DataFrame:
    """Load one drop's races with date and start time folded into one timestamp."""
    return _ingest_dimension(spark, raw_dir, "races", lake_root, file_date)


def ingest_constructors(spark, raw_dir, lake_root=None, file_date=None) -> DataFrame:
    """Load one drop's teams as the processed constructors table."""
    return _ingest_dimension(spark, raw_dir, "constructors", lake_root, file_date)


def ingest_drivers(spark, raw_dir, lake_root=None, file_date=None) -> DataFrame:
    """Load one drop's drivers with a flat full name."""
    return _ingest_dimension(spark, raw_dir, "drivers", lake_root, file_date)


def _ingest_fact(spark, raw_dir, dataset, lake_root) -> DataFrame:
    lake = _lake(spark, f"ingest_{dataset}", lake_root, raw_dir)
    pipeline.replay(lake, source(spark, raw_dir), datasets=[dataset], mart_names=[])
    return lake.read(dataset)


def ingest_results(spark, raw_dir, lake_root=None) -> DataFrame:
    """Upsert every drop's results, oldest first, keyed by result and race."""
    return _ingest_fact(spark, raw_dir, "results", lake_root)


def ingest_pit_stops(spark, raw_dir, lake_root=None) -> DataFrame:
    """Upsert every drop's pit stops keyed by race, driver and stop."""
    return _ingest_fact(spark, raw_dir, "pit_stops", lake_root)


def ingest_lap_times(spark, raw_dir, lake_root=None) -> DataFrame:
    """Upsert every drop's lap times keyed by race, driver and lap."""
    return _ingest_fact(spark, raw_dir, "lap_times", lake_root)


def ingest_qualifying(spark, raw_dir, lake_root=None) -> DataFrame:
    """Upsert every drop's qualifying entries keyed by entry and race."""
    return _ingest_fact(spark, raw_dir, "qualifying", lake_root)


def ingest_batch(spark, raw_dir, lake_root=None, file_date=None) -> DataFrame:
    """Load all eight datasets of one drop (default: the newest) on top of the
    tables left by the earlier drops; one row of load counts per dataset."""
    src = source(spark, raw_dir)
    drops = src.drops()
    date = file_date or drops[-1]
    lake = _lake(spark, "ingest_batch", lake_root, raw_dir)
    earlier = [d for d in drops if d < date]
    pipeline.replay(lake, src, drops=earlier, mart_names=[])
    reports = pipeline.ingest_batch(lake, src, pipeline.Batch(date, clock()))
    rows = [(r.dataset, r.file_date, r.rows_read, r.rows_written, r.rows_rejected) for r in reports]
    return spark.createDataFrame(
        rows,
        "dataset string, file_date string, rows_read bigint, rows_written bigint, "
        "rows_rejected bigint",
    )


def full_reload(spark, raw_dir, lake_root=None, bucket_width=None, database=None) -> DataFrame:
    """Rebuild both layers from empty by replaying every drop; rows per table.

    ``lake_root`` is a folder, and ``Lake.current(spark, lake_root)`` opens the new layers;
    ``bucket_width`` is how many races share a partition. The catalog tables of ``database``, if
    given, are dropped and created anew on them."""
    root = lake_root or scratch_folder(spark, "full_reload")
    _, counts = pipeline.full_reload(spark, source(spark, raw_dir), root, bucket_width=bucket_width, database=database)
    return counts


def withdraw_drop(spark, raw_dir, file_date=None, lake_root=None) -> DataFrame:
    """Withdraw one drop (default: the second newest) from every stored table; what changed."""
    src = source(spark, raw_dir)
    root = lake_root or scratch_folder(spark, "withdraw_drop")
    before, _ = pipeline.full_reload(spark, src, root)
    _, changes = pipeline.withdraw_drop(before, src, file_date or src.drops()[-2:][0], root)
    return changes


# ---------------------------------------------------------------------- marts
def race_results(spark, raw_dir) -> DataFrame:
    """Every current result widened with its race, circuit, driver and team."""
    return feed(spark, raw_dir).race_results()


def driver_standings(spark, raw_dir) -> DataFrame:
    """Season standings per driver over all current results."""
    return feed(spark, raw_dir).driver_standings()


def constructor_standings(spark, raw_dir) -> DataFrame:
    """Season standings per team over all current results."""
    return feed(spark, raw_dir).constructor_standings()


def calculated_race_results(spark, raw_dir, file_date=None) -> DataFrame:
    """Era-neutral scores (10 for a win down to 1 for tenth) of one drop's results
    (default: the newest drop), with the dimensions as of that drop."""
    state = feed(spark, raw_dir)
    date = file_date or state.drops[-1]
    return state.scored_batch(date)


def _refresh(spark, raw_dir, name, table, mart_names, lake_root) -> DataFrame:
    lake = _lake(spark, name, lake_root, raw_dir)
    pipeline.replay(
        lake,
        source(spark, raw_dir),
        datasets=("circuits", "races", "constructors", "drivers", "results"),
        mart_names=mart_names,
    )
    return lake.read(table)


def refresh_race_results(spark, raw_dir, lake_root=None) -> DataFrame:
    """race_results kept current drop by drop, upserted by driver name and race."""
    return _refresh(
        spark, raw_dir, "refresh_race_results", "race_results", ["race_results"], lake_root
    )


def refresh_driver_standings(spark, raw_dir, lake_root=None) -> DataFrame:
    """Driver standings recomputed for the seasons each drop touched."""
    return _refresh(
        spark,
        raw_dir,
        "refresh_driver_standings",
        "driver_standings",
        ["race_results", "driver_standings"],
        lake_root,
    )


def refresh_constructor_standings(spark, raw_dir, lake_root=None) -> DataFrame:
    """Team standings recomputed for the seasons each drop touched."""
    return _refresh(
        spark,
        raw_dir,
        "refresh_constructor_standings",
        "constructors_standings",
        ["race_results", "constructors_standings"],
        lake_root,
    )


def refresh_calculated_results(spark, raw_dir, lake_root=None) -> DataFrame:
    """Each drop's scores merged into the scored table, updating result columns only."""
    return _refresh(
        spark,
        raw_dir,
        "refresh_calculated_results",
        "calculated_race_results",
        ["calculated_race_results"],
        lake_root,
    )


def standings_drift(spark, raw_dir, lake_root=None) -> DataFrame:
    """Where standings kept drop by drop disagree with those of the current tables."""
    lake = _lake(spark, "standings_drift", lake_root, raw_dir)
    pipeline.replay(
        lake,
        source(spark, raw_dir),
        datasets=("circuits", "races", "constructors", "drivers", "results"),
        mart_names=["race_results", "driver_standings", "constructors_standings"],
    )
    state = feed(spark, raw_dir)
    drivers = {"race_year": "race_year", "name": "driver_name", "nationality": "driver_nationality"}
    teams = {"race_year": "race_year", "name": "team", "nationality": None}
    return quality.standings_drift(
        "drivers", lake.read("driver_standings"), state.driver_standings(), drivers
    ).unionByName(
        quality.standings_drift("constructors", lake.read("constructors_standings"), state.constructor_standings(), teams)
    )


def affected_seasons(spark, raw_dir, file_date=None) -> DataFrame:
    """All stored race_results rows of the seasons one drop touched (default: newest)."""
    state = feed(spark, raw_dir)
    date = file_date or state.drops[-1]
    stored = state.race_results_table(as_of=date)
    touched = stored.where(F.col("result_file_date") == F.lit(date)).select("race_year")
    return stored.join(touched.distinct(), "race_year", "left_semi").select(*stored.columns)


def staged_vs_target_counts(spark, raw_dir) -> DataFrame:
    """Per drop: scores staged from it, and scored-table rows after merging it."""
    return feed(spark, raw_dir).scored_counts()


# ------------------------------------------------------------------ analytics
def season_champions(spark, raw_dir) -> DataFrame:
    """Drivers and teams ranked first in each season's standings."""
    rr = feed(spark, raw_dir).race_results()
    return analytics.season_champions(marts.driver_standings(rr), marts.constructor_standings(rr))


def dominant_drivers(spark, raw_dir) -> DataFrame:
    """Drivers with at least 50 scored top-ten finishes, best mean score first."""
    return analytics.dominance(feed(spark, raw_dir).scored(), "driver_name", 50)


def dominant_drivers_era(spark, raw_dir) -> DataFrame:
    """The driver board for seasons 2001-2010, threshold applied inside the era."""
    return analytics.dominance(
        feed(spark, raw_dir).scored(), "driver_name", 50, years=(2001, 2010)
    )


def dominant_teams_era(spark, raw_dir) -> DataFrame:
    """Teams with at least 100 scored car finishes in 2001-2010, best mean first."""
    return analytics.dominance(
        feed(spark, raw_dir).scored(),
        "team_name",
        100,
        years=(2001, 2010),
        points_name="team_points",
        avg_name="avg_team_points",
    )


def ranked_drivers(spark, raw_dir) -> DataFrame:
    """All-time driver board with a competition rank by mean score."""
    return analytics.ranked_dominance(
        feed(spark, raw_dir).scored(), "driver_name", 50, "driver_rank"
    )


def ranked_teams(spark, raw_dir) -> DataFrame:
    """All-time team board with a competition rank by mean score."""
    return analytics.ranked_dominance(feed(spark, raw_dir).scored(), "team_name", 100, "team_rank")


def top_drivers_by_season(spark, raw_dir) -> DataFrame:
    """Season measures of the drivers ranked ten or better all-time."""
    return analytics.leader_trend(
        feed(spark, raw_dir).scored(), "driver_name", 50, 10, "driver_rank"
    )


def top_teams_by_season(spark, raw_dir) -> DataFrame:
    """Season measures of the teams ranked five or better all-time."""
    return analytics.leader_trend(feed(spark, raw_dir).scored(), "team_name", 100, 5, "team_rank")


# -------------------------------------------------------------- raw and audits
def untyped_raw_scan(spark, raw_dir, dataset="results", file_date=None) -> DataFrame:
    """One drop of a raw dataset read without a declared schema, every value as text."""
    path = source(spark, raw_dir).path_for(dataset)
    raw = spark.read.parquet(path)
    date = file_date or source(spark, raw_dir).drops(dataset)[-1]
    return raw.where(F.col("file_date") == F.lit(date)).select(
        *[F.col(c).cast("string").alias(c) for c in raw.columns]
    )


def raw_drop_inventory(spark, raw_dir, database: str = "raw") -> DataFrame:
    """Register the raw datasets as catalog tables, then count rows per dataset and drop."""
    src = source(spark, raw_dir)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for dataset in RAW_SCHEMAS:
        register_external(
            spark,
            f"{database}.{dataset}",
            "parquet",
            src.path_for(dataset),
            with_file_date(RAW_SCHEMAS[dataset]),
            replace=True,
        )
    return quality.raw_drop_inventory(lambda d: spark.table(f"{database}.{d}"))


def results_per_race_audit(spark, raw_dir) -> DataFrame:
    """Stored result rows per race, highest race id first."""
    results = feed(spark, raw_dir).fact("results")
    return results.groupBy("race_id").agg(F.count(F.lit(1)).alias("rows")).orderBy(
        F.col("race_id").desc()
    )


def loaded_drops(spark, raw_dir) -> DataFrame:
    """Which drops each processed fact table currently holds rows from."""
    state = feed(spark, raw_dir)
    frames = [
        state.fact(t).groupBy("file_date").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), "file_date", "rows"
        )
        for t in ("results", "pit_stops", "lap_times", "qualifying")
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def dedup_results(spark, raw_dir, file_date=None) -> DataFrame:
    """One drop's raw results reduced to one row per race and driver (lowest resultId)."""
    src = source(spark, raw_dir)
    date = file_date or src.drops("results")[-1]
    return dedup_raw_results(src.read("results", date))


def overwrite_race_partitions(spark, raw_dir, lake_root=None) -> DataFrame:
    """Alternative results load: each drop replaces the stored rows of its races."""
    lake = _lake(spark, "overwrite_race_partitions", lake_root, raw_dir)
    src = source(spark, raw_dir)
    for date in src.drops("results"):
        batch = pipeline.Batch(date, clock())
        pipeline.replace_races(lake, src, batch)
    return lake.read("results")


def drop_and_append_races(spark, raw_dir, database: str | None = None, location=None) -> DataFrame:
    """Alternative results load into a managed table: drop the batch's race
    partitions, then append the batch. The database lives under ``location``
    (default: a new folder under the checkpoint directory)."""
    src = source(spark, raw_dir)
    where = location or scratch_folder(spark, "drop_and_append")
    db = database or "lake_" + where.rsplit("-", 1)[-1]
    table = pipeline.drop_and_append(spark, src, db, location=where)
    return spark.table(table).select(*TABLE_SCHEMAS["results"].fieldNames())


def export_snapshot_parquet(spark, raw_dir, folder=None) -> DataFrame:
    """Write the current driver standings to a plain Parquet folder and read them back."""
    target = folder or scratch_folder(spark, "driver_standings_export")
    standings = feed(spark, raw_dir).driver_standings()
    standings.write.mode("overwrite").parquet(target)
    return spark.read.schema(standings.schema).parquet(target)


def merge_key_validation(spark, raw_dir) -> DataFrame:
    """Every NULL or repeated merge key per fact dataset and drop."""
    return quality.merge_key_validation(source(spark, raw_dir))


def raw_results_quarantine(spark, raw_dir, folder=None) -> DataFrame:
    """Raw result rows the load does not keep, with the reason, written as a table."""
    target = folder or scratch_folder(spark, "results_quarantine")
    rows = quality.results_quarantine(source(spark, raw_dir).read("results"))
    rows.write.mode("overwrite").parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


def orphan_references(spark, raw_dir) -> DataFrame:
    """Current results whose race, driver, team or circuit is missing."""
    state = feed(spark, raw_dir)
    return quality.orphan_references(
        state.fact("results"),
        *(state.snapshot(d) for d in ("races", "circuits", "drivers", "constructors")),
    )


def late_corrections_report(spark, raw_dir) -> DataFrame:
    """Results whose finish changed when a later drop resent them."""
    return quality.late_corrections(feed(spark, raw_dir).fact_batches("results"))


def snapshot_changes(spark, raw_dir) -> DataFrame:
    """Dimension rows added, removed or changed between consecutive drops."""
    return quality.snapshot_changes(source(spark, raw_dir))



# -------------------------------------------------------------------- reports
def driver_career_summary(spark, raw_dir) -> DataFrame:
    """One line per driver over the whole history: seasons, starts, wins, podiums, points, best finish."""
    return reports.driver_career_summary(feed(spark, raw_dir))


def constructor_season_summary(spark, raw_dir) -> DataFrame:
    """Per team and season: cars, races, drivers, wins, points and share of the season's points."""
    return reports.constructor_season_summary(feed(spark, raw_dir))


def circuit_winners(spark, raw_dir) -> DataFrame:
    """For each circuit, the driver or drivers with the most wins there."""
    return reports.circuit_winners(feed(spark, raw_dir))


def points_progression(spark, raw_dir) -> DataFrame:
    """Running championship points of each driver after every race of a season."""
    return reports.points_progression(feed(spark, raw_dir))


def championship_leader_by_round(spark, raw_dir) -> DataFrame:
    """Who led the drivers' championship after each race of each season."""
    return reports.championship_leader_by_round(feed(spark, raw_dir))


def championship_clinch_round(spark, raw_dir) -> DataFrame:
    """For each season, the race after which the champion could no longer be caught."""
    return reports.championship_clinch_round(feed(spark, raw_dir))


def qualifying_gap_to_pole(spark, raw_dir) -> DataFrame:
    """Each qualifying entry's best time and its gap to pole."""
    return reports.qualifying_gap_to_pole(feed(spark, raw_dir))


def grid_to_finish_gain(spark, raw_dir) -> DataFrame:
    """Places gained from grid to finish per driver and season."""
    return reports.grid_to_finish_gain(feed(spark, raw_dir))


def retirement_rates(spark, raw_dir) -> DataFrame:
    """Share of each team's starts per season without a classified finish."""
    return reports.retirement_rates(feed(spark, raw_dir))


def fastest_laps_per_race(spark, raw_dir) -> DataFrame:
    """The fastest lap of each race from lap timing."""
    return reports.fastest_laps_per_race(feed(spark, raw_dir))


def lap_time_consistency(spark, raw_dir) -> DataFrame:
    """Mean, spread and best lap per driver and race, without out-laps and pit laps."""
    return reports.lap_time_consistency(feed(spark, raw_dir))


def laps_led(spark, raw_dir) -> DataFrame:
    """Laps and races led per driver per season."""
    return reports.laps_led(feed(spark, raw_dir))


def pit_stop_summary(spark, raw_dir) -> DataFrame:
    """Stops, total and shortest stationary time per race and driver."""
    return reports.pit_stop_summary(feed(spark, raw_dir))


def pit_crew_ranking(spark, raw_dir) -> DataFrame:
    """Teams ranked each season by their median pit-stop time."""
    return reports.pit_crew_ranking(feed(spark, raw_dir))


def stint_lengths(spark, raw_dir) -> DataFrame:
    """Each driver's race split into stints between pit stops."""
    return reports.stint_lengths(feed(spark, raw_dir))


def position_changes_per_lap(spark, raw_dir) -> DataFrame:
    """Places gained and lost between consecutive laps per race and driver."""
    return reports.position_changes_per_lap(feed(spark, raw_dir))


def qualifying_vs_finish(spark, raw_dir) -> DataFrame:
    """Per season, how well qualifying position predicts the finish."""
    return reports.qualifying_vs_finish(feed(spark, raw_dir))


def teammate_head_to_head(spark, raw_dir) -> DataFrame:
    """Per team and season, how often each teammate finished ahead of the other."""
    return reports.teammate_head_to_head(feed(spark, raw_dir))


def hat_tricks(spark, raw_dir) -> DataFrame:
    """Races won from pole while also setting the fastest lap."""
    return reports.hat_tricks(feed(spark, raw_dir))


def race_gap_to_winner(spark, raw_dir) -> DataFrame:
    """Time gap to the race winner for every same-lap finisher."""
    return reports.race_gap_to_winner(feed(spark, raw_dir))


def results_lap_consistency(spark, raw_dir) -> DataFrame:
    """Results whose completed laps disagree with lap timing."""
    return reports.results_lap_consistency(feed(spark, raw_dir))


def points_rollup(spark, raw_dir) -> DataFrame:
    """Points at season, season-team and season-team-driver levels with subtotals."""
    return reports.points_rollup(feed(spark, raw_dir))


def decade_team_wins_pivot(spark, raw_dir) -> DataFrame:
    """Wins of each team by decade, one column per decade."""
    return reports.decade_team_wins_pivot(feed(spark, raw_dir))


def season_calendar(spark, raw_dir) -> DataFrame:
    """Per season: races scheduled and raced, first and last race day, circuits."""
    return reports.season_calendar(feed(spark, raw_dir))


def nationality_points(spark, raw_dir) -> DataFrame:
    """Points, drivers and wins per normalised driver nationality per season."""
    return reports.nationality_points(feed(spark, raw_dir))


def lap_time_percentile_within_race(spark, raw_dir) -> DataFrame:
    """Every timed lap placed within its race's lap-time distribution."""
    return reports.lap_time_percentile_within_race(feed(spark, raw_dir))


def podium_counts(spark, raw_dir) -> DataFrame:
    """Top 20 drivers by all-time podium finishes, ties included."""
    return reports.podium_counts(feed(spark, raw_dir))


def points_streaks(spark, raw_dir) -> DataFrame:
    """Longest run of consecutive races in which each driver scored."""
    return reports.points_streaks(feed(spark, raw_dir))


def race_winner_margin(spark, raw_dir) -> DataFrame:
    """Winning margin of each race over the runner-up."""
    return reports.race_winner_margin(feed(spark, raw_dir))


def approx_distinct_drivers_per_season(spark, raw_dir) -> DataFrame:
    """Approximate distinct drivers per season in results and lap timing."""
    return reports.approx_distinct_drivers_per_season(feed(spark, raw_dir))


def lap_time_quantiles(spark, raw_dir) -> DataFrame:
    """Approximate median and 90th-percentile lap time per circuit and season."""
    return reports.lap_time_quantiles(feed(spark, raw_dir))


def approx_lap_leaders_heavy_hitters(spark, raw_dir) -> DataFrame:
    """Drivers who led at least 1% of all led laps."""
    return reports.approx_lap_leaders_heavy_hitters(feed(spark, raw_dir))


def sampled_lap_stats(spark, raw_dir) -> DataFrame:
    """Mean lap time per season estimated from a 1% sample of timed laps."""
    return reports.sampled_lap_stats(feed(spark, raw_dir))


def driver_dimension_history(spark, raw_dir, lake_root=None) -> DataFrame:
    """Versions of every driver across snapshots with their validity range, upserted
    into a history table: a new version also closes the one before it."""
    lake = _lake(spark, "driver_history", lake_root)
    src = source(spark, raw_dir)
    versions = reports.driver_versions(src.read("drivers").where("driverId IS NOT NULL"))
    lake.upsert("driver_history", versions, src.drops("drivers")[-1])
    return lake.read("driver_history")


# ------------------------------------------------------------------ lap timing
def race_trace(spark, raw_dir) -> DataFrame:
    """Elapsed time, gap to the leader and interval to the car ahead after every lap."""
    return laps.race_trace(feed(spark, raw_dir).fact("lap_times"))


def on_track_overtakes(spark, raw_dir) -> DataFrame:
    """Who overtook whom on the track, without places won through pit stops."""
    state = feed(spark, raw_dir)
    return laps.on_track_overtakes(state.fact("lap_times"), state.fact("pit_stops"))


def neutralised_periods(spark, raw_dir) -> DataFrame:
    """Periods of each race in which the whole field was slowed."""
    return laps.neutralised_periods(feed(spark, raw_dir).fact("lap_times"))


# --------------------------------------------------------------------- ratings
def elo_driver_ratings_by_season(spark, raw_dir) -> DataFrame:
    """Elo ratings updated once per season from its head-to-head record."""
    state = feed(spark, raw_dir)
    return ratings.elo_by_season(state.fact("results"), state.snapshot("races"))


def driver_and_car_ratings(spark, raw_dir) -> DataFrame:
    """Strength of each driver in an average car, and of each season's cars."""
    state = feed(spark, raw_dir)
    return ratings.driver_and_car(state.fact("results"), state.snapshot("races"))


def title_odds(spark, raw_dir) -> DataFrame:
    """Expected final points and title chances in the latest season."""
    state = feed(spark, raw_dir)
    return ratings.title_odds(state.fact("results"), state.snapshot("races"))


# --------------------------------------------------------------------- graphs
def teammate_components(spark, raw_dir) -> DataFrame:
    """Connected components of the teammate graph across all seasons."""
    rows = reports.results_with_year(feed(spark, raw_dir))
    return graphs.teammate_components(rows)


def teammate_chain(spark, raw_dir, driver_id=None) -> DataFrame:
    """The shortest chain of teammates between one driver and every other.

    The default is the driver with the most results, of equal ones the smallest id."""
    state = feed(spark, raw_dir)
    years = state.snapshot("races").where("race_year IS NOT NULL").select("race_id", "race_year").distinct()
    results = state.fact("results").where("driver_id IS NOT NULL AND constructor_id IS NOT NULL")
    if driver_id is None:
        counts = results.join(years, "race_id", "left_semi").groupBy("driver_id").count()
        most = counts.agg(F.max_by("driver_id", F.struct("count", -F.col("driver_id"))).alias("id")).first()
        driver_id = -1 if most.id is None else most.id
    return graphs.teammate_chain(results.join(years, "race_id"), driver_id)


def driver_dominance_pagerank(spark, raw_dir) -> DataFrame:
    """PageRank over the beaten-by graph of drivers."""
    return graphs.dominance_pagerank(feed(spark, raw_dir).fact("results"))


# ---------------------------------------------------------------------- model
def finish_position_model(spark, raw_dir) -> DataFrame:
    """Finishing order predicted from pre-race facts, trained on 1994-2015, for 2016 on."""
    return model.finish_position_model(feed(spark, raw_dir))


def undercuts(spark, raw_dir) -> DataFrame:
    """Drivers who passed a rival by stopping up to three laps earlier."""
    state = feed(spark, raw_dir)
    return laps.undercuts(state.fact("lap_times"), state.fact("pit_stops"))


def comeback_drives(spark, raw_dir) -> DataFrame:
    """Pit stops that cost places, all of them regained within ten laps."""
    state = feed(spark, raw_dir)
    return laps.comeback_drives(state.fact("lap_times"), state.fact("pit_stops"))


def chance_of_still_running(spark, raw_dir) -> DataFrame:
    """Per season: the chance that a car is still running after each lap."""
    return reports.chance_of_still_running(feed(spark, raw_dir))


def season_span_statistics(spark, raw_dir, target=None) -> DataFrame:
    """Typical lap times and number of drivers for every span of seasons.

    Summaries are stored in ``target``, drop by drop; drops that have theirs are not read again."""
    state = feed(spark, raw_dir)
    target = target or scratch_folder(spark, "season_span_statistics")
    for date in state.dataset_drops("lap_times"):
        if not files.exists(spark, f"{target}/file_date={date}/_SUCCESS"):
            spans.store_summaries(state.source.read("lap_times", date), date, target)
    summaries = spark.read.schema(spans.SUMMARY).parquet(target)
    return spans.season_spans(summaries, state.snapshot("races"))


def pace_breaks(spark, raw_dir) -> DataFrame:
    """The laps on which a driver's pace within a stint breaks, and the trend before and after."""
    state = feed(spark, raw_dir)
    return pace.pace_breaks(state.fact("lap_times"), reports.stint_lengths(state))


def races_that_unfolded_alike(spark, raw_dir) -> DataFrame:
    """For each race, the one whose pace rose and fell most alike, also if some laps earlier or later."""
    return alike.alike_races(feed(spark, raw_dir).fact("lap_times"))


def lap_record_progression(spark, raw_dir) -> DataFrame:
    """Each circuit's race lap record through time: who broke it, by how much, how long it stood."""
    return laps.lap_record_progression(feed(spark, raw_dir))


def pre_race_features(spark, raw_dir) -> DataFrame:
    """What was known of driver, team and circuit before each race's day, for every entry."""
    return features.pre_race_features(feed(spark, raw_dir))
