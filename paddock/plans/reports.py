"""Race-analysis reports over the current processed tables.

Every report takes a ``FeedState`` (or the tables it needs) and returns a lazy
DataFrame. Totals are plain aggregations (combined map-side). Windows are used
where a row needs its neighbours or its group's extreme (lap-to-lap changes,
running totals, fastest lap of a race); their partitions are a race, a
driver's race, a season's races or a driver's career, all bounded by the sport
rather than by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import digits_to_int, lap_time_ms
from paddock.operators.merge import with_totals
from paddock.operators.ranking import with_rank
from paddock.plans.state import FeedState


# ------------------------------------------------------------------- helpers
def calendar(state: FeedState) -> DataFrame:
    """Newest race snapshot with the race day: race_id, race_year, circuit_id, race_day."""
    date = state.newest("races")
    raw = state.source.read("races", date if date is not None else "")
    races = raw.select(
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        F.col("circuitId").alias("circuit_id"),
        F.col("date").alias("race_day"),
    )
    return one_per_id(races, "race_id", "race_year", "circuit_id", "race_day")


def calendar_days(state: FeedState) -> DataFrame:
    """The day of each race in the newest snapshot, the earliest where it lists several."""
    raw = state.source.read("races", state.newest("races") or "")
    return raw.groupBy(F.col("raceId").alias("race_id")).agg(F.min("date").alias("race_day"))


def one_per_id(dimension: DataFrame, id_col: str, *cols: str) -> DataFrame:
    """``cols`` of each id; where a snapshot lists an id twice, the smallest values count."""
    rows = dimension.groupBy(id_col).agg(F.min(F.struct(*cols)).alias("_row"))
    return rows.select(id_col, *(F.col(f"_row.{c}").alias(c) for c in cols))


def results_with_year(state: FeedState) -> DataFrame:
    """Current results that have a race, with its season."""
    races = one_per_id(state.snapshot("races"), "race_id", "race_year")
    return state.fact("results").join(races, "race_id")


def at_group_extreme(
    df: DataFrame, group_cols: Sequence[str], value_col: str, kind: str = "min"
) -> DataFrame:
    """Rows whose ``value_col`` equals the group's min (or max); ties keep every row.

    A window over the group: the groups used here (a race, a circuit) are
    bounded by the sport itself, and a window avoids computing ``df`` twice.
    """
    agg = F.min(value_col) if kind == "min" else F.max(value_col)
    best = agg.over(Window.partitionBy(*group_cols))
    return df.withColumn("_best", best).where(F.col(value_col) == F.col("_best")).drop("_best")


def _name_of(dimension: DataFrame, id_col: str, name_col: str, alias: str) -> DataFrame:
    return one_per_id(dimension, id_col, name_col).withColumnRenamed(name_col, alias)


# ------------------------------------------------------------- career/season
def driver_career_summary(state: FeedState) -> DataFrame:
    """One line per driver: seasons, starts, wins, podiums, points, best finish."""
    r = results_with_year(state)
    career = r.groupBy("driver_id").agg(
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"),
        F.count_distinct("race_id").alias("starts"),
        F.count_distinct(F.when(F.col("position") == 1, F.col("race_id"))).alias("wins"),
        F.count_distinct(F.when(F.col("position").between(1, 3), F.col("race_id"))).alias(
            "podiums"
        ),
        F.sum("points").alias("total_points"),
        F.min("position").alias("best_position"),
    )
    names = _name_of(state.snapshot("drivers"), "driver_id", "name", "driver_name")
    return career.join(names, "driver_id", "left").select(
        "driver_id",
        "driver_name",
        "first_season",
        "last_season",
        "starts",
        "wins",
        "podiums",
        "total_points",
        "best_position",
    )


def constructor_season_summary(state: FeedState) -> DataFrame:
    """Per team and season: cars, races, drivers, wins, points and points share."""
    r = results_with_year(state)
    per_team = r.groupBy("race_year", "constructor_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("race_id").alias("races"),
        F.count_distinct("driver_id").alias("drivers"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"),
    )
    season_total = F.sum("points").over(Window.partitionBy("race_year"))
    shared = per_team.withColumn(
        "points_share", F.when(season_total != 0, F.col("points") / season_total)
    )
    names = _name_of(state.snapshot("constructors"), "constructor_id", "name", "team_name")
    return shared.join(names, "constructor_id", "left").select(
        "race_year",
        "constructor_id",
        "team_name",
        "entries",
        "races",
        "drivers",
        "wins",
        "points",
        "points_share",
    )


def circuit_winners(state: FeedState) -> DataFrame:
    """Per circuit, the driver or drivers with the most wins there."""
    races = one_per_id(state.snapshot("races"), "race_id", "circuit_id")
    results = state.fact("results").join(races, "race_id")
    wins = (
        results.where(F.col("position") == 1)
        .select("circuit_id", "race_id", "driver_id")
        .distinct()
        .groupBy("circuit_id", "driver_id")
        .agg(F.count(F.lit(1)).alias("wins"))
    )
    top = at_group_extreme(wins, ["circuit_id"], "wins", "max")
    held = results.groupBy("circuit_id").agg(F.count_distinct("race_id").alias("races_held"))
    circuits = _name_of(state.snapshot("circuits"), "circuit_id", "name", "circuit_name")
    drivers = _name_of(state.snapshot("drivers"), "driver_id", "name", "driver_name")
    return (
        top.join(held, "circuit_id", "left")
        .join(circuits, "circuit_id", "left")
        .join(drivers, "driver_id", "left")
        .select("circuit_id", "circuit_name", "driver_id", "driver_name", "wins", "races_held")
    )


def points_progression(state: FeedState, with_wins: bool = False) -> DataFrame:
    """Running championship points of every driver after each race of a season.

    Races are ordered by day, then id; ``race_index`` counts the season's races
    that have results. With ``with_wins`` the running count of wins is added.
    """
    cal = calendar(state)
    per_race = (
        state.fact("results")
        .join(cal, "race_id")
        .groupBy("race_year", "race_id", "race_day", "driver_id")
        .agg(
            F.sum(F.coalesce(F.col("points"), F.lit(0.0))).alias("race_points"),
            F.max(F.col("position") == 1).alias("_won"),
        )
    )
    order = Window.partitionBy("race_year").orderBy("race_day", "race_id")
    races = (
        per_race.select("race_year", "race_id", "race_day")
        .distinct()
        .withColumn("race_index", F.row_number().over(order).cast("int"))
        .drop("race_day")
    )
    running = (
        Window.partitionBy("race_year", "driver_id")
        .orderBy("race_index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    out = (
        per_race.drop("race_day")
        .join(races, ["race_year", "race_id"])
        .withColumn("cumulative_points", F.sum("race_points").over(running))
    )
    cols = ["race_year", "race_id", "race_index", "driver_id", "race_points", "cumulative_points"]
    if with_wins:
        won = F.coalesce(F.col("_won"), F.lit(False)).cast("long")
        out = out.withColumn("wins_so_far", F.sum(won).over(running))
        cols.append("wins_so_far")
    return out.select(*cols)


def _season_races(progress: DataFrame) -> DataFrame:
    return progress.select("race_year", "race_id", "race_index").distinct()


def _lead_table(progress: DataFrame) -> DataFrame:
    """Per season and race: the leading total and the last race it still leads.

    Totals never fall, so the lead is the running maximum of posted totals and
    equal leads form one run of consecutive races.
    """
    per_race_max = progress.groupBy("race_year", "race_index").agg(
        F.max("cumulative_points").alias("race_max")
    )
    upto = Window.partitionBy("race_year").orderBy("race_index").rowsBetween(
        Window.unboundedPreceding, 0
    )
    lead = per_race_max.withColumn("lead", F.max("race_max").over(upto)).drop("race_max")
    return lead.withColumn(
        "lead_end", F.max("race_index").over(Window.partitionBy("race_year", "lead"))
    )


def _lead_spells(progress: DataFrame) -> DataFrame:
    """Postings that equal the lead, with the last race of each lead spell.

    A posting at race R leads from R until the driver's next race or the last
    race of the current lead value, whichever comes first.
    """
    driver_order = Window.partitionBy("race_year", "driver_id").orderBy("race_index")
    posts = progress.withColumn("next_index", F.lead("race_index").over(driver_order))
    lead = _lead_table(progress)
    return (
        posts.join(lead, ["race_year", "race_index"])
        .where(F.col("cumulative_points") == F.col("lead"))
        .withColumn(
            "end_index",
            F.least(F.coalesce(F.col("next_index") - 1, F.col("lead_end")), F.col("lead_end")),
        )
    )


def championship_leader_by_round(state: FeedState) -> DataFrame:
    """Who led the drivers' championship after each race of each season.

    Championship points are never negative, so a driver's running total only
    grows and the leading total after race R is the running maximum of the
    totals posted up to R. Each posting that equals the lead holds it for a
    spell of races; spells are expanded with ``sequence``/``explode`` (as many
    rows as the answer has), so no driver-by-race grid is built.
    """
    progress = points_progression(state, with_wins=True)
    races = _season_races(progress)
    spells = _lead_spells(progress)
    spread = spells.select(
        "race_year",
        "driver_id",
        "cumulative_points",
        "wins_so_far",
        F.explode(F.sequence("race_index", "end_index")).alias("race_index"),
    )
    return spread.join(races, ["race_year", "race_index"]).select(
        "race_year",
        "race_id",
        F.col("race_index").cast("int").alias("race_index"),
        "driver_id",
        "cumulative_points",
        F.col("wins_so_far").cast("long").alias("wins_so_far"),
    )


def championship_clinch_round(state: FeedState) -> DataFrame:
    """The race after which each season's champion could no longer be caught.

    After race k of m, a sole leader has clinched when their margin over the
    second-best total exceeds ``(m - k) * max_per_race`` (the largest single
    result of the season). The second-best total after race k is the best total
    among the other drivers; with totals that never fall it is the running
    maximum of the others' postings, found per lead spell without a grid.
    """
    progress = points_progression(state)
    races = _season_races(progress)
    m = races.groupBy("race_year").agg(F.max("race_index").alias("m"))
    best_result = (
        results_with_year(state)
        .groupBy("race_year")
        .agg(F.max("points").alias("max_per_race"))
    )
    spells = _lead_spells(progress)
    # Sole leadership: exactly one driver at the lead after the race.
    leaders = spells.select(
        "race_year", "driver_id", F.explode(F.sequence("race_index", "end_index")).alias("k")
    )
    counted = leaders.groupBy("race_year", "k").agg(
        F.count(F.lit(1)).alias("n_leaders"), F.first("driver_id").alias("leader")
    ).where(F.col("n_leaders") == 1)
    lead = _lead_table(progress).select("race_year", F.col("race_index").alias("k"), "lead")
    # Best total of anyone but the leader after race k: the running maximum of
    # postings by other drivers. Per season the sole-leader spells are few, so
    # each posting is compared with the leader of its own race window only.
    others = progress.select("race_year", "race_index", "driver_id", "cumulative_points")
    upto = Window.partitionBy("race_year", "leader").orderBy("race_index").rowsBetween(
        Window.unboundedPreceding, 0
    )
    leader_ids = counted.select("race_year", "leader").distinct()
    rival_posts = (
        others.join(leader_ids, "race_year")
        .where(F.col("driver_id") != F.col("leader"))
        .groupBy("race_year", "leader", "race_index")
        .agg(F.max("cumulative_points").alias("best_other"))
        .withColumn("second", F.max("best_other").over(upto))
    )
    # Carry the rivals' running best forward to the races where the leader is
    # checked: one ordered pass per (season, leader).
    carry = Window.partitionBy("race_year", "leader").orderBy("race_index", "_kind").rowsBetween(
        Window.unboundedPreceding, 0
    )
    stream = rival_posts.select(
        "race_year", "leader", "race_index", "second", F.lit(0).alias("_kind")
    ).unionByName(
        counted.select(
            "race_year",
            "leader",
            F.col("k").alias("race_index"),
            F.lit(None).cast("double").alias("second"),
            F.lit(1).alias("_kind"),
        )
    )
    at_k = (
        stream.withColumn("second", F.last("second", ignorenulls=True).over(carry))
        .where(F.col("_kind") == 1)
        .select("race_year", F.col("race_index").alias("k"), "leader", "second")
    )
    checks = (
        at_k.join(lead, ["race_year", "k"])
        .join(m, "race_year")
        .join(best_result, "race_year")
        .where(
            (F.col("lead") - F.coalesce(F.col("second"), F.lit(0.0)))
            > (F.col("m") - F.col("k")) * F.col("max_per_race")
        )
        .groupBy("race_year")
        .agg(F.min_by("leader", "k").alias("champion_id"), F.min("k").alias("clinch_index"))
    )
    clinch_race = races.select(
        "race_year", F.col("race_index").alias("clinch_index"), F.col("race_id").alias("clinch_race_id")
    )
    return (
        m.join(checks, "race_year", "left")
        .join(clinch_race, ["race_year", "clinch_index"], "left")
        .select(
            "race_year",
            F.col("m").cast("int").alias("races"),
            F.col("clinch_index").cast("int").alias("clinch_index"),
            "clinch_race_id",
            "champion_id",
        )
    )


def grid_to_finish_gain(state: FeedState) -> DataFrame:
    """Places gained from grid to finish per driver and season."""
    r = results_with_year(state).where(F.col("position").isNotNull() & (F.col("grid") >= 1))
    gain = F.col("grid") - F.col("position")
    return r.groupBy("race_year", "driver_id").agg(
        F.count(F.lit(1)).alias("finishes"),
        F.sum(gain).cast("long").alias("total_gain"),
        F.avg(gain).alias("avg_gain"),
        F.max(gain).cast("int").alias("best_gain"),
    )


def retirement_rates(state: FeedState) -> DataFrame:
    """Share of each team's starts in a season without a classified finish."""
    r = results_with_year(state)
    return r.groupBy("race_year", "constructor_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("position").isNull()).alias("not_classified"),
    ).withColumn("retirement_rate", F.col("not_classified") / F.col("starts"))


def points_rollup(state: FeedState) -> DataFrame:
    """Points at season, season-team and season-team-driver levels with subtotals."""
    r = results_with_year(state)
    rolled = r.rollup("race_year", "constructor_id", "driver_id").agg(
        F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"),
        F.count(F.lit(1)).alias("results"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, 3)
        .when(F.col("_gid") == 1, 2)
        .when(F.col("_gid") == 3, 1)
        .otherwise(0)
    )
    return rolled.select(
        "race_year", "constructor_id", "driver_id", level.cast("int").alias("level"), "points", "results"
    )


DECADES = list(range(1950, 2030, 10))


def decade_team_wins_pivot(state: FeedState) -> DataFrame:
    """Wins of each team per decade, one column per decade from the 1950s to the 2020s."""
    wins = results_with_year(state).where(F.col("position") == 1).withColumn(
        "decade", (F.floor(F.col("race_year") / 10) * 10).cast("int")
    )
    pivoted = wins.groupBy("constructor_id").pivot("decade", DECADES).agg(F.count(F.lit(1)))
    cols = [F.coalesce(F.col(str(d)), F.lit(0)).cast("long").alias(f"d{d}") for d in DECADES]
    total = sum((F.coalesce(F.col(str(d)), F.lit(0)) for d in DECADES), F.lit(0)).cast("long")
    names = _name_of(state.snapshot("constructors"), "constructor_id", "name", "team_name")
    return pivoted.join(names, "constructor_id", "left").select(
        "constructor_id", "team_name", *cols, total.alias("total")
    )


def season_calendar(state: FeedState) -> DataFrame:
    """Per season: races scheduled, races with results, first and last day, circuits."""
    cal = calendar(state)
    raced = state.fact("results").select("race_id").distinct().withColumn("_has", F.lit(True))
    return cal.join(raced, "race_id", "left").groupBy("race_year").agg(
        F.count(F.lit(1)).alias("scheduled"),
        F.count_if(F.col("_has").isNotNull()).alias("with_results"),
        F.min("race_day").alias("first_day"),
        F.max("race_day").alias("last_day"),
        F.count_distinct("circuit_id").alias("circuits"),
    )


def nationality_points(state: FeedState) -> DataFrame:
    """Points, drivers and wins per driver nationality (trimmed, lower-cased) per season."""
    drivers = one_per_id(state.snapshot("drivers"), "driver_id", "nationality").select(
        "driver_id",
        F.lower(F.regexp_replace("nationality", r"^\s+|\s+$", "")).alias("nationality"),
    )
    r = results_with_year(state).join(drivers, "driver_id", "left")
    return r.groupBy("race_year", "nationality").agg(
        F.count_distinct("driver_id").alias("drivers"),
        F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )


def podium_counts(state: FeedState, k: int = 20) -> DataFrame:
    """Top-k drivers by podium finishes (distinct races in the top three), ties included."""
    podiums = (
        state.fact("results")
        .where(F.col("position").between(1, 3))
        .select("race_id", "driver_id")
        .distinct()
        .groupBy("driver_id")
        .agg(F.count(F.lit(1)).alias("podiums"))
    )
    ranked = with_rank(podiums, [], [F.col("podiums").desc()], "podium_rank").where(
        F.col("podium_rank") <= k
    )
    names = _name_of(state.snapshot("drivers"), "driver_id", "name", "driver_name")
    return ranked.join(names, "driver_id", "left").select(
        "driver_id", "driver_name", "podiums", "podium_rank"
    )


def career_prefix(
    rows: DataFrame, key: str, day: str, order: str, values: dict[str, Column]
) -> DataFrame:
    """Running totals of ``values`` over each ``key``'s rows in (day, order) order:
    ``<name>_before`` (strictly earlier rows) and ``<name>_upto`` (this row too),
    plus ``seq``, the row's 1-based position in that order.

    The sums are split in two levels so no window spans a whole career: one
    over a key's rows on one day, one over a key's days (one row per day, so
    bounded by the calendar rather than the data volume). A driver in nearly
    every race therefore never lands in a single sorted partition.
    """
    names = ["_one", *values]
    base = rows.withColumns({"_one": F.lit(1), **{f"_v_{n}": c for n, c in values.items()}})
    vcols = {"_one": F.col("_one"), **{n: F.col(f"_v_{n}") for n in values}}
    within = Window.partitionBy(key, day).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = base.withColumns({f"_l_{n}": F.sum(c).over(within) for n, c in vcols.items()})
    per_day = base.groupBy(key, day).agg(*[F.sum(c).alias(f"_d_{n}") for n, c in vcols.items()])
    earlier_days = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(
        F.col(key).alias("_k"),
        F.col(day).alias("_day"),
        *[F.coalesce(F.sum(f"_d_{n}").over(earlier_days), F.lit(0)).alias(f"_o_{n}") for n in names],
    )
    joined = local.join(
        offsets, F.col(key).eqNullSafe(F.col("_k")) & F.col(day).eqNullSafe(F.col("_day"))
    )
    out = joined.withColumn("seq", F.col("_o__one") + F.col("_l__one"))
    for n, c in vcols.items():
        if n == "_one":
            continue
        upto = F.col(f"_o_{n}") + F.col(f"_l_{n}")
        out = out.withColumns({f"{n}_upto": upto, f"{n}_before": upto - F.col(f"_v_{n}")})
    drop = [c for c in out.columns if c.startswith(("_l_", "_o_", "_v_", "_d_"))]
    return out.drop(*drop, "_k", "_day", "_one")


def points_streaks(state: FeedState) -> DataFrame:
    """Longest run of consecutive races with points per driver (gaps and islands).

    A driver's races run in (day, race id) order, those without a day first; positions and counts of
    scoring races come from ``career_prefix``, so the run id
    ``position - scoring races so far`` is constant along a run.
    """
    days = calendar_days(state)
    races = (
        state.fact("results")
        .join(days, "race_id", "left")
        .groupBy("driver_id", "race_id", "race_day")
        .agg(F.max(F.coalesce(F.col("points") > 0, F.lit(False))).alias("scored"))
    )
    numbered = career_prefix(
        races, "driver_id", "race_day", "race_id", {"scoring": F.col("scored").cast("long")}
    )
    runs = (
        numbered.where("scored")
        .withColumn("_run", F.col("seq") - F.col("scoring_upto"))
        .groupBy("driver_id", "_run")
        .agg(
            F.count(F.lit(1)).alias("length"),
            F.min("seq").alias("_start"),
            F.min_by("race_id", "seq").alias("start_race_id"),
            F.max_by("race_id", "seq").alias("end_race_id"),
        )
    )
    best = runs.groupBy("driver_id").agg(
        F.max("length").alias("longest"),
        F.min_by(
            F.struct("start_race_id", "end_race_id"),
            F.struct((-F.col("length")).alias("l"), F.col("_start").alias("s")),
        ).alias("run"),
    )
    return best.select(
        "driver_id",
        F.col("longest").cast("int").alias("longest"),
        F.col("run.start_race_id").alias("start_race_id"),
        F.col("run.end_race_id").alias("end_race_id"),
    )


# ------------------------------------------------------------------ race-level
def hat_tricks(state: FeedState) -> DataFrame:
    """Races won from pole with the fastest lap."""
    wins = (
        state.fact("results")
        .where((F.col("position") == 1) & (F.col("rank") == 1))
        .select("race_id", "driver_id")
        .distinct()
    )
    poles = state.fact("qualifying").where(F.col("position") == 1).select("race_id", "driver_id")
    years = one_per_id(state.snapshot("races"), "race_id", "race_year")
    return (
        wins.join(poles.distinct(), ["race_id", "driver_id"], "left_semi")
        .join(years, "race_id", "left")
        .select("race_id", "driver_id", "race_year")
    )


def race_gap_to_winner(state: FeedState) -> DataFrame:
    """Time gap to the winner (position_order 1, lowest result id) for same-lap finishers."""
    results = state.fact("results")
    winners = (
        results.where(F.col("position_order") == 1)
        .groupBy("race_id")
        .agg(F.min_by("milliseconds", "result_id").alias("_win_ms"))
        .where(F.col("_win_ms").isNotNull())
    )
    return (
        results.where(F.col("milliseconds").isNotNull())
        .join(winners, "race_id")
        .select(
            "race_id",
            "result_id",
            "driver_id",
            "position_order",
            (F.col("milliseconds").cast("long") - F.col("_win_ms")).alias("gap_ms"),
        )
    )


def race_winner_margin(state: FeedState) -> DataFrame:
    """Winning margin over the runner-up, when both have a race time."""
    results = state.fact("results")

    def at(order: int) -> Column:
        ranked_id = F.when(F.col("position_order") == order, F.col("result_id"))
        return F.min_by(F.struct("driver_id", "milliseconds"), ranked_id)

    firsts = results.groupBy("race_id").agg(at(1).alias("w"), at(2).alias("r"))
    return firsts.where(
        F.col("w.milliseconds").isNotNull() & F.col("r.milliseconds").isNotNull()
    ).select(
        "race_id",
        F.col("w.driver_id").alias("winner_id"),
        F.col("r.driver_id").alias("runner_up_id"),
        (F.col("r.milliseconds").cast("long") - F.col("w.milliseconds")).alias("margin_ms"),
    )


def teammate_head_to_head(state: FeedState) -> DataFrame:
    """Per team and season, how often each pair of teammates finished ahead.

    Teammates are the cars of one team in one race (a handful), so the pairs are
    formed inside that small group and only their counts leave it.
    """
    per_car = (
        results_with_year(state)
        .where(F.col("driver_id").isNotNull() & F.col("constructor_id").isNotNull())
        .groupBy("race_year", "race_id", "constructor_id", "driver_id")
        .agg(F.min("position_order").alias("order"))
    )
    a = per_car.alias("a")
    b = per_car.alias("b")
    pairs = a.join(
        b,
        (F.col("a.race_id") == F.col("b.race_id"))
        & (F.col("a.constructor_id") == F.col("b.constructor_id"))
        & (F.col("a.driver_id") < F.col("b.driver_id")),
    )
    return pairs.groupBy(
        F.col("a.race_year").alias("race_year"),
        F.col("a.constructor_id").alias("constructor_id"),
        F.col("a.driver_id").alias("driver_a"),
        F.col("b.driver_id").alias("driver_b"),
    ).agg(
        F.count(F.lit(1)).alias("races"),
        F.count_if(F.col("a.order") < F.col("b.order")).alias("a_ahead"),
        F.count_if(F.col("a.order") > F.col("b.order")).alias("b_ahead"),
    )


def qualifying_vs_finish(state: FeedState) -> DataFrame:
    """Per season: Pearson correlation of grid position from qualifying and finish,
    poles and poles converted."""
    def unique_pairs(df: DataFrame, pos_name: str) -> DataFrame:
        return (
            df.groupBy("race_id", "driver_id")
            .agg(F.count(F.lit(1)).alias("_n"), F.first("position").alias(pos_name))
            .where(F.col("_n") == 1)
            .drop("_n")
        )

    q = unique_pairs(state.fact("qualifying"), "q_pos")
    r = unique_pairs(state.fact("results"), "r_pos")
    years = one_per_id(state.snapshot("races"), "race_id", "race_year")
    pairs = (
        q.join(r, ["race_id", "driver_id"])
        .where(F.col("q_pos").isNotNull() & F.col("r_pos").isNotNull())
        .join(years, "race_id")
    )
    return pairs.groupBy("race_year").agg(
        F.count(F.lit(1)).alias("pairs"),
        # Without spread in either position there is no correlation.
        F.try_divide(
            F.covar_pop("q_pos", "r_pos"), F.stddev_pop("q_pos") * F.stddev_pop("r_pos")
        ).alias("pearson"),
        F.count_if(F.col("q_pos") == 1).alias("poles"),
        F.count_if((F.col("q_pos") == 1) & (F.col("r_pos") == 1)).alias("poles_won"),
    )


def results_lap_consistency(state: FeedState) -> DataFrame:
    """Results whose laps disagree with lap timing, in races that have lap timing."""
    laps = state.fact("lap_times")
    per_driver = laps.groupBy("race_id", "driver_id").agg(
        F.count("lap").alias("recorded_laps"), F.max("lap").alias("max_lap")  # a driver's lap has one row
    )
    timed_races = per_driver.select("race_id").distinct()
    r = (
        state.fact("results")
        .join(timed_races, "race_id", "left_semi")
        .join(per_driver, ["race_id", "driver_id"], "left")
        .withColumn("result_laps", digits_to_int("laps"))
        .withColumn("recorded_laps", F.coalesce(F.col("recorded_laps"), F.lit(0)).cast("long"))
    )
    differs = ~F.col("result_laps").eqNullSafe(F.col("recorded_laps")) | ~F.col(
        "result_laps"
    ).eqNullSafe(F.col("max_lap"))
    problem = (
        F.when(F.col("result_laps").isNull(), "unreadable")
        .when(F.col("recorded_laps") < F.col("result_laps"), "missing_laps")
        .when(F.col("recorded_laps") > F.col("result_laps"), "extra_laps")
        .otherwise("gap")
    )
    return r.where(differs).select(
        "result_id", "race_id", "driver_id", "result_laps", "recorded_laps", "max_lap",
        problem.alias("problem"),
    )


def qualifying_gap_to_pole(state: FeedState) -> DataFrame:
    """Each qualifying entry's best session time and its gap to the race's pole time.

    The best time is the fastest valid ``M:SS.mmm`` time of q1, q2 and q3;
    entries without one are left out. ``gap_pct`` is the gap relative to pole.
    """
    q = state.fact("qualifying")
    times = [lap_time_ms(c) for c in ("q1", "q2", "q3")]
    best = F.least(*times)
    entries = q.select("race_id", "driver_id", "constructor_id", "position", best.alias("best_ms"))
    timed = entries.where(F.col("best_ms").isNotNull())
    pole = F.min("best_ms").over(Window.partitionBy("race_id"))
    return timed.withColumn("_pole", pole).select(
        "race_id",
        "driver_id",
        "constructor_id",
        "position",
        "best_ms",
        (F.col("best_ms") - F.col("_pole")).alias("gap_ms"),
        ((F.col("best_ms") - F.col("_pole")) / F.col("_pole")).alias("gap_pct"),
    )


# ---------------------------------------------------------------- lap timing
def fastest_laps_per_race(state: FeedState) -> DataFrame:
    """The fastest timed lap of each race (ties give several rows)."""
    laps = state.fact("lap_times").where(F.col("milliseconds").isNotNull())
    best = at_group_extreme(laps, ["race_id"], "milliseconds", "min")
    return best.select(
        "race_id", "driver_id", "lap", F.col("milliseconds").alias("lap_ms"), F.col("time").alias("lap_time")
    )


def lap_time_consistency(state: FeedState) -> DataFrame:
    """Mean, spread and best lap per driver and race, without lap 1, pit laps and
    the lap after each pit stop."""
    laps = state.fact("lap_times").where(F.col("milliseconds").isNotNull() & (F.col("lap") != 1))
    stops = state.fact("pit_stops").where(F.col("lap").isNotNull()).select(
        "race_id", "driver_id", "lap"
    )
    excluded = stops.unionByName(stops.withColumn("lap", F.col("lap") + 1)).distinct()
    used = laps.join(excluded, ["race_id", "driver_id", "lap"], "left_anti")
    return used.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("laps_used"),
        F.avg("milliseconds").alias("mean_ms"),
        F.stddev_samp("milliseconds").alias("stddev_ms"),
        F.min("milliseconds").alias("best_ms"),
    )


def laps_led(state: FeedState) -> DataFrame:
    """Laps and races led per driver and season."""
    years = one_per_id(state.snapshot("races"), "race_id", "race_year")
    led = state.fact("lap_times").where(F.trim("position") == "1").join(years, "race_id")
    return led.groupBy("race_year", "driver_id").agg(
        F.count(F.lit(1)).alias("laps_led"), F.count_distinct("race_id").alias("races_led")
    )


def lap_time_percentile_within_race(state: FeedState) -> DataFrame:
    """Each timed lap's percent rank within its race (0 = fastest)."""
    laps = state.fact("lap_times").where(F.col("milliseconds").isNotNull())
    w = Window.partitionBy("race_id").orderBy("milliseconds")
    return laps.select(
        "race_id",
        "driver_id",
        "lap",
        "milliseconds",
        F.percent_rank().over(w).alias("pct_rank"),
    ).withColumn("fastest_decile", F.col("pct_rank") <= 0.1)


def position_changes_per_lap(state: FeedState) -> DataFrame:
    """Places gained and lost between consecutive laps per driver and race."""
    laps = state.fact("lap_times").select(
        "race_id", "driver_id", "lap", digits_to_int("position").alias("pos")
    )
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    steps = laps.withColumn("prev_lap", F.lag("lap").over(w)).withColumn(
        "prev_pos", F.lag("pos").over(w)
    )
    valid = (F.col("prev_lap") == F.col("lap") - 1) & F.col("pos").isNotNull() & F.col(
        "prev_pos"
    ).isNotNull()
    delta = F.col("prev_pos") - F.col("pos")
    return (
        steps.groupBy("race_id", "driver_id")
        .agg(
            F.count(F.lit(1)).alias("_laps"),
            F.count_if(valid & (delta > 0)).alias("gains"),
            F.coalesce(F.sum(F.when(valid & (delta > 0), delta)), F.lit(0)).cast("long").alias(
                "places_gained"
            ),
            F.count_if(valid & (delta < 0)).alias("losses"),
            F.coalesce(F.sum(F.when(valid & (delta < 0), -delta)), F.lit(0)).cast("long").alias(
                "places_lost"
            ),
        )
        .where(F.col("_laps") >= 2)
        .drop("_laps")
    )


def pit_stop_summary(state: FeedState) -> DataFrame:
    """Stops, total and shortest stationary time and first stop lap per driver and race."""
    return state.fact("pit_stops").groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum("milliseconds").cast("long").alias("total_ms"),
        F.min("milliseconds").alias("min_ms"),
        F.min("lap").alias("first_lap"),
    )


def pit_crew_ranking(state: FeedState, min_stops: int = 10, red_flag_ms: int = 60000) -> DataFrame:
    """Teams ranked per season by their lower-median stop time (at least ``min_stops``)."""
    teams = (
        state.fact("results")
        .groupBy("race_id", "driver_id")
        .agg(
            F.min("constructor_id").alias("constructor_id"),
            F.max("constructor_id").alias("_other"),
            F.count_if(F.col("constructor_id").isNull()).alias("_nulls"),
        )
        .where((F.col("constructor_id") == F.col("_other")) & (F.col("_nulls") == 0))
        .drop("_other", "_nulls")
    )
    years = one_per_id(state.snapshot("races"), "race_id", "race_year")
    stops = (
        state.fact("pit_stops")
        .where(F.col("milliseconds").isNotNull() & (F.col("milliseconds") < red_flag_ms))
        .join(teams, ["race_id", "driver_id"])
        .join(years, "race_id")
    )
    medians = (
        stops.groupBy("race_year", "constructor_id")
        .agg(
            F.count(F.lit(1)).alias("stops"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY milliseconds)").alias("median_ms"),
        )
        .where(F.col("stops") >= min_stops)
        .withColumn("median_ms", F.col("median_ms").cast("int"))
    )
    return with_rank(medians, ["race_year"], [F.col("median_ms").asc()], "crew_rank")


def stint_lengths(state: FeedState) -> DataFrame:
    """Each driver's race split into stints at the pit-stop laps.

    A stint ends at a pit lap p and the next starts at p + 1; the first starts
    at lap 1 and the last ends at the highest lap. Pit laps at or beyond the
    highest lap start no new stint. Lap rows and stop rows of a driver's race
    are taken together in lap order (a stop after its lap), so a running count
    of stops numbers the stints; everything is keyed by (race, driver).
    """
    key = ["race_id", "driver_id"]
    laps = state.fact("lap_times").where("lap >= 1")
    laps = laps.select(*key, "lap", "milliseconds", F.lit(0).alias("_stop"))
    stops = (
        state.fact("pit_stops")
        .where(F.col("lap").isNotNull() & (F.col("lap") >= 1))
        .select(*key, "lap")
        .distinct()
        .select(*key, "lap", F.lit(None).cast("int").alias("milliseconds"), F.lit(1).alias("_stop"))
    )
    race = Window.partitionBy(*key)
    rows = (
        laps.unionByName(stops)
        .withColumn("max_lap", F.max(F.when(F.col("_stop") == 0, F.col("lap"))).over(race))
        .where(F.col("max_lap").isNotNull() & ((F.col("_stop") == 0) | (F.col("lap") < F.col("max_lap"))))
    )
    earlier = Window.partitionBy(*key).orderBy("lap", "_stop").rowsBetween(
        Window.unboundedPreceding, -1
    )
    numbered = rows.withColumn("stint", F.coalesce(F.sum("_stop").over(earlier), F.lit(0)) + 1)
    stints = numbered.groupBy(*key, "stint").agg(
        F.coalesce(F.max(F.when(F.col("_stop") == 1, F.col("lap"))), F.max("max_lap")).alias(
            "last_lap"
        ),
        F.avg(F.when(F.col("_stop") == 0, F.col("milliseconds"))).alias("mean_ms"),
    )
    by_stint = Window.partitionBy(*key).orderBy("stint")
    return stints.select(
        *key,
        F.col("stint").cast("int").alias("stint"),
        F.coalesce(F.lag("last_lap").over(by_stint) + 1, F.lit(1)).cast("int").alias("first_lap"),
        F.col("last_lap").cast("int").alias("last_lap"),
        (F.col("last_lap") - F.coalesce(F.lag("last_lap").over(by_stint), F.lit(0)))
        .cast("int")
        .alias("laps"),
        "mean_ms",
    )


# --------------------------------------------------------------- approximate
def approx_distinct_drivers_per_season(state: FeedState, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct drivers per season in results and lap timing."""
    years = one_per_id(state.snapshot("races"), "race_id", "race_year")
    in_results = (
        state.fact("results")
        .join(years, "race_id")
        .groupBy("race_year")
        .agg(F.approx_count_distinct("driver_id", rsd).alias("drivers_est"))
    )
    in_laps = (
        state.fact("lap_times")
        .join(years, "race_id")
        .groupBy("race_year")
        .agg(F.approx_count_distinct("driver_id", rsd).alias("lap_drivers_est"))
    )
    return in_results.join(in_laps, "race_year", "left").select(
        "race_year",
        "drivers_est",
        F.coalesce(F.col("lap_drivers_est"), F.lit(0)).cast("long").alias("lap_drivers_est"),
    )


def lap_time_quantiles(state: FeedState, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile lap time per circuit and season."""
    races = one_per_id(state.snapshot("races"), "race_id", "race_year", "circuit_id")
    laps = state.fact("lap_times").where(F.col("milliseconds").isNotNull()).join(races, "race_id")
    q = F.percentile_approx("milliseconds", [0.5, 0.9], accuracy)
    return (
        laps.groupBy("circuit_id", "race_year")
        .agg(F.count(F.lit(1)).alias("laps"), q.alias("_q"))
        .select(
            "circuit_id",
            "race_year",
            "laps",
            F.col("_q")[0].cast("int").alias("p50_ms"),
            F.col("_q")[1].cast("int").alias("p90_ms"),
        )
    )


def approx_lap_leaders_heavy_hitters(state: FeedState, support: float = 0.01) -> DataFrame:
    """Drivers holding at least ``support`` of all led laps.

    Counts come from a map-side combined aggregation, which is exact, so the
    error bound is met with room to spare; the total is a one-row aggregate
    attached to each driver's count.
    """
    led = state.fact("lap_times").where(F.trim("position") == "1")
    counts = led.groupBy("driver_id").agg(F.count(F.lit(1)).alias("laps_led_est"))
    total = led.agg(F.count(F.lit(1)).alias("_total"))
    return (
        with_totals(counts, total)
        .where(F.col("laps_led_est") >= F.lit(support) * F.col("_total"))
        .select(
            "driver_id",
            "laps_led_est",
            (F.col("laps_led_est") / F.col("_total")).alias("share_est"),
        )
    )


def sampled_lap_stats(state: FeedState, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Mean lap time per season estimated from a random sample of timed laps.

    A hash of the seed and the lap's key decides, so the sample is the same however the
    rows are partitioned.
    """
    years = one_per_id(state.snapshot("races"), "race_id", "race_year")
    draw = F.pmod(F.xxhash64(F.lit(seed), "race_id", "driver_id", "lap"), F.lit(1_000_000))
    laps = state.fact("lap_times").where(draw < F.lit(round(fraction * 1_000_000)))
    sample = laps.where(F.col("milliseconds").isNotNull()).join(years, "race_id")
    return sample.groupBy("race_year").agg(
        F.count(F.lit(1)).alias("sampled"), F.avg("milliseconds").alias("mean_ms_est")
    )


# ---------------------------------------------------------------- dimensions
def driver_versions(raw_drivers: DataFrame) -> DataFrame:
    """Change history of drivers from successive snapshots, one row per version."""
    from paddock.functions.columns import full_name

    tracked = ["driverRef", "number", "code", "name", "dob", "nationality", "url"]
    # A drop holding one driver twice keeps the smallest row, column by column.
    columns = ["driverRef", "number", "code", "name.forename", "name.surname", "dob", "nationality", "url"]
    per_drop = Window.partitionBy("driverId", "file_date").orderBy(*columns)
    one = raw_drivers.withColumn("_n", F.row_number().over(per_drop)).where("_n = 1")
    w = Window.partitionBy("driverId").orderBy("file_date")
    current = F.struct(*[F.col(c) for c in tracked])
    starts = (
        one.withColumn("_prev", F.lag(current).over(w))
        .where(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(current))
    )
    nxt = Window.partitionBy("driverId").orderBy("file_date")
    versions = starts.withColumn("valid_to", F.lead("file_date").over(nxt))
    return versions.select(
        F.col("driverId").alias("driver_id"),
        F.col("file_date").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        full_name("name.forename", "name.surname").alias("name"),
        "number",
        "code",
        "nationality",
    )


def chance_of_still_running(state: FeedState) -> DataFrame:
    """Per season and lap on which cars retired: cars at risk, retired, and the chance to run on.

    The product-limit estimate: cars that finish, or stop for another reason than retiring, count
    as at risk up to their last lap and tell nothing about later ones. Results are first counted
    by season and lap, so windows span one season's lap numbers, not its cars.
    """
    years = state.snapshot("races").groupBy("race_id").agg(F.min("race_year").alias("race_year"))
    rows = state.fact("results").join(years.where("race_year IS NOT NULL"), "race_id")
    rows = rows.select("race_year", digits_to_int("laps").alias("done"), F.coalesce(F.col("position_text") == "R", F.lit(False)).alias("out"))
    # A car that retires is at risk on the lap that it doesn't complete.
    last = F.col("done") + F.col("out").cast("int")
    laps = rows.where("done IS NOT NULL").groupBy("race_year", last.alias("lap")).agg(
        F.count(F.lit(1)).alias("cars"), F.count_if("out").alias("retired")
    )
    season = Window.partitionBy("race_year").orderBy("lap")
    later = season.rowsBetween(0, Window.unboundedFollowing)
    laps = laps.withColumn("at_risk", F.sum("cars").over(later)).where("retired > 0")
    still = F.product(1 - F.col("retired") / F.col("at_risk")).over(season.rowsBetween(Window.unboundedPreceding, 0))
    return laps.select("race_year", "lap", "at_risk", "retired", still.alias("still_running"))
