"""Location imputation for hours in which a subscriber has no pings.

Phones send fewer pings at night than by day, so raw counts confound presence with phone use. Each
missing hour is imputed by a weighted vote among three candidates: the cell before the gap, the cell
after it, and the subscriber's most frequent cell for that day type and day part.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellgrid.functions.clock import hour_index, hours_interval, is_weekend
from dwellgrid.functions.dayparts import hour_class
from dwellgrid.functions.numbers import sum_if
from dwellgrid.plans.mobility.counts import COUNT_KEY, cell_index
from dwellgrid.plans.movement.anchors import value_at_top_cell
from dwellgrid.plans.movement.track import deduplicate_cell_matches, track_order_window
from dwellgrid.plans.traces.spread import location_dispersion
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.scratch import materialise

# Longer gaps are reported as 'away' instead of being imputed.
MAX_GAP_HOURS = 48

# Decay factor applied to an observation's vote weight for each hour of distance.
PERSISTENCE = 0.7

_TIME_OF_WEEK = ["is_weekend", "hour_class"]
_SLOT_KEY = ["imsi", *_TIME_OF_WEEK]


def learn_habits(track: DataFrame) -> DataFrame:
    """Build a ``habits`` map per subscriber, from day type and day part to the top cell's vote."""
    habit = _vote(
        value_at_top_cell("grid_id", "count"), F.max("count") / (F.sum("count") + 1)
    )
    visits = track.withColumn("is_weekend", is_weekend("hour_ts")).groupBy(
        *_SLOT_KEY, "grid_id"
    )
    slots = (
        visits.count().repartition("imsi").groupBy(*_SLOT_KEY).agg(habit.alias("habit"))
    )
    entries = F.collect_list(F.struct(F.struct(*_TIME_OF_WEEK), "habit"))
    return slots.groupBy("imsi").agg(F.map_from_entries(entries).alias("habits"))


def with_next_observation(track: DataFrame) -> DataFrame:
    """Add the next observation's cell (``next_grid_id``) and offset in hours (``n_steps``)."""
    window = track_order_window()
    hour_idx = hour_index("hour_ts")
    n_steps = F.lead(hour_idx).over(window) - hour_idx
    return track.withColumns(
        {"next_grid_id": F.lead("grid_id").over(window), "n_steps": n_steps}
    )


def find_long_gaps(track: DataFrame, max_gap_hours: int) -> DataFrame:
    """Return the start hour and length (``n_hours``) of each gap too long to impute."""
    n_hours = (F.col("n_steps") - 1).alias("n_hours")
    gaps = with_next_observation(track).filter(n_hours > max_gap_hours)
    starts = gaps.select(
        "imsi", (F.col("hour_ts") + hours_interval(1)).alias("hour_ts"), n_hours
    )
    return starts.withColumns(
        {"hour_class": hour_class("hour_ts"), "basis": F.lit("away")}
    )


def list_missing_hours(track: DataFrame, max_gap_hours: int) -> DataFrame:
    """Return the hours to impute, with their ``before``, ``after`` and ``habit`` votes.

    These fill short gaps or pad a subscriber's first and last day, where only one side has a vote.
    Habits are joined before the explode, so the generated rows are never shuffled.
    """
    step = F.col("step")
    n_steps = F.col("n_steps")
    hour = F.hour("hour_ts")
    is_first = F.lag("hour_ts").over(track_order_window()).isNull()
    is_last = n_steps.isNull()
    is_short_gap = (n_steps - 1).between(1, max_gap_hours)
    step_bounds = {
        "first_step": F.when(is_first, -hour).otherwise(0),
        "last_step": F.when(is_last, 23 - hour)
        .when(is_short_gap, n_steps - 1)
        .otherwise(0),
    }
    current_vote = _vote(F.col("grid_id"), PERSISTENCE ** F.abs(step))
    next_vote = _vote(F.col("next_grid_id"), PERSISTENCE ** (n_steps - step))
    return (
        with_next_observation(track)
        .withColumns(step_bounds)
        .filter("first_step < last_step")
        .join(learn_habits(track).hint("merge"), "imsi", "left")
        .withColumn("step", F.explode(F.sequence("first_step", "last_step")))
        .filter(step != 0)
        .withColumn("hour_ts", F.col("hour_ts") + hours_interval(step))
        .withColumns(
            {"is_weekend": is_weekend("hour_ts"), "hour_class": hour_class("hour_ts")}
        )
        .select(
            *("imsi", "hour_ts", "hour_class"),
            F.when(step > 0, current_vote).alias("before"),
            F.when(step < 0, current_vote).when(~is_last, next_vote).alias("after"),
            F.try_element_at("habits", F.struct(*_TIME_OF_WEEK)).alias("habit"),
        )
    )


def impute_track(track: DataFrame, max_gap_hours: int) -> DataFrame:
    """Fill the gaps in ``track``, scanning it multiple times. A null cell means outside the grid.

    ``basis`` is 'observed', 'bridged' (same cell before and after), 'habit' or 'nearest' (the cell
    on one side). ``confidence`` is a score from 0 to 1 for ranking imputations, not a probability.
    A gap longer than ``max_gap_hours`` becomes a single 'away' row, so that ``n_hours`` sums to all
    hours from the start of a subscriber's first day to the end of their last.
    """
    voters = ("before", "after", "habit")
    cells = {voter: F.col(f"{voter}.cell") for voter in voters}
    weights = {voter: F.zeroifnull(f"{voter}.weight") for voter in voters}

    def votes_for(voter: str, cell: Column) -> Column:
        return F.isnotnull(voter) & F.equal_null(cells[voter], cell)

    def sum_vote_weights(cell: Column) -> Column:
        return sum(
            F.when(votes_for(voter, cell), weights[voter]).otherwise(0.0)
            for voter in voters
        )

    winner = F.col("winner.cell")
    basis = (
        F.when(votes_for("before", winner) & votes_for("after", winner), "bridged")
        .when(votes_for("habit", winner), "habit")
        .otherwise("nearest")
    )
    confidence = F.col("winner.weight") / F.greatest(sum(weights.values()), F.lit(1.0))
    imputed = (
        list_missing_hours(track, max_gap_hours)
        .withColumn(
            "winner",
            F.greatest(*(_vote(c, sum_vote_weights(c)) for c in cells.values())),
        )
        .withColumns({"grid_id": winner, "basis": basis, "confidence": confidence})
        .select("imsi", "hour_ts", "hour_class", "grid_id", "basis", "confidence")
    )
    observed = track.withColumns({"basis": F.lit("observed"), "confidence": F.lit(1.0)})
    hourly = imputed.union(observed.select(imputed.columns)).withColumn(
        "n_hours", F.lit(1)
    )
    return hourly.unionByName(
        find_long_gaps(track, max_gap_hours), allowMissingColumns=True
    )


def _vote(cell: Column, weight: Column) -> Column:
    return F.struct(weight.alias("weight"), cell.alias("cell"))


def count_imputed_presence(imputed_track: DataFrame) -> DataFrame:
    """Count observed and imputed subscriber-hours per cell, date and day part.

    Rows with a null cell hold the hours outside the grid. They also hold ``away_hours``, which
    attributes each long gap to the date and day part in which it starts.
    """
    is_observed = F.col("basis") == "observed"
    is_away = F.col("basis") == "away"
    return (
        imputed_track.withColumn("date", F.to_date("hour_ts"))
        .groupBy(*COUNT_KEY)
        .agg(
            F.count_if(is_observed).alias("observed_hours"),
            F.count_if(~is_observed & ~is_away).alias("imputed_hours"),
            F.count_if(~is_away).alias("device_hours"),
            sum_if(is_away, "n_hours").alias("away_hours"),
        )
    )


def missing_hour_imputation(
    spark: SparkSession, inputs: Inputs, max_gap_hours: int = MAX_GAP_HOURS
) -> DataFrame:
    """Build a track covering every hour from a subscriber's first observed day to their last.

    Each hour is observed, imputed, or part of a gap longer than ``max_gap_hours``. A single ping
    counts as an observation here. Hours outside the grid, observed or imputed, have a null cell.
    """
    cells = cell_index(spark, inputs)
    centroids = location_dispersion(spark, inputs).select("imsi", "hour_ts", "cx", "cy")
    matches = cells.join(centroids, "cx", "cy", how="left")
    track = materialise(
        deduplicate_cell_matches(matches).select(
            "imsi", "hour_ts", "hour_class", "grid_id"
        )
    )
    return impute_track(track, max_gap_hours)


def imputed_presence(
    spark: SparkSession, inputs: Inputs, max_gap_hours: int = MAX_GAP_HOURS
) -> DataFrame:
    """Count presence per cell, date and day part, including imputed hours."""
    return count_imputed_presence(missing_hour_imputation(spark, inputs, max_gap_hours))
