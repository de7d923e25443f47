"""Ping and distinct subscriber counts per grid cell over sliding windows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dwellgrid.functions.clock import format_date, floor_seconds, from_seconds
from dwellgrid.operators.pings import filter_valid_pings, to_fixes
from dwellgrid.operators.point_in_polygon import PolygonIndex
from dwellgrid.plans.mobility.counts import cell_index
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.scratch import materialise
from dwellgrid.sources.store import Table, TableStore, Transaction
from dwellgrid.streaming.feeds import build_batch_writer
from dwellgrid.streaming.replay import replay_layer

# One-hour windows that slide every 30 minutes.
WINDOW_SECONDS = 3600
SLIDE_SECONDS = 1800

_WINDOW_KEYS = ("window_start", "grid_id")

WINDOW_MEMBERS = Table(
    "window_members",
    "window_start timestamp_ntz, grid_id string, imsi string, n_pings bigint",
    partition="date(window_start)",
)
CELL_LOAD = Table(
    "cell_load",
    "grid_id string, window_start timestamp_ntz, n_pings bigint, n_subscribers bigint",
    partition="date(window_start)",
    key=_WINDOW_KEYS,
)


def count_subscriber_pings_per_window(
    fixes: DataFrame, cells: PolygonIndex
) -> DataFrame:
    """Count pings per subscriber, cell and window; a ping in two polygons of a cell counts once."""
    slide_start = floor_seconds("second", SLIDE_SECONDS).alias("slide")
    points = fixes.select(slide_start, "imsi", "x", "y", "n_pings")
    window_starts = [
        from_seconds(F.col("slide") - offset)
        for offset in range(0, WINDOW_SECONDS, SLIDE_SECONDS)
    ]
    return (
        cells.label(points, "grid_id", "grid_ids", stored=True)
        .withColumn("grid_id", F.explode("grid_ids"))
        .withColumn("window_start", F.explode(F.array(window_starts)))
        .groupBy(*_WINDOW_KEYS, "imsi")
        .agg(F.sum("n_pings").alias("n_pings"))
    )


def keep_cell_load(
    pings: DataFrame, store: TableStore, cells: PolygonIndex
) -> DataStreamWriter:
    """Return a writer that adds each batch to ``CELL_LOAD``.

    A subscriber is counted once per cell and window, in the first batch where they appear.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        batch_members, dates = txn.append(
            WINDOW_MEMBERS, count_subscriber_pings_per_window(batch_df, cells)
        )
        partial_counts = batch_members.withColumn("n_subscribers", F.lit(1))
        if existing_dates := txn.base.dates_among(WINDOW_MEMBERS, dates):
            # Only members in partitions written by earlier batches can have been counted already.
            is_existing_date = format_date("window_start").isin(existing_dates)
            lookup_keys = materialise(
                batch_members.filter(is_existing_date).drop("n_pings")
            )
            counted_members = txn.base.read(
                WINDOW_MEMBERS, existing_dates, among=lookup_keys
            ).drop("n_pings")
            previous_totals = txn.read(
                CELL_LOAD, existing_dates, among=lookup_keys.select(*_WINDOW_KEYS)
            )
            for counts in (
                counted_members.distinct().withColumn("n_subscribers", F.lit(-1)),
                previous_totals,
            ):
                partial_counts = partial_counts.unionByName(
                    counts, allowMissingColumns=True
                )
        agg_exprs = (F.sum(name).alias(name) for name in ("n_pings", "n_subscribers"))
        txn.append(CELL_LOAD, partial_counts.groupBy(*_WINDOW_KEYS).agg(*agg_exprs))

    return build_batch_writer(
        to_fixes(filter_valid_pings(pings)), store, CELL_LOAD, process_batch
    )


def stream_cell_load(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Replay the pings and count pings and subscribers per cell (1-hour window, 30-min slide)."""
    cells = cell_index(spark, inputs)
    store = TableStore(spark, output_dir)
    replay_layer(inputs, "pings", store, partial(keep_cell_load, cells=cells))
    return store.read(CELL_LOAD)
