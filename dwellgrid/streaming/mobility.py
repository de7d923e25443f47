"""Streaming version of the mobility job: hourly locations and the attractiveness index."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dwellgrid.functions.clock import hour_start, hours_interval
from dwellgrid.functions.scoring import min_max_scale
from dwellgrid.operators.pings import filter_valid_pings
from dwellgrid.operators.point_in_polygon import PolygonIndex
from dwellgrid.plans.mobility.attractiveness import (
    INDEX_FIELDS,
    add_attractiveness_index,
)
from dwellgrid.plans.mobility.counts import COUNT_KEY, cell_index
from dwellgrid.plans.mobility.incremental import (
    LOCATIONS_BY_DATE,
    MOBILITY,
    ChangeSet,
    merge_counts,
    merge_locations,
)
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.layers import read_layer
from dwellgrid.sources.schemas import LAYER_SCHEMAS
from dwellgrid.sources.scratch import materialise
from dwellgrid.sources.store import Table, TableStore, Transaction
from dwellgrid.streaming.feeds import build_batch_writer
from dwellgrid.streaming.replay import replay_layer

MAX_LATENESS_HOURS = 6

TOO_LATE_PINGS = Table("too_late_pings", LAYER_SCHEMAS["pings"])
# Stores the demand row's ID instead of its rings, to avoid copying the geometry on every rescore.
INDEX_BY_DATE = Table(
    "attractiveness_index_by_date",
    f"{INDEX_FIELDS}, date date, objectid bigint",
    partition="date",
    key=(*COUNT_KEY, "objectid"),
)
COUNT_HISTOGRAM = Table(
    "count_histogram", "sum_device bigint, n_rows bigint", key=("sum_device",)
)


def keep_locations(
    pings: DataFrame, store: TableStore, max_late_hours: int = MAX_LATENESS_HOURS
) -> DataStreamWriter:
    """Merge pings into ``LOCATIONS_BY_DATE``, routing those too late to ``TOO_LATE_PINGS``.

    A ping is too late if it arrives more than ``max_late_hours`` after its hour has ended. Unlike
    a watermark, this depends only on the ping, not on batch boundaries or other pings' timestamps.
    """
    deadline = hour_start("ping_time") + hours_interval(1 + max_late_hours)
    is_too_late = F.coalesce(F.col("received_at") > deadline, F.lit(False))

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        txn.append(TOO_LATE_PINGS, batch.filter(is_too_late))
        merge_locations(txn, batch.filter(~is_too_late), load=txn.number)

    return build_batch_writer(
        filter_valid_pings(pings), store, LOCATIONS_BY_DATE, process_batch
    )


def keep_index(
    pings: DataFrame, store: TableStore, cells: PolygonIndex, demand: DataFrame
) -> DataStreamWriter:
    """Incrementally maintain the attractiveness index of all pings so far in ``INDEX_BY_DATE``."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        location_changes = merge_locations(txn, batch, load=txn.number)
        update_index_scores(txn, merge_counts(txn, location_changes, cells), demand)

    return build_batch_writer(
        filter_valid_pings(pings), store, INDEX_BY_DATE, process_batch
    )


def update_index_scores(
    txn: Transaction, changes: ChangeSet, demand: DataFrame
) -> None:
    """Rescore the changed counts, or all counts if the minimum or maximum has changed."""
    count_range = _update_count_range(txn, changes, demand)

    def score_counts(counts: DataFrame) -> DataFrame:
        scaled = min_max_scale("sum_device", *map(F.lit, count_range))
        return add_attractiveness_index(
            counts.join(demand, "grid_id").withColumn("norm_sum_device", scaled)
        )

    if count_range == txn.facts.get("scale"):
        changed_keys = changes.before.unionByName(changes.after).select(
            "grid_id", "date"
        )
        existing = txn.read(
            INDEX_BY_DATE, changes.dates, among=materialise(changed_keys)
        )
        txn.revise(INDEX_BY_DATE, existing, score_counts(changes.after))
    else:
        txn.replace(INDEX_BY_DATE, score_counts(txn.read(MOBILITY)))
    txn.facts["scale"] = count_range


def _update_count_range(
    txn: Transaction, changes: ChangeSet, demand: DataFrame
) -> list[int]:
    """Update the histogram and return the min and max scored count, without scanning history."""
    removed = changes.before.withColumn("n_rows", F.lit(-1))
    added = changes.after.withColumn("n_rows", F.lit(1))
    deltas = removed.unionByName(added).join(demand, "grid_id", "left_semi")
    total = F.sum("n_rows").alias("n_rows")
    deltas = materialise(deltas.groupBy("sum_device").agg(total))
    existing = txn.read(COUNT_HISTOGRAM, among=deltas.select("sum_device"))
    txn.append(COUNT_HISTOGRAM, existing.union(deltas).groupBy("sum_device").agg(total))
    bins = txn.read(COUNT_HISTOGRAM).filter("n_rows > 0")
    return [
        bound or 0
        for bound in bins.agg(F.min("sum_device"), F.max("sum_device")).first()
    ]


def stream_subscriber_location(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    max_late_hours: int = MAX_LATENESS_HOURS,
) -> DataFrame:
    """Replay the pings into hourly locations, excluding pings that arrived too late."""
    store = TableStore(spark, output_dir)
    replay_layer(
        inputs, "pings", store, partial(keep_locations, max_late_hours=max_late_hours)
    )
    return store.read(LOCATIONS_BY_DATE).drop("last_load")


def stream_attractiveness_index(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Replay the pings into the attractiveness layer; the final result matches the batch job's."""
    demand = read_layer(spark, inputs, "demand_grid")
    cells = cell_index(spark, inputs)
    store = TableStore(spark, output_dir)
    replay_layer(
        inputs, "pings", store, partial(keep_index, cells=cells, demand=demand)
    )
    return store.read(INDEX_BY_DATE).drop("date", "objectid")
