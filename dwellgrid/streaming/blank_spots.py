"""Incremental blank spot updates from a stream of edits to the demand layer."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dwellgrid.functions.signal import HOME_OPERATOR, blank_spot_label, is_weakest_class
from dwellgrid.plans.coverage.job import load_unified_signal
from dwellgrid.plans.layers.demand import (
    EDIT_COLUMNS,
    VERSION_FIELDS,
    merge_edits,
    original_versions,
)
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.layers import read_layer
from dwellgrid.sources.scratch import materialise
from dwellgrid.sources.store import Table, TableStore, Transaction
from dwellgrid.streaming.feeds import build_batch_writer
from dwellgrid.streaming.replay import replay_layer

# Store only the demand columns needed for labelling, and one weak-signal row count per cell.
CELL_CLUSTERS = Table(
    "cell_clusters",
    f"objectid bigint, grid_id string, local_moransi_categ string, {VERSION_FIELDS}",
    key=("objectid",),
)
WEAK_CELLS = Table("weak_cells", "grid_id string, n_weak_rows bigint")
CURRENT_BLANK_SPOTS = Table(
    "current_blank_spots",
    """objectid bigint, grid_id string, blank_spot_status string, n_weak_rows bigint,
       last_edit_id bigint""",
    key=("objectid",),
)


def label_blank_spots(versions: DataFrame, weak_cells: DataFrame) -> DataFrame:
    """Return the non-deleted demand rows that are blank spots, with their ``blank_spot_status``."""
    return (
        versions.withColumn(
            "blank_spot_status", blank_spot_label("local_moransi_categ")
        )
        .filter("NOT deleted AND blank_spot_status IS NOT NULL")
        .join(weak_cells, "grid_id")
    )


def initialise_blank_spots(
    store: TableStore, demand: DataFrame, coverage: DataFrame
) -> None:
    """Populate a new store from the unedited demand layer and the unified signal data."""
    weak_rows_by_cell = coverage.filter(is_weakest_class()).groupBy("grid_id")
    with store.update() as txn:
        weak_cells = txn.replace(
            WEAK_CELLS, weak_rows_by_cell.agg(F.count("*").alias("n_weak_rows"))
        )
        versions = txn.replace(CELL_CLUSTERS, original_versions(demand))
        txn.replace(CURRENT_BLANK_SPOTS, label_blank_spots(versions, weak_cells))


def keep_blank_spots(
    edits: DataFrame, store: TableStore, demand: DataFrame, coverage: DataFrame
) -> DataStreamWriter:
    """Return a writer that upserts or deletes the ``CURRENT_BLANK_SPOTS`` rows each batch edits."""
    if not store.current().has(CURRENT_BLANK_SPOTS):
        initialise_blank_spots(store, demand, coverage)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        edited_rows = merge_edits(txn, CELL_CLUSTERS, materialise(batch_df))
        new_spots = label_blank_spots(edited_rows, txn.read(WEAK_CELLS))
        existing_spots = txn.read(
            CURRENT_BLANK_SPOTS, among=edited_rows.select("objectid")
        )
        txn.revise(CURRENT_BLANK_SPOTS, existing_spots, new_spots)

    required_columns = [*EDIT_COLUMNS, "objectid", "grid_id", "local_moransi_categ"]
    return build_batch_writer(
        edits.select(required_columns), store, CURRENT_BLANK_SPOTS, process_batch
    )


def stream_blank_spot_updates(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    home_operator: str = HOME_OPERATOR,
) -> DataFrame:
    """Replay the demand edits and return the demand rows that are blank spots for any operator."""
    demand = read_layer(spark, inputs, "demand_grid")
    coverage = load_unified_signal(spark, inputs, home_operator)
    store = TableStore(spark, output_dir)
    job = partial(keep_blank_spots, demand=demand, coverage=coverage)
    replay_layer(inputs, "demand_edits", store, job)
    return store.read(CURRENT_BLANK_SPOTS)
