"""Track each subscriber's last known position."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dwellgrid.operators.pings import filter_valid_pings
from dwellgrid.operators.point_in_polygon import PolygonIndex
from dwellgrid.plans.mobility.counts import cell_index
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.store import Table, TableStore, Transaction
from dwellgrid.streaming.feeds import build_batch_writer
from dwellgrid.streaming.replay import replay_layer

LATEST_POSITIONS = Table(
    "latest_positions",
    "imsi string, ping_time timestamp_ntz, x double, y double, grid_id string, n_pings bigint",
    key=("imsi",),
)


def get_latest_positions(valid_pings: DataFrame) -> DataFrame:
    """Return each subscriber's ping count and latest ping, breaking ties by x and then y."""
    subscribers = valid_pings.groupBy("imsi").agg(
        F.max(F.struct("ping_time", "x", "y")).alias("latest"),
        F.count("*").alias("n_pings"),
    )
    return subscribers.select("imsi", "latest.*", "n_pings")


def keep_latest_positions(
    pings: DataFrame, store: TableStore, cells: PolygonIndex
) -> DataStreamWriter:
    """Upsert the subscribers in each micro-batch into ``LATEST_POSITIONS``.

    Spark's state store holds one small row per subscriber, and pings are partially aggregated
    before the shuffle. Only the aggregated rows are joined to the grid, not every ping.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        cell_matches = cells.join(batch, how="left").groupBy(*batch.columns)
        txn.append(
            LATEST_POSITIONS, cell_matches.agg(F.min("grid_id").alias("grid_id"))
        )

    return build_batch_writer(
        get_latest_positions(filter_valid_pings(pings)),
        store,
        LATEST_POSITIONS,
        process_batch,
    )


def stream_latest_position(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Replay the pings and return each subscriber's latest position and grid cell by ping time."""
    cells = cell_index(spark, inputs)
    store = TableStore(spark, output_dir)
    replay_layer(inputs, "pings", store, partial(keep_latest_positions, cells=cells))
    return store.read(LATEST_POSITIONS)
