"""Validate and deduplicate the ping stream into a landing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dwellgrid.functions.clock import format_date
from dwellgrid.operators.pings import PING_KEY, validate_pings
from dwellgrid.plans.traces.quality import QUARANTINE
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.scratch import materialise_with_metric
from dwellgrid.sources.store import Table, TableStore, Transaction
from dwellgrid.streaming.feeds import build_batch_writer
from dwellgrid.streaming.replay import replay_layer

CLEAN_PINGS = Table(
    "clean_pings",
    "imsi string, ping_time timestamp_ntz, x double, y double",
    partition="date(ping_time)",
)


def land_pings(pings: DataFrame, store: TableStore) -> DataStreamWriter:
    """Append deduplicated valid pings to ``CLEAN_PINGS`` and invalid ones to ``QUARANTINE``.

    Each ping is deduplicated against its own date partition, no matter how late it is resent.
    Stored pings are only scanned: just those matching the batch are processed further.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        txn.append(QUARANTINE, batch.filter(F.isnotnull("reason")))
        incoming, dates = materialise_with_metric(
            batch.filter(F.isnull("reason")).select(PING_KEY).distinct(),
            F.collect_set(format_date("ping_time")),
        )
        existing = txn.read(CLEAN_PINGS, dates, among=incoming)
        txn.append(CLEAN_PINGS, incoming.join(existing, PING_KEY, "left_anti"))

    return build_batch_writer(validate_pings(pings), store, CLEAN_PINGS, process_batch)


def stream_ping_dedup(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Replay the pings and return the table of valid, deduplicated pings."""
    store = TableStore(spark, output_dir)
    replay_layer(inputs, "pings", store, land_pings)
    return store.read(CLEAN_PINGS)
