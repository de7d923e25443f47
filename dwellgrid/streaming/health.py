"""Streaming data quality metrics for the ping feed, by arrival hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dwellgrid.functions.clock import format_date, hour_start
from dwellgrid.operators.pings import validate_pings
from dwellgrid.plans.traces.quality import LATE_SECONDS, feed_quality_metrics
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.scratch import materialise_with_metric
from dwellgrid.sources.store import Table, TableStore, Transaction
from dwellgrid.streaming.feeds import build_batch_writer
from dwellgrid.streaming.replay import replay_layer

FEED_HEALTH = Table(
    "feed_health",
    """received_hour timestamp_ntz, n_rows bigint, n_no_imsi bigint, n_bad_time bigint,
       n_bad_position bigint, n_valid bigint, n_late bigint, max_delay bigint""",
    partition="date(received_hour)",
    key=("received_hour",),
)


def compute_hourly_feed_health(pings: DataFrame) -> DataFrame:
    """Aggregate validation failures and delays by arrival hour."""
    by_hour = validate_pings(pings).groupBy(
        hour_start("received_at").alias("received_hour")
    )
    return by_hour.agg(*feed_quality_metrics(LATE_SECONDS))


def keep_feed_health(pings: DataFrame, store: TableStore) -> DataStreamWriter:
    """Merge each micro-batch's hourly metrics into ``FEED_HEALTH``.

    Every metric is a sum or a maximum, so no watermark is needed: a ping is counted regardless of
    source clock skew or delivery delay.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        dates_metric = F.collect_set(format_date("received_hour"))
        hourly, dates = materialise_with_metric(
            compute_hourly_feed_health(batch), dates_metric
        )
        existing = txn.read(FEED_HEALTH, dates, among=hourly.select("received_hour"))
        sums = [
            F.sum(name).alias(name) for name in hourly.columns if name.startswith("n_")
        ]
        by_hour = existing.unionByName(hourly).groupBy("received_hour")
        txn.append(
            FEED_HEALTH, by_hour.agg(*sums, F.max("max_delay").alias("max_delay"))
        )

    return build_batch_writer(pings, store, FEED_HEALTH, process_batch)


def stream_feed_health(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Replay the pings and return hourly quality metrics for detecting a failing source."""
    store = TableStore(spark, output_dir)
    replay_layer(inputs, "pings", store, keep_feed_health)
    return store.read(FEED_HEALTH)
