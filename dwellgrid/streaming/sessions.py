"""Sessionise subscriber pings within study zones."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dwellgrid.functions.clock import format_date, from_seconds
from dwellgrid.operators.pings import filter_valid_pings, to_fixes
from dwellgrid.operators.point_in_polygon import PolygonIndex
from dwellgrid.operators.spans import merge_spans, to_spans
from dwellgrid.plans.zones.visits import MAX_GAP_SECONDS, build_zone_index
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.scratch import materialise, materialise_with_metric
from dwellgrid.sources.store import Table, TableStore, Transaction
from dwellgrid.streaming.feeds import build_batch_writer
from dwellgrid.streaming.replay import replay_layer

ZONE_SESSIONS = Table(
    "zone_sessions",
    """zone_id bigint, imsi string, first_time timestamp_ntz, last_time timestamp_ntz,
       n_pings bigint, first_second bigint, last_second bigint""",
    partition="date(last_time)",
    key=("zone_id", "imsi", "last_second"),
)

_ZONE_SUBSCRIBER_KEYS = ["zone_id", "imsi"]
_SUBSCRIBER_ZONE_SET_KEYS = ["imsi", "zone_ids"]


def compute_session_changes(
    existing: DataFrame, incoming: DataFrame, max_gap: int
) -> DataFrame:
    """Return sessions started or extended by incoming spans, plus tombstones for replaced ones.

    Requires a single shuffle. Spans are exploded by ``zone_ids`` only after that shuffle.
    """
    last_second = F.col("last_second")
    was_stored = F.col("was_stored")
    existing = existing.withColumn("zone_ids", F.array("zone_id")).select(
        incoming.columns
    )
    spans = (
        existing.withColumn("was_stored", F.lit(True))
        .union(incoming.withColumn("was_stored", F.lit(False)))
        .repartition("imsi")
        .withColumn("zone_id", F.explode("zone_ids"))
    )
    aggregations = (
        F.sum("n_pings").alias("n_pings"),
        F.bool_and(was_stored).alias("is_unchanged"),
        F.collect_list(F.when(was_stored, last_second)).alias("old_ends"),
    )
    return (
        merge_spans(spans, _ZONE_SUBSCRIBER_KEYS, max_gap, *aggregations)
        .filter("NOT is_unchanged")
        .withColumn("end", F.explode(F.array_union(F.array(last_second), "old_ends")))
        .withColumns(
            {"is_removed": F.col("end") != last_second, "last_second": F.col("end")}
        )
        .withColumn("first_time", from_seconds("first_second"))
        .withColumn("last_time", from_seconds("last_second"))
    )


def keep_zone_sessions(
    pings: DataFrame,
    store: TableStore,
    zones: PolygonIndex,
    max_gap: int = MAX_GAP_SECONDS,
) -> DataStreamWriter:
    """Merge each micro-batch into ``ZONE_SESSIONS``. A late ping may merge two sessions.

    The sessions table is the only state. Sessions that ended more than ``max_gap`` seconds before
    a batch's earliest ping cannot change, so earlier date partitions are pruned.
    """
    n_pings = F.sum("n_pings").alias("n_pings")
    first_date_metric = format_date(from_seconds(F.min("first_second") - max_gap))

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        in_zone = zones.label(batch, "zone_id", "zone_ids", stored=True).filter(
            "size(zone_ids) > 0"
        )
        # This sort order compresses well, both in storage and during the shuffle.
        spans = to_spans(
            in_zone, _SUBSCRIBER_ZONE_SET_KEYS, max_gap, n_pings
        ).sortWithinPartitions(_SUBSCRIBER_ZONE_SET_KEYS)
        incoming, first_date = materialise_with_metric(spans, first_date_metric)
        if first_date is None:
            return
        dates = txn.dates_since(ZONE_SESSIONS, first_date)
        existing = _read_mergeable_sessions(txn, dates, incoming, max_gap)
        txn.amend(ZONE_SESSIONS, compute_session_changes(existing, incoming, max_gap))

    return build_batch_writer(
        to_fixes(filter_valid_pings(pings)), store, ZONE_SESSIONS, process_batch
    )


def _read_mergeable_sessions(
    txn: Transaction, dates: list[str], incoming: DataFrame, max_gap: int
) -> DataFrame:
    """Read stored sessions that end late enough to merge with their subscriber's incoming spans."""
    if not dates:
        return txn.read(ZONE_SESSIONS, dates)
    cutoff = (F.min("first_second") - max_gap).alias("reach")
    subscriber_cutoffs = materialise(incoming.groupBy("imsi").agg(cutoff))
    existing = txn.read(ZONE_SESSIONS, dates, among=subscriber_cutoffs.select("imsi"))
    return existing.join(subscriber_cutoffs, "imsi").filter("last_second >= reach")


def stream_zone_sessions(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    max_gap: int = MAX_GAP_SECONDS,
) -> DataFrame:
    """Replay the pings and return each subscriber's sessions in each zone.

    Unlike a visit, a session ends only after ``max_gap`` seconds without a ping in the zone.
    """
    zones = build_zone_index(spark, inputs)
    store = TableStore(spark, output_dir)
    replay_layer(
        inputs,
        "pings",
        store,
        partial(keep_zone_sessions, zones=zones, max_gap=max_gap),
    )
    return store.read(ZONE_SESSIONS).drop("first_second", "last_second")
