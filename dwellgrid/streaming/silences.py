"""Detect where and when subscribers stop sending pings, as a live indicator of coverage holes.

The job stores each subscriber's long pauses (gaps in activity) instead of their pings: a late ping
matters only if it falls within one. The periods before the first ping and after the last also
count as pauses. Pauses are partitioned by end date, so a batch skips partitions that predate it.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dwellgrid.functions.clock import HOUR, format_date, from_seconds, to_seconds
from dwellgrid.operators.pings import filter_valid_pings, to_fixes
from dwellgrid.operators.spans import merge_spans, to_spans
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.scratch import materialise, materialise_with_metric
from dwellgrid.sources.store import Table, TableStore, Transaction
from dwellgrid.streaming.feeds import build_batch_writer
from dwellgrid.streaming.replay import replay_layer

SILENCE_SECONDS = 6 * HOUR

# Sentinel earlier than any parseable timestamp; marks the start of each subscriber's first pause.
_MIN_EPOCH_SECOND = -(2**40)

_OPEN_END_DATE = "9999-12-31"
_END_DATE_PARTITION = f"coalesce(date(resumed_at), date'{_OPEN_END_DATE}')"

PAUSES = Table(
    "pauses",
    "imsi string, last_fix struct<second: bigint, x: double, y: double>, resumed_at timestamp_ntz",
    partition=_END_DATE_PARTITION,
    key=("imsi", "resumed_at"),
)
SILENCES = Table(
    "signal_silences",
    "imsi string, silent_from timestamp_ntz, x double, y double, resumed_at timestamp_ntz",
    partition=_END_DATE_PARTITION,
    key=("imsi", "resumed_at"),
)


def split_pauses_by_activity(
    pauses: DataFrame, spans: DataFrame, limit: int
) -> DataFrame:
    """Recompute each subscriber's latest pauses given new activity spans.

    The activity between the stored pauses is merged with the new spans, and the gaps are the new
    pauses. The pause before a subscriber's first ping has a null ``last_fix``.
    """
    min_second = F.lit(_MIN_EPOCH_SECOND)
    previous_end = F.lag("resumed_at").over(
        Window.partitionBy("imsi").orderBy("last_fix.second")
    )
    prior_spans = pauses.select(
        "imsi",
        F.coalesce(to_seconds(previous_end), min_second).alias("first_second"),
        F.coalesce("last_fix.second", min_second).alias("last_second"),
        "last_fix",
    )
    sentinel_spans = spans.select(
        "imsi", min_second.alias("first_second"), min_second.alias("last_second")
    ).distinct()
    activity = prior_spans.unionByName(spans).unionByName(
        sentinel_spans, allowMissingColumns=True
    )
    merged = merge_spans(activity, ["imsi"], limit, F.max("last_fix").alias("last_fix"))
    next_start = F.lead("first_second").over(
        Window.partitionBy("imsi").orderBy("first_second")
    )
    return merged.select(
        "imsi", "last_fix", from_seconds(next_start).alias("resumed_at")
    )


def find_silences(pauses: DataFrame, as_of_second: int, limit: int) -> DataFrame:
    """Return the pauses that follow a ping and exceed ``limit`` seconds at ``as_of_second``."""
    start = F.col("last_fix.second")
    duration = F.coalesce(to_seconds("resumed_at"), F.lit(as_of_second)) - start
    return pauses.filter(duration > limit).select(
        "imsi",
        from_seconds(start).alias("silent_from"),
        "last_fix.x",
        "last_fix.y",
        "resumed_at",
    )


def keep_silences(
    pings: DataFrame, store: TableStore, limit: int = SILENCE_SECONDS
) -> DataStreamWriter:
    """Incrementally update ``SILENCES``. A late ping may shorten, split or retract a silence."""
    last_fix = F.max(F.struct("second", "x", "y")).alias("last_fix")
    time_range = F.struct(
        format_date(from_seconds(F.min("first_second"))), F.max("last_second")
    )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        spans, (first_date, last_second) = materialise_with_metric(
            to_spans(batch, ["imsi"], limit, last_fix), time_range
        )
        if first_date is None:
            return
        prev_as_of = txn.facts.get("latest_second", _MIN_EPOCH_SECOND)
        txn.facts["latest_second"] = as_of = max(last_second, prev_as_of)

        # Also include subscribers outside this batch whose open pause just exceeded the limit.
        crossed_limit = F.col("last_fix.second").between(
            prev_as_of - limit, as_of - limit - 1
        )
        newly_silent = txn.history(PAUSES, [_OPEN_END_DATE]).filter(crossed_limit)
        affected = spans.select("imsi").union(newly_silent.select("imsi"))
        dates = txn.dates_since(PAUSES, first_date)
        existing = materialise(
            txn.read(PAUSES, dates, among=materialise(affected.distinct()))
        )
        updated = materialise(split_pauses_by_activity(existing, spans, limit))
        txn.revise(PAUSES, existing, updated)
        txn.revise(
            SILENCES,
            find_silences(existing, prev_as_of, limit),
            find_silences(updated, as_of, limit),
        )

    return build_batch_writer(
        to_fixes(filter_valid_pings(pings)), store, SILENCES, process_batch
    )


def stream_signal_silences(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    silence_seconds: int = SILENCE_SECONDS,
) -> DataFrame:
    """Replay the pings and return the subscriber's last known position before each long silence.

    ``resumed_at`` is null if the silence is still ongoing as of the stream's latest ping.
    """
    store = TableStore(spark, output_dir)
    replay_layer(inputs, "pings", store, partial(keep_silences, limit=silence_seconds))
    return store.read(SILENCES)
