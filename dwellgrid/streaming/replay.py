"""Replay a stored layer through a streaming job, reading its files in place."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from dwellgrid.sources.addresses import Inputs, resolve_address
from dwellgrid.sources.layers import stream_layer
from dwellgrid.sources.store import TableStore
from dwellgrid.streaming.feeds import run_available_now, register_store_role

# Soft limit on bytes per micro-batch. Files are read whole, and each batch reads at least one.
BATCH_BYTES = 64 * 2**30


def replay_layer(
    inputs: Inputs,
    layer: str,
    store: TableStore,
    job: Callable[[DataFrame, TableStore], DataStreamWriter],
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Run a streaming job on a layer's unprocessed files, oldest first.

    An interrupted replay resumes where it stopped, and later replays pick up newly added files.
    Spark tracks files by name only, so a store rejects a different input or a single-file layer
    that has been overwritten.
    """
    stream = stream_layer(store.spark, inputs, layer, maxBytesPerTrigger=batch_bytes)
    writer = job(stream, store)
    register_store_role(
        store,
        "input",
        resolve_address(store.spark, inputs, layer).fingerprint(store.spark),
    )
    run_available_now(writer)
