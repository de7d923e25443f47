"""Helpers to read a folder as a stream and apply each micro-batch to a store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from dwellgrid.sources.schemas import LAYER_SCHEMAS
from dwellgrid.sources.scratch import short_lived_tables
from dwellgrid.sources.store import Table, TableStore, Transaction


def read_feed(
    spark: SparkSession, folder: str, layer_name: str, **options: object
) -> DataFrame:
    """Stream the Parquet files arriving in a folder, using the layer's declared schema.

    ``options`` are passed to Spark's file source; ``maxBytesPerTrigger`` sets the batch size.
    """
    reader = spark.readStream.schema(LAYER_SCHEMAS[layer_name])
    return reader.options(recursiveFileLookup=True, **options).parquet(folder)


def build_batch_writer(
    stream_df: DataFrame,
    store: TableStore,
    result_table: Table,
    process_batch: Callable[[Transaction, DataFrame], None],
) -> DataStreamWriter:
    """Build a writer that processes each micro-batch in a single store transaction.

    The batch ID is committed with the data. Spark may replay the last batch after a restart, and
    the ID shows whether it was already applied. A store therefore belongs to one stream, identified
    by its ``result_table``, and rejects any other.
    """
    register_store_role(store, "stream", result_table.name)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.current().facts.get("last_batch", -1):
            # Stateful operators save their state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with short_lived_tables(), store.update() as txn:
            txn.facts["last_batch"] = batch_id
            process_batch(txn, batch_df)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(commit_batch)
    return writer.option("checkpointLocation", store.folder.child("_progress"))


def register_store_role(store: TableStore, role: str, name: str) -> None:
    """Register ``name`` for ``role`` in the store's metadata; raise ``ValueError`` on conflict."""
    registered_name = store.current().facts.get(role)
    if registered_name is None:
        with store.update() as txn:
            txn.facts[role] = name
    elif registered_name != name:
        raise ValueError(
            f"the {role} of {store.folder.path} is {registered_name!r}, not {name!r}"
        )


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a streaming job on all input that has arrived since it last ran, then stop it."""
    writer.trigger(availableNow=True).start().awaitTermination()
