"""Ping file ingestion: parse valid lines into typed rows and quarantine invalid ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dwellgrid.operators.pings import validate_pings
from dwellgrid.sources.store import Table, TableStore, Transaction
from dwellgrid.streaming.feeds import run_available_now, build_batch_writer

HEADER = "imsi,date_time,x,y"
N_FIELDS = len(HEADER.split(","))

# Coordinates must have no exponent, plus sign or padding.
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"

LOADED_PINGS = Table(
    "loaded_pings", "imsi string, ping_time timestamp_ntz, x double, y double"
)
REJECTED_LINES = Table("rejected_lines", "status string, raw_line string")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into typed columns and a ``status``, skipping empty lines and headers."""
    imsi, date_time, x, y = (F.get("fields", i) for i in range(N_FIELDS))
    pings = (
        lines.filter(~F.col("raw_line").isin("", HEADER))
        .withColumn("fields", F.split("raw_line", ",", N_FIELDS + 1))
        .withColumn("imsi", F.nullif(imsi, F.lit("")))
        .withColumns(
            {"date_time": date_time, "x": _parse_number(x), "y": _parse_number(y)}
        )
    )
    field_count_error = F.when(F.size("fields") != N_FIELDS, "bad_field_count")
    status = F.coalesce(field_count_error, "reason", F.lit("ok")).alias("status")
    return validate_pings(pings).select(
        status, "imsi", "ping_time", "x", "y", "raw_line"
    )


def _parse_number(text: Column) -> Column:
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def load_lines(lines: DataFrame, store: TableStore) -> DataStreamWriter:
    """Parse each streamed ``raw_line`` and append it to ``LOADED_PINGS`` or ``REJECTED_LINES``."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        txn.append(LOADED_PINGS, batch.filter("status = 'ok'"))
        txn.append(REJECTED_LINES, batch.filter("status != 'ok'"))

    return build_batch_writer(parse_lines(lines), store, LOADED_PINGS, process_batch)


def ingest_ping_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load CSV ping files from a directory, skipping files already ingested.

    Returns all rows stored so far: valid rows with status 'ok', and the rejected lines.
    """
    store = TableStore(spark, output_dir)
    run_available_now(
        load_lines(spark.readStream.text(data_dir).toDF("raw_line"), store)
    )
    snapshot = store.current()
    loaded = snapshot.read(LOADED_PINGS).select(F.lit("ok").alias("status"), "*")
    return loaded.unionByName(snapshot.read(REJECTED_LINES), allowMissingColumns=True)
