"""One dwell-weighted position per subscriber and clock hour."""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dwellgrid.functions.clock import from_seconds, subscriber_hour_key
from dwellgrid.functions.numbers import sum_if
from dwellgrid.operators.centres import weighted_mean_centre
from dwellgrid.operators.dwell import compute_dwell_fixes, with_dwell
from dwellgrid.operators.pings import last_fix_per_second, to_counted_fixes
from dwellgrid.sources.addresses import Inputs, Layers
from dwellgrid.sources.layers import read_layer
from dwellgrid.sources.store import Table, TableStore, Transaction

log = logging.getLogger(__name__)

LOCATIONS = Table(
    "subscriber_location",
    """imsi string, hour_ts timestamp_ntz, imsi_date string, cx double, cy double,
       sum_weight bigint, n_pings bigint""",
)


def is_located() -> Column:
    """Check that an hour has dwell time. False if it has one ping, or all pings in one second."""
    return F.col("sum_weight") > 0


def summarise_hours(weighted_fixes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate dwell-weighted fixes per subscriber-hour, including hours with no dwell time."""
    hourly = weighted_mean_centre(
        weighted_fixes,
        ["hour_start", "imsi"],
        "duration",
        F.sum("n_pings").alias("n_pings"),
        *extra_aggs,
        zero_weight="null",
    )
    hour_ts = from_seconds("hour_start")
    return hourly.select(
        "imsi",
        hour_ts.alias("hour_ts"),
        subscriber_hour_key("imsi", hour_ts).alias("imsi_date"),
        *hourly.drop("hour_start", "imsi").columns,
    )


def locate_subscribers(pings: DataFrame) -> DataFrame:
    """Compute the dwell-weighted mean centre of each subscriber's valid pings per clock hour."""
    return summarise_hours(compute_dwell_fixes(pings)).filter(is_located())


def load_hourly_locations(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the saved location table if ``inputs`` has its address, else compute it from pings."""
    if LOCATIONS.name in Layers.of(inputs).addresses:
        return read_layer(spark, inputs, LOCATIONS.name, LOCATIONS.schema)
    return locate_subscribers(read_layer(spark, inputs, "pings"))


def save_locations(txn: Transaction, pings: DataFrame) -> None:
    """Replace the location table and record the loaded, valid and located row counts."""
    # Observe the counts in the write stage, where Spark counts each partition only once even if
    # tasks are retried. Invalid pings reach that stage as a single row with no dwell time.
    observation = Observation()
    hourly = summarise_hours(
        with_dwell(last_fix_per_second(to_counted_fixes(pings)))
    ).observe(
        observation,
        F.zeroifnull(F.sum("n_pings")).alias("loaded"),
        F.zeroifnull(sum_if(F.isnotnull("imsi"), "n_pings")).alias("valid"),
        F.count_if(is_located()).alias("located"),
    )
    txn.replace(LOCATIONS, hourly.filter(is_located()))
    counts = observation.get
    txn.facts["row_counts"] = counts
    txn.facts["invalid_pings"] = counts["loaded"] - counts["valid"]
    log.info("%s; %d pings dropped as invalid", counts, txn.facts["invalid_pings"])


def subscriber_location(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Compute and save each subscriber's location per clock hour.

    Each ping is weighted by its dwell time, the seconds until the next ping in the same hour, so
    stops count more than positions in transit. Hours with no dwell time are omitted. Invalid
    pings are dropped and counted. A rerun replaces the saved table.
    """
    pings = read_layer(spark, inputs, "pings")
    with TableStore(spark, output_dir).update() as txn:
        save_locations(txn, pings)
    return txn.read(LOCATIONS)
