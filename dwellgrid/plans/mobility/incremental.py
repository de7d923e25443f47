"""Incremental updates of the location and mobility tables from loads of pings.

Each load is deduplicated to one fix per subscriber and second and appended to a ledger, which is
enough to recompute an hour however late a ping arrives. The tables are partitioned by date. A
load reads only the affected partitions and writes only the changed rows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellgrid.functions.clock import HOUR, format_date, floor_seconds, from_seconds
from dwellgrid.operators.dwell import with_dwell
from dwellgrid.operators.pings import filter_valid_pings, last_fix_per_second, to_fixes
from dwellgrid.operators.point_in_polygon import PolygonIndex
from dwellgrid.plans.mobility.counts import COUNT_KEY, count_presence, enrich_counts
from dwellgrid.plans.mobility.locations import LOCATIONS, is_located, summarise_hours
from dwellgrid.sources.scratch import materialise
from dwellgrid.sources.store import Table, TableStore, Transaction

LEDGER = Table(
    "fix_ledger",
    """imsi string, hour_ts timestamp_ntz, second bigint, x double, y double, n_pings bigint,
       load int""",
    partition="date(hour_ts)",
)
LOCATIONS_BY_DATE = Table(
    "subscriber_location_by_date",
    f"{LOCATIONS.schema}, last_load int",
    partition="date(hour_ts)",
    key=("imsi", "hour_ts"),
)
MOBILITY = Table(
    "subscriber_mobility",
    """grid_id string, date date, hour_class string, datetime_class string,
       start_date_time_utc string, end_date_time_utc string, sum_device bigint,
       relative_value int""",
    partition="date",
    key=tuple(COUNT_KEY),
)
MOBILITY_CHANGES = Table(
    "mobility_changes",
    """grid_id string, date date, hour_class string, change string, old_sum_device bigint,
       new_sum_device bigint, old_relative_value int, new_relative_value int""",
)


@dataclass(frozen=True)
class ChangeSet:
    """The ``dates`` affected by a load, with the affected rows ``before`` and ``after`` it."""

    dates: list[str]
    before: DataFrame
    after: DataFrame


def merge_locations(txn: Transaction, valid_pings: DataFrame, load: int) -> ChangeSet:
    """Append valid pings to the ledger and recompute only the affected subscriber-hours."""
    fixes = last_fix_per_second(to_fixes(valid_pings)).withColumns(
        {"hour_ts": from_seconds(floor_seconds("second", HOUR)), "load": F.lit(load)}
    )
    new_fixes, dates = txn.append(LEDGER, fixes)
    # Only date partitions written by earlier loads can contain existing rows.
    date_exists = format_date("hour_ts").isin(txn.base.dates_among(LEDGER, dates))
    affected_keys = materialise(
        new_fixes.filter(date_exists).select("imsi", "hour_ts").distinct()
    )
    combined_fixes = txn.base.read(LEDGER, dates, among=affected_keys).unionByName(
        new_fixes
    )
    hourly = summarise_hours(
        with_dwell(combined_fixes), F.max("load").alias("last_load")
    )
    # Additional pings never reduce an hour's dwell time, so no location needs to be deleted.
    after, _ = txn.append(LOCATIONS_BY_DATE, hourly.filter(is_located()))
    return ChangeSet(
        dates, txn.base.read(LOCATIONS_BY_DATE, dates, among=affected_keys), after
    )


def merge_counts(
    txn: Transaction, changes: ChangeSet, cells: PolygonIndex
) -> ChangeSet:
    """Subtract changed locations from their old cells, add them to their new cells, and re-rank.

    Returns the mobility rows for the affected (cell, date) pairs.
    """
    retractions = changes.before.withColumn("sign", F.lit(-1))
    additions = changes.after.withColumn("sign", F.lit(1))
    signed_locations = retractions.union(additions).select(
        "hour_ts", "cx", "cy", "sign"
    )
    deltas = count_presence(cells.join(signed_locations, "cx", "cy"), weight="sign")
    deltas = materialise(deltas.filter("sum_device != 0"))
    before = txn.read(MOBILITY, changes.dates, among=deltas.select("grid_id", "date"))
    counts = (
        before.select(deltas.columns)
        .union(deltas)
        .repartition("grid_id", "date")
        .groupBy(*COUNT_KEY)
        .agg(F.sum("sum_device").alias("sum_device"))
    )
    after = materialise(enrich_counts(counts.filter("sum_device > 0")))
    txn.revise(MOBILITY, before, after)
    return ChangeSet(changes.dates, before, after)


def diff_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two versions of the mobility table."""
    metrics = ["sum_device", "relative_value"]
    joined = old.select(*COUNT_KEY, F.struct(*metrics).alias("old")).join(
        new.select(*COUNT_KEY, F.struct(*metrics).alias("new")), COUNT_KEY, "full"
    )
    change = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return joined.filter(~F.equal_null("old", "new")).select(
        *COUNT_KEY,
        change.alias("change"),
        *(
            F.col(side)[name].alias(f"{side}_{name}")
            for name in metrics
            for side in ("old", "new")
        ),
    )


def apply_load(
    store: TableStore, pings: DataFrame, load: int, cells: PolygonIndex | None = None
) -> bool:
    """Merge a numbered load of raw pings into a store. Return False if it was already applied.

    Updates ``LOCATIONS_BY_DATE``. If ``cells`` is passed with every load, also updates
    ``MOBILITY`` and replaces ``MOBILITY_CHANGES`` with this load's changes to it.
    """
    if load in store.current().facts.get("applied_loads", []):
        return False
    with store.update() as txn:
        if txn.has(LEDGER) and txn.has(MOBILITY) != (cells is not None):
            raise ValueError("give the cells with every load of a store, or with none")
        location_changes = merge_locations(txn, filter_valid_pings(pings), load)
        if cells is not None:
            count_changes = merge_counts(txn, location_changes, cells)
            txn.replace(
                MOBILITY_CHANGES, diff_counts(count_changes.before, count_changes.after)
            )
        txn.facts.setdefault("applied_loads", []).append(load)
    return True
