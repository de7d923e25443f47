"""Rollups over the administrative hierarchy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellgrid.sources.schemas import ADMIN_AREA_COLUMNS

# District names are not unique, so the key includes the parent areas.
DISTRICT_NAMES = ADMIN_AREA_COLUMNS[:3]


def roll_up_places(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` at each ``level``, from 0 (grand total) to 4 (village).

    Area names below a row's level are null; ``level`` distinguishes them from nulls in the data.
    """
    depth = len(ADMIN_AREA_COLUMNS)
    grouping_sets = [[*ADMIN_AREA_COLUMNS[:level], *keys] for level in range(depth + 1)]
    totals = df.groupingSets(grouping_sets, *ADMIN_AREA_COLUMNS, *keys).agg(
        *aggregates, (depth - F.bit_count(F.grouping_id())).alias("level")
    )
    return totals.select("level", *totals.columns[:-1])
