"""Select new antenna sites that cover the most subscriber-hours in blank cells."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dwellgrid.functions.signal import HOME_OPERATOR
from dwellgrid.operators.proximity import join_within_radius
from dwellgrid.plans.coverage.holes import load_blank_cell_ids
from dwellgrid.plans.layers.directory import MIDPOINT, cell_directory
from dwellgrid.plans.mobility.counts import load_cell_device_hours
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.scratch import materialise

N_SITES = 20
SITE_RADIUS_M = 2500.0


def build_site_cell_pairs(
    cells: DataFrame, blank_cells: DataFrame, device_hours: DataFrame, radius: float
) -> DataFrame:
    """Pair each candidate ``site`` with every blank ``cell`` in range and its device-hours (``need``).

    Cells that share a midpoint are merged under the smallest ID; ``n_cells`` counts the blank ones.
    """
    blank_cell_hours = blank_cells.join(device_hours, "grid_id", "left").fillna(
        {"device_hours": 0}
    )
    locations = materialise(
        cells.join(blank_cell_hours, "grid_id", "left")
        .groupBy(*MIDPOINT)
        .agg(
            F.min("grid_id").alias("cell"),
            F.sum("device_hours").alias("need"),
            F.count("device_hours").alias("n_cells"),
        )
    )
    sites = locations.select("cell", *MIDPOINT).toDF("site", "site_x", "site_y")
    pairs = join_within_radius(
        locations.filter("n_cells > 0"), sites, MIDPOINT, ("site_x", "site_y"), radius
    )
    return pairs.select("site", "cell", "need", "n_cells")


def choose_sites(site_cells: DataFrame, n_sites: int) -> DataFrame:
    """Greedily select sites by marginal gain: the total ``need`` of cells not yet served.

    Marginal gains never increase, so a site that outranks every site it shares a cell with keeps
    its current gain until it is selected. Each iteration selects such sites in parallel, and
    sorting them by gain reproduces the sequential greedy order.
    """
    site_cells = materialise(site_cells)
    selected: list[Row] = []
    while True:
        served_cells = site_cells.filter(
            F.col("site").isin([row.site for row in selected])
        )
        cutoff = selected[n_sites - 1] if len(selected) >= n_sites > 0 else None
        new_sites = _find_locally_best_sites(
            site_cells.join(served_cells, "cell", "left_anti"), cutoff
        ).take(n_sites)
        if not new_sites:
            break
        selected = sorted(selected + new_sites)
    top_sites = selected[:n_sites]
    columns = {
        "pick": range(1, len(top_sites) + 1),
        "grid_id": [row.site for row in top_sites],
        "gain": [-row.minus_gain for row in top_sites],
        "n_cells": [row.n_cells for row in top_sites],
        "total_gain": list(accumulate(-row.minus_gain for row in top_sites)),
    }
    schema = "pick int, grid_id string, gain bigint, n_cells int, total_gain bigint"
    return site_cells.sparkSession.createDataFrame(pa.table(columns), schema)


def _find_locally_best_sites(site_cells: DataFrame, cutoff: Row | None) -> DataFrame:
    """Return the sites that rank first in every cell they cover, ordered by descending gain."""
    negated_gain = F.negative(F.sum("need")).alias("minus_gain")
    sort_key = F.struct(negated_gain, "site", F.sum("n_cells").alias("n_cells"))
    candidates = (
        site_cells.groupBy("site")
        .agg(sort_key.alias("offer"))
        .filter("offer.minus_gain < 0")
    )
    if cutoff is not None:
        cutoff_key = F.struct(*map(F.lit, cutoff)).cast(
            candidates.schema["offer"].dataType
        )
        candidates = candidates.filter(F.col("offer") < cutoff_key)
    return (
        site_cells.join(candidates, "site")
        .groupBy("cell", "n_cells")
        .agg(F.min("offer").alias("offer"))
        .groupBy("offer")
        .agg(F.sum("n_cells").alias("n_won"))
        .filter("n_won = offer.n_cells")
        .orderBy("offer")
        .select("offer.*")
    )


def new_site_selection(
    spark: SparkSession,
    inputs: Inputs,
    n_sites: int = N_SITES,
    radius: float = SITE_RADIUS_M,
    home_operator: str = HOME_OPERATOR,
) -> DataFrame:
    """Propose up to ``n_sites`` new antenna sites, in recommended build order.

    Each site is located at a cell midpoint and serves the blank cells within ``radius``. Its
    ``gain`` is the total subscriber-hours in those cells not already served by an earlier site.
    """
    cells = cell_directory(spark, inputs)
    blank_cells = load_blank_cell_ids(spark, inputs, home_operator)
    device_hours = load_cell_device_hours(spark, inputs)
    return choose_sites(
        build_site_cell_pairs(cells, blank_cells, device_hours, radius), n_sites
    )
