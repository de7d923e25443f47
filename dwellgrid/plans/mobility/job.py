"""The end-to-end mobility job, in two stages that are committed and can be resumed separately."""

import logging
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dwellgrid.functions.dayparts import UTC_OFFSET_HOURS
from dwellgrid.functions.polygons import to_wkt
from dwellgrid.operators.point_in_polygon import PolygonIndex
from dwellgrid.plans.mobility.attractiveness import (
    INDEX_FIELDS,
    INDEX_WEIGHTS,
    add_attractiveness_index,
    normalise_presence,
)
from dwellgrid.plans.mobility.counts import count_presence, enrich_counts
from dwellgrid.plans.mobility.locations import LOCATIONS, save_locations
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.layers import read_layer
from dwellgrid.sources.schemas import RINGS_TYPE
from dwellgrid.sources.scratch import materialise_with_metric
from dwellgrid.sources.store import Table, TableStore

log = logging.getLogger(__name__)

INDEX = Table("attractiveness_index", f"{INDEX_FIELDS}, rings {RINGS_TYPE}")


class MobilityJob:
    """Build the location table and index layer from pings, area of interest and demand model.

    Each stage commits its table together with its row counts, so the counts also serve as a
    durable completion marker for that stage.
    """

    def __init__(
        self,
        spark: SparkSession,
        inputs: Inputs,
        output_dir: str | None = None,
        weights: Mapping[str, float] = INDEX_WEIGHTS,
        utc_offset_hours: float = UTC_OFFSET_HOURS,
    ):
        self._spark = spark
        self._inputs = inputs
        self._weights = weights
        self._utc_offset_hours = utc_offset_hours
        self._cells = read_layer(spark, inputs, "aoi_cells")
        self._demand = read_layer(spark, inputs, "demand_grid")
        self.store = TableStore(spark, output_dir)

    def run(self, resume: bool = False) -> "MobilityJob":
        """Run both stages. With ``resume``, skip those that the last run completed."""
        committed_counts = (
            self.store.current().facts.get("row_counts", {}) if resume else {}
        )
        if "located" not in committed_counts:
            self.locate()
        if "indexed" not in committed_counts:
            self.score()
        return self

    def locate(self) -> None:
        """First stage: save the hourly locations. This marks the second stage as pending."""
        pings = read_layer(self._spark, self._inputs, "pings")
        with self.store.update() as txn:
            save_locations(txn, pings)

    def score(self) -> None:
        """Second stage: compute the index from the saved locations and save it."""
        with self.store.update() as txn:
            if not txn.has(LOCATIONS):
                raise FileNotFoundError(
                    f"no saved locations in {self.store.folder.path}"
                )
            matches = PolygonIndex(self._cells).join(txn.read(LOCATIONS), "cx", "cy")
            counts, n_matched = materialise_with_metric(
                count_presence(matches), F.sum("sum_device")
            )
            joined = enrich_counts(counts, self._utc_offset_hours).join(
                self._demand, "grid_id"
            )
            observation = Observation()
            normalised = normalise_presence(joined).observe(
                observation, F.count("*").alias("normalised")
            )
            saved = txn.replace(
                INDEX, add_attractiveness_index(normalised, self._weights)
            )
            txn.facts["row_counts"].update(
                matched=n_matched or 0, **observation.get, indexed=saved.count()
            )
        log.info("%s", txn.facts["row_counts"])

    def index(self) -> DataFrame:
        """Read the saved index layer, including ``rings``."""
        return self.store.read(INDEX)

    def row_counts(self) -> DataFrame:
        """Return the row count after each completed step of the last run."""
        counts = self.store.current().facts["row_counts"]
        arrow_table = pa.table({"stage": list(counts), "n_rows": list(counts.values())})
        return self._spark.createDataFrame(arrow_table)


def attractiveness_index(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    resume: bool = False,
    utc_offset_hours: float = UTC_OFFSET_HOURS,
    weights: Mapping[str, float] = INDEX_WEIGHTS,
    with_geometry: bool = False,
) -> DataFrame:
    """Run the mobility job: score and classify each cell per date and day part, and save the index.

    By default, half of ``poi_attractiveness`` is observed presence, min-max normalised across the
    whole layer. The other half comes from the cell's demand row, mostly its points of interest.
    Pass ``weights`` to override this split. Counts are inner-joined to the demand layer, so a cell
    gets one row per demand row and is dropped if it has none. The saved layer also holds each
    cell's ``rings``; ``with_geometry`` returns them along with a WKT ``geometry`` column. With
    ``resume``, completed stages are skipped.
    """
    index = (
        MobilityJob(spark, inputs, output_dir, weights, utc_offset_hours)
        .run(resume)
        .index()
    )
    return (
        index.withColumn("geometry", to_wkt("rings"))
        if with_geometry
        else index.drop("rings")
    )


def mobility_run_counts(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run the mobility job and report its row counts, to show where rows are dropped or fan out."""
    return MobilityJob(spark, inputs, output_dir).run(resume).row_counts()
