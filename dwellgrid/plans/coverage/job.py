"""The coverage job: unify the signal layers, then label the blank spots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellgrid.functions.signal import HOME_OPERATOR, blank_spot_label, is_weakest_class
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.layers import read_layer
from dwellgrid.sources.schemas import ADMIN_AREA_FIELDS, ADMIN_AREA_COLUMNS
from dwellgrid.sources.store import Table, TableStore

# Column names for the signal level, class and class label in each schema.
UNIFIED_MEASURES = (
    "signal_strength_dbm",
    "signal_strength_category",
    "signal_strength_label",
)
MODEL_MEASURES = (
    "mean_levels_dbm",
    "mean_levels_dbm_category",
    "mean_levels_dbm_label",
)
CROWD_MEASURES = (
    "weighted_signal_strength_dbm",
    "weighted_signal_strength_category",
    "weighted_signal_strength_label",
)

_SIGNAL_FIELDS = f"""
    {ADMIN_AREA_FIELDS}, operator string, source string, signal_strength_dbm double,
    signal_strength_category string, signal_strength_label string, shape string"""

COVERAGE = Table(
    "signal_coverage", f"objectid bigint, grid_id string, {_SIGNAL_FIELDS}"
)
BLANK_SPOTS = Table(
    "blank_spot_categories",
    f"""grid_id string, local_moransi_categ string, objectid bigint, grid_id_signal string,
        {_SIGNAL_FIELDS}, blank_spot_status string""",
)


def align_signal_schema(
    layer: DataFrame, measure_cols: tuple[str, ...], operator: str | None = None
) -> DataFrame:
    """Map a signal layer to the unified schema. Pass ``operator`` if the layer lacks that column."""
    if operator is not None:
        layer = layer.withColumn("operator", F.lit(operator))
    renamed = layer.withColumnsRenamed(
        dict(zip(measure_cols, UNIFIED_MEASURES, strict=True))
    )
    return renamed.select(
        "objectid",
        "grid_id",
        *ADMIN_AREA_COLUMNS,
        "operator",
        "source",
        *UNIFIED_MEASURES,
        "shape",
    )


def label_blank_spots(demand: DataFrame, coverage: DataFrame) -> DataFrame:
    """Join demand and signal rows by cell and set ``blank_spot_status`` for the weakest class."""
    joined = demand.select("grid_id", "local_moransi_categ").join(coverage, "grid_id")
    status = F.when(is_weakest_class(), blank_spot_label("local_moransi_categ"))
    return joined.withColumns(
        {"grid_id_signal": F.col("grid_id"), "blank_spot_status": status}
    )


def load_modelled_signal(
    spark: SparkSession, inputs: Inputs, home_operator: str = HOME_OPERATOR
) -> DataFrame:
    """Load the home operator's coverage model in the unified schema."""
    return align_signal_schema(
        read_layer(spark, inputs, "signal_own"), MODEL_MEASURES, home_operator
    )


def load_crowd_signal(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load the crowdsourced measurements for all operators in the unified schema."""
    return align_signal_schema(
        read_layer(spark, inputs, "signal_crowd"), CROWD_MEASURES
    )


def load_unified_signal(
    spark: SparkSession, inputs: Inputs, home_operator: str = HOME_OPERATOR
) -> DataFrame:
    """Return the ``signal_coverage`` rows for downstream reports without writing the table."""
    modelled = load_modelled_signal(spark, inputs, home_operator)
    return load_crowd_signal(spark, inputs).unionByName(modelled)


def signal_coverage(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    home_operator: str = HOME_OPERATOR,
) -> DataFrame:
    """Union the modelled and crowdsourced signal layers under one schema and save the result.

    All rows from both layers are preserved. The model covers only the home network, so its rows
    use ``home_operator`` as their operator.
    """
    coverage = load_unified_signal(spark, inputs, home_operator)
    with TableStore(spark, output_dir).update() as update:
        return update.replace(COVERAGE, coverage)


def blank_spot_categories(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    home_operator: str = HOME_OPERATOR,
    resume: bool = False,
) -> DataFrame:
    """Run the coverage job: label weakest-class rows by demand cluster and save the result.

    High-demand blank spots are better candidates for a new site than low-demand ones. Every pair
    of demand and signal rows in a cell is kept; pairs that are not blank spots have a null label.
    With ``resume``, an existing coverage table is reused and only the labelling step is rerun.
    """
    demand = read_layer(spark, inputs, "demand_grid")
    store = TableStore(spark, output_dir)
    if not (resume and store.current().has(COVERAGE)):
        signal_coverage(spark, inputs, store.folder.path, home_operator)
    with store.update() as update:
        return update.replace(
            BLANK_SPOTS, label_blank_spots(demand, update.read(COVERAGE))
        )
