"""Versioning of the demand layer from a change feed of edits.

Each version of a demand row has the layer's columns, a ``deleted`` flag, and the ``edited_at`` and
``last_edit_id`` of the edit that produced it. The last two are null for an original row.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.layers import read_layer
from dwellgrid.sources.schemas import DEMAND_FIELDS
from dwellgrid.sources.store import Table, TableStore, Transaction

EDIT_COLUMNS = ("edit_id", "edited_at", "edit_type")

# Deleted rows are kept as tombstones so that a late-arriving older edit cannot restore them.
VERSION_FIELDS = "last_edit_id bigint, edited_at timestamp_ntz, deleted boolean"
DEMAND = Table(
    "demand_versions", f"{DEMAND_FIELDS}, {VERSION_FIELDS}", key=("objectid",)
)


def original_versions(demand: DataFrame) -> DataFrame:
    """Convert the rows of the unedited layer to version records."""
    return demand.withColumns(
        {
            "last_edit_id": F.lit(None).cast("bigint"),
            "edited_at": F.lit(None).cast("timestamp_ntz"),
            "deleted": F.lit(False),
        }
    )


def edited_versions(edits: DataFrame) -> DataFrame:
    """Convert the rows of the edit feed to version records."""
    flagged = edits.withColumn("deleted", F.col("edit_type") == "delete")
    return flagged.withColumnRenamed("edit_id", "last_edit_id").drop("edit_type")


def get_latest_versions(versions: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest version for each combination of ``objectid`` and any ``extra_keys``."""
    keys = ["objectid", *extra_keys]
    payload = F.struct(*(name for name in versions.columns if name not in keys))
    latest = F.max_by(payload, F.struct("edited_at", "last_edit_id")).alias("latest")
    return versions.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def build_daily_history(demand: DataFrame, edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each demand row's end-of-day versions.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive. A null date means unbounded.
    """
    versions = original_versions(demand).unionByName(edited_versions(edits))
    dated = versions.withColumn("valid_from", F.to_date("edited_at"))
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("objectid").orderBy("valid_from")
    )
    daily_versions = get_latest_versions(dated, "valid_from").withColumn(
        "valid_to", valid_to
    )
    return daily_versions.filter("NOT deleted")


def merge_edits(txn: Transaction, table: Table, edits: DataFrame) -> DataFrame:
    """Upsert edits into a stored version table. The merge is idempotent and order-independent.

    Writes and returns only the current versions of the edited rows.
    """
    existing = txn.read(table, among=edits.select("objectid"))
    incoming = edited_versions(edits).select(existing.columns)
    merged, _ = txn.append(table, get_latest_versions(existing.unionByName(incoming)))
    return merged


def demand_grid_merge(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Merge the edit feed into a stored copy of the demand layer.

    Each row is replaced or deleted by its latest edit, with ties broken by the highest edit id.
    The first run creates the copy. Readers see the previous version until the merge commits.
    """
    demand = read_layer(spark, inputs, "demand_grid")
    edits = read_layer(spark, inputs, "demand_edits")
    store = TableStore(spark, output_dir)
    if not store.current().has(DEMAND):
        with store.update() as txn:
            txn.replace(DEMAND, original_versions(demand))
    with store.update() as txn:
        merge_edits(txn, DEMAND, edits)
    return txn.read(DEMAND).filter("NOT deleted").drop("rings", "edited_at", "deleted")
