"""Global row numbering without shuffling all rows into a single partition."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellgrid.sources.scratch import materialise


def with_global_row_number(df: DataFrame, name: str, *order_by: Column) -> DataFrame:
    """Add a 1-based row number as column ``name``. The ``order_by`` columns must have no ties.

    Rows are range-partitioned and numbered within each partition, then offset by the row count of
    the preceding partitions. Only the partition sizes are collected to the driver.
    """
    partitioned = materialise(
        df.repartitionByRange(*order_by).withColumn("range_no", F.spark_partition_id())
    )
    sizes = dict(partitioned.groupBy("range_no").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset = F.get(F.lit(list(offsets)), "range_no").cast("bigint")
    local_row_number = F.row_number().over(
        Window.partitionBy("range_no").orderBy(*order_by)
    )
    return partitioned.withColumn(name, offset + local_row_number).drop("range_no")
