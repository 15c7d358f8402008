"""Repartition a table's snapshots by estimated in-memory size.

A partitioned write sorts all rows in a task. Adaptive query execution sizes tasks by compressed
bytes, which for tick records can expand to gigabytes, so row size estimates are used instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructField

from poolscope.runtime import literal_frame
from poolscope.venues import TIMESTAMP_COL

MIN_PARTITION_BYTES = 8 << 20
MAX_PARTITION_BYTES = 96 << 20


def repartition_by_size(
    df: DataFrame, size_reference: DataFrame | None = None
) -> DataFrame:
    """Repartition ``df`` to a target partition size, with no partition above roughly twice that.

    A small snapshot stays in one partition and a large one is split. Estimating sizes takes an
    extra scan of ``df``. Pass ``size_reference`` to scan a superset that is cheaper to read.
    """
    spark = df.sparkSession
    sizing_df = df if size_reference is None else size_reference
    # Collects only one row per snapshot.
    sizes = dict(
        sizing_df.groupBy(F.col(TIMESTAMP_COL).cast("string"))
        .agg(F.sum(_estimate_row_bytes(sizing_df)))
        .collect()
    )
    bytes_per_core = sum(sizes.values()) // spark.sparkContext.defaultParallelism
    target_bytes = min(max(bytes_per_core, MIN_PARTITION_BYTES), MAX_PARTITION_BYTES)
    byte_ranges, offset = [], 0
    for timestamp in sorted(sizes, key=str):
        width = sizes[timestamp] if sizes[timestamp] > target_bytes else 1
        byte_ranges.append({"_time": timestamp, "_offset": offset, "_width": width})
        offset += sizes[timestamp]
    byte_ranges = literal_frame(
        spark, byte_ranges, "_time string, _offset bigint, _width bigint"
    )
    # Include the source partition ID in the hash so duplicate rows do not all land in one task.
    salt = F.pmod(F.xxhash64(*df.columns, F.spark_partition_id()), "_width")
    return (
        df.join(
            F.broadcast(byte_ranges),
            F.expr(f"string({TIMESTAMP_COL}) <=> _time"),
            "left",
        )
        .withColumn("_spot", F.coalesce(F.col("_offset") + salt, F.lit(0)))
        .repartitionById(
            offset // target_bytes + 1, F.expr(f"int(_spot div {target_bytes})")
        )
        .select(df.columns)
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of a row in bytes."""

    def variable_length_bytes(field: StructField) -> Column:
        if isinstance(field.dataType, StringType):
            return F.octet_length(field.name)
        if isinstance(field.dataType, AtomicType):
            return F.lit(0)
        return F.octet_length(F.to_json(field.name))

    return sum(
        8 + F.coalesce(variable_length_bytes(field), F.lit(0)).cast("bigint")
        for field in df.schema
    )
