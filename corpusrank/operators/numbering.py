"""Gap-free row numbers over a global order, without sending every row through one task.

A global ``row_number()`` window runs in a single task. Instead, rows are range-partitioned on the order
key, each range is sorted locally, the rows of each range are counted (one small row per range), and a
running sum over those counts gives every range its offset. The offsets table has one row per range, a
size fixed by the number of ranges, so it is broadcast.

The ranged rows are written once to the shared work folder before they are counted: the range bounds are
sampled when the shuffle runs, so counting and numbering must read the same shuffled rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusrank.session import fresh_dir, materialize

# monotonically_increasing_id() puts the partition index above bit 33 and the row position below.
_POSITION_BITS = 33


def sequence_number(
    df: DataFrame, order: list[str | Column], name: str = "seq", ranges: int | None = None
) -> DataFrame:
    """Add ``name`` = 1, 2, ... N in the order of ``order``, whose values must be unique per row."""
    spark = df.sparkSession
    n_ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shuffled = (
        df.repartitionByRange(n_ranges, *order)
        .sortWithinPartitions(*order)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_position", F.monotonically_increasing_id() - F.shiftleft(F.col("_range").cast("bigint"), _POSITION_BITS))
    )
    ranged = materialize(shuffled, fresh_dir(spark, "sequence"))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(name, F.col("_offset") + F.col("_position") + 1)
        .drop("_range", "_position", "_offset")
    )
