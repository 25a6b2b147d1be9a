"""Rank the rows of a table of any size without sorting them in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from txnsieve.functions.columns import partition_group_key
from txnsieve.workspace import materialize

_PARTITIONS_PER_MERGE = 256


def top_rows(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows, selected per partition, then per group of partitions, then globally."""
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Above this threshold Spark skips the per-partition limit. The ID's low bits are the row's partition offset.
        df = df.sortWithinPartitions(*order_by).filter(
            monotonically_increasing_id() % 2**33 < limit
        )
    rank = row_number().over(Window.partitionBy("_group").orderBy(*order_by))
    ranked_df = df.withColumn(
        "_group", partition_group_key(_PARTITIONS_PER_MERGE)
    ).withColumn("_place", rank)
    return (
        ranked_df.filter(col("_place") <= limit)
        .drop("_group", "_place")
        .orderBy(*order_by)
        .limit(limit)
    )


def with_rank(df: DataFrame, order_by: Sequence[Column], rank_col: str) -> DataFrame:
    """Prepend a column with each row's 1-based global rank. ``order_by`` must have no ties.

    Rows are range-partitioned, sorted and materialized with their position in their partition. Adding
    per-partition offsets, derived from the sizes of the preceding partitions, gives the global rank.
    """
    sorted_df = df.orderBy(*order_by).withColumns(
        {"_part": spark_partition_id(), "_position": monotonically_increasing_id()}
    )
    sorted_df = materialize(sorted_df, "sorted")
    sizes_df = sorted_df.groupBy("_part").agg(
        count("*").alias("size"), F.max("_position").alias("last")
    )
    offsets_df = sizes_df.select(
        "_part",
        (F.sum("size").over(Window.orderBy("_part")) - col("last")).alias("_shift"),
    )
    joined_df = sorted_df.join(broadcast(offsets_df), "_part")
    return joined_df.select(
        (col("_position") + col("_shift")).alias(rank_col), "*"
    ).drop("_part", "_position", "_shift")
