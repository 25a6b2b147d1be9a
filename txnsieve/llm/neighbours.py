"""Approximate nearest neighbours by Euclidean distance, with one vantage-point tree per shard.

Vectors are hash-partitioned into shards by ID, so clustered or duplicate vectors do not cause skew.
The index is a regular DataFrame with one row per vector. A search partitions the queries into
blocks, runs each block against each tree, and merges the top ``k`` results of each pair. A task holds
one shard and one block, and nothing is collected to the driver.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from txnsieve.errors import SettingError
from txnsieve.functions.columns import column
from txnsieve.llm.batches import declared, ship_package
from txnsieve.llm.corpus import skew_aware_join
from txnsieve.llm.vantage_tree import KnnSearch, build_vp_tree
from txnsieve.workspace import materialize

_NEIGHBOUR_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("distance", pa.float64())]
)
_TILE_KEYS = ("dimensions", "shard", "block")


def _select_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Drop invalid vectors, deduplicate by ``vec_id`` and add a ``dimensions`` column."""
    df = vectors.select(column(id_column).cast("bigint"), column(vector_column)).toDF(
        "vec_id", "vector"
    )
    is_finite = forall(
        "vector", lambda x: coalesce(F.abs(x.cast("double")) < float("inf"), lit(False))
    )
    df = df.filter(
        col("vec_id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )
    return (
        df.groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("dimensions", size("vector"))
    )


def _assign_partitions(
    df: DataFrame, partition_size: int, partition_column: str
) -> DataFrame:
    """Assign each row to a hash partition of about ``partition_size`` vectors with the same dimensionality."""
    df = materialize(df, "vectors")
    partition_counts = materialize(
        df.groupBy("dimensions").agg(ceil(count("*") / partition_size).alias("parts")),
        "parts",
    )
    return (
        skew_aware_join(df, partition_counts, ["dimensions"])
        .withColumn(partition_column, pmod(xxhash64("vec_id"), "parts"))
        .drop("parts")
    )


def _replicate_across_partitions(
    df: DataFrame, partitioned_df: DataFrame, partition_column: str
) -> DataFrame:
    """Replicate each row to every partition of ``partitioned_df`` with the same dimensionality."""
    max_partition_ids = materialize(
        partitioned_df.groupBy("dimensions").agg(
            F.max(partition_column).alias(partition_column)
        ),
        "parts",
    )
    return skew_aware_join(df, max_partition_ids, ["dimensions"], "inner").withColumn(
        partition_column, explode(sequence(lit(0), partition_column))
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(table["vector"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def _build_shard_tree(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("vec_id")
    order, radii = build_vp_tree(_to_matrix(shard))
    return (
        shard.take(order)
        .append_column("place", [np.arange(len(order))])
        .append_column("radius", [radii])
    )


def build_index(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_size: int = 4096,
) -> DataFrame:
    """Index all valid vectors. The result can be saved as Parquet and reused across searches.

    Rows with a null ID are skipped, as are vectors that are null, empty or all zeros, or that contain
    null, NaN or infinity. Rows are deduplicated by ID, keeping the lexicographically smallest valid
    vector. Other columns are ignored, and empty input returns an empty index.
    """
    shards = _assign_partitions(
        _select_valid_vectors(vectors, id_column, vector_column), shard_size, "shard"
    )
    ship_package(vectors.sparkSession)
    schema = f"{declared(shards, shards.columns)}, place bigint, radius double"
    return materialize(
        shards.groupBy("dimensions", "shard").applyInArrow(_build_shard_tree, schema),
        "trees",
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    relaxation: float = 1.5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_size: int = 4096,
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours: ``query_id``, ``rank`` (1-based), ``vec_id`` and ``distance``.

    Distances are exact, in double precision, and ties resolve to the smaller ID. A ``relaxation`` of 1 makes
    the search exact; larger values prune more, keeping each distance within that factor of the optimum.
    Results exclude the query's own ID and vectors of a different dimensionality. If there are fewer than
    ``k`` candidates, all are returned. Queries are filtered and deduplicated as in ``build_index``.
    """
    if k < 1 or relaxation < 1:
        raise SettingError("k and relaxation must be at least 1")

    def search_shard(tree: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(tree) or not len(query_block):
            return _NEIGHBOUR_SCHEMA.empty_table()
        tree = tree.sort_by("place")
        knn_search = KnnSearch(
            tree["vec_id"].to_numpy(),
            _to_matrix(tree),
            tree["radius"].to_numpy(),
            k,
            relaxation,
        )
        return pa.table(
            knn_search.run(query_block["vec_id"].to_numpy(), _to_matrix(query_block)),
            schema=_NEIGHBOUR_SCHEMA,
        )

    ship_package(index.sparkSession)
    query_blocks = _assign_partitions(
        _select_valid_vectors(queries, id_column, vector_column), block_size, "block"
    )
    tiles = (
        _replicate_across_partitions(index, query_blocks, "block")
        .groupBy(*_TILE_KEYS)
        .cogroup(
            _replicate_across_partitions(query_blocks, index, "shard").groupBy(
                *_TILE_KEYS
            )
        )
    )
    candidates = tiles.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, distance double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "distance"
    ).filter(col("rank") <= k)


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours in ``retrieved``, or 1 if ``ground_truth`` is empty."""
    hits = retrieved.select("query_id", "vec_id", lit(1.0).alias("hit"))
    hit_rate = (
        ground_truth.join(hits, ["query_id", "vec_id"], "left")
        .agg(avg(coalesce("hit", lit(0.0))))
        .first()[0]
    )
    return 1.0 if hit_rate is None else hit_rate
