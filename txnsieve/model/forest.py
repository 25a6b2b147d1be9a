"""An Isolation Forest on Spark: draw a subsample per tree, fit the trees in parallel, score by partition."""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, lit, row_number, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from txnsieve.errors import NoDataError, SettingError
from txnsieve.functions.payments import hash_id
from txnsieve.model.features import FEATURES_COLUMN, feature_columns
from txnsieve.model.trees import (
    PATH_UNIT,
    LeafBoxes,
    LeafFinder,
    average_path,
    grow_tree,
)

NODE_SCHEMA = pa.schema(
    {
        "tree_id": pa.int32(),
        "node_id": pa.int32(),
        "depth": pa.int32(),
        "row_count": pa.int32(),
        "feature": pa.string(),
        "threshold": pa.float64(),
        "left_id": pa.int32(),
        "right_id": pa.int32(),
        "path_length": pa.float64(),
    }
)

# A forest has fewer than two nodes per draw, so this bounds the data collected to the driver or sent to tasks.
MAX_DRAWS = 1_000_000

# Mask size is quadratic in the number of leaves, so trees are searched in blocks of this many draws.
_BLOCK_DRAWS = 25_600


@dataclass(frozen=True)
class ForestSettings:
    """Isolation Forest hyperparameters: size, seed and contamination (the fraction of rows to flag)."""

    n_trees: int = 100
    max_samples: int = 256
    seed: int = 42
    contamination: float = 0.02
    approximate_cut: bool = False

    def __post_init__(self):
        if (
            min(self.n_trees, self.max_samples) < 1
            or self.n_trees * self.max_samples > MAX_DRAWS
        ):
            raise SettingError(
                f"trees times rows per tree must be between 1 and {MAX_DRAWS}"
            )
        if not 0 < self.contamination <= 0.5:
            raise SettingError("contamination must be above 0 and at most 0.5")
        if self.seed < 0:
            raise SettingError("the seed must not be negative")


def sampling_key(seed: int) -> Column:
    """Return a seeded hash of the transaction id, independent of row order and partitioning."""
    return hash_id(col("transaction_id"), seed)


def sample_size_with_margin(settings: ForestSettings) -> float:
    """Return the forest's total sample size plus a safety margin of twelve standard deviations."""
    draws = settings.n_trees * settings.max_samples
    return draws + 12 * math.sqrt(draws) + 150


def sampling_prefilter(row_count: int, settings: ForestSettings) -> Column:
    """Return a predicate that keeps about ``sample_size_with_margin`` rows, those with the lowest sampling keys.

    Without it, a top-k by sampling key would send a full sample from every partition to one task.
    """
    fraction = sample_size_with_margin(settings) / max(row_count, 1)
    return (
        sampling_key(settings.seed) < int(fraction * 2**64) - 2**63
        if fraction < 1
        else lit(True)
    )


def _take_lowest_sampling_keys(df: DataFrame, n_rows: int, seed: int) -> DataFrame:
    """Return the ``n_rows`` rows with the lowest sampling keys, adding their zero-based rank as ``place``.

    Spark warns about the unpartitioned window, but it holds no more than ``MAX_DRAWS`` rows.
    """
    sort_keys = ["_ticket", "transaction_id"]
    sampled = (
        df.withColumn("_ticket", sampling_key(seed)).orderBy(*sort_keys).limit(n_rows)
    )
    return sampled.withColumn(
        "place", row_number().over(Window.orderBy(*sort_keys)) - 1
    ).drop("_ticket")


def assign_tree_subsamples(
    df: DataFrame, row_count: int, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Assign rows with distinct ids to per-tree subsamples, adding ``tree_id`` and ``draw_no``.

    Rows are assigned in order of their hashed id, wrapping around if there are too few. Each tree
    samples without replacement, and adding trees leaves the earlier ones unchanged.
    """
    rows_per_tree = max(min(settings.max_samples, row_count), 1)
    draws = settings.n_trees * rows_per_tree
    pool_size = max(min(draws, row_count), 1)
    assigned = _take_lowest_sampling_keys(
        df.where(sampling_prefilter(row_count, settings)), pool_size, settings.seed
    ).withColumn("draw", explode(sequence("place", lit(draws - 1), lit(pool_size))))
    return assigned.select(
        (col("draw") / rows_per_tree).cast("int").alias("tree_id"),
        (col("draw") % rows_per_tree).alias("draw_no"),
        "*",
    ).drop("place", "draw")


def fit_isolation_forest(
    features_df: DataFrame,
    row_count: int,
    settings: ForestSettings = ForestSettings(),
    first_tree: int = 0,
) -> DataFrame:
    """Fit the trees starting at index ``first_tree``, and return a DataFrame with one row per node."""
    features = feature_columns(features_df)
    names = list(features)
    seed = settings.seed
    schema = NODE_SCHEMA

    def fit_tree(sample: pa.Table) -> pa.Table:
        matrix = np.column_stack([sample[name].to_numpy() for name in names])
        return pa.Table.from_pylist(
            grow_tree(matrix, names, seed, sample["tree_id"][0].as_py()), schema
        )

    flattened = features_df.select(
        "transaction_id", *(value.alias(name) for name, value in features.items())
    )
    n_partitions = min(
        settings.n_trees, features_df.sparkSession.sparkContext.defaultParallelism
    )
    samples = (
        assign_tree_subsamples(flattened, row_count, settings)
        .where(col("tree_id") >= first_tree)
        .select("tree_id", *names)
    )
    return (
        samples.repartition(n_partitions, "tree_id")
        .groupBy("tree_id")
        .applyInArrow(fit_tree, from_arrow_schema(schema))
    )


@dataclass(frozen=True)
class Forest:
    """Fitted trees, each stored as a list of nodes. Model size depends on the settings, not on the input size."""

    features: tuple[str, ...]
    trees: tuple[list[dict], ...]

    @classmethod
    def from_nodes(cls, nodes: DataFrame, features: Sequence[str]) -> "Forest":
        """Collect a node table to the driver and build a forest from it."""
        rows = (
            nodes.toArrow()
            .sort_by([("tree_id", "ascending"), ("node_id", "ascending")])
            .to_pylist()
        )
        if not rows:
            raise NoDataError("there are no rows to grow a forest on")
        return cls(
            tuple(features),
            tuple(
                list(tree) for _, tree in itertools.groupby(rows, itemgetter("tree_id"))
            ),
        )

    def to_nodes(self) -> pa.Table:
        """Return the forest as an Arrow table with one row per node."""
        return pa.Table.from_pylist(
            [node for tree in self.trees for node in tree], NODE_SCHEMA
        )

    @property
    def sample_size(self) -> int:
        """The number of rows that each tree was fitted on."""
        return self.trees[0][0]["row_count"]

    def split(self, trees_per_part: int) -> list["Forest"]:
        """Split the forest into smaller forests of consecutive trees."""
        starts = range(0, len(self.trees), trees_per_part)
        return [
            Forest(self.features, self.trees[start : start + trees_per_part])
            for start in starts
        ]

    def leaf_boxes(self) -> list[LeafBoxes]:
        """Return the leaf bounding boxes that scoring tasks search, one set per block of trees."""
        return [
            LeafBoxes(block.trees, self.features)
            for block in self.split(max(_BLOCK_DRAWS // self.sample_size, 1))
        ]

    def raw_score(self, mean_path: Column) -> Column:
        """Return the isolation score: near 1 for rows isolated in few splits, 0.5 or less for inliers."""
        return F.pow(lit(2.0), -mean_path / (average_path(self.sample_size) or 1.0))


def mean_path_lengths(forests: Sequence[Forest]) -> list[Column]:
    """Return one column per forest with the mean path length for each row's ``features``.

    The forests must use the same features. A single UDF evaluates them all, so each row is
    serialized to Python only once.
    """
    names = forests[0].features
    fields = [f"path_{i}" for i in range(len(forests))]
    forest_blocks = [
        (forest.leaf_boxes(), PATH_UNIT / len(forest.trees)) for forest in forests
    ]

    @arrow_udf(", ".join(f"{field} double" for field in fields))
    def compute_mean_paths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        forest_finders = [
            ([LeafFinder(boxes) for boxes in blocks], scale)
            for blocks, scale in forest_blocks
        ]
        for batch in batches:
            columns = [batch.field(name).to_numpy() for name in names]
            means = [
                sum(finder.total_units(columns) for finder in finders) * scale
                for finders, scale in forest_finders
            ]
            yield pa.StructArray.from_arrays(means, fields)

    paths = compute_mean_paths(FEATURES_COLUMN)
    return [paths[field] for field in fields]


def compute_isolation_scores(features_df: DataFrame, forest: Forest) -> DataFrame:
    """Replace ``features`` with ``mean_path`` and ``raw_score``, without a shuffle."""
    paths = features_df.withColumn("mean_path", mean_path_lengths([forest])[0]).drop(
        FEATURES_COLUMN
    )
    return paths.withColumn("raw_score", forest.raw_score(col("mean_path")))
