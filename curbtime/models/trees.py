"""Random forest and gradient-boosted tree regressors backed by Spark ML models."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtime.functions.aggregates import regression_metrics
from curbtime.models.assembly import GrownModel, scoring_nodes
from curbtime.models.blockwise import BlockwiseGBTRegressor, fit_boosters_jointly
from curbtime.models.branchwise import BranchwiseForestRegressor
from curbtime.models.ensemble import (
    MAX_BROADCAST_NODES,
    TreeEnsemble,
    prevent_reevaluation,
    model_outputs,
    sum_over_blocks,
    split_tree_blocks,
)
from curbtime.models.examples import (
    TARGET_COL,
    FEATURES_COL,
    TrainingSet,
    as_vectors,
    feature_array,
)
from curbtime.models.kernels import (
    Nodes,
    as_matrix,
    squared_errors_by_tree,
    iter_tree_predictions,
)
from curbtime.models.settings import BoostingSettings, ForestSettings
from curbtime.operators.frames import (
    MAX_LEARNER_ROWS,
    cached,
    even_partitions,
    union_all,
)
from curbtime.session import map_concurrently
from curbtime.sources.outputs import OutputFolder
from curbtime.sources.storage import create_scratch_path

_OUTPUT = "_output"
_COLUMNS = {
    "featuresCol": FEATURES_COL,
    "labelCol": TARGET_COL,
    "predictionCol": _OUTPUT,
}
_IS_VALIDATION = "_is_validation"

# Row count at which blockwise processing justifies the overhead of a Python worker per task.
MIN_BLOCKWISE_ROWS = 500_000

# A forest is trained as concurrent sub-forests (parts) of at most this many trees.
_TREES_PER_PART = 13
_MAX_PARTS_AT_ONCE = 8

# Each part caches its own copy of the training data. This many such partitions saturate a core.
_PARTITIONS_PER_CORE = 2

# Each partition adds its index to the seed, so the seeds of different parts must be far apart.
_SEED_STRIDE = 1_000_003

# Deeper trees are too large to serialize with every task, so node IDs are cached per row instead.
_MAX_SHIPPED_DEPTH = 8

# Node budget between residual checkpoints: every task carries all trees fitted since the last one.
_UNCHECKPOINTED_NODES = 1024


@dataclass(frozen=True)
class TreeRegressor(ABC):
    """An average of Spark ML tree ensembles, weighted by their tree counts.

    Models trained on large tables usually score large tables too, so they set ``in_batches``.
    """

    part_class: ClassVar[type]
    parts: Sequence[RandomForestRegressionModel | GBTRegressionModel | GrownModel]
    in_batches: bool = False

    @abstractmethod
    def _leaf_weights(self) -> list[list[float]]:
        """Return the weight applied to leaf values in the prediction, by part and tree."""

    def _sizes(self) -> list[int]:
        return [part.getNumTrees for part in self.parts]

    @property
    def tree_count(self) -> int:
        """Total number of trees. For boosting, this is the number of rounds retained."""
        return sum(self._sizes())

    @cached_property
    def _shared_nodes(self) -> Broadcast[Nodes] | None:
        """Broadcast nodes for batch scoring, or None if it is off or the model is too large."""
        if (
            not self.in_batches
            or sum(p.totalNumNodes for p in self.parts) > MAX_BROADCAST_NODES
        ):
            return None
        spark = SparkSession.active()
        if all(isinstance(part, GrownModel) for part in self.parts):
            return spark.sparkContext.broadcast(
                scoring_nodes(self.parts, self._leaf_weights())
            )
        feature_ids = list(map(str, range(self.parts[0].numFeatures)))
        self.save(folder := OutputFolder(spark, create_scratch_path(spark)))
        model = TreeEnsemble.from_trees(
            load_trees(folder, feature_ids).toArrow(), feature_ids
        )
        return spark.sparkContext.broadcast(model.nodes)

    def predict(self, df: DataFrame, features: Sequence[str], output: str) -> DataFrame:
        """Add a prediction column, computed in Arrow batches or row by row in the JVM."""
        if broadcast_nodes := self._shared_nodes:
            n_features = len(features)

            @F.arrow_udf("double")
            def predict_batch(batch: pa.Array) -> pa.Array:
                outputs = iter_tree_predictions(
                    broadcast_nodes.value, as_matrix(batch, n_features)
                )
                return pa.array(sum(outputs, np.zeros(len(batch))))

            return df.withColumn(
                output, prevent_reevaluation(predict_batch)(feature_array(features))
            )
        vector = array_to_vector(feature_array(features))
        tree_counts = self._sizes()
        scored_df = df.withColumns({FEATURES_COL: vector, output: F.lit(0.0)})
        for part, num_trees in zip(self.parts, tree_counts, strict=True):
            total = F.col(output) + F.col(_OUTPUT) * (num_trees / sum(tree_counts))
            scored_df = (
                part.transform(scored_df).withColumn(output, total).drop(_OUTPUT)
            )
        return scored_df.drop(FEATURES_COL)

    def importances(self) -> np.ndarray:
        """Return feature importances as normalized squared error reduction, averaged over trees."""
        part_importances = map_concurrently(
            SparkSession.active(),
            lambda part: part.featureImportances.toArray(),
            self.parts,
        )
        return np.average(part_importances, axis=0, weights=self._sizes())

    def save(self, folder: OutputFolder) -> None:
        """Save each part in Spark ML's native format."""

        def save_part(index: int) -> None:
            part = self.parts[index]
            path = folder.path(f"part-{index}")
            if isinstance(part, GrownModel):
                part.store(path)
            else:
                part.write().overwrite().save(path)

        map_concurrently(folder.spark, save_part, range(len(self.parts)))
        metadata = {"leaf_weights": self._leaf_weights(), "in_batches": self.in_batches}
        folder.summary("parts", metadata)

    @classmethod
    def load(cls, folder: OutputFolder) -> Self:
        """Load a regressor written by ``save``."""
        metadata = folder.read_summary("parts")
        paths = [
            folder.path(f"part-{index}")
            for index in range(len(metadata["leaf_weights"]))
        ]
        parts = map_concurrently(folder.spark, cls.part_class.load, paths)
        return cls(parts, metadata.get("in_batches", False))


class ForestRegressor(TreeRegressor):
    """Random forest regressor."""

    part_class = RandomForestRegressionModel

    @classmethod
    def fit(cls, training: TrainingSet, settings: ForestSettings, seed: int) -> Self:
        """Fit each tree on a bootstrap sample of the full training set.

        Every partition sends statistics for every open node, so partitions are kept few and large.
        Trees are independent, so fitting parts concurrently adds parallelism. Parts run
        sequentially once the data alone saturates the cores, because their cached copies would
        otherwise exhaust memory.
        """
        vectors, num_rows = training.vectors(lambda n: math.ceil(n / MAX_LEARNER_ROWS))
        num_parts = math.ceil(settings.trees / _TREES_PER_PART)
        estimator_cls = (
            BranchwiseForestRegressor
            if num_rows >= MIN_BLOCKWISE_ROWS
            else RandomForestRegressor
        )

        def fit_part(index: int) -> RandomForestRegressionModel | GrownModel:
            return estimator_cls(
                numTrees=len(range(index, settings.trees, num_parts)),
                maxDepth=settings.max_depth,
                minInstancesPerNode=settings.smallest_leaf,
                maxBins=settings.max_bins,
                featureSubsetStrategy="all",
                cacheNodeIds=settings.max_depth > _MAX_SHIPPED_DEPTH,
                # More memory per pass means fewer passes, which only helps on large datasets.
                maxMemoryInMB=min(max(num_rows // 2000, 16), 256),
                seed=seed + index * _SEED_STRIDE,
                **_COLUMNS,
            ).fit(vectors)

        spark = vectors.sparkSession
        partition_budget = _PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
        concurrency = max(partition_budget // vectors.rdd.getNumPartitions(), 1)
        parts = map_concurrently(
            spark, fit_part, range(num_parts), min(concurrency, _MAX_PARTS_AT_ONCE)
        )
        return cls(parts, in_batches=num_rows >= MIN_BLOCKWISE_ROWS)

    def rmse_of_smaller(
        self, dataset: TrainingSet, candidates: Sequence[ForestSettings]
    ) -> list[float]:
        """Return the RMSE of this forest pruned to each candidate's tree count and depth."""
        spark = dataset.examples.sparkSession
        values = feature_array(dataset.features)
        folder = OutputFolder.at(spark, None, "forest")
        self.save(folder)

        def iter_block_outputs() -> Iterator[dict[str, Column]]:
            num_trees, offset = self.tree_count, 0
            for block in load_ensembles(folder, dataset.features):
                pruned = [
                    block.pruned(s.trees - offset, s.max_depth, num_trees / s.trees)
                    for s in candidates
                ]
                yield {"outputs": model_outputs(spark, pruned, values)}
                offset += block.tree_count

        rmse_df = (
            sum_over_blocks(dataset.examples, iter_block_outputs())
            .select(dataset.label, F.posexplode("outputs").alias("size_no", _OUTPUT))
            .groupBy("size_no")
            .agg(regression_metrics(F.col(dataset.label), F.col(_OUTPUT))["rmse"])
        )
        return [rmse for _, rmse in sorted(rmse_df.collect())]

    def _leaf_weights(self) -> list[list[float]]:
        tree_counts = self._sizes()
        return [[1 / sum(tree_counts)] * num_trees for num_trees in tree_counts]


def _build_gbt_regressor(
    estimator_cls: type[GBTRegressor], settings: BoostingSettings, seed: int
) -> GBTRegressor:
    return estimator_cls(
        lossType="squared",
        maxIter=settings.rounds,
        maxDepth=settings.depth,
        # Spark ML's gradient of the squared loss is twice the residual.
        stepSize=settings.learning_rate / 2,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.feature_share)),
        minInstancesPerNode=settings.min_leaf_rows,
        maxBins=settings.max_bins,
        checkpointInterval=min(max(_UNCHECKPOINTED_NODES >> settings.depth, 2), 10),
        seed=seed,
        **_COLUMNS,
    )


class BoostedRegressor(TreeRegressor):
    """Gradient-boosted trees. Spark ML initializes with a full-weight first tree, not the mean."""

    part_class = GBTRegressionModel

    @classmethod
    def fit(
        cls,
        training: TrainingSet,
        settings: BoostingSettings,
        seed: int,
        stop_on: TrainingSet | None = None,
    ) -> Self:
        """Fit the model, stopping early if validation error on ``stop_on`` stops improving.

        Residuals are checkpointed periodically during training.
        """
        vectors, num_rows = training.vectors(even_partitions)
        estimator_cls = (
            BlockwiseGBTRegressor if num_rows >= MIN_BLOCKWISE_ROWS else GBTRegressor
        )
        booster = _build_gbt_regressor(estimator_cls, settings, seed)
        if stop_on is not None:
            booster.setParams(validationIndicatorCol=_IS_VALIDATION, validationTol=0.0)
            validation_df = stop_on.vectors()[0].withColumn(_IS_VALIDATION, F.lit(True))
            vectors = vectors.withColumn(_IS_VALIDATION, F.lit(False)).union(
                validation_df
            )
        return cls([booster.fit(vectors)], in_batches=num_rows >= MIN_BLOCKWISE_ROWS)

    @staticmethod
    def shares_passes(training: TrainingSet) -> bool:
        """Return whether the training set is large enough for ``fit_together``."""
        return training.vectors(even_partitions)[1] >= MIN_BLOCKWISE_ROWS

    @classmethod
    def fit_together(
        cls, training: TrainingSet, settings: Sequence[BoostingSettings], seed: int
    ) -> list[Self]:
        """Fit several models in shared passes over a large table.

        All settings must have the same ``max_bins`` and ``row_share``.
        """
        boosters = [
            _build_gbt_regressor(BlockwiseGBTRegressor, s, seed) for s in settings
        ]
        models = fit_boosters_jointly(boosters, training.vectors(even_partitions)[0])
        return [cls([model], in_batches=True) for model in models]

    def rmse_by_round(self, dataset: TrainingSet) -> list[float]:
        """Compute the RMSE after each boosting round in a single scan."""
        if self._shared_nodes and (num_rows := dataset.examples.count()):
            return [
                math.sqrt(error / num_rows) for error in self._squared_errors(dataset)
            ]
        vectors = as_vectors(dataset.examples, dataset.features, dataset.label)
        return np.sqrt(self.parts[0].evaluateEachIteration(vectors, "squared")).tolist()

    def _squared_errors(self, dataset: TrainingSet) -> list[float]:
        """Compute the sum of squared errors after each round using Arrow batches."""
        broadcast_nodes = self._shared_nodes
        rounds = self.tree_count
        features = dataset.features

        def sum_partition_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            errors = np.zeros(rounds)
            for batch in batches:
                feature_matrix = as_matrix(batch[0], len(features))
                labels = batch[1].to_numpy()
                errors += squared_errors_by_tree(
                    broadcast_nodes.value, feature_matrix, labels
                )
            yield pa.record_batch([np.arange(rounds), errors], ["round_no", "error"])

        label = F.col(dataset.label).cast("double").alias(TARGET_COL)
        totals_df = (
            dataset.examples.select(feature_array(features).alias(FEATURES_COL), label)
            .mapInArrow(sum_partition_errors, "round_no long, error double")
            .groupBy("round_no")
            .sum("error")
        )
        return [error for _, error in sorted(totals_df.collect())]

    def rmse_of_smaller(
        self, dataset: TrainingSet, candidates: Sequence[BoostingSettings]
    ) -> list[float]:
        """Return the RMSE of this model truncated to each candidate's number of rounds."""
        round_errors = self.rmse_by_round(dataset)
        return [round_errors[settings.rounds - 1] for settings in candidates]

    def _leaf_weights(self) -> list[list[float]]:
        return [self.parts[0].treeWeights]


def load_trees(folder: OutputFolder, features: Sequence[str]) -> DataFrame:
    """Load the trees of a saved ``TreeRegressor`` in the catalog schema ``(tree_id, nodes)``.

    Leaf values are scaled by their tree's weight, so the prediction is the sum of tree outputs.
    """
    part_dfs, tree_id_offset = [], 0
    for index, weights in enumerate(folder.read_summary("parts")["leaf_weights"]):
        nodes_df = folder.spark.read.parquet(folder.path(f"part-{index}/data"))
        part_dfs.append(
            nodes_df.select(
                (F.col("treeID").cast("long") + tree_id_offset).alias("tree_id"),
                F.get(F.lit(weights), "treeID").alias("weight"),
                "nodeData.*",
            )
        )
        tree_id_offset += len(weights)

    is_split = F.col("leftChild") >= 0
    node = F.struct(
        F.when(is_split, F.get(F.lit(list(features)), "split.featureIndex")).alias(
            "feature"
        ),
        F.when(is_split, F.get("split.leftCategoriesOrThreshold", 0)).alias(
            "threshold"
        ),
        F.when(is_split, F.col("leftChild")).alias("left_child"),
        F.when(is_split, F.col("rightChild")).alias("right_child"),
        F.when(~is_split, F.col("prediction") * F.col("weight")).alias("leaf_value"),
        F.get("impurityStats", 0).cast("long").alias("cover"),
    )
    # Each group is a single tree, so the tree depth bounds the size of the collected list.
    sorted_nodes = F.sort_array(F.collect_list(F.struct("id", node.alias("node"))))
    return (
        union_all(part_dfs).groupBy("tree_id").agg(sorted_nodes["node"].alias("nodes"))
    )


def load_ensembles(
    folder: OutputFolder, features: Sequence[str], max_nodes: int = MAX_BROADCAST_NODES
) -> Iterator[TreeEnsemble]:
    """Load a saved ``TreeRegressor`` as additive sub-ensembles, each small enough to broadcast.

    They are collected to the driver one at a time, so models of any size can be processed.
    """
    with cached(load_trees(folder, features)) as trees_df:
        for block in split_tree_blocks(trees_df, max_nodes):
            yield TreeEnsemble.from_trees(block.toArrow(), features)
