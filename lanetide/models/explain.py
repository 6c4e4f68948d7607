"""Feature importances and per-row SHAP values for a fitted forecaster."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, try_divide

from lanetide.functions.numeric import constant_array
from lanetide.models.boosting import Forecaster
from lanetide.operators.ranking import top_rows
from lanetide.operators.reshape import union_all
from lanetide.runtime import small_table, write_temporary

# Trees are broadcast in groups of about this many nodes, a few tens of megabytes.
NODES_PER_BROADCAST = 250_000
# The maximum tree depth that MLlib supports.
_MAX_DEPTH = 30
_CONTRIBUTIONS_SCHEMA = (
    "row_id bigint, prediction double, feature string, contribution double"
)


class Explainer:
    """Explains a forecaster using the node table that MLlib writes when it saves the trees."""

    def __init__(self, spark: SparkSession, model: Forecaster) -> None:
        path = write_temporary(spark, "trees", model.regressor.save)
        self.spark = spark
        self.model = model
        self.names = model.encoder.names
        self.weights = list(model.regressor.treeWeights)
        self.nodes = spark.read.parquet(f"{path}/data").selectExpr(
            "treeID", "nodeData.*", "nodeData.split.*"
        )

    @property
    def splits(self) -> DataFrame:
        """Each split's `featureIndex` and its reduction in training squared error (`removed`).

        The first tree of a block was fitted to the residual, so with weight w its gain is scaled by w(2 - w). The
        others, which have the lowest weight, were fitted to twice the residual and are scaled by w(1 - w).
        """
        step_size = min(self.weights[1:], default=0)
        gain_factors = constant_array(
            float(w * ((1 if w == step_size else 2) - w)) for w in self.weights
        )
        error_reduction = col("gain") * col("rawCount") * gain_factors[col("treeID")]
        return self.nodes.where("leftChild >= 0").select(
            "featureIndex", error_reduction.alias("removed")
        )

    def importances(self, top: int) -> DataFrame:
        """Return the `top` features by share of the total squared-error reduction, with split counts."""
        features_df = small_table(
            self.spark, enumerate(self.names), "featureIndex int, feature string"
        )
        by_feature = features_df.join(self.splits, "featureIndex", "left").groupBy(
            "feature"
        )
        totals_df = by_feature.agg(
            F.sum("removed").alias("gain"), count("removed").alias("split_count")
        )
        gain_share = coalesce(
            try_divide("gain", self.splits.agg(F.sum("removed")).scalar()), lit(0.0)
        )
        importances_df = totals_df.select(
            "feature", gain_share.alias("gain_share"), "split_count"
        )
        return top_rows(importances_df, [-col("gain_share"), col("feature")], top)

    def attributions(
        self, df: DataFrame, nodes_per_broadcast: int = NODES_PER_BROADCAST
    ) -> DataFrame:
        """Return each feature's exact Shapley `contribution` to each row's `prediction`, relative to `base_value`.

        An absent feature follows both branches of its splits, weighted by their training row counts (Lundberg et
        al., 2018). Contributions are additive across trees, so a large model is explained one group of trees at a time.
        """
        scored_df = self.model.regressor.transform(self.model.encoder.transform(df))
        vectors_df = scored_df.select(
            "row_id", "prediction", vector_to_array("features").alias("inputs")
        )
        vectors_df = vectors_df.repartition(
            self.spark.sparkContext.defaultParallelism, "row_id"
        )
        num_groups = math.ceil(self.model.regressor.totalNumNodes / nodes_per_broadcast)
        contribution_dfs, base_value = [], 0.0
        for group in range(num_groups):
            nodes = (
                self.nodes.where(col("treeID") % num_groups == group)
                .drop("split", "impurityStats")
                .collect()
            )
            base_value += sum(
                node.prediction * self.weights[node.treeID]
                for node in nodes
                if node.id == 0
            )
            shap_mapper = _make_shap_mapper(
                self.spark.sparkContext.broadcast(nodes), self.weights, self.names
            )
            contribution_dfs.append(
                vectors_df.mapInPandas(shap_mapper, _CONTRIBUTIONS_SCHEMA)
            )
        return (
            union_all(contribution_dfs)
            .groupBy("row_id", "feature")
            .agg(
                F.sum("contribution").alias("contribution"),
                lit(base_value).alias("base_value"),
                F.max("prediction").alias("prediction"),
            )
        )


def rank_attributions(attributions_df: DataFrame, top: int = 25) -> DataFrame:
    """Return the `top` features by mean absolute contribution."""
    means_df = attributions_df.groupBy("feature").agg(
        avg(F.abs("contribution")).alias("mean_abs_contribution")
    )
    return top_rows(means_df, [-col("mean_abs_contribution"), col("feature")], top)


def _make_shap_mapper(
    broadcast_nodes: Broadcast, weights: list[float], names: list[str]
) -> Callable:
    """Build a `mapInPandas` SHAP function for one group of trees. It is self-contained, so it needs only NumPy to run.

    Each feature on the path to a leaf scales the leaf value by whether the row follows the path (if present) or by
    its fraction of training rows (if absent). The Shapley weights of that product form a Beta integral over the
    probability t that another feature is present, which Gauss-Legendre quadrature evaluates exactly.
    """
    quadrature_rules = [
        np.polynomial.legendre.leggauss(degree // 2 + 1) for degree in range(_MAX_DEPTH)
    ]

    def add_leaf_contributions(
        shap_values: np.ndarray, leaf_value: float, path: dict
    ) -> None:
        fractions = np.array([fraction for fraction, _ in path.values()])[:, None]
        deltas = np.array([on_path for _, on_path in path.values()]) - fractions
        points, point_weights = quadrature_rules[len(path) - 1]
        for probability, weight in zip(
            (points + 1) / 2, point_weights / 2, strict=True
        ):
            factors = fractions + probability * deltas
            shap_values[list(path)] += (
                (leaf_value * weight) * deltas * (factors.prod(axis=0) / factors)
            )

    def add_tree_contributions(
        shap_values: np.ndarray, features: np.ndarray, nodes: dict, tree_id: int
    ) -> None:
        stack = [(nodes[tree_id, 0], {})]
        while stack:
            node, path = stack.pop()
            if node.leftChild < 0:
                if path:
                    add_leaf_contributions(
                        shap_values, node.prediction * weights[tree_id], path
                    )
                continue
            values = features[node.featureIndex]
            split = node.leftCategoriesOrThreshold
            goes_left = (
                np.isin(values, split) if node.numCategories > 0 else values <= split[0]
            )
            fraction, on_path = path.get(node.featureIndex, (1.0, True))
            for child, mask in (
                (nodes[tree_id, node.leftChild], goes_left),
                (nodes[tree_id, node.rightChild], ~goes_left),
            ):
                path_entry = (fraction * child.rawCount / node.rawCount, on_path & mask)
                stack.append((child, {**path, node.featureIndex: path_entry}))

    def explain_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nodes = {(node.treeID, node.id): node for node in broadcast_nodes.value}
        for batch in batches:
            features = np.stack(batch["inputs"].to_numpy(), axis=1)
            shap_values = np.zeros_like(features)
            for tree_id in sorted({tree_id for tree_id, _ in nodes}):
                add_tree_contributions(shap_values, features, nodes, tree_id)
            tiled = {
                name: np.tile(batch[name].to_numpy(), len(names))
                for name in ("row_id", "prediction")
            }
            yield pd.DataFrame(
                {
                    **tiled,
                    "feature": np.repeat(names, len(batch)),
                    "contribution": shap_values.ravel(),
                }
            )

    return explain_batches
