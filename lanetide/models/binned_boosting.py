"""Gradient-boosted trees for training sets too large for MLlib, which allocates several JVM objects per row.

Rows are cached once, in blocks with a few bits per feature, and each boosting round caches only its residuals.
Thresholds, gains and tree weights follow MLlib's rules, and the result is an MLlib model. Sampling is keyed on
`row_id` rather than row position, so the model does not depend on partitioning or row order.
"""

from __future__ import annotations

import json
import math
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanetide.models.binned_trees import (
    Block,
    MultiTreeBuilder,
    TreeBuilder,
    Node,
    FlatTree,
    SplitConstraints,
    subtract_steps,
)
from lanetide.models.binning import Binning, BinSpec, TrainingView
from lanetide.runtime import (
    run_in_parallel,
    make_scratch_path,
    get_shared_dir,
    ship_package,
    short_lived_tables,
)
from lanetide.storage import remove_scratch, write_bytes

MIN_TASK_BYTES = 20 * 1024 * 1024
MAX_TASK_BYTES = 128 * 1024 * 1024
# Each round's residuals derive from the previous round's. Checkpoint at this interval to truncate the lineage.
CHECKPOINT_ROUNDS = 32
# Every running fit caches its own rows. Fits block while the cache would exceed this many bytes per core.
CACHE_BYTES_PER_CORE = 320 * 1024 * 1024
MAX_RUNNING_FITS = 8

_NODES = """
    treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>,
    rawCount: bigint, gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>
"""


class _FitLimiter:
    """Limits concurrent fits across all threads to `MAX_RUNNING_FITS` and `CACHE_BYTES_PER_CORE`."""

    def __init__(self) -> None:
        self.changed = threading.Condition()
        self.running = 0
        self.cached = 0

    @contextmanager
    def started(self, num_fits: int = 1) -> Iterator[None]:
        with self._holding(num_fits, 0, lambda: self.running < MAX_RUNNING_FITS):
            yield

    @contextmanager
    def caching(self, size: int, cores: int, num_fits: int = 1) -> Iterator[int]:
        """Reserve a total of `size` cache bytes for `num_fits` fits and yield the number of tasks to use.

        Blocks until there is enough capacity or the cache is empty. Every task builds its own histograms, so
        concurrent fits each use only a share of the cores.
        """
        capacity = cores * CACHE_BYTES_PER_CORE
        with self._holding(
            0, size, lambda: not self.cached or self.cached + size <= capacity
        ):
            core_share = min(
                cores,
                math.ceil(
                    1.5 * cores / max(min(self.running / num_fits, capacity // size), 1)
                ),
            )
            yield min(
                math.ceil(size / MIN_TASK_BYTES),
                core_share * math.ceil(size / MAX_TASK_BYTES / core_share),
            )

    @contextmanager
    def _holding(
        self, num_fits: int, size: int, has_capacity: Callable[[], bool]
    ) -> Iterator[None]:
        with self.changed:
            self.changed.wait_for(has_capacity)
            self.running, self.cached = self.running + num_fits, self.cached + size
        try:
            yield
        finally:
            with self.changed:
                self.running, self.cached = self.running - num_fits, self.cached - size
                self.changed.notify_all()


_fit_limiter = _FitLimiter()


def fit_binned(
    estimator: GBTRegressor,
    rows: DataFrame,
    views: Sequence[TrainingView],
    labels: DataFrame | None = None,
) -> list[GBTRegressionModel]:
    """Fit one squared-error GBT model per view, using the parameters of `estimator`.

    `rows` must have `row_id`, `label` and `features` columns. Features are read from the views' slot expressions to
    avoid assembling and then unpacking vectors. Views that fit in the cache together share one scan of the rows and
    one Spark job per tree level. Each model is the same as if it had been trained separately.
    If `rows` is not materialised, `labels` is required, so that labels can be counted without computing features.
    """
    spark = rows.sparkSession
    get_shared_dir(spark)
    ship_package(spark)
    cores = spark.sparkContext.defaultParallelism
    subsample = estimator.getSubsamplingRate() < 1
    ensembles = []
    with _fit_limiter.started(len(views)):
        full_binning = Binning.of(
            rows,
            labels or rows,
            views,
            estimator.getMaxBins(),
            estimator.getSeed(),
            subsample,
        )
        max_view_bytes = max(
            replace(full_binning, scales=[spec]).size_bytes
            for spec in full_binning.scales
        )
        for specs in batched(
            full_binning.scales, max(cores * CACHE_BYTES_PER_CORE // max_view_bytes, 1)
        ):
            binning = replace(full_binning, scales=specs)
            with _fit_limiter.caching(
                binning.size_bytes, cores, len(views)
            ) as num_tasks, short_lived_tables(spark):
                packed = binning.blocks(rows, num_tasks, stored=labels is None)
                ensembles += _boost(spark, estimator, binning, packed)
                packed.cleanShuffleDependencies()
    fits = zip(full_binning.scales, ensembles, strict=True)
    return run_in_parallel(
        spark,
        [
            partial(_to_mllib_model, spark, estimator, full_binning.categories, *fit)
            for fit in fits
        ],
    )


def _cache_unbatched(rdd: RDD) -> RDD:
    """Cache `rdd` with a batch size of 1, so `zip` can pair two such RDDs without an extra pass through Python."""
    unbatched = rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1))
    return unbatched.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _boost(
    spark: SparkSession, estimator: GBTRegressor, binning: _Binning, packed: RDD
) -> list[Sequence[list[Node]]]:
    """Run gradient boosting and return the trees for each training set."""
    subset_strategy = estimator.getFeatureSubsetStrategy()
    fractions = estimator.getSubsamplingRate(), (
        1.0 if subset_strategy == "all" else float(subset_strategy)
    )
    constraints = SplitConstraints(
        binning.packing, binning.categories > 0, estimator.getMinInstancesPerNode(), 0.0
    )
    rngs = [np.random.default_rng(estimator.getSeed() % 2**64) for _ in binning.scales]
    blocks = _cache_unbatched(packed.map(partial(Block.of, binning.packing.width)))
    dtype = complex if binning.merges_rows else float
    next_residuals = packed.map(lambda row: np.frombuffer(row.residuals, dtype))
    rounds = []
    cached_residuals = []
    checkpoint_paths = []
    try:
        for iteration, (multiple, weight) in enumerate(
            _scales_and_weights(estimator), 1
        ):
            cached_residuals.append(residuals := _cache_unbatched(next_residuals))
            if iteration % CHECKPOINT_ROUNDS == 0:
                residuals.checkpoint()
            min_gains = (
                estimator.getMinInfoGain() / (multiple * spec.unit) ** 2
                for spec in binning.scales
            )
            pairs = zip(min_gains, rngs, strict=True)
            trees = [
                TreeBuilder(replace(constraints, min_gain=gain), *fractions, rng)
                for gain, rng in pairs
            ]
            builder = MultiTreeBuilder(blocks.zip(residuals), trees)
            # Computing the root histograms cached this round's residuals, so unpersist the previous round's.
            if len(cached_residuals) > 1:
                cached_residuals.pop(0).unpersist()
            if residuals.isCheckpointed():
                for path in checkpoint_paths:
                    remove_scratch(spark, path)
                checkpoint_paths = [residuals.getCheckpointFile()]
            rounds.append(builder.grow(estimator.getMaxDepth()))
            flat_trees = [
                FlatTree.of(nodes, constraints.packing) for nodes in rounds[-1]
            ]
            steps = [
                np.rint([multiple * weight * node.mean for node in nodes])
                for nodes in rounds[-1]
            ]
            next_residuals = builder.rows.mapPartitions(
                partial(subtract_steps, flat_trees, steps)
            )
    finally:
        for rdd in (blocks, *cached_residuals):
            rdd.unpersist()
        for path in checkpoint_paths:
            remove_scratch(spark, path)
    return list(zip(*rounds, strict=True))


def _scales_and_weights(estimator: GBTRegressor) -> list[tuple[int, float]]:
    """Return the residual multiplier and ensemble weight of each tree."""
    return [(1, 1.0), *[(2, estimator.getStepSize())] * (estimator.getMaxIter() - 1)]


def _to_mllib_node(
    categories: np.ndarray, scale: BinSpec, place: int, node: Node, multiple: int
) -> tuple:
    """Convert a node to MLlib's saved format. `multiple` is the residual multiplier. Impurity is not computed."""
    unit = scale.unit * multiple
    split = node.split
    count = node.total.real
    summary = (
        place,
        node.mean * unit,
        math.nan,
        [count, node.total.imag * unit, math.nan],
        int(count),
    )
    if not split:
        return *summary, -1.0, -1, -1, (-1, [], -1)
    values = map(
        float, split.categories or [scale.thresholds[split.feature][split.cut]]
    )
    split_data = (split.feature, list(values), int(categories[split.feature]) or -1)
    return (
        *summary,
        split.gain * unit**2,
        node.left_child,
        node.left_child + 1,
        split_data,
    )


def _to_mllib_model(
    spark: SparkSession,
    estimator: GBTRegressor,
    categories: np.ndarray,
    scale: BinSpec,
    trees: Sequence[list[Node]],
) -> GBTRegressionModel:
    """Write the trees in MLlib's saved format and load them back as a model."""

    def build_metadata(class_name: str, params: dict, **extra: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            header
            | {"uid": estimator.uid, "paramMap": params, "defaultParamMap": {}}
            | extra
        )

    multiples, weights = zip(*_scales_and_weights(estimator), strict=True)
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    model_meta = build_metadata(
        "GBTRegressionModel", params, numFeatures=len(categories), numTrees=len(trees)
    )
    tree_meta = build_metadata(
        "DecisionTreeRegressionModel",
        {name: params[name] for name in ("impurity", "maxDepth")},
    )
    to_record = partial(_to_mllib_node, categories, scale)
    node_rows = [
        (i, to_record(*entry, multiples[i]))
        for i, tree in enumerate(trees)
        for entry in enumerate(tree)
    ]
    tree_rows = [(i, tree_meta, weight) for i, weight in enumerate(weights)]
    tables = {
        "data": (node_rows, _NODES),
        "treesMetadata": (tree_rows, "treeID int, metadata string, weights double"),
    }
    path = make_scratch_path(spark, "trees")
    try:
        write_bytes(spark, f"{path}/metadata/part-00000", model_meta.encode())
        for name, table in tables.items():
            write_bytes(
                spark, f"{path}/{name}/part-00000.parquet", _to_parquet_bytes(*table)
            )
        return GBTRegressionModel.load(path)
    finally:
        remove_scratch(spark, path)


def _to_parquet_bytes(rows: Sequence[tuple], schema: str) -> bytes:
    records = pa.array(rows, pa.struct(to_arrow_schema(StructType.fromDDL(schema))))
    sink = pa.BufferOutputStream()
    pq.write_table(pa.Table.from_struct_array(records), sink)
    return sink.getvalue().to_pybytes()
