"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each step costs several shuffles, so tasks first contract each block of edges into stars locally. The distributed
steps then only merge components across blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from lanetide.llm.documents import skew_join
from lanetide.runtime import Materialiser, ship_package

EDGES_PER_BLOCK = 1_000_000


def connected_components(
    edges: DataFrame, materialise: Materialiser, block_links: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each `node` to its `root`, the minimum node in its component. Roots have no row of their own.

    `edges` has two integer columns. The edge count never grows, the number of steps is logarithmic in practice,
    and each task holds about `block_links` edges at a time, regardless of node degree.
    """
    ship_package(edges.sparkSession)
    endpoints = greatest(*edges.columns).alias("node"), least(*edges.columns).alias(
        "root"
    )
    links = materialise(edges.select(*endpoints).filter("node != root").distinct())
    steps = cycle([_small_star, _large_star])
    num_partitions = links.count() // block_links + 1
    links = materialise(
        links.coalesce(num_partitions).mapInArrow(
            partial(_contract_blocks, block_links), links.schema
        )
    )
    while not _is_star_forest(links):
        links = materialise(next(steps)(links).distinct().coalesce(num_partitions))
    return links


def _contract_blocks(
    block_links: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block, num_edges = [], 0
    for batch in batches:
        block.append(batch)
        num_edges += len(batch)
        if num_edges >= block_links:
            yield _contract_to_stars(pa.concat_batches(block))
            block, num_edges = [], 0
    if num_edges:
        yield _contract_to_stars(pa.concat_batches(block))


def _contract_to_stars(links: pa.RecordBatch) -> pa.RecordBatch:
    """Rewrite edges so that each non-root node points directly to the minimum node in its component."""
    nodes, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in links.columns]),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root_mask = nodes != nodes[parents]
    return pa.record_batch(
        [nodes[non_root_mask], nodes[parents[non_root_mask]]], links.schema.names
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    endpoints = links.select(posexplode(array("root", "node")).alias("is_upper", "end"))
    return (
        not endpoints.groupBy("end")
        .agg((F.max("is_upper") * count("*")).alias("links"))
        .filter("links > 1")
        .count()
    )


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's minimum neighbour, if it has a smaller one."""
    joined = skew_join(
        links, _min_neighbours(links).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Rewire each node and its smaller neighbours to point to the minimum of those neighbours."""
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return skew_join(links, _min_neighbours(links), "node").select(
        node.alias("node"), col("least").alias("root")
    )
