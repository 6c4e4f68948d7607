"""Candidate generation for an exact Jaccard join, by partitioning the token universe (Deng et al., 2015).

Similar sets differ in few tokens. Tokens are hashed into segments, with more segments for larger size bands. Each
segment has two probe *steps*: the first finds sets with identical tokens in that segment, and the second finds sets
that differ there by one token. An unmatched set differs by at least one token per step. By the pigeonhole principle,
one step more than the allowed number of differences finds every similar set, so the steps with the shortest posting
lists can be chosen.

Each set is indexed in its own band and probes for partners no larger than itself. A table of sets has the columns
`set_id`, `size` and `largest`, which is an upper bound on the size of any partner.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bitwise_not,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    stack,
    struct,
    transform,
    when,
)

from lanetide.llm.batches import Block, splitmix64
from lanetide.llm.documents import skew_join
from lanetide.llm.expressions import total
from lanetide.operators.ordering import top_n_per_group

SIGNATURE_SCHEMA = "signature long, band int, segment int, is_whole boolean, is_indexed boolean, spare_steps int"
SET_COLUMNS = ("set_id", "size", "largest")
# Segments per probe step that a band can require. From 0.5 up, higher values allow skipping more long posting lists.
SEGMENTS_PER_STEP = 0.7
SKETCH_WORDS = 32
# Minimum bits per token in a fine sketch. At 4, collisions hide under 10% of the differences in a near-threshold pair.
FINE_SKETCH_BITS = 4
# Long posting lists are joined in tiles of about this many sets, keeping a task's work proportional to its input size.
TILE_SETS = 4096
# Candidates checked per set before the exhaustive search. Affects only how much work remains for that search.
LIKELY_PARTNERS = 3


@dataclass(frozen=True)
class PartitionScheme:
    """Token partitioning and size bounds for a Jaccard similarity threshold of `percent`."""

    percent: int

    def largest_partner(self, size: Column, n_unshared: Column) -> Column:
        """Return the maximum partner size for a set with `n_unshared` tokens that occur in no other set."""
        return (
            call_function(
                "div", (size - n_unshared) * (100 + self.percent), lit(self.percent)
            )
            - size
        )

    def can_have_partner(self, size: Column, max_partner_size: Column) -> Column:
        return (size > 0) & (100 * max_partner_size >= self.percent * size)

    def allows(self, n_differences: Column) -> Column:
        """Check whether sets of `size` and `other_size` that differ in `n_differences` tokens meet the threshold."""
        return (100 + self.percent) * n_differences <= (100 - self.percent) * (
            col("size") + col("other_size")
        )

    def signatures(self, tokens: np.ndarray, max_partner_size: int) -> Iterator[Block]:
        """Yield `SIGNATURE_SCHEMA` rows per partner band: hashes of each segment and its single-token deletions."""
        size = len(tokens)
        for band in range(
            _band(math.ceil(size * self.percent / 100)),
            _band(min(size, max_partner_size)) + 1,
        ):
            n_segments = math.ceil(
                SEGMENTS_PER_STEP * self._steps(2**band * 100 // self.percent, 2**band)
            )
            segment_ids = (tokens % np.uint64(n_segments)).astype(np.int64)
            segment_hashes = splitmix64(
                np.arange(1, n_segments + 1, dtype=np.uint64) + np.uint64(band << 40)
            )
            np.add.at(segment_hashes, segment_ids, tokens)
            n_rows = n_segments + size
            yield (
                np.concatenate(
                    [segment_hashes, segment_hashes[segment_ids] - tokens]
                ).view(np.int64),
                np.full(n_rows, band),
                np.concatenate([np.arange(n_segments), segment_ids]),
                np.arange(n_rows) < n_segments,
                np.full(n_rows, band == _band(size) and size <= max_partner_size),
                np.full(
                    n_rows,
                    2 * n_segments
                    - self._steps(size, min(size, max_partner_size, 2**band)),
                ),
            )

    def candidates(self, rows: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return distinct (`set_id`, `other`) pairs with different labels from `filter_shared_signatures` rows."""
        return self._meetings(rows, sketches).select("set_id", "other").distinct()

    def closest(self, rows: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return the closest candidate pair per (`label`, `other_label`), with `more` set if other pairs exist.

        Each task partially aggregates the join output, so the raw pairs are neither materialised nor shuffled.
        """
        id_cols = "set_id", "other"
        has_more = greatest(*(F.min(name) != F.max(name) for name in id_cols)).alias(
            "more"
        )
        nearest = (
            min_by(name, col("distance") + F.hash(*id_cols) / 2.0**60).alias(name)
            for name in id_cols
        )
        return (
            self._meetings(rows, sketches)
            .groupBy("label", "other_label")
            .agg(*nearest, has_more)
        )

    def _meetings(self, rows: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return one row per posting list in which `set_id` matches `other`, with their sketch `distance`.

        Sets known to be connected share a label. Sets with a list's most frequent label are never joined to each
        other, which avoids self-joining a large cluster of near-duplicates. The remaining pairs must pass the size
        and sketch filters.
        """
        probe_sides = explode(
            when(col("is_main"), lit([False])).otherwise(lit([False, True]))
        )
        probes = (
            select_probe_lists(rows)
            .join(sketches, "set_id")
            .withColumn("other_is_main", probe_sides)
        )
        probes = probes.withColumn(
            "other_tile", explode(sequence(lit(0), _tile_count("other_is_main") - 1))
        )
        list_id = _posting_list_id(col("is_whole")).alias("list_id")
        tile = pmod(F.hash("set_id"), _tile_count("is_main"))
        indexed = rows.filter("is_indexed").select(
            *SET_COLUMNS, "label", list_id, "is_main", tile.alias("tile")
        )
        indexed = indexed.join(sketches, "set_id")
        postings = indexed.toDF(*(f"other_{name}" for name in indexed.columns))
        size = col("size")
        other_size = col("other_size")
        is_ordered = (other_size < size) | (
            (other_size == size) & (col("other_set_id") < col("set_id"))
        )
        size_filter = (other_size <= col("largest")) & (size <= col("other_largest"))
        hamming = expr(
            " + ".join(
                f"bit_count(sketch[{n}] ^ other_sketch[{n}])"
                for n in range(SKETCH_WORDS)
            )
        )
        join_keys = ["list_id", "other_is_main", "other_tile"]
        pairs = probes.join(
            postings.withColumnRenamed("other_list_id", "list_id"), join_keys
        )
        filtered_pairs = pairs.filter("label != other_label").filter(
            is_ordered & size_filter & self.allows(hamming)
        )
        distance = (hamming / (size + other_size)).alias("distance")
        return filtered_pairs.select(
            "set_id",
            col("other_set_id").alias("other"),
            "label",
            "other_label",
            distance,
        )

    def _steps(self, size: int, other_size: int) -> int:
        return (size + other_size) * (100 - self.percent) // (100 + self.percent) + 1


def with_hubs(signatures: DataFrame) -> DataFrame:
    """Keep signatures that have a match and add `hub`, the most representative set indexed under each.

    At least one row must be a whole segment, since matches that need a deletion on both sides are irrelevant.
    """
    is_indexed = col("is_indexed")
    hub_score = col("largest") / col("size") + F.hash("set_id") / 2.0**50
    signature_stats = signatures.groupBy("signature").agg(
        ((count("*") > 1) & F.max("is_whole") & F.max(is_indexed)).alias("meets"),
        max_by("set_id", when(is_indexed, hub_score)).alias("hub"),
    )
    return skew_join(
        signatures, signature_stats.filter("meets").drop("meets"), "signature"
    )


def find_top_candidates(listed: DataFrame) -> DataFrame:
    """Return the `LIKELY_PARTNERS` most frequent hubs across each set's posting lists, as `other`.

    A cluster that spans two bands or contains variants has several hubs, which need not be similar to each other.
    Members that are similar to more than one hub keep the cluster connected.
    """
    hub_counts = (
        listed.filter("hub != set_id")
        .groupBy("set_id", col("hub").alias("other"))
        .count()
    )
    return top_n_per_group(
        hub_counts, ["set_id"], [desc("count"), "other"], LIKELY_PARTNERS
    ).drop("count")


def filter_shared_signatures(labelled: DataFrame) -> DataFrame:
    """Keep signatures shared by multiple labels, adding posting list lengths and `is_main` for the most frequent label.

    Any other signature can only match sets that are already connected. Its posting lists are treated as empty,
    which saves all spare steps for skipping the remaining lists.
    """
    is_indexed = col("is_indexed")
    is_whole = col("is_whole")
    label_stats = labelled.groupBy("signature", "label").agg(
        count("*").alias("rows"),
        count_if(is_indexed & is_whole).alias("wholes"),
        count_if(is_indexed & ~is_whole).alias("deletions"),
        F.min(when(is_indexed, col("size"))).alias("least_size"),
    )
    signature_stats = label_stats.groupBy("signature").agg(
        count("*").alias("labels"),
        max_by("label", "rows").alias("main"),
        ceil(F.max("rows") / TILE_SETS).cast("int").alias("main_tiles"),
        ceil((F.sum("rows") - F.max("rows")) / TILE_SETS)
        .cast("int")
        .alias("side_tiles"),
        *(F.sum(name).alias(name) for name in ("wholes", "deletions")),
        F.min("least_size").alias("least_size"),
    )
    joined = skew_join(
        labelled, signature_stats.filter("labels > 1").drop("labels"), "signature"
    )
    return joined.withColumn("is_main", col("label") == col("main")).drop("main", "hub")


def select_probe_lists(rows: DataFrame) -> DataFrame:
    """Select the posting lists each set must probe after skipping its `spare_steps` most expensive steps.

    `rows` is the output of `filter_shared_signatures`. The cost of a step is the total length of its lists. A
    segment's second step depends on the first, so its cost is at least that of the first.
    """
    is_whole = col("is_whole")

    def collect_probes(cost: Column, is_whole_list: Column) -> Column:
        entry = struct(
            _posting_list_id(is_whole_list).alias("list_id"),
            "is_main",
            "main_tiles",
            "side_tiles",
        )
        return collect_list(when(cost > 0, entry))

    eligible = rows.filter(col("least_size") <= least("size", "largest")).repartition(
        "set_id"
    )
    equal_cost = when(
        is_whole, col("wholes") - col("is_indexed").cast("long")
    ).otherwise(0)
    near_cost = when(is_whole, col("deletions")).otherwise(col("wholes"))
    segments = eligible.groupBy(
        *SET_COLUMNS, "label", "band", "spare_steps", "segment"
    ).agg(
        F.sum(equal_cost).alias("equal_cost"),
        greatest(F.sum(equal_cost), F.sum(near_cost)).alias("near_cost"),
        collect_probes(equal_cost, is_whole).alias("equal_lists"),
        collect_probes(near_cost, ~is_whole).alias("near_lists"),
    )
    unpivoted = stack(
        lit(2), lit(1), "equal_cost", "equal_lists", lit(2), "near_cost", "near_lists"
    )
    rank = row_number().over(
        Window.partitionBy("set_id", "band").orderBy(
            desc("cost"), desc("step"), "segment"
        )
    )
    steps = segments.select("*", unpivoted.alias("step", "cost", "lists")).withColumn(
        "rank", rank
    )
    return steps.filter("rank > spare_steps").select(
        *SET_COLUMNS, "label", inline("lists")
    )


def sketch(tokens: np.ndarray, bits: int = 64 * SKETCH_WORDS) -> np.ndarray:
    """Build a parity bitmap of the tokens. Hamming distance is a lower bound on the number of differing tokens."""
    bucket_counts = np.bincount((tokens >> 32).astype(np.int64) % bits, minlength=bits)
    return np.packbits(bucket_counts % 2).view(np.int64)


def fine_sketch(tokens: np.ndarray) -> np.ndarray:
    """Build a sketch sized for the set's band. The fixed-size sketch is too coarse for thousands of tokens."""
    return sketch(
        tokens, max(FINE_SKETCH_BITS << _band(len(tokens)), 64 * SKETCH_WORDS)
    )


def fine_sketch_distance(longer: Column, shorter: Column) -> Column:
    """Return the Hamming distance of two fine sketches after XOR-folding the longer to the size of the shorter."""

    def word_distance(word: Column, index: Column) -> Column:
        fold_indices = sequence(index, F.size(longer) - 1, F.size(shorter))
        return bit_count(
            aggregate(fold_indices, word, lambda bits, i: bits.bitwiseXOR(longer[i]))
        )

    return total(transform(shorter, word_distance))


def _tile_count(is_main_col: str) -> Column:
    return when(col(is_main_col), col("main_tiles")).otherwise(col("side_tiles"))


def _band(size: int) -> int:
    """Return the size band b such that 2^(b-1) < size <= 2^b."""
    return (size - 1).bit_length()


def _posting_list_id(is_whole_list: Column) -> Column:
    return when(is_whole_list, col("signature")).otherwise(bitwise_not("signature"))
