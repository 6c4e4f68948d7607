"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Equal texts are merged into one set.
2. Sets with too many shingles that no other set has cannot have a partner, and are set aside.
3. The pigeonhole index proposes candidates among the rest, and sketches rule out most false ones (`pigeonhole`).
4. Candidates are verified on their words, not on hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    first,
    isnotnull,
    lit,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
    unhex,
    when,
)
from xxhash import xxh3_64_intdigest

from lanetide.llm import pigeonhole
from lanetide.llm.batches import Block, expand_rows, splitmix64
from lanetide.llm.components import connected_components
from lanetide.llm.documents import annotate, identity_columns, project, skew_join
from lanetide.llm.expressions import WORD_PATTERN, text_or_empty
from lanetide.operators.key_filter import KeyBloomFilter
from lanetide.runtime import Materialiser, materialise_columns, ship_package, workspace

# The first count of shingles covers this many times the share of all hashes that a partner may lack.
SCREENING_MARGIN = 4 / 3


@dataclass(frozen=True)
class JaccardJoin:
    """Two documents link if their sets share at least `percent` of their union.

    Words are the runs between ASCII white space, with A-Z in lower case. A document's set holds its distinct runs
    of `width` words, or the whole sequence if it has fewer. A null text or one without words has the empty set and
    links with nothing. Every row is judged by its own text, whatever its id; an empty table gives an empty result.
    """

    percent: int = 75
    width: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.width < 1:
            raise ValueError("percent must be from 1 to 100, and width at least 1")

    def components(self, docs: DataFrame) -> DataFrame:
        """Add or replace `n_shingles` and `component_id`: the least id that links reach, the row's own included.

        Null ids are passed over, so a component that has only those has a null id.
        """
        classes = self._classes(docs).select("digest", "size", "first_id")
        component = when(col("size") > 0, col("first_id")).otherwise(col("doc_id"))
        outputs = {"n_shingles": col("size"), "component_id": component}
        return annotate(
            docs,
            _key_columns(),
            lambda rows: rows.join(classes, "digest", "left"),
            outputs,
        )

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """One row of each component, the one with the least id. Texts without words are each their own component."""
        firsts = (
            self._classes(docs)
            .filter("is_first")
            .select("digest", "doc_key", "is_first")
        )
        repeat = row_number().over(
            Window.partitionBy("digest", "doc_key").orderBy("doc_id")
        )

        def choose(rows: DataFrame) -> DataFrame:
            kept = rows.join(firsts, ["digest", "doc_key"], "left").filter(
                "is_first OR is_blank"
            )
            return kept.withColumn("repeat", repeat).filter("repeat = 1")

        return annotate(
            docs,
            _key_columns() | {"is_blank": ~text_or_empty().rlike(WORD_PATTERN)},
            choose,
            {},
        )

    def links(self, docs: DataFrame) -> DataFrame:
        """Every link between different texts, as `doc_id`, `other_id` and `similarity`.

        Equal texts are represented by their least id. The result can be quadratic in the size of a group of near
        copies, which `components` avoids.
        """
        with workspace(docs.sparkSession) as store:
            _, texts, listed = self._index(docs, store)
            rows = store(
                pigeonhole.filter_shared_signatures(
                    listed.withColumn("label", col("set_id"))
                )
            )
            pairs = pigeonhole.PartitionScheme(self.percent).candidates(
                rows, store(self._sketches(texts))
            )
            return materialise_columns(
                self._verify(pairs, texts).select("doc_id", "other_id", "similarity")
            )

    def _classes(self, docs: DataFrame) -> DataFrame:
        """Per distinct text: its `size`, the `first_id` of its component, and whether it `is_first` there."""
        with workspace(docs.sparkSession) as store:
            sets, texts, listed = self._index(docs, store)
            members = _add_component_label(
                sets.drop("sample"), self._roots(listed, texts, store)
            )
            firsts = members.groupBy("label").agg(
                F.min("doc_id").alias("first_id"),
                F.min(struct("doc_key", "digest")).digest.alias("first_digest"),
            )
            is_first = (col("digest") == col("first_digest")).alias("is_first")
            classes = skew_join(members, firsts, "label").select(
                "digest", "doc_key", "size", "first_id", is_first
            )
            return materialise_columns(classes)

    def _roots(
        self, listed: DataFrame, texts: DataFrame, store: Materialiser
    ) -> DataFrame:
        """The components of the indexed sets, from three passes that each look only between those found so far.

        1. Each set tries its few likeliest partners, which joins up most of a group of near copies.
        2. Two components that have candidates try only the closest of them.
        3. Where that failed and there were more, all are tried.

        The last two can have many pairs, which are sifted by a finer sketch before their texts are fetched.
        """
        partition = pigeonhole.PartitionScheme(self.percent)
        sketches = store(self._sketches(texts))

        def links(pairs: DataFrame, among: DataFrame) -> DataFrame:
            return self._verify(pairs.select("set_id", "other"), among).select(
                "set_id", "other"
            )

        roots = connected_components(
            links(pigeonhole.find_top_candidates(listed), texts), store
        )

        rows = store(
            pigeonhole.filter_shared_signatures(_add_component_label(listed, roots))
        )
        closest = store(partition.closest(rows, sketches))
        roots = connected_components(
            links(*self._sifted(closest, texts, store)).union(roots), store
        )

        ends = _add_component_label(
            _add_component_label(closest.filter("more"), roots, "set_id", "root"),
            roots,
            "other",
            "other_root",
        )
        apart = ends.filter("root != other_root").select(
            explode(array("label", "other_label")).alias("label")
        )
        if apart.isEmpty():
            return roots
        rest = skew_join(rows, apart.distinct(), "label").select(
            *listed.drop("hub").columns
        )
        pairs = partition.candidates(
            store(
                pigeonhole.filter_shared_signatures(_add_component_label(rest, roots))
            ),
            sketches,
        )
        return connected_components(
            links(*self._sifted(store(pairs), texts, store)).union(roots), store
        )

    def _index(
        self, docs: DataFrame, store: Materialiser
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """All distinct sets, the texts of those that may have a partner, and their signatures that meet another."""
        ship_package(docs.sparkSession)
        rows = project(docs, _key_columns() | {"text": text_or_empty().cast("binary")})
        profiles = rows.select(
            "digest", "doc_id", "doc_key", self._profile()("text").alias("profile")
        )
        merged = profiles.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.min("doc_key").alias("doc_key"),
            first("profile").alias("profile"),
        )
        set_id = monotonically_increasing_id().alias("set_id")
        sets = store(merged.select(set_id, "digest", "doc_id", "doc_key", "profile.*"))

        sampled = sets.select("set_id", explode("sample").alias("token"))
        screened = store(self._linkable(sets.drop("sample"), sampled))
        texts = store(_join_texts(screened, rows))
        tokens = expand_rows(
            texts.select("set_id", "text"), ["set_id"], self._token_rows, "token long"
        )
        texts = store(self._linkable(texts, tokens))

        arguments = texts.select(
            *pigeonhole.SET_COLUMNS, "text", col("largest").alias("bound")
        )
        signatures = expand_rows(
            arguments,
            pigeonhole.SET_COLUMNS,
            self._signatures,
            pigeonhole.SIGNATURE_SCHEMA,
        )
        return sets, texts, store(pigeonhole.with_hubs(store(signatures)))

    def _linkable(self, sets: DataFrame, tokens: DataFrame) -> DataFrame:
        """The sets that can have a partner, given which of `tokens` only they hold, with the `largest` it can be."""
        partition = pigeonhole.PartitionScheme(self.percent)
        size = col("size")
        holders = tokens.groupBy("token").agg(
            F.min("set_id").alias("set_id"), count("*").alias("holders")
        )
        private = (
            holders.filter("holders = 1")
            .groupBy("set_id")
            .agg(count("*").alias("private"))
        )
        largest = partition.largest_partner(size, coalesce("private", lit(0)))
        bounded = (
            sets.join(private, "set_id", "left")
            .withColumn("largest", largest)
            .drop("private")
        )
        return bounded.filter(partition.can_have_partner(size, col("largest")))

    def _sketches(self, texts: DataFrame) -> DataFrame:
        return texts.select("set_id", self._sketch(pigeonhole.sketch))

    def _sketch(self, of_tokens: Callable[[np.ndarray], np.ndarray]) -> Column:
        @arrow_udf("array<long>")
        def sketch(batch: pa.Array) -> pa.Array:
            return pa.array(
                [of_tokens(self._tokens(text.as_py())) for text in batch],
                pa.list_(pa.int64()),
            )

        return sketch("text").alias("sketch")

    def _sifted(
        self, pairs: DataFrame, texts: DataFrame, store: Materialiser
    ) -> tuple[DataFrame, DataFrame]:
        """The stored pairs of `set_id` and a no larger `other` whose fine sketches allow a link, and their texts."""
        ends = pairs.selectExpr("explode(array(set_id, other)) AS set_id").distinct()
        fine = self._sketch(pigeonhole.fine_sketch)
        involved = store(
            texts.join(ends, "set_id").select("set_id", "doc_id", "text", "size", fine)
        )
        own = involved.select("set_id", "sketch", "size")
        joined = skew_join(
            skew_join(pairs, own, "set_id"),
            own.toDF("other", "other_sketch", "other_size"),
            "other",
        )
        differing = pigeonhole.fine_sketch_distance(col("sketch"), col("other_sketch"))
        return (
            joined.filter(pigeonhole.PartitionScheme(self.percent).allows(differing)),
            involved,
        )

    def _verify(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """The pairs of `set_id` and `other` that link, with their ids and `similarity`."""

        @arrow_udf("double")
        def similarity(own: pa.Array, others: pa.Array) -> pa.Array:
            shingles = lru_cache(maxsize=2)(self._shingles)
            sides = (map(shingles, side.to_pylist()) for side in (own, others))
            return pa.array(map(self._similarity, *sides), pa.float64())

        own = texts.select("set_id", "doc_id", "text")
        joined = skew_join(
            skew_join(pairs, own, "set_id"),
            own.toDF("other", "other_id", "other_text"),
            "other",
        )
        # A deterministic function would be run once for the filter and once more for the column.
        scored = joined.withColumn(
            "similarity", similarity.asNondeterministic()("text", "other_text")
        )
        return scored.filter(isnotnull("similarity"))

    def _profile(self) -> Callable[[str], Column]:
        """A text's set `size`, and as its `sample` those of its tokens that lie in a fixed range of hashes."""
        highest = np.uint64(
            min(int(SCREENING_MARGIN * (101 - self.percent) / 100 * 2**64), 2**64 - 1)
        )

        @arrow_udf("size long, sample array<long>")
        def profile(texts: pa.Array) -> pa.Array:
            sizes, samples = [], []
            for text in texts:
                tokens = self._tokens(text.as_py())
                sizes.append(len(tokens))
                samples.append(tokens[tokens <= highest].view(np.int64))
            columns = pa.array(sizes, pa.int64()), pa.array(
                samples, pa.list_(pa.int64())
            )
            return pa.StructArray.from_arrays(columns, ["size", "sample"])

        return profile

    def _tokens(self, text: bytes) -> np.ndarray:
        """A 64-bit hash of each distinct shingle."""
        words = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
        width = min(self.width, len(words))
        tokens = words[: len(words) - width + 1]
        for step in range(1, width):
            tokens = (
                tokens * np.uint64(0x9E3779B97F4A7C15)
                + words[step : step + len(tokens)]
            )
        tokens = np.sort(splitmix64(tokens))
        return np.concatenate([tokens[:1], tokens[1:][tokens[1:] != tokens[:-1]]])

    def _token_rows(self, text: bytes) -> Iterator[Block]:
        yield (self._tokens(text).view(np.int64),)

    def _signatures(self, text: bytes, largest: int) -> Iterator[Block]:
        return pigeonhole.PartitionScheme(self.percent).signatures(
            self._tokens(text), largest
        )

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(words[step:] for step in range(min(self.width, len(words)))),
                strict=False,
            )
        )

    def _similarity(self, own: set, other: set) -> float | None:
        shared = len(own & other)
        union = len(own) + len(other) - shared
        return shared / union if 100 * shared >= self.percent * union else None


def _key_columns() -> dict[str, Column]:
    return {
        "doc_id": col("doc_id"),
        "doc_key": identity_columns()["doc_key"],
        "digest": unhex(sha2(text_or_empty(), 256)),
    }


def _join_texts(sets: DataFrame, rows: DataFrame) -> DataFrame:
    """The stored `sets` with their `text`. Other texts and repeated rows are left behind before the only shuffle."""
    keys = ["digest", "doc_key"]
    return (
        KeyBloomFilter(sets, ["doc_key"])
        .possible(rows.select(*keys, "text"))
        .dropDuplicates(keys)
        .join(sets, keys)
    )


def _add_component_label(
    sets: DataFrame, roots: DataFrame, column: str = "set_id", name: str = "label"
) -> DataFrame:
    """Add in `name` the least set that the one in `column` is known to be connected with."""
    return sets.join(roots.toDF(column, name), column, "left").withColumn(
        name, coalesce(name, column)
    )
