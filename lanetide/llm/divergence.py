"""Measure the divergence between the term distributions of corpus sources, using exact integer arithmetic.

Within a source, a term's probability depends only on its count. Two sources are therefore compared through their
contingency table: the number of terms with each pair of counts. Let A have a row per term and an indicator column per
source and count; then A'A holds the contingency tables of all source pairs. Spark partitions A into tiles with a
bounded number of terms and sources, tasks multiply them, and Spark applies a cost function to the cells and sums them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from lanetide.llm.documents import project
from lanetide.llm.expressions import text_or_empty
from lanetide.operators.lookup import Lookup, join_lookups, support_aggregate
from lanetide.operators.reshape import record
from lanetide.runtime import (
    frugally,
    run_in_parallel,
    materialise_columns,
    ship_package,
)

GROUP = ("lang", "source")
# Probabilities are fixed-point integers with this scale factor.
PROBABILITY_SCALE = 1_000_000_000
# Indicator columns are multiplied this many at a time, which bounds the matrix size per task.
PANEL_COLUMNS = 512
# Approximate amount of text to buffer before counting terms.
COUNT_BLOCK_BYTES = 16 * 1024 * 1024

# Maps term bytes to lower case and separators to 0. Terms are runs of ASCII letters and non-ASCII characters.
_TERM_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 0 for byte in range(256)
).lower()
# Every source has this sentinel with a count of 0. It represents all terms missing from the source.
_SENTINEL_TERM = ""
_PAIR_COLUMNS = (("source", "count", "share"), ("other", "other_count", "other_share"))
_CELL_SCHEMA = "lang string, terms long, source string, count long, share long, other string, other_count long, other_share long"


@dataclass(frozen=True)
class SourceProfiles:
    """Smoothed term distributions per language and source.

    `counts` has one row per `lang`, `source` and `term`. It holds the term's `count`, its probability in the source
    (`share`) and in the language (`lang_share`), both scaled by `PROBABILITY_SCALE`, and the number of `terms` and
    `sources` in the language. A tile of the indicator matrix covers about `tile_terms` terms and twice `tile_sources`
    sources; neither setting affects the results.
    """

    counts: DataFrame
    tile_terms: int = 512
    tile_sources: int = 32

    @classmethod
    def of(
        cls, docs: DataFrame, min_documents: int = 30, smoothing: int = 5
    ) -> SourceProfiles:
        """Count the terms that occur in at least `min_documents` documents of a language, in one scan of `docs`.

        Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. `smoothing` is added to every
        count, and each share is the floor of the scaled probability plus one.

        A null `text`, `lang` or `source` is treated as an empty string, and no other column is read. Duplicate rows
        are each counted, long texts are counted in full, sources without terms are still compared, and empty input
        gives empty output.
        """
        with frugally(docs.sparkSession):
            counts = materialise_columns(_filtered_term_counts(docs, min_documents))
        by_source = counts.groupBy(*GROUP).agg(
            F.sum("count").alias("total"), support_aggregate()
        )
        by_lang = counts.groupBy("lang").agg(
            F.sum("count").alias("lang_total"),
            count_if(col("is_first") & (col("term") != _SENTINEL_TERM)).alias("terms"),
            count_if(col("term") == _SENTINEL_TERM).alias("sources"),
            support_aggregate(),
        )
        totals = run_in_parallel(
            docs.sparkSession,
            [
                lambda: Lookup.build(by_source, GROUP),
                lambda: Lookup.build(by_lang, ["lang"]),
            ],
        )

        def build_share_sql(count_col: str, total_col: str) -> str:
            # Use a decimal because the product overflows a long at nine billion occurrences.
            scaled_count = (
                f"CAST({count_col} + {smoothing} AS DECIMAL(20)) * {PROBABILITY_SCALE}"
            )
            return (
                f"1 + {scaled_count} DIV greatest({total_col} + {smoothing} * terms, 1)"
            )

        shares = (
            f"{build_share_sql('count', 'total')} AS share",
            f"{build_share_sql('lang_count', 'lang_total')} AS lang_share",
        )
        return cls(
            join_lookups(counts, totals).selectExpr(
                *GROUP, "term", "count", *shares, "terms", "sources"
            )
        )

    def joint_tables(self) -> DataFrame:
        """Return contingency tables: the number of `terms` with `count` in `source` and `other_count` in `other`."""
        cells = (
            self._cells()
            .groupBy(*GROUP, "other", "count", "other_count")
            .agg(F.sum("terms").alias("terms"))
        )
        return cells.filter("terms > 0")

    def distances(
        self, cost_fn: Callable[[Column, Column], Column] = lambda p, q: F.abs(p - q)
    ) -> DataFrame:
        """Return the `distance` from each source to every `other` source in its language, with a descending `rank`.

        The distance is `cost_fn` of the two shares, summed over the vocabulary. The default gives twice the total
        variation distance.
        """
        cell_cost = col("terms") * cost_fn(col("share"), col("other_share"))
        return _add_rank(
            self._cells()
            .groupBy(*GROUP, "other")
            .agg(F.sum(cell_cost).alias("distance")),
            "distance",
            "other",
        )

    def distinctive_terms(self, top_n: int = 50) -> DataFrame:
        """Return each source's `top_n` observed terms by `excess` of `share` over `lang_share`, with their `rank`."""
        overrepresented = self.counts.filter("count > 0 AND share > lang_share")
        ranked = _add_rank(
            overrepresented.selectExpr(*GROUP, "term", "share - lang_share AS excess"),
            "excess",
            "term",
        )
        return ranked.filter(col("rank") <= top_n)

    def _cells(self) -> DataFrame:
        """Return per-tile partial contingency counts for both orders of each pair. Only their sums are meaningful."""
        ship_package(self.counts.sparkSession)
        n_term_blocks = greatest(ceil(col("terms") / self.tile_terms), lit(1))
        n_source_blocks = ceil(col("sources") / self.tile_sources)
        hashed_block = array(pmod(xxhash64("term"), n_term_blocks))
        block_ids = when(
            col("term") == _SENTINEL_TERM, sequence(lit(0), n_term_blocks - 1)
        ).otherwise(hashed_block)
        replicated_df = (
            self.counts.withColumn(
                "source_block", pmod(xxhash64("source"), n_source_blocks)
            )
            .withColumn("term_block", explode(block_ids))
            .withColumn("partner", explode(sequence(lit(0), n_source_blocks - 1)))
            .withColumns(
                {
                    "left": least("source_block", "partner"),
                    "right": greatest("source_block", "partner"),
                }
            )
        )
        tiles = replicated_df.drop("lang_share", "sources", "partner").groupBy(
            "lang", "term_block", "left", "right"
        )
        source_cols, other_cols = _PAIR_COLUMNS
        pair_structs = (
            record(dict(zip(source_cols + other_cols, map(col, cols), strict=True)))
            for cols in (source_cols + other_cols, other_cols + source_cols)
        )
        return tiles.applyInArrow(_multiply_tile, _CELL_SCHEMA).select(
            "lang", "terms", inline(array(*pair_structs))
        )


def _filtered_term_counts(docs: DataFrame, min_documents: int) -> DataFrame:
    """Return counts by source and term, with `lang_count`, for the sentinel and terms that reach `min_documents`.

    `is_first` flags one row per language and term. Counts are pre-aggregated before the only shuffle, so a skewed
    source or term contributes just one row per key and block of text.
    """
    ship_package(docs.sparkSession)
    texts = project(
        docs, {name: make_valid_utf8(text_or_empty(name)) for name in (*GROUP, "text")}
    )
    partial_counts = texts.mapInArrow(
        _count_terms_by_block,
        "lang string, source string, term string, count long, documents long",
    )
    totals = (F.sum(name).alias(name) for name in ("count", "documents"))
    term_counts = (
        partial_counts.repartition("lang", "term").groupBy(*GROUP, "term").agg(*totals)
    )
    term_window = Window.partitionBy("lang", "term")
    window_cols = {
        "lang_count": F.sum("count").over(term_window),
        "is_first": col("source") == F.min("source").over(term_window),
        "is_kept": (F.sum("documents").over(term_window) >= min_documents)
        | (col("term") == _SENTINEL_TERM),
    }
    return (
        term_counts.withColumns(window_cols)
        .filter("is_kept")
        .drop("is_kept", "documents")
    )


def _count_terms_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    block, block_bytes = [], 0
    for batch in batches:
        block.append(batch)
        block_bytes += batch.nbytes
        if block_bytes >= COUNT_BLOCK_BYTES:
            yield _count_terms(pa.concat_batches(block))
            block, block_bytes = [], 0
    if block:
        yield _count_terms(pa.concat_batches(block))


def _count_terms(texts: pa.RecordBatch) -> pa.RecordBatch:
    """Compute term frequency (`count`) and document frequency (`documents`) per source, including `_SENTINEL_TERM`."""
    terms, doc_ids = _split_terms(texts["text"].cast(pa.binary()).to_pylist())
    lang_ids, source_ids = (
        texts[name].dictionary_encode().indices.to_numpy().astype(np.int64)
        for name in GROUP
    )
    _, first_rows, group_ids = np.unique(
        lang_ids * len(texts) + source_ids, return_index=True, return_inverse=True
    )
    # A single sort on a composite key groups occurrences by term, then source, then document.
    term_ids = terms.indices.to_numpy().astype(np.int64)
    sorted_keys = np.sort(
        (term_ids * len(first_rows) + group_ids[doc_ids]) * len(texts) + doc_ids
    )
    pair_keys = sorted_keys // len(texts)
    starts = np.flatnonzero(np.diff(pair_keys, prepend=-1))
    term_ids, group_ids = np.divmod(pair_keys[starts], len(first_rows))
    term_counts = np.diff(starts, append=len(pair_keys)) * (
        term_ids != terms.dictionary.index(_SENTINEL_TERM).as_py()
    )
    doc_counts = np.add.reduceat(
        np.diff(sorted_keys, prepend=-1) > 0, starts, dtype=np.int64
    )
    columns = [
        *texts.select(GROUP).take(first_rows[group_ids]).columns,
        terms.dictionary.take(term_ids),
        term_counts,
        doc_counts,
    ]
    return pa.record_batch(columns, [*GROUP, "term", "count", "documents"])


def _split_terms(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all terms, preceded by one `_SENTINEL_TERM` per text, and the index of the text that each belongs to."""
    data = np.frombuffer(
        b"\0".join([b"", *texts, b""]).translate(_TERM_BYTE_TABLE), np.uint8
    )
    starts, ends = np.flatnonzero(np.diff(data > 0)).reshape(-1, 2).T
    offsets = np.concatenate(
        [np.zeros(len(texts) + 1, np.int32), np.cumsum(ends - starts, dtype=np.int32)]
    )
    terms = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[data > 0])
    )
    terms_per_text = np.diff(
        starts.searchsorted(np.cumsum([len(text) + 1 for text in texts])), prepend=0
    )
    text_indices = np.arange(len(texts))
    return terms.dictionary_encode(), np.concatenate(
        [text_indices, text_indices.repeat(terms_per_text)]
    )


def _add_rank(df: DataFrame, score_col: str, tiebreak_col: str) -> DataFrame:
    return df.withColumn(
        "rank",
        row_number().over(
            Window.partitionBy(*GROUP).orderBy(desc(score_col), tiebreak_col)
        ),
    )


def _multiply_tile(tile: pa.Table) -> pa.Table:
    """Compute the non-zero cells of A'A between the sources in a tile's `left` and `right` blocks."""
    (tile_key,) = tile.slice(0, 1).to_pylist()
    source_ids, term_ids = (
        tile[name].combine_chunks().dictionary_encode().indices.to_numpy()
        for name in ("source", "term")
    )
    counts = tile["count"].to_numpy()
    source_blocks = tile["source_block"].to_numpy()
    count_matrix = np.zeros((source_ids.max() + 1, term_ids.max() + 1), np.int64)
    count_matrix[source_ids, term_ids] = counts
    # Identify each indicator column by the first tile row with its source and count.
    _, indicator_cols = np.unique(
        source_ids * (counts.max() + 1) + counts, return_index=True
    )

    def iter_panels(side: str) -> Iterator[np.ndarray]:
        side_cols = indicator_cols[source_blocks[indicator_cols] == tile_key[side]]
        return (
            side_cols[start : start + PANEL_COLUMNS]
            for start in range(0, len(side_cols), PANEL_COLUMNS)
        )

    def build_indicators(panel: np.ndarray) -> np.ndarray:
        # Sums of ones are exact in float32 up to 2^24, far above the number of terms in a tile.
        return (count_matrix[source_ids[panel]] == counts[panel, None]).astype(
            np.float32
        )

    cells = [np.zeros((3, 0), np.int64)]
    for left in iter_panels("left"):
        for right in iter_panels("right"):
            pair_mask = (source_ids[left, None] < source_ids[right]) | (
                tile_key["left"] != tile_key["right"]
            )
            if pair_mask.any():
                product = (
                    build_indicators(left) @ build_indicators(right).T
                ) * pair_mask
                rows, cols = product.nonzero()
                cells.append(
                    np.stack(
                        [left[rows], right[cols], product[rows, cols].astype(np.int64)]
                    )
                )
    left_rows, right_rows, n_terms = np.concatenate(cells, axis=1)

    # A tile never receives terms that are missing from all of its sources. To count them, the first term block adds
    # the vocabulary size to the (0, 0) cell, and every block subtracts the number of terms it has already counted.
    n_terms[(counts[left_rows] == 0) & (counts[right_rows] == 0)] += (
        tile_key["terms"] * (tile_key["term_block"] == 0) - count_matrix.shape[1]
    )
    pair_cols = (
        column
        for rows in (left_rows, right_rows)
        for column in tile.select(_PAIR_COLUMNS[0]).take(rows).columns
    )
    return pa.table(
        [tile["lang"].take(left_rows), n_terms, *pair_cols],
        ["lang", "terms", *_PAIR_COLUMNS[0], *_PAIR_COLUMNS[1]],
    )
