"""Fill-in-the-middle (FIM) transformation of training documents (Bavarian et al., 2022).

Texts are stored as seekable compressed `frames`. Splitting a text decompresses at most the two frames that contain the
split points; all others are reordered while still compressed. A corpus can therefore be packed once and split again
with a different seed for every epoch. No shuffle is required.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    greatest,
    least,
    lit,
    sha2,
    sort_array,
    substring,
    when,
)

from lanetide.llm import frames
from lanetide.llm.documents import annotate
from lanetide.llm.expressions import text_or_empty
from lanetide.runtime import ship_package

PLAIN = "plain"
PARTS = ("prefix", "middle", "suffix")
# The order of the parts in each FIM format. Each part is preceded by its marker.
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}


@dataclass(frozen=True)
class FillInMiddle:
    """Apply FIM to `percent` of the documents, using suffix-prefix-middle order for `spm_percent` of those.

    Split points and formats are derived from the SHA-256 of `<seed>:<doc_id>`, so they are deterministic across reruns
    and duplicate rows. Null IDs and texts are treated as empty strings. Empty texts stay plain, as do texts containing
    one of the `markers` for the three `PARTS`, since those could not be restored unambiguously. All rows are preserved,
    and empty input gives empty output. Each step overwrites its output columns and leaves all others unchanged. Only
    `pack` holds a long text uncompressed.
    """

    seed: int = 1
    percent: int = 90
    spm_percent: int = 20
    markers: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    frame_chars: int = frames.FRAME_CHARS

    def __post_init__(self) -> None:
        pairs = product(self.markers, repeat=2)
        has_overlap = any(
            marker.endswith(other[:size])
            for marker, other in pairs
            for size in range(1, len(other))
        )
        if has_overlap or any(
            marker in other for marker, other in permutations(self.markers, 2)
        ):
            raise ValueError(
                "markers must neither contain nor overlap one another, or a text could forge one"
            )

    def pack(self, docs: DataFrame) -> DataFrame:
        """Compress `text` into a `frames` column and add a `has_marker` flag. Later steps do not need `text`."""
        ship_package(docs.sparkSession)
        has_marker = greatest(
            *(text_or_empty().contains(marker) for marker in self.markers)
        )
        outputs = {
            "frames": frames.pack("text", self.frame_chars),
            "has_marker": has_marker,
        }
        return annotate(docs, {"text": col("text")}, lambda df: df, outputs)

    def transform(self, packed_df: DataFrame) -> DataFrame:
        """Add the length `n`, the `form`, the framed `output`, and `prefix_chars` and `middle_chars` (null if plain)."""
        n = col("n")
        middle_start = col("cuts")[0]
        middle_end = col("cuts")[1]
        bounds = dict(
            zip(
                PARTS,
                [(lit(0), middle_start), (middle_start, middle_end), (middle_end, n)],
                strict=True,
            )
        )
        markers = dict(zip(PARTS, map(frames.constant, self.markers), strict=True))

        def reorder_parts(form: str) -> Column:
            pairs = (
                (markers[part], frames.FrameRange(col("pieces"), *bounds[part]))
                for part in FORMS[form]
            )
            return when(
                col("form") == form,
                frames.join([frame_range for pair in pairs for frame_range in pair]),
            )

        def split_documents(df: DataFrame) -> DataFrame:
            draws = [
                conv(substring("digest", 8 * i + 1, 8), 16, 10).cast("long")
                for i in range(4)
            ]
            is_plain = (n == 0) | col("has_marker") | (draws[2] % 100 >= self.percent)
            form = (
                when(is_plain, PLAIN)
                .when(draws[3] % 100 < self.spm_percent, "spm")
                .otherwise("psm")
            )
            split_points = when(
                ~is_plain, sort_array(array(draws[0] % (n + 1), draws[1] % (n + 1)))
            )
            planned_df = df.withColumns({"form": form, "cuts": split_points})
            return planned_df.withColumn(
                "pieces", frames.cut(col("frames"), [middle_start, middle_end])
            )

        inputs = {
            "frames": col("frames"),
            "has_marker": col("has_marker"),
            "n": frames.length(col("frames")),
            "digest": sha2(
                concat(
                    lit(f"{self.seed}:"), text_or_empty(col("doc_id").cast("string"))
                ),
                256,
            ),
        }
        outputs = {
            "n": n,
            "form": col("form"),
            "prefix_chars": middle_start,
            "middle_chars": middle_end - middle_start,
            "output": coalesce(*map(reorder_parts, FORMS), col("pieces")),
        }
        ship_package(packed_df.sparkSession)
        return annotate(packed_df, inputs, split_documents, outputs)

    def restore(self, transformed_df: DataFrame) -> DataFrame:
        """Add `restored`, the original framed text rebuilt from only `output` and `form`, for any frame boundaries."""
        output = col("output")
        marker_starts = [col("starts")[i] for i in range(len(PARTS))]
        marker_ends = [
            start + len(marker)
            for start, marker in zip(marker_starts, self.markers, strict=True)
        ]

        def split_at_markers(df: DataFrame) -> DataFrame:
            offsets_df = df.withColumn(
                "starts", frames.find(when(col("form") != PLAIN, output), self.markers)
            )
            return offsets_df.withColumns(
                {
                    "pieces": frames.cut(output, marker_starts + marker_ends),
                    "n": frames.length(output),
                }
            )

        def get_part_range(part_start: Column) -> frames.FrameRange:
            later_markers = (
                when(start >= part_start, start) for start in marker_starts
            )
            return frames.FrameRange(
                col("pieces"), part_start, least("n", *later_markers)
            )

        restored = frames.join(list(map(get_part_range, marker_ends)))
        outputs = {"restored": when(col("form") != PLAIN, restored).otherwise(output)}
        ship_package(transformed_df.sparkSession)
        return annotate(
            transformed_df,
            {"output": output, "form": col("form")},
            split_at_markers,
            outputs,
        )
