import io
from hashlib import sha256
from random import Random

import pytest
import zstandard

from lanetide.llm import frames
from lanetide.llm.fill_in_middle import FillInMiddle
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

SMALL_FRAMES = FillInMiddle(frame_chars=7)


def reference_fill_in_middle(doc_id, text):
    """Return the expected FIM format, prefix length, middle length and output using plain string slicing."""
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[pos : pos + 8], 16) for pos in range(0, 32, 8)]
    if (
        not text
        or any(marker in text for marker in ("<P>", "<S>", "<M>"))
        or draws[2] % 100 >= 90
    ):
        return "plain", None, None, text
    start, end = sorted(draw % (len(text) + 1) for draw in draws[:2])
    prefix = f"<P>{text[:start]}"
    middle = f"<M>{text[start:end]}"
    suffix = f"<S>{text[end:]}"
    fim_format, output = (
        ("spm", suffix + prefix) if draws[3] % 100 < 20 else ("psm", prefix + suffix)
    )
    return fim_format, start, end - start, output + middle


def decode_frames(compressed_frames):
    """Decompress each frame independently, verify its start and end offsets, and return the full text."""
    text = ""
    for frame in compressed_frames:
        assert frame["start"] == len(text) < frame["end"]
        text += zstandard.decompress(frame["data"]).decode()
        assert frame["end"] == len(text)
    return text


@pytest.fixture(scope="module")
def docs(table):
    rng = Random(1)
    # Synthetic texts, many containing partial markers that a split could place next to a real marker.
    texts = [
        "".join(rng.choices("<<>>PSMé😀\n", k=rng.randrange(30))) for _ in range(300)
    ]
    texts += [*EDGE_CASE_TEXTS * 3, "12345<M>", generate_text(rng, 5000)]
    rows = [
        *enumerate(texts),
        (None, "no id at all"),
        (None, None),
        (-5, "negative"),
        *[(2**62, "twice over")] * 2,
    ]
    return with_conflicting_columns(table(rows, "doc_id long, text string")).selectExpr(
        "*", "'old' AS form", "0 AS cuts"
    )


@pytest.mark.parametrize("operator", [SMALL_FRAMES, FillInMiddle()])
def test_transform_matches_reference_and_round_trips(docs, operator):
    result = operator.restore(operator.transform(operator.pack(docs)))
    rows = collect_sorted_by_id(
        result.withColumns(
            {"hashed": frames.sha256("output"), "rendered": frames.unpack("output")}
        )
    )
    for row in rows:
        text = row["text"] or ""
        *metadata, output = reference_fill_in_middle(row["doc_id"], text)
        assert [row["n"], row["form"], row["prefix_chars"], row["middle_chars"]] == [
            len(text),
            *metadata,
        ]
        assert decode_frames(row["output"]) == row["rendered"] == output
        assert decode_frames(row["restored"]) == decode_frames(row["frames"]) == text
        assert row["hashed"] == sha256(output.encode()).hexdigest()
    assert len(rows) == docs.count()
    assert {row["form"] for row in rows} == {"plain", "psm", "spm"}
    assert preserves_conflicting_columns(rows)


def test_restore_handles_markers_split_across_frames(docs):
    transformed = SMALL_FRAMES.transform(SMALL_FRAMES.pack(docs))
    repacked = transformed.select(
        "doc_id",
        "text",
        "form",
        frames.pack(frames.unpack("output"), 2).alias("output"),
    )
    assert all(
        decode_frames(row["restored"]) == (row["text"] or "")
        for row in collect_sorted_by_id(SMALL_FRAMES.restore(repacked))
    )


def test_decompresses_only_frames_containing_a_split_point(spark, table):
    text = generate_text(Random(2), 200)
    _, prefix_chars, middle_chars, _ = reference_fill_in_middle(0, text)
    (packed,) = collect_sorted_by_id(SMALL_FRAMES.pack(documents(spark, [text])))
    # Deliberately corrupt every frame without a split point, so decompressing one would fail.
    for frame in packed["frames"]:
        if not any(
            frame["start"] < pos < frame["end"]
            for pos in (prefix_chars, prefix_chars + middle_chars)
        ):
            frame["data"] = b"sealed"
    corrupted_df = table(
        [(0, packed["frames"], False)],
        f"doc_id long, frames {frames.FRAMES}, has_marker boolean",
    )
    (row,) = collect_sorted_by_id(SMALL_FRAMES.transform(corrupted_df))
    assert (
        sum(frame["data"] == b"sealed" for frame in row["output"])
        >= len(packed["frames"]) - 2
        > 100
    )


def test_concatenated_frames_are_valid_zstd_stream_and_plan_has_no_shuffle(
    table, plan_of
):
    text = generate_text(Random(3), 200_000)
    operator = FillInMiddle(7, 100, 100, ("<|pre>", "<|mid>", "<|suffix>"))
    transformed = operator.transform(
        operator.pack(table([(0, text)], "doc_id long, text string"))
    )
    (row,) = collect_sorted_by_id(operator.restore(transformed))
    stream = io.BytesIO(b"".join(frame["data"] for frame in row["output"]))
    start = row["prefix_chars"]
    end = row["prefix_chars"] + row["middle_chars"]
    output = (
        zstandard.ZstdDecompressor()
        .stream_reader(stream, read_across_frames=True)
        .read()
        .decode()
    )
    assert output == f"<|suffix>{text[end:]}<|pre>{text[:start]}<|mid>{text[start:end]}"
    assert decode_frames(row["restored"]) == text
    assert "Exchange" not in plan_of(transformed)


@pytest.mark.parametrize(
    "markers",
    [("<P>", "<P>", "<S>"), ("ab", "bc", "de"), ("aa", "b", "c"), ("", "b", "c")],
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError, match="markers"):
        FillInMiddle(markers=markers)
