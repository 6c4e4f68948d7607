"""Format pairs of chosen and rejected conversations for preference training.

A conversation is an array of message structs with `role` and `content` fields, and is rendered as ChatML.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_max,
    array_position,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    make_valid_utf8,
    md5,
    octet_length,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lanetide.llm.documents import annotate
from lanetide.llm.expressions import text_or_empty
from lanetide.operators.lookup import Lookup, support_aggregate
from lanetide.operators.ordering import ordered_groups, running_sum
from lanetide.runtime import materialise_columns, ship_package, workspace

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TRAINED_ROLE = "assistant"
UNKNOWN_ROLE = "unknown"
SIDES = ("chosen", "rejected")
PART_KEY = ("conv_id", "part")
# Roughly 250,000 tokens.
MAX_ROW_BYTES = 1024 * 1024
# Pre-tokenization pattern for byte-level BPE rank files, applied before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def assemble_conversations(
    turns: DataFrame, max_bytes: int = MAX_ROW_BYTES
) -> DataFrame:
    """Group turns (`conv_id`, `turn`, `role`, `text`) into conversations (`conv_id`, `part`, `messages`).

    Each conversation becomes one row with a null `part`, regardless of its turn numbers. Conversations larger than
    `max_bytes` are instead split at turn boundaries into numbered parts of about that size. Use `in_parts` when
    formatting pairs built from these rows.

    All turns are retained, but identical rows are deduplicated. Rows with the same turn number are ordered by the
    MD5 of their rendered text, and null turn numbers sort last. Rows with a null id form one conversation. Null
    content becomes an empty string, a null role becomes `unknown`, and empty input returns no rows.
    """
    message = _normalise_message(col("role"), col("text")).alias("message")
    df = turns.select(
        "conv_id",
        xxhash64("conv_id").alias("key"),
        isnull("turn").alias("last"),
        "turn",
        message,
    )
    size = octet_length(_render_message(col("message")))
    tiebreak = md5(_render_message(col("message"))).alias("tie")
    messages = sort_array(
        collect_set(struct("last", "turn", tiebreak, "message"))
    ).message.alias("messages")
    with workspace(turns.sparkSession) as store:
        sizes = df.groupBy("key").agg(
            (F.sum(size) > max_bytes).alias("is_long"), support_aggregate()
        )
        flagged = Lookup.build(sizes.filter("is_long"), ["key"]).attach(df)
        oversized = store(flagged.filter("is_long").distinct().select("*", tiebreak))
        offsets = ordered_groups(
            oversized, ["conv_id"], ["last", "turn", "tie"]
        ).accumulate({"bytes": running_sum(size)})
        part = expr(f"bytes_before DIV {max_bytes} AS part")
        parts = materialise_columns(offsets.rows.groupBy("conv_id", part).agg(messages))
    unsplit = (
        flagged.filter(isnull("is_long"))
        .repartition("conv_id")
        .groupBy("conv_id")
        .agg(messages)
    )
    return parts.unionByName(unsplit, allowMissingColumns=True)


def format_preferences(
    pairs: DataFrame, rank_file: str, in_parts: bool = False
) -> DataFrame:
    """Split the `chosen` and `rejected` conversations after their longest common prefix of turns.

    Adds or replaces `n_prompt_turns`, `prompt_text` and `prompt_ids` for the shared prefix, and `<side>_text`,
    `<side>_ids` and `<side>_mask` for each side's remaining turns. The loss mask is true for assistant content and
    its end marker. `is_trainable` is true when both sides have such tokens; it is false when the conversations are
    identical or one is a prefix of the other.

    Token ids come from the `tiktoken` rank file, and the two turn markers take the next two ids. Marker strings in
    content are encoded as ordinary text to prevent turn injection. A null conversation has no turns, null content
    becomes an empty string and a null role becomes `unknown`.

    By default each row is one pair and no shuffle is needed. With `in_parts`, rows with the same `conv_id` and a
    non-null `part` form one pair, with both sides split at the same turns. `n_prompt_turns` and `is_trainable` then
    describe the whole pair. Each row holds a slice of the texts, ids and masks; concatenating them in `part` order
    gives the result for the unsplit pair. Long turns are not truncated, duplicate rows are preserved, and empty
    input returns no rows.
    """
    ranks = Path(rank_file).read_bytes()
    ship_package(pairs.sparkSession)

    @arrow_udf("ids array<int>, mask array<boolean>")
    def encode(conversations: pa.Array) -> pa.Array:
        encoded = [
            _encode_messages(_build_encoding(ranks), messages.as_py())
            for messages in conversations
        ]
        ids = pa.array([ids for ids, _ in encoded], pa.list_(pa.int32()))
        masks = pa.array([mask for _, mask in encoded], pa.list_(pa.bool_()))
        return pa.StructArray.from_arrays([ids, masks], ["ids", "mask"])

    def split_and_encode(df: DataFrame) -> DataFrame:
        prefix_length = col("shared")
        sections = {
            side: F.slice(side, prefix_length + 1, F.size(side) - prefix_length)
            for side in SIDES
        }
        sections["prompt"] = F.slice("chosen", 1, prefix_length)
        df = (
            _find_prompt_across_parts(df) if in_parts else _find_prompt_within_rows(df)
        ).withColumns(sections)
        return df.withColumns(
            {f"{section}_tokens": encode(section) for section in sections}
        )

    outputs = {"n_prompt_turns": col("all_shared")}
    for section in ("prompt", *SIDES):
        outputs |= {
            f"{section}_text": render_chatml(section),
            f"{section}_ids": col(f"{section}_tokens.ids"),
        }
    outputs |= {f"{side}_mask": col(f"{side}_tokens.mask") for side in SIDES}
    outputs["is_trainable"] = col("trainable")
    keys = {name: col(name) for name in PART_KEY} if in_parts else {}
    return annotate(
        pairs,
        keys | {side: _normalise_messages(side) for side in SIDES},
        split_and_encode,
        outputs,
    )


def render_chatml(messages: Column | str) -> Column:
    """Render messages as ChatML text. The messages must not contain nulls."""
    return array_join(transform(messages, _render_message), "")


def _render_message(message: Column) -> Column:
    return concat(
        lit(TURN_START), message.role, lit("\n"), message.content, lit(f"{TURN_END}\n")
    )


def _find_prompt_within_rows(df: DataFrame) -> DataFrame:
    """Add the prompt turn counts per row (`shared`) and per pair (`all_shared`), and the pair's `trainable` flag."""
    is_trainable = least(
        *(_last_assistant_index(side) >= col("shared") for side in SIDES)
    )
    df = df.withColumn("shared", _common_prefix_length())
    return df.withColumns({"all_shared": col("shared"), "trainable": is_trainable})


def _find_prompt_across_parts(df: DataFrame) -> DataFrame:
    """Add the same columns as `_find_prompt_within_rows` when pairs may span multiple parts.

    Only per-part statistics are gathered in a single task, never the full text of a pair.
    """
    # Wrap the join key in a struct to make the join null-safe.
    parts = df.filter(isnotnull("part")).withColumn("conv_id", struct("conv_id"))
    part_stats = parts.select(
        *PART_KEY,
        _common_prefix_length().alias("common"),
        greatest(*map(F.size, SIDES)).alias("turns"),
        *(_last_assistant_index(side).alias(f"{side}_answer") for side in SIDES),
    )
    pair_window = Window.partitionBy("conv_id")
    first_diff = F.min(when(col("common") < col("turns"), col("part"))).over(
        pair_window
    )
    has_response = (
        bool_or(col(f"{side}_answer") >= col("shared")).over(pair_window)
        for side in SIDES
    )
    prefixes = part_stats.withColumn(
        "shared", when(col("part") > first_diff, 0).otherwise(col("common"))
    ).select(
        *PART_KEY,
        "shared",
        F.sum("shared").over(pair_window).cast("int").alias("all_shared"),
        least(*has_response).alias("trainable"),
    )
    unsplit = _find_prompt_within_rows(df.filter(isnull("part")))
    return unsplit.drop("conv_id").unionByName(
        parts.join(prefixes, list(PART_KEY)).drop("conv_id")
    )


def _common_prefix_length() -> Column:
    turn_matches = array_append(
        zip_with(*SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected)), False
    )
    return (array_position(turn_matches, False) - 1).cast("int")


def _last_assistant_index(messages: str) -> Column:
    """Return the index of the last assistant turn, or -1 if there is none."""
    indices = transform(
        messages, lambda message, i: when(message.role == TRAINED_ROLE, i)
    )
    return coalesce(array_max(indices), lit(-1))


def _normalise_message(role: Column, content: Column) -> Column:
    role_or_default = coalesce(role, lit(UNKNOWN_ROLE))
    return struct(
        role_or_default.alias("role"),
        make_valid_utf8(text_or_empty(content)).alias("content"),
    )


def _normalise_messages(messages: str) -> Column:
    return coalesce(
        transform(
            messages, lambda message: _normalise_message(message.role, message.content)
        ),
        array(),
    )


@lru_cache(maxsize=1)
def _build_encoding(ranks: bytes) -> tiktoken.Encoding:
    mergeable_ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks.splitlines())
    }
    return tiktoken.Encoding(
        "preferences",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=mergeable_ranks,
        special_tokens={},
    )


def _encode_messages(
    encoding: tiktoken.Encoding, messages: Sequence[Mapping[str, str]]
) -> tuple[np.ndarray, np.ndarray]:
    start_id = encoding.n_vocab
    end_id = encoding.n_vocab + 1
    ids, mask = [], []
    for message in messages:
        header = [start_id, *encoding.encode_ordinary(message["role"] + "\n")]
        content = [*encoding.encode_ordinary(message["content"]), end_id]
        footer = encoding.encode_ordinary("\n")
        ids += header + content + footer
        mask += (
            [False] * len(header)
            + [message["role"] == TRAINED_ROLE] * len(content)
            + [False] * len(footer)
        )
    return np.array(ids, np.int32), np.array(mask, bool)
