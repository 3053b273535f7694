"""Chat formatting with deduplication of cumulative conversation snapshots.

Chat logs often store a conversation again after each exchange. Every turn gets a rolling 128-bit
prefix hash, and a conversation whose final hash matches a proper prefix of another is a snapshot of
the longer one. An anti-join keeps the maximal conversations, and only these are rendered.

Turns have the columns ``conv_id, turn, role, text`` and are ordered by ``turn``, which need not be
consecutive. Null turn numbers sort first, and ties are broken by a hash of role and text. A null
role becomes ``unknown``, null text becomes empty, and duplicate rows count once. Rows with a null
``conv_id`` are dropped.

Conversations are split into parts of ``turns_per_part`` turn numbers, so no task has to hold a
whole conversation. Parts skewed by tied turn numbers are split further, preserving the order.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    floor,
    greatest,
    isnotnull,
    length,
    lit,
    max_by,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from riskfold.functions.hashing import fingerprint
from riskfold.llm.corpus import store
from riskfold.operators.joins import skew_aware_left_join

TURNS_PER_PART = 1024

# A block of turn numbers is skewed if its row count exceeds this multiple of turns_per_part.
_BLOCK_SKEW_FACTOR = 4

_PART_KEY = ["conv_id", "part"]
_HASH_COLUMNS = ["high", "low"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters (ChatML by default) and the role whose turns count towards the loss."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    learned_role: str = "assistant"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render maximal conversations as one row per part; most conversations have a single part.

    The output columns are ``conv_id, part, n_turns, copies, text, loss_spans``. Identical
    conversations are deduplicated to the smallest id and counted in ``copies``. Parts are numbered
    from 0 and concatenate to the full text. ``loss_spans`` holds the character ranges of the
    ``learned_role`` turns, including their closing delimiters, as zero-based, end-exclusive offsets
    within the part.
    """
    turns = _normalize_turns(turns, turns_per_part)
    distinct_turns = store(turns.drop("role", "text").distinct(), "turns")
    block_sizes = distinct_turns.groupBy("block").agg(count("*").alias("size"))
    skewed_blocks = store(
        block_sizes.filter(col("size") > _BLOCK_SKEW_FACTOR * turns_per_part), "crowded"
    )
    maximal_parts = _find_maximal_parts(
        _assign_parts(distinct_turns, skewed_blocks, turns_per_part)
    )

    maximal_turns = _assign_parts(turns, skewed_blocks, turns_per_part).join(
        maximal_parts, _PART_KEY
    )
    sorted_turns = sort_array(collect_set(struct("turn", "digest", "role", "text")))
    rendered_turns = transform(
        "turns", lambda turn: concat(*_format_turn(turn, template))
    )
    parts = maximal_turns.groupBy(*_PART_KEY, "part_no", "copies").agg(
        sorted_turns.alias("turns")
    )
    return parts.select(
        "conv_id",
        col("part_no").alias("part"),
        size("turns").alias("n_turns"),
        "copies",
        array_join(rendered_turns, "").alias("text"),
        _compute_loss_spans(col("turns"), template).alias("loss_spans"),
    )


def _normalize_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    turn = col("turn").cast("long")
    block = floor(greatest(turn, lit(0)) / turns_per_part)
    normalized = turns.filter(isnotnull("conv_id")).select(
        "conv_id",
        struct("conv_id", block.alias("number")).alias("block"),
        turn.alias("turn"),
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    return normalized.withColumn("digest", fingerprint(struct("role", "text")))


def _assign_parts(
    turns: DataFrame, skewed_blocks: DataFrame, turns_per_part: int
) -> DataFrame:
    """Add an order-preserving ``part`` key: the block number, plus a bucket for skewed blocks."""
    bucket_bits = f"int(ceil(log2(size / {turns_per_part})))"
    bucket = expr(
        f"nvl2(size, struct(turn, shiftright(digest.high, 64 - {bucket_bits})), NULL)"
    )
    joined = skew_aware_left_join(
        turns, skewed_blocks, "block", "digest", key_sizes=skewed_blocks
    )
    return joined.withColumn("part", struct("block.number", bucket)).drop(
        "block", "size"
    )


def _find_maximal_parts(turns: DataFrame) -> DataFrame:
    """Return ``conv_id, part, part_no, copies`` for conversations that no other one extends."""
    with_ones = turns.withColumn("position", lit(1))
    numbered = _with_running_totals(with_ones, ["position"], F.sum, operator.add)
    # A prefix hash is the XOR of these terms, so XORing the last term again gives the previous one.
    hash_terms = {
        name: xxhash64("position", col("digest")[name]) for name in _HASH_COLUMNS
    }
    hashed = _with_running_totals(
        numbered.withColumns(hash_terms),
        _HASH_COLUMNS,
        bit_xor,
        lambda a, b: a.bitwiseXOR(b),
    )
    previous_hash = struct(
        *[col(name).bitwiseXOR(hash_terms[name]).alias(name) for name in _HASH_COLUMNS]
    )
    prefixes = hashed.select(
        *_PART_KEY,
        "position",
        struct(*_HASH_COLUMNS).alias("prefix"),
        previous_hash.alias("previous"),
    )
    prefixes = store(prefixes, "prefixes")

    final_hashes = prefixes.groupBy("conv_id").agg(
        max_by("prefix", "position").alias("prefix")
    )
    deduplicated = final_hashes.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("copies")
    )
    proper_prefixes = prefixes.select(col("previous").alias("prefix")).distinct()
    maximal = deduplicated.join(proper_prefixes, "prefix", "left_anti").drop("prefix")
    part_no = row_number().over(Window.partitionBy("conv_id").orderBy("part")) - 1
    return (
        prefixes.select(_PART_KEY)
        .distinct()
        .withColumn("part_no", part_no)
        .join(maximal, "conv_id")
    )


def _with_running_totals(
    turns: DataFrame,
    columns: list[str],
    agg_func: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Replace ``columns`` with their running totals per conversation, computed part by part."""
    frame_start = Window.unboundedPreceding
    within_part = (
        Window.partitionBy(_PART_KEY)
        .orderBy("turn", "digest")
        .rowsBetween(frame_start, 0)
    )
    earlier_parts = (
        Window.partitionBy("conv_id").orderBy("part").rowsBetween(frame_start, -1)
    )
    offsets = [
        coalesce(agg_func(name).over(earlier_parts), lit(0)).alias(name)
        for name in columns
    ]
    part_totals = turns.groupBy(_PART_KEY).agg(
        *[agg_func(name).alias(name) for name in columns]
    )
    joined = turns.join(
        part_totals.select(*_PART_KEY, struct(*offsets).alias("before")), _PART_KEY
    )
    totals = {
        name: combine(col("before")[name], agg_func(name).over(within_part))
        for name in columns
    }
    return joined.withColumns(totals).drop("before")


def _format_turn(turn: Column, template: ChatTemplate) -> tuple[Column, Column]:
    header = concat(lit(template.before_role), turn["role"], lit(template.after_role))
    return header, concat(turn["text"], lit(template.after_text))


def _compute_loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        header, body = _format_turn(turn, template)
        start = acc["end"] + length(header)
        end = start + length(body)
        appended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == template.learned_role, appended).otherwise(
            acc["spans"]
        )
        return struct(end.alias("end"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start int, end int>>")
    return aggregate(
        turns, struct(lit(0).alias("end"), empty_spans.alias("spans")), add_turn
    )["spans"]
