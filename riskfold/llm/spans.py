"""Utilities for finding, merging and removing word spans in texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    greatest,
    lit,
    try_element_at,
    when,
)

from riskfold.llm.text import TokenizedTexts, group_into_lists, records

# Word and character offsets of a span. Both are zero-based within the text and end-exclusive.
SPANS_SCHEMA = "array<struct<first_word long, end_word long, start long, end long>>"


def find_covered_spans(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray | int
) -> pa.Array:
    """Return each text's maximal word spans covered by the windows beginning at ``starts``."""
    # Pad each text by one position so that spans in adjacent texts do not merge.
    text_starts = words.bounds + np.arange(len(words.bounds))
    positions = starts + words.text_of(starts)
    size = text_starts[-1] + 1
    deltas = np.bincount(positions, minlength=size) - np.bincount(
        positions + lengths, minlength=size
    )
    boundaries = np.flatnonzero(np.diff(np.cumsum(deltas) > 0, prepend=False))
    text_ids = np.searchsorted(text_starts, boundaries[0::2], "right") - 1
    first_word = boundaries[0::2] - text_ids
    end_word = boundaries[1::2] - text_ids
    return group_into_lists(
        records(**build_span_fields(words, first_word, end_word)),
        text_ids,
        len(words.counts),
    )


def build_span_fields(
    words: TokenizedTexts, first_word: np.ndarray, end_word: np.ndarray
) -> dict[str, np.ndarray]:
    """Build the span struct fields for the word ranges ``[first_word, end_word)``."""
    text_start = words.bounds[words.text_of(first_word)]
    start, stop = words.character_spans(first_word, end_word)
    return {
        "first_word": first_word - text_start,
        "end_word": end_word - text_start,
        "start": start,
        "end": stop,
    }


def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the spans from each text, preserving the surrounding whitespace."""
    has_spans = pc.greater(pc.list_value_length(spans), 0)
    cleaned = []
    for text, text_spans in zip(
        texts.filter(has_spans).to_pylist(), spans.filter(has_spans).to_pylist()
    ):
        starts = [0, *(span["end"] for span in text_spans)]
        ends = [*(span["start"] for span in text_spans), len(text)]
        cleaned.append("".join(text[start:end] for start, end in zip(starts, ends)))
    return pc.replace_with_mask(texts, has_spans, pa.array(cleaned, texts.type))


def merge_spans(spans: Column) -> Column:
    """Sort spans in ascending order and merge those that overlap or are adjacent."""

    def merge_or_append(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        merged = last.withField("end_word", greatest(last.end_word, span.end_word))
        merged = merged.withField("end", greatest(last.end, span.end))
        extended = array_append(F.slice(acc, 1, F.size(acc) - 1), merged)
        should_merge = span.first_word <= last.end_word
        return when(should_merge, extended).otherwise(array_append(acc, span))

    return aggregate(array_sort(spans), array().cast(SPANS_SCHEMA), merge_or_append)
