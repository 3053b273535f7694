"""Substring deduplication using multi-level candidate pruning with doubling anchor lengths.

A window of words can be a duplicate only if all of its shorter n-grams are too. Each window is
therefore first represented by a short *anchor*: its minimizer, the n-gram with the smallest hash.
Identical windows select the same anchor, and adjacent windows usually share one. Each level counts
anchors across the corpus, doubles the length of the repeated ones, and passes only the surrounding
text to the next level. Iteration stops when no candidates remain or anchors reach the window size.

Anchors use 64-bit hashes, where a collision only delays pruning a candidate. Full windows use
96-bit hashes. Hashes are only aggregated and never used as join keys, so a passage shared by most
documents does not cause skew.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, first, lit, struct

from riskfold.llm.corpus import ROW_KEY, doc_id, doc_text, map_slices, row_key, store
from riskfold.llm.spans import SPANS_SCHEMA, find_covered_spans, without_spans
from riskfold.llm.text import TokenizedTexts, mix64, window_hashes, window_argmin

# A passage is a document span, starting at word index "first_word", whose windows are candidates.
_PASSAGE_KEY = (*ROW_KEY, "first_word")
_PASSAGE_KEY_SCHEMA = ", ".join(f"{name} long" for name in _PASSAGE_KEY)
_RESULT_SCHEMA = f"doc_id long, n_words long, n_removed long, spans {SPANS_SCHEMA}, clean_text string"


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, first_length: int = 5
) -> DataFrame:
    """Remove duplicate passages, keeping the first occurrence of each.

    Returns one row per input row: ``doc_id, n_words, n_removed, spans, clean_text``.

    Words are split on whitespace. A word is removed if it is in a sequence of ``window`` words
    that also occurs earlier, either in a document with a smaller id or in the same document. All
    windows are evaluated against the original input. ``first_length`` is the initial anchor length
    and does not affect the result.

    Null texts have no words. Null ids sort last, and texts sharing an id are ordered by hash.
    Duplicate rows are treated as the same document and produce identical output.
    """
    if not 0 < first_length <= window:
        raise ValueError(
            "The first anchors must have between one word and a whole window."
        )
    keyed_docs = docs.select(
        doc_id().alias("doc_id"), *row_key(), doc_text().alias("text")
    )
    if keyed_docs.groupBy("row_id").count().filter("count > 1").isEmpty():
        # Ids are unique, so use a constant variant to reduce the shuffle size.
        keyed_docs = keyed_docs.withColumn("variant", lit(0).cast("long"))
    passages = keyed_docs.select(
        *ROW_KEY, lit(0).cast("long").alias("first_word"), "text"
    )
    length = first_length
    while length < window and not passages.isEmpty():
        passages = store(
            _filter_candidate_passages(
                passages, _AnchorLevel(window, first_length, length)
            ),
            "passages",
        )
        length *= 2
    duplicates = store(_find_repeated_windows(passages, window), "repeats")
    docs_with_runs = keyed_docs.join(
        _collect_distinct_by_key(duplicates, ROW_KEY, struct("start", "count")),
        list(ROW_KEY),
        "left",
    )
    return map_slices(docs_with_runs, partial(_remove_spans, window), _RESULT_SCHEMA)


@dataclass(frozen=True)
class _AnchorLevel:
    """One pruning level, with anchors doubled from ``first_length`` to ``length`` words."""

    window: int
    first_length: int
    length: int

    def anchors(self, passages: pa.RecordBatch) -> dict:
        """Return the hash and location of each anchor."""
        words = TokenizedTexts(passages["text"])
        hashes = words.hashes()
        anchors = np.flatnonzero(
            np.bincount(self._anchor_of_each_window(words, hashes))
        )
        anchor_hashes = window_hashes(hashes, self.length)[anchors].view(np.int64)
        return _places(passages, words, anchors) | {"hash": anchor_hashes}

    def narrow(self, passages: pa.RecordBatch) -> dict:
        """Drop windows whose anchor offset is in ``listed`` and return the remaining passages."""
        words = TokenizedTexts(passages["text"])
        anchors = self._anchor_of_each_window(words, words.hashes())
        candidate_starts = words.window_starts(self.window)[
            ~_listed_offset_mask(passages, words)[anchors]
        ]
        run_starts, run_lengths = _find_consecutive_runs(candidate_starts)
        columns = _places(passages, words, run_starts)
        columns["first_word"] = columns["first_word"] + columns.pop("offset")
        ends = words.ends[run_starts + run_lengths + self.window - 2]
        texts = [
            words.data[start:end].tobytes()
            for start, end in zip(words.starts[run_starts], ends)
        ]
        return columns | {"text": pa.array(texts, pa.binary())}

    def _anchor_of_each_window(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> np.ndarray:
        starts = words.window_starts(self.window)
        length = self.first_length
        anchors = window_argmin(
            window_hashes(hashes, length), self.window - length + 1
        )[starts]
        while length < self.length:
            fits_in_window = anchors + 2 * length <= starts + self.window
            anchors = np.where(
                fits_in_window, anchors, np.maximum(anchors - length, starts)
            )
            length *= 2
        return anchors


def _filter_candidate_passages(passages: DataFrame, level: _AnchorLevel) -> DataFrame:
    """Keep only the parts of each passage whose anchors occur more than once."""
    anchors = map_slices(
        passages, level.anchors, f"{_PASSAGE_KEY_SCHEMA}, offset long, hash long"
    )
    location_aggs = [first(name).alias(name) for name in (*_PASSAGE_KEY, "offset")]
    unique_anchors = (
        anchors.groupBy("hash")
        .agg(count("*").alias("places"), *location_aggs)
        .filter("places = 1")
    )
    return map_slices(
        _with_offsets(passages, unique_anchors),
        level.narrow,
        f"{_PASSAGE_KEY_SCHEMA}, text binary",
    )


def _find_repeated_windows(passages: DataFrame, window: int) -> DataFrame:
    """Find runs of previously seen windows, as a ``start`` word index and a window ``count``."""
    location_schema = f"{_PASSAGE_KEY_SCHEMA}, offset long"
    windows = map_slices(
        passages,
        partial(_hash_windows, window),
        f"{location_schema}, high long, low int",
    )
    first_location = F.min(struct(*_PASSAGE_KEY, "offset")).alias("place")
    first_occurrences = (
        windows.groupBy("high", "low").agg(first_location).select("place.*")
    )
    passages_with_offsets = _with_offsets(passages, first_occurrences)
    runs = map_slices(
        passages_with_offsets,
        partial(_find_duplicate_runs, window),
        f"{location_schema}, count long",
    )
    return runs.select(*ROW_KEY, expr("first_word + offset").alias("start"), "count")


def _with_offsets(passages: DataFrame, locations: DataFrame) -> DataFrame:
    """Left join each passage to its offsets in ``locations``, collected as ``listed``."""
    return passages.join(
        _collect_distinct_by_key(locations, _PASSAGE_KEY, col("offset")),
        list(_PASSAGE_KEY),
        "left",
    )


def _collect_distinct_by_key(
    df: DataFrame, key_cols: tuple[str, ...], value: Column
) -> DataFrame:
    """Collect the distinct values per key. Each set is bounded by the document's word count."""
    return (
        df.repartition(*key_cols)
        .groupBy(*key_cols)
        .agg(collect_set(value).alias("listed"))
    )


def _hash_windows(window: int, passages: pa.RecordBatch) -> dict:
    words = TokenizedTexts(passages["text"])
    hashes = words.hashes()
    starts = words.window_starts(window)
    return _places(passages, words, starts) | {
        "high": window_hashes(hashes, window)[starts].view(np.int64),
        "low": window_hashes(mix64(hashes), window)[starts].astype(np.int32),
    }


def _find_duplicate_runs(window: int, passages: pa.RecordBatch) -> dict:
    words = TokenizedTexts(passages["text"])
    starts = words.window_starts(window)
    duplicate_starts = starts[~_listed_offset_mask(passages, words)[starts]]
    # Add a gap between passages so runs of single-word windows cannot cross a passage boundary.
    gapped_starts = duplicate_starts + words.text_of(duplicate_starts)
    run_starts, run_lengths = _find_consecutive_runs(gapped_starts)
    return _places(
        passages, words, duplicate_starts[np.searchsorted(gapped_starts, run_starts)]
    ) | {"count": run_lengths}


def _remove_spans(window: int, docs: pa.RecordBatch) -> dict:
    words = TokenizedTexts(docs["text"])
    runs = docs["listed"].flatten()
    run_starts = (
        words.bounds[_list_parent_indices(docs["listed"])]
        + runs.field("start").to_numpy()
    )
    spans = find_covered_spans(
        words, run_starts, runs.field("count").to_numpy() + window - 1
    )
    span_lengths = pc.subtract(
        spans.values.field("end_word"), spans.values.field("first_word")
    )
    return {
        "doc_id": docs["doc_id"],
        "n_words": words.counts,
        "n_removed": np.bincount(
            _list_parent_indices(spans), span_lengths, len(docs)
        ).astype(np.int64),
        "spans": spans,
        "clean_text": without_spans(docs["text"], spans),
    }


def _places(
    passages: pa.RecordBatch, words: TokenizedTexts, word_indices: np.ndarray
) -> dict:
    """Map each word index to its passage key and its ``offset`` within that passage."""
    passage_indices = words.text_of(word_indices)
    key_columns = {
        name: passages[name].to_numpy()[passage_indices] for name in _PASSAGE_KEY
    }
    return key_columns | {"offset": word_indices - words.bounds[passage_indices]}


def _listed_offset_mask(passages: pa.RecordBatch, words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words whose offset is in their passage's ``listed`` column."""
    offsets = passages["listed"]
    mask = np.zeros(len(words), np.bool_)
    mask[words.bounds[_list_parent_indices(offsets)] + offsets.flatten().to_numpy()] = (
        True
    )
    return mask


def _list_parent_indices(lists: pa.Array) -> np.ndarray:
    return pc.list_parent_indices(lists).to_numpy()


def _find_consecutive_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first value and length of each run of consecutive integers in a sorted array."""
    start_indices = np.flatnonzero(np.diff(sorted_values, prepend=-2) != 1)
    return sorted_values[start_indices], np.diff(
        start_indices, append=len(sorted_values)
    )
