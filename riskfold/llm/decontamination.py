"""Benchmark decontamination by searching an FM-index of each training shard for test phrases.

Words are runs of letters and digits, with A-Z lowercased. A phrase is any ``window`` consecutive
words of a benchmark item, or the entire item if shorter. Each task splits its documents into
shards, indexes each shard's words, finds all phrases by backward search, locates them using the
sampled suffix array, and merges the matches into removal spans. The corpus is never shuffled.

The benchmark is broadcast in size-limited blocks, each requiring one pass over the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_sort,
    arrow_udf,
    col,
    flatten,
    lit,
    octet_length,
    size,
    struct,
)

from riskfold.llm.corpus import (
    doc_text,
    select_id_and_text,
    broadcast_by_value,
    make_text_udf,
    unique_column_name,
)
from riskfold.llm.fm_index import FmIndex
from riskfold.llm.spans import (
    SPANS_SCHEMA,
    find_covered_spans,
    merge_spans,
    without_spans,
)
from riskfold.llm.text import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    concat_ranges,
    records,
    group_into_sets,
)
from riskfold.sources.storage import checkpoint

_FINDINGS_SCHEMA = f"n_words long, spans {SPANS_SCHEMA}, item_ids array<string>"

# Terminates each document in a shard. Word symbols are numbered above this value.
_SEPARATOR = 1


@dataclass(frozen=True)
class PhraseSearchConfig:
    """Phrase length in words, plus settings that limit task memory without affecting results."""

    window: int = 10
    shard_bytes: int = 2 << 20
    sample_every: int = 16
    benchmark_block_bytes: int = 16 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: PhraseSearchConfig = PhraseSearchConfig(),
) -> DataFrame:
    """Find benchmark phrases in each document.

    Returns one row per input row: ``doc_id, n_words, n_hit, item_ids, spans, clean_text``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``spans`` are the maximal runs of
    matched words, as zero-based, end-exclusive word and character offsets. ``clean_text`` is the
    text with those spans removed, and ``item_ids`` holds the distinct ids of the matched items as
    strings in ascending order.

    Null texts have no words and never match. An item with a null id still matches but is omitted
    from ``item_ids``. Rows are processed independently, even if their ids are null or duplicated.
    """
    findings_df = _with_findings(select_id_and_text(docs), benchmark, config, "found")
    hit_count = aggregate(
        "spans", lit(0).cast("long"), lambda acc, s: acc + s.end_word - s.first_word
    )
    return findings_df.select("doc_id", "text", "found.*").select(
        "doc_id",
        "n_words",
        hit_count.alias("n_hit"),
        array_sort(array_distinct(array_compact("item_ids"))).alias("item_ids"),
        "spans",
        arrow_udf(without_spans, "string")("text", "spans").alias("clean_text"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: PhraseSearchConfig = PhraseSearchConfig(),
) -> DataFrame:
    """Return the rows with no :func:`find_contamination` matches, preserving all columns."""
    findings_col = unique_column_name(docs, "found")
    findings_df = _with_findings(docs, benchmark, config, findings_col)
    return findings_df.filter(size(col(findings_col)["spans"]) == 0).drop(findings_col)


class _PhraseIndex:
    """The phrases in a benchmark block, stored as offsets and lengths into its word array."""

    def __init__(self, items: list[Row], window: int):
        texts = pa.array([item.text for item in items], pa.large_string())
        words = TokenizedTexts(texts, ALPHANUMERIC_TABLE, lower=True)
        encoded = words.values().dictionary_encode()
        phrase_counts = np.maximum(words.counts - window + 1, words.counts > 0)
        self.vocabulary = encoded.dictionary
        self.words = encoded.indices.to_numpy()
        self.item_ids = pa.array([item.item_id for item in items], pa.string())
        self.items = np.repeat(np.arange(len(items), dtype=np.int32), phrase_counts)
        self.starts = concat_ranges(words.bounds[:-1], phrase_counts).astype(np.int32)
        self.lengths = np.minimum(words.counts, window).astype(np.int32)[self.items]


def _iter_benchmark_blocks(
    benchmark: DataFrame, config: PhraseSearchConfig
) -> Iterator[_PhraseIndex]:
    """Yield at least one benchmark block. Only a single-item block can exceed the size limit."""
    items_df = benchmark.select(
        col("item_id").cast("string"),
        doc_text().alias("text"),
        octet_length(doc_text()).alias("size"),
    )
    block, block_bytes = [], 0
    for item in items_df.filter("size > 0").toLocalIterator():
        if block and block_bytes + item.size > config.benchmark_block_bytes:
            yield _PhraseIndex(block, config.window)
            block, block_bytes = [], 0
        block.append(item)
        block_bytes += item.size
    yield _PhraseIndex(block, config.window)


def _with_findings(
    docs: DataFrame, benchmark: DataFrame, config: PhraseSearchConfig, output_col: str
) -> DataFrame:
    for block_idx, phrases in enumerate(_iter_benchmark_blocks(benchmark, config)):
        search_fn = partial(
            _search_shard,
            broadcast_by_value(docs.sparkSession, phrases),
            config.sample_every,
        )
        findings = make_text_udf(search_fn, _FINDINGS_SCHEMA, config.shard_bytes)(
            doc_text()
        )
        if block_idx == 0:
            docs = docs.withColumn(output_col, findings)
        else:
            combined_df = checkpoint(docs).withColumn(
                output_col, array(output_col, findings)
            )
            docs = combined_df.withColumn(output_col, _merge_findings(col(output_col)))
    return docs


def _search_shard(block: Broadcast, sample_every: int, texts: pa.Array) -> pa.Array:
    phrases: _PhraseIndex = block.value
    words = TokenizedTexts(texts, ALPHANUMERIC_TABLE, lower=True)
    encoded = words.values().dictionary_encode()
    shard = np.insert(
        encoded.indices.to_numpy() + _SEPARATOR + 1, words.bounds[1:], _SEPARATOR
    )
    index = FmIndex(shard, sample_every)

    shard_word_ids = (
        pc.index_in(phrases.vocabulary, encoded.dictionary).fill_null(-1).to_numpy()
    )
    symbols = shard_word_ids[phrases.words] + _SEPARATOR + 1
    oov_cumsum = np.concatenate([[0], np.cumsum(symbols == _SEPARATOR)])
    candidates = np.flatnonzero(
        oov_cumsum[phrases.starts] == oov_cumsum[phrases.starts + phrases.lengths]
    )
    first_rows, row_counts = index.search(
        symbols, phrases.starts[candidates], phrases.lengths[candidates]
    )

    # Deduplicate matches: a phrase shared by several items has one row range, so locate it once.
    matched_phrases = candidates[row_counts > 0]
    matches, phrase_to_match = np.unique(
        np.stack(
            [
                first_rows[row_counts > 0],
                row_counts[row_counts > 0],
                phrases.lengths[matched_phrases],
            ],
            axis=1,
        ),
        axis=0,
        return_inverse=True,
    )
    first_rows, row_counts, lengths = matches.T
    positions = index.locate(concat_ranges(first_rows, row_counts))
    match_idx = np.repeat(np.arange(len(matches)), row_counts)
    text_starts = words.bounds + np.arange(len(texts) + 1)
    text_idx = np.searchsorted(text_starts, positions, "right") - 1

    items_by_match = group_into_sets(
        phrase_to_match, phrases.items[matched_phrases], len(matches)
    )
    matches_by_text = group_into_sets(text_idx, match_idx, len(texts))
    items = items_by_match.take(matches_by_text.values)
    item_text_idx = pc.list_parent_indices(matches_by_text).take(
        pc.list_parent_indices(items)
    )
    items = group_into_sets(
        item_text_idx.to_numpy(), items.flatten().to_numpy(), len(texts)
    )
    return records(
        n_words=words.counts,
        spans=find_covered_spans(words, positions - text_idx, lengths[match_idx]),
        item_ids=pa.ListArray.from_arrays(
            items.offsets, phrases.item_ids.take(items.values)
        ),
    )


def _merge_findings(findings: Column) -> Column:
    """Merge an array of per-block findings into a single struct."""
    return struct(
        findings[0]["n_words"].alias("n_words"),
        merge_spans(flatten(findings["spans"])).alias("spans"),
        flatten(findings["item_ids"]).alias("item_ids"),
    )
