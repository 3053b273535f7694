"""Exact deduplication using Patricia tries to select a canonical id for each distinct text.

Texts are compared after collapsing each run of whitespace to a single space. They are partitioned
by length and content hash, and each task inserts their full bytes into a trie whose terminal nodes
store the smallest id. Duplicates are combined map-side before the shuffle, so each text is sent to
its partition only once per map-side trie, however many duplicates it has.

A trie that exceeds its memory limit spills whole subtrees to a table in shared storage. The
spilled entries are repartitioned and processed in a later round.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    lower,
    sha2,
    unhex,
    xxhash64,
)

from riskfold.llm.corpus import (
    doc_id,
    doc_text,
    filter_by_row_keys,
    row_key,
    collapse_whitespace,
    store,
)
from riskfold.llm.patricia import Entry, PatriciaTrie
from riskfold.llm.text import SLICE_BYTES, slice_by_bytes
from riskfold.operators.joins import skew_aware_left_join

MAX_TRIE_BYTES = 64 << 20

# Each trie key is a (content hash, length) header followed by the text bytes.
_KEY_HEADER_FORMAT = ">qi"
_ENTRY_SCHEMA = "hash long, length int, content binary, keep_id long, group_size long, digest binary"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "hash": pa.int64(),
        "length": pa.int32(),
        "content": pa.binary(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "digest": pa.binary(),
    }
)


def find_exact_duplicates(
    docs: DataFrame, trie_bytes: int = MAX_TRIE_BYTES
) -> DataFrame:
    """Assign each document to its group of exact duplicates.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the smallest id among equal texts, and null texts are treated as empty. A null
    id is canonical only if its group has no non-null id. Repeated rows each count towards
    ``group_size`` and get the same result.
    """
    return _with_canonical_ids(docs, trie_bytes).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, trie_bytes: int = MAX_TRIE_BYTES
) -> DataFrame:
    """Return exactly one canonical row per distinct text, even if that row is repeated."""
    return filter_by_row_keys(
        docs, _with_canonical_ids(docs, trie_bytes).filter("kept")
    )


def _with_canonical_ids(docs: DataFrame, trie_bytes: int) -> DataFrame:
    """Add each row's canonical id by joining on SHA-256 to a lookup of duplicated texts only."""
    content = collapse_whitespace(doc_text()).cast("binary")
    canonical_df = _select_canonical_ids(
        docs.select(content.alias("content"), doc_id().alias("id")), trie_bytes
    )
    digests_df = docs.select(
        doc_id().alias("doc_id"), unhex(sha2(content, 256)).alias("digest"), *row_key()
    )
    group_sizes_df = canonical_df.select("digest", col("group_size").alias("size"))
    return (
        skew_aware_left_join(
            digests_df, canonical_df, "digest", "doc_id", group_sizes_df
        )
        .withColumn("keep_id", coalesce("keep_id", "doc_id"))
        .withColumn("kept", col("keep_id").eqNullSafe(col("doc_id")))
        .fillna({"group_size": 1})
    )


def _select_canonical_ids(contents_df: DataFrame, trie_bytes: int) -> DataFrame:
    """Return ``digest, keep_id, group_size`` for each text that occurs in more than one row."""
    pending_df = contents_df.select(
        xxhash64("content").alias("hash"),
        F.length("content").alias("length"),
        "content",
        col("id").alias("keep_id"),
        lit(1).alias("group_size"),
    ).mapInArrow(partial(_partial_deduplicate, trie_bytes), _ENTRY_SCHEMA)
    completed_dfs = []
    for round_idx in count():
        partitioned_df = pending_df.repartition(
            xxhash64(lit(round_idx), "length", "hash")
        )
        entries_df = store(
            partitioned_df.mapInArrow(
                partial(_final_deduplicate, trie_bytes), _ENTRY_SCHEMA
            ),
            "owners",
        )
        completed_dfs.append(entries_df.filter(isnotnull("digest")))
        pending_df = entries_df.filter(isnull("digest"))
        if pending_df.isEmpty():
            return reduce(DataFrame.union, completed_dfs).select(
                "digest", "keep_id", "group_size"
            )


def _partial_deduplicate(
    trie_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Combine duplicates within an input partition, flushing the trie whenever it is full."""
    trie = PatriciaTrie()
    for entry in _deserialize_entries(batches):
        trie.insert(*entry)
        if trie.weight > trie_bytes:
            yield from _serialize_entries(trie.entries())
            trie = PatriciaTrie()
    yield from _serialize_entries(trie.entries())


def _final_deduplicate(
    trie_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's spilled entries, then the canonical entries of its duplicated texts."""
    trie = PatriciaTrie()

    def insert_and_spill() -> Iterator[Entry]:
        for entry in _deserialize_entries(batches):
            if not trie.insert(*entry):
                yield entry
            while trie.weight > trie_bytes and trie.keys > 1:
                yield from trie.spill()

    yield from _serialize_entries(insert_and_spill())
    duplicates = (
        (key, keep_id, group_size)
        for key, keep_id, group_size in trie.entries()
        if group_size > 1
    )
    yield from _serialize_entries(duplicates, final=True)


def _deserialize_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Entry]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["content"]):
            for row in batch[row_slice].to_pylist():
                key = (
                    struct.pack(_KEY_HEADER_FORMAT, row["hash"], row["length"])
                    + row["content"]
                )
                yield key, row["keep_id"], row["group_size"]


def _serialize_entries(
    entries: Iterable[Entry], final: bool = False
) -> Iterator[pa.RecordBatch]:
    """Convert entries to record batches. If ``final``, emit the digest instead of the text."""
    rows, batch_bytes = [], 0
    for key, keep_id, group_size in entries:
        content_hash, length = struct.unpack_from(_KEY_HEADER_FORMAT, key)
        content = key[struct.calcsize(_KEY_HEADER_FORMAT) :]
        row = {
            "hash": content_hash,
            "length": length,
            "keep_id": keep_id,
            "group_size": group_size,
        }
        row |= (
            {"digest": hashlib.sha256(content).digest()}
            if final
            else {"content": content}
        )
        rows.append(row)
        batch_bytes += len(key)
        if batch_bytes > SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _ENTRY_ARROW_SCHEMA)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _ENTRY_ARROW_SCHEMA)
