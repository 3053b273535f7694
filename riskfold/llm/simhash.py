"""Near-duplicate detection with SimHash, using pigeonhole blocking to avoid all-pairs comparison.

Two fingerprints that differ in at most d bits must agree on at least one of d + 1 disjoint bit
blocks. Distinct fingerprints are therefore bucketed by each block, and Hamming distances are
verified within each bucket. Oversized buckets are split recursively on the bits not yet used as
the bucket key. This loses no matches and bounds how many fingerprints a task compares at once.

Each bucket emits just enough edges to connect its similar fingerprints, rather than every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    size,
    struct,
    xxhash64,
)

from riskfold.llm.components import (
    EDGE_SCHEMA,
    EDGES_PER_TASK,
    connected_components,
    union_components,
)
from riskfold.llm.corpus import (
    ROW_KEY,
    doc_id,
    doc_text,
    filter_by_row_keys,
    row_key,
    store,
    make_text_udf,
)
from riskfold.llm.text import (
    TokenizedTexts,
    sizes_to_offsets,
    concat_ranges,
    slice_by_size,
)
from riskfold.operators.joins import skew_aware_left_join

_FINGERPRINT_BITS = 64
_COMPARISON_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHash:
    """Settings for fingerprinting and matching texts.

    Words are runs of non-whitespace characters with A-Z lowercased. Each shingle of
    ``shingle_words`` words, or all words of a shorter text, is joined with spaces and hashed with
    XXH64. A fingerprint bit is set if more than half of the shingle hashes have it set, so a text
    with no words has fingerprint 0.

    ``bucket_limit`` and ``links_per_task`` only affect performance, not results.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    bucket_limit: int = 2048
    links_per_task: int = EDGES_PER_TASK

    def __post_init__(self) -> None:
        if self.bucket_limit < 2**self.max_distance:
            raise ValueError(
                "Buckets cannot be split below 2 ** max_distance fingerprints."
            )

    def fingerprint(self, text: Column) -> Column:
        """Compute the 64-bit fingerprint of ``text`` as a bigint."""
        return make_text_udf(
            partial(_fingerprints, self.shingle_words, self.seed), "long"
        )(text)


def find_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, group_size`` for each input row.

    ``component_id`` is the minimum id in the connected component of similar fingerprints, and is
    null only if every id in the component is null. Null and empty texts are duplicates of each
    other. Duplicate rows each count toward ``group_size`` and get the same result.
    """
    members = _assign_components(docs, simhash)
    groups = members.groupBy("component").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("size")
    )
    groups = store(groups.filter("size > 1"), "groups")
    return skew_aware_left_join(members, groups, "component", "doc_id", groups).select(
        "doc_id",
        "fingerprint",
        coalesce("first_id", "doc_id").alias("component_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing one with the minimum id."""
    groups = _assign_components(docs, simhash).groupBy("component")
    canonical_keys = groups.agg(F.min(struct(*ROW_KEY)).alias("first")).select(
        "first.*"
    )
    return filter_by_row_keys(docs, canonical_keys)


def find_similarity_edges(
    fingerprints: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return ``left, right`` edges that connect transitively similar ``fingerprint`` values."""
    # "free" is a mask of the bits in which the members of a bucket may still differ.
    pending = fingerprints.select(
        "fingerprint", lit(-1).cast("long").alias("free")
    ).distinct()
    bucket_key = ["free", "shared"]
    verify = partial(_verify_candidates, simhash.max_distance)
    masks, edge_dfs = [-1], []
    while masks:
        entries = pending.select(
            "fingerprint",
            explode(_remaining_bit_masks(masks, simhash.max_distance)).alias("free"),
        )
        entries = store(entries, "blocks").withColumn(
            "shared", expr("fingerprint & ~free")
        )
        bucket_sizes = entries.groupBy(bucket_key).count()
        oversized = store(
            bucket_sizes.filter(col("count") > simhash.bucket_limit), "crowded"
        )
        masks = [row.free for row in oversized.select("free").distinct().collect()]
        pending = entries.join(oversized, bucket_key, "left_semi")
        small_buckets = entries.join(oversized, bucket_key, "left_anti").groupBy(
            bucket_key
        )
        members = small_buckets.agg(
            collect_list("fingerprint").alias("members")
        ).select("members")
        edge_dfs.append(
            members.filter(size("members") > 1).mapInArrow(verify, EDGE_SCHEMA)
        )
    return reduce(DataFrame.union, edge_dfs)


def _assign_components(docs: DataFrame, simhash: SimHash) -> DataFrame:
    """Return each row's id, row key, fingerprint and connected ``component`` label."""
    fingerprint = simhash.fingerprint(doc_text()).alias("fingerprint")
    fingerprints = store(
        docs.select(doc_id().alias("doc_id"), *row_key(), fingerprint), "fingerprints"
    )
    # xxhash64 is a bijection on bigints, so it randomizes the node order without collisions.
    edges = find_similarity_edges(fingerprints, simhash).select(
        xxhash64("left"), xxhash64("right")
    )
    components = connected_components(
        edges.toDF("left", "right"), simhash.links_per_task
    )
    nodes = fingerprints.withColumn("node", xxhash64("fingerprint"))
    node_counts = nodes.groupBy("node").agg(count("*").alias("size"))
    members = skew_aware_left_join(nodes, components, "node", "doc_id", node_counts)
    return members.withColumn("component", coalesce("component", "node"))


def _remaining_bit_masks(masks: list[int], max_distance: int) -> Column:
    """Split a row's ``free`` mask into blocks and return the mask left after clearing each one.

    ``free`` must be one of ``masks``.
    """
    num_blocks, entries = max_distance + 1, []
    for mask in masks:
        bits = [
            bit
            for bit in np.left_shift(1, np.arange(_FINGERPRINT_BITS)).tolist()
            if mask & bit
        ]
        remaining = (
            f"{mask - sum(bits[block::num_blocks])}L" for block in range(num_blocks)
        )
        entries.append(f"{mask}L, array({', '.join(remaining)})")
    return expr(f"map({', '.join(entries)})")[col("free")]


def _fingerprints(shingle_words: int, seed: int, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts, lower=True)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    sizes = np.repeat(np.minimum(words.counts, shingle_words), shingle_counts)
    tokens = words.values().take(
        concat_ranges(concat_ranges(words.bounds[:-1], shingle_counts), sizes)
    )
    space = pa.scalar(b" ", tokens.type)
    shingles = pc.binary_join(
        pa.LargeListArray.from_arrays(sizes_to_offsets(sizes), tokens), space
    )
    digests = map(
        xxhash.xxh64_intdigest, shingles.to_numpy(zero_copy_only=False), repeat(seed)
    )
    hashes = np.fromiter(digests, np.uint64, len(shingles)).view(np.int64)

    non_empty = np.flatnonzero(shingle_counts)
    offsets = sizes_to_offsets(shingle_counts)[non_empty]
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(_FINGERPRINT_BITS):
        votes = np.add.reduceat(hashes >> bit & 1, offsets)
        fingerprints[non_empty] |= (2 * votes > shingle_counts[non_empty]).astype(
            np.int64
        ) << bit
    return pa.array(fingerprints)


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify Hamming distances in each bucket and link each member to its component's root."""
    for batch in batches:
        bucket_sizes = pc.list_value_length(batch["members"]).to_numpy()
        for chunk in slice_by_size(bucket_sizes, _COMPARISON_BATCH_SIZE):
            fingerprints = batch["members"][chunk].flatten().to_numpy()
            sizes = bucket_sizes[chunk]
            bits = fingerprints.view(np.uint64)
            bucket_ends = np.repeat(np.cumsum(sizes), sizes)
            labels = np.arange(len(fingerprints))
            left = np.arange(len(fingerprints))
            for offset in range(1, sizes.max(initial=0)):
                left = left[left + offset < bucket_ends[left]]
                similar = left[
                    np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
                ]
                labels = union_components(labels, similar, similar + offset)
            non_roots = np.flatnonzero(labels != np.arange(len(fingerprints)))
            yield pa.record_batch(
                {
                    "left": fingerprints[labels[non_roots]],
                    "right": fingerprints[non_roots],
                }
            )
