"""Toxicity scoring with a factorization machine over hashed terms.

A text's terms are its words and their stems (short byte prefixes shared by inflected forms). A stem
shared by several distinct words in the text adds another term. In addition to per-term weights, the
model learns pairwise interactions that a linear model cannot express, such as a slur co-occurring
with the name of a group. Vocabulary size is also a feature, because a long text contains a few
suspicious stems by chance, while a single one is a strong signal in a short text.

Spark hashes the labelled documents and tests each term for association with the label, individually
and in pairs. The model is fitted on the significant terms of a bounded sample, then scores full
texts without a shuffle.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    from_json,
    lit,
    log,
    when,
    xxhash64,
)

from riskfold.functions.hashing import uniform_draw
from riskfold.llm.corpus import (
    doc_id,
    doc_text,
    select_id_and_text,
    store,
    make_text_udf,
)
from riskfold.llm.factorization import (
    FactorizationMachine,
    FeatureSets,
    FactorizationMachineLearner,
)
from riskfold.llm.text import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    records,
    group_into_sets,
    window_hashes,
)
from riskfold.llm.word_classes import pack, unpack

DEFAULT_TOXICITY_THRESHOLD = 0.7

_STEM_BYTES = (4, 5, 6, 7)
_TERM_BITS = 30
_SIGNATURE_WORDS = 5
_BANDS, _BAND_HASHES = 8, 8
_NEAR_DUPLICATE_SIMILARITY = 0.7
_RATE_SCALE = 2**40
_TERM_SHARDS = 64

# Smaller term ids encode vocabulary size: a text with at least 2**k distinct words has the first k.
_FIRST_HASH = 32


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine and the term hash for each of its features."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Null and empty texts use only the bias."""
        return make_text_udf(self._score, "double")(text)

    def _score(self, texts: pa.Array) -> pa.Array:
        row_indices, terms = _extract_terms(
            TokenizedTexts(texts, ALPHANUMERIC_TABLE, lower=True)
        )
        feature_indices = _to_feature_indices(
            self.terms, row_indices, pa.array(terms), len(texts)
        )
        return pa.array(self.machine.probabilities(_to_feature_sets(feature_indices)))


@dataclass(frozen=True)
class ToxicityLearner:
    """Training configuration for a :class:`ToxicityModel`.

    Up to ``max_examples`` labelled documents are sampled by a hash of their ids. Every term that is
    significantly associated with the label, individually or in a pair, becomes a feature. The top
    ``min_terms`` terms by strength of association are always included.
    """

    max_examples: int = 50_000
    min_terms: int = 16
    machine: FactorizationMachineLearner = FactorizationMachineLearner()

    def fit(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Fit a model on the documents that have a ``doc_id`` and a 0/1 ``toxic`` in ``labels``.

        Null labels and ids are ignored, and an id with conflicting labels is treated as toxic.
        Near-duplicates with the same label count once, so that a heavily duplicated text cannot
        inflate the significance of its words.
        """
        examples = _deduplicate_examples(
            store(self._examples(docs, labels), "examples")
        )
        num_rows, num_toxic = examples.agg(
            count("*"), count_if(col("toxic") == 1)
        ).first()
        terms, significant_terms, num_tested = self._single_terms(
            examples, num_rows, num_toxic
        )
        model = self._fitted(examples, terms)
        if not (0 < num_toxic < num_rows and num_tested):
            return model

        # Terms that are only predictive as a pair show up in toxic rows with no significant term.
        # They must occur in at least this many such rows to be distinguishable from the base rate.
        candidate_terms = _find_candidate_terms(
            examples,
            significant_terms,
            max(math.log(num_tested, num_rows / num_toxic), 2),
        )
        anchors = np.union1d(terms, candidate_terms)
        interaction_terms = _find_interaction_terms(
            examples, model, anchors[anchors >= _FIRST_HASH], num_tested
        )
        return (
            self._fitted(examples, np.union1d(terms, interaction_terms))
            if len(interaction_terms)
            else model
        )

    def _fitted(self, examples: DataFrame, terms: np.ndarray) -> ToxicityModel:
        @arrow_udf("array<int>")
        def encode_features(term_lists: pa.Array) -> pa.Array:
            row_indices = pc.list_parent_indices(term_lists).to_numpy()
            return _to_feature_indices(
                terms, row_indices, term_lists.flatten(), len(term_lists)
            )

        table = examples.select(
            "signature", "toxic", encode_features("terms").alias("features")
        ).toArrow()
        table = table.sort_by([("signature", "ascending"), ("toxic", "ascending")])
        feature_sets = _to_feature_sets(table["features"].combine_chunks())
        return ToxicityModel(
            terms, self.machine.fit(feature_sets, table["toxic"].to_numpy(), len(terms))
        )

    def _examples(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Sample ``signature, toxic, sketch, terms`` rows, deduplicated by sketch and label."""
        valid_labels = labels.select(
            doc_id().alias("doc_id"), col("toxic").cast("int")
        ).dropna()
        valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        # Prefilter so the task applying the limit gets only about twice the sample size,
        # regardless of the number of labels.
        sample_key = uniform_draw(self.machine.seed, "doc_id")
        prefiltered = valid_labels.filter(
            sample_key * valid_labels.count() < 2 * self.max_examples
        )
        sampled_labels = prefiltered.orderBy(sample_key, "doc_id").limit(
            self.max_examples
        )
        featurize = make_text_udf(
            _extract_terms_and_minhashes, "sketch binary, terms array<int>"
        )
        return (
            select_id_and_text(docs)
            .join(broadcast(sampled_labels), "doc_id")
            .select("toxic", featurize("text").alias("text"))
            .groupBy("text.sketch", "toxic")
            .agg(F.min("text.terms").alias("terms"))
            .withColumn("signature", xxhash64("sketch", "toxic"))
        )

    def _single_terms(
        self, examples: DataFrame, num_rows: int, num_toxic: int
    ) -> tuple:
        """Return the initial terms (including size terms), significant terms and number tested."""
        term_counts = store(_count_terms(examples).filter("rows > 1"), "terms")
        is_size_term = col("term") < _FIRST_HASH
        num_size_terms, num_tested = term_counts.agg(
            count_if(is_size_term), count_if(~is_size_term)
        ).first()
        term_scores = term_counts.filter(~is_size_term).select(
            "term", _g_statistic(num_rows, num_toxic).alias("evidence")
        )
        # Under the null hypothesis, fewer than sqrt(num_tested) terms are expected to reach this.
        critical_value = math.log(max(num_tested, 1))
        significant_terms = _collect_terms(
            term_scores.filter(col("evidence") > critical_value)
        )
        selected_terms = significant_terms
        if len(significant_terms) < self.min_terms:
            selected_terms = _collect_terms(
                term_scores.orderBy(desc("evidence"), "term").limit(self.min_terms)
            )
        return (
            np.append(np.arange(num_size_terms), selected_terms),
            significant_terms,
            num_tested,
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_TOXICITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id, score, predicted`` for each input row. Scores depend only on the text."""
    scored = docs.select(
        doc_id().alias("doc_id"), model.score(doc_text()).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold, preserving all columns."""
    return docs.filter(model.score(doc_text()) < threshold)


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates of retained examples with the same label, using MinHash LSH."""
    table = (
        examples.select("signature", "toxic", "sketch").toArrow().sort_by("signature")
    )
    sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), "<u2")
    sketches = sketches.reshape(-1, _BANDS, _BAND_HASHES)
    lsh_index = defaultdict(list)
    is_duplicate = np.zeros(len(table), np.bool_)
    for row_idx, (label, sketch) in enumerate(
        zip(table["toxic"].to_pylist(), sketches)
    ):
        buckets = [
            lsh_index[bytes([label, band_idx]) + band.tobytes()]
            for band_idx, band in enumerate(sketch)
        ]
        similarities = (sketches[list(set().union(*buckets))] == sketch).mean(
            axis=(1, 2)
        )
        is_duplicate[row_idx] = (similarities >= _NEAR_DUPLICATE_SIMILARITY).any()
        if not is_duplicate[row_idx]:
            for bucket in buckets:
                bucket.append(row_idx)
    duplicates = pa.table({"signature": table["signature"].to_numpy()[is_duplicate]})
    duplicates = examples.sparkSession.createDataFrame(duplicates)
    return examples.drop("sketch").join(broadcast(duplicates), "signature", "left_anti")


def _count_terms(examples: DataFrame) -> DataFrame:
    """Count each term's ``rows``, ``toxic`` rows and ``expected`` toxic rows given vocabulary size.

    Long texts are more likely to contain any term. If toxicity correlates with length, comparing
    against the overall base rate would make every common term look significant.
    """
    with_size = examples.withColumn(
        "size", F.size(F.filter("terms", lambda term: term < _FIRST_HASH))
    )
    # One rate per size bucket. Fixed-point rates make sums order-independent, so ties are stable.
    rates = with_size.groupBy("size").agg(
        floor(avg("toxic") * _RATE_SCALE).alias("rate")
    )
    occurrences = with_size.join(broadcast(rates), "size").withColumn(
        "term", explode("terms")
    )
    return occurrences.groupBy("term").agg(
        count("*").alias("rows"),
        F.sum("toxic").alias("toxic"),
        (F.sum("rate") / _RATE_SCALE).alias("expected"),
    )


def _g_statistic(total_rows: int, total_toxic: int) -> Column:
    """Compute the G statistic for the 2x2 contingency table of term presence and label."""

    def contingency_cells(toxic: Column) -> list[Column]:
        clean = col("rows") - toxic
        return [toxic, clean, total_toxic - toxic, total_rows - total_toxic - clean]

    return 2 * sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0.0)
        for observed, expected in zip(
            contingency_cells(col("toxic")), contingency_cells(col("expected"))
        )
    )


def _collect_terms(df: DataFrame) -> np.ndarray:
    return np.unique(df.select("term").toArrow()["term"].to_numpy())


def _find_candidate_terms(
    examples: DataFrame, significant_terms: np.ndarray, min_rows: float
) -> np.ndarray:
    """Find terms that occur in at least ``min_rows`` toxic rows containing no significant term."""
    significant_array = from_json(lit(str(significant_terms.tolist())), "array<int>")
    unexplained = examples.filter(
        (col("toxic") == 1) & ~arrays_overlap("terms", significant_array)
    )
    counts = unexplained.select(explode("terms").alias("term")).groupBy("term").count()
    return _collect_terms(counts.filter(col("count") >= min_rows))


def _find_interaction_terms(
    examples: DataFrame, model: ToxicityModel, anchors: np.ndarray, num_tested: int
) -> np.ndarray:
    """Return both terms of each (anchor, new term) pair whose rows ``model`` mispredicts."""
    # Under the null hypothesis, fewer than one pair is expected to reach this.
    critical_value = 2 * math.log(max(len(anchors), 1) * num_tested)
    shards = examples.mapInArrow(
        lambda batches: map(partial(_shard_by_term, model, anchors), batches),
        "shard int, toxic binary, rates binary, counts binary, terms binary, anchored binary",
    )

    def evaluate_shard(shard: pa.Table) -> pa.Table:
        return pa.table(
            {
                "term": pa.array(
                    _find_significant_pairs(shard, model.terms, critical_value),
                    pa.int32(),
                )
            }
        )

    shards = shards.repartition(
        examples.sparkSession.sparkContext.defaultParallelism, "shard"
    )
    return _collect_terms(
        shards.groupBy("shard").applyInArrow(evaluate_shard, "term int")
    )


def _shard_by_term(
    model: ToxicityModel, anchors: np.ndarray, examples: pa.RecordBatch
) -> pa.RecordBatch:
    """Shard a batch by term hash, replicating its labels, predictions and anchors to each shard."""
    terms = examples["terms"].flatten().to_numpy()
    num_rows = len(examples)
    row_indices = np.repeat(np.arange(num_rows), examples["terms"].value_lengths())
    is_size_term = terms < _FIRST_HASH
    is_anchor = np.isin(terms, anchors)
    shard_ids = np.where(is_size_term, -1, terms % _TERM_SHARDS).astype(np.int8)
    indices_by_shard = [
        np.flatnonzero(shard_ids == shard) for shard in range(_TERM_SHARDS)
    ]
    feature_sets = _to_feature_sets(
        _to_feature_indices(model.terms, row_indices, pa.array(terms), num_rows)
    )
    columns = {
        "toxic": [examples["toxic"].to_numpy()] * _TERM_SHARDS,
        "rates": [model.machine.probabilities(feature_sets) * _RATE_SCALE]
        * _TERM_SHARDS,
        "counts": [
            np.bincount(row_indices[indices], minlength=num_rows)
            for indices in indices_by_shard
        ],
        "terms": [terms[indices] for indices in indices_by_shard],
        "anchored": [np.append(terms[is_anchor], row_indices[is_anchor])]
        * _TERM_SHARDS,
    }
    packed = {name: [*map(pack, values)] for name, values in columns.items()}
    return pa.record_batch({"shard": np.arange(_TERM_SHARDS, dtype=np.int32), **packed})


def _find_significant_pairs(
    shard: pa.Table, model_terms: np.ndarray, critical_value: float
) -> list[int]:
    """Run the G-test of :func:`_g_statistic` on a shard's terms within each anchor's rows."""
    *columns, anchor_batches = (
        [*map(unpack, column.to_pylist())] for column in shard.columns[1:]
    )
    toxic, rates, counts, terms = map(np.concatenate, columns)
    batch_offsets = sizes_to_offsets([*map(len, columns[0])])
    anchors, row_indices = np.hstack(
        [
            batch.reshape(2, -1) + [[0], [offset]]
            for batch, offset in zip(anchor_batches, batch_offsets)
        ]
    )
    terms, term_indices = np.unique(terms, return_inverse=True)
    feature_sets = FeatureSets(term_indices, sizes_to_offsets(counts))
    order = np.argsort(anchors)
    pair_terms = set()
    is_new_term = ~np.isin(terms, model_terms)
    anchors, starts = np.unique(anchors[order], return_index=True)
    for anchor, rows in zip(anchors.tolist(), np.split(row_indices[order], starts[1:])):
        anchor_sets = feature_sets.take(rows)
        cooccurrences = np.bincount(anchor_sets.features, minlength=len(terms))
        candidates = np.flatnonzero((cooccurrences > 1) & is_new_term)
        contingency_tables = []
        for row_weights in (toxic[rows], rates[rows] / _RATE_SCALE):
            toxic_with_term = np.bincount(
                anchor_sets.features, np.repeat(row_weights, counts[rows])
            )[candidates]
            clean_with_term = cooccurrences[candidates] - toxic_with_term
            toxic_without_term = row_weights.sum() - toxic_with_term
            contingency_tables.append(
                np.maximum(
                    [
                        toxic_with_term,
                        clean_with_term,
                        toxic_without_term,
                        len(rows) - cooccurrences[candidates] - toxic_without_term,
                    ],
                    1e-9,
                )
            )
        observed, expected = contingency_tables
        interacting_terms = terms[
            candidates[
                2 * (observed * np.log(observed / expected)).sum(axis=0)
                > critical_value
            ]
        ]
        if len(interacting_terms):
            pair_terms |= {anchor, *interacting_terms.tolist()}
    return list(pair_terms)


def _extract_terms(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and term ids for all words, stems, shared stems and size buckets."""
    encoded = words.values().dictionary_encode()
    distinct_words = group_into_sets(
        words.owners(), encoded.indices.to_numpy(), len(words.counts)
    )
    row_indices = pc.list_parent_indices(distinct_words).to_numpy()
    vocab_indices = distinct_words.values.to_numpy()
    vocabulary = TokenizedTexts(encoded.dictionary)
    word_lengths = (vocabulary.ends - vocabulary.starts)[vocab_indices]

    def pack_row_terms(hashes: np.ndarray) -> np.ndarray:
        terms = np.maximum(hashes >> 64 - _TERM_BITS, _FIRST_HASH)
        return row_indices << 32 | terms.astype(np.int64)[vocab_indices]

    stems = [
        pack_row_terms(mix64(vocabulary.hashes(size)))[word_lengths > size]
        for size in _STEM_BYTES
    ]
    stems = np.sort(np.concatenate(stems))
    shared_stems = stems[1:][stems[1:] == stems[:-1]] | 1 << _TERM_BITS
    log_vocab_sizes = np.log2(np.maximum(distinct_words.value_lengths(), 1)).astype(
        np.int64
    )
    size_terms = concat_ranges(np.arange(len(log_vocab_sizes)) << 32, log_vocab_sizes)
    terms = np.concatenate(
        [pack_row_terms(vocabulary.hashes()), stems, shared_stems, size_terms]
    )
    return terms >> 32, terms.astype(np.int32)


def _extract_terms_and_minhashes(texts: pa.Array) -> pa.Array:
    """Return each text's distinct terms and a MinHash sketch (low bits) of its word shingles."""
    words = TokenizedTexts(texts, ALPHANUMERIC_TABLE, lower=True)
    hashes = words.hashes()
    starts = words.window_starts(_SIGNATURE_WORDS)
    shingles = window_hashes(hashes, _SIGNATURE_WORDS)[starts]
    hash_sums = np.zeros(len(texts), np.uint64)
    rows_with_shingles, shingle_offsets = np.unique(
        words.owners()[starts], return_index=True
    )
    # Fall back to the sum of word hashes for texts too short to have a shingle.
    np.add.at(hash_sums, words.owners(), hashes)
    multipliers = mix64(np.arange(_BANDS * _BAND_HASHES, dtype=np.uint64)) | 1
    minhashes = hash_sums[:, None] * multipliers
    for hash_idx, multiplier in enumerate(multipliers):
        minhashes[rows_with_shingles, hash_idx] = np.minimum.reduceat(
            shingles * multiplier, shingle_offsets
        )
    sketches = pa.array(
        [row.tobytes() for row in mix64(minhashes).astype("<u2")], pa.binary()
    )
    return records(
        sketch=sketches, terms=group_into_sets(*_extract_terms(words), len(texts))
    )


def _to_feature_indices(
    vocabulary: np.ndarray, row_indices: np.ndarray, terms: pa.Array, num_rows: int
) -> pa.Array:
    """Map each row's distinct terms to their indices in ``vocabulary``, dropping unknown terms."""
    indices = (
        pc.index_in(terms, pa.array(vocabulary, pa.int32())).fill_null(-1).to_numpy()
    )
    return group_into_sets(row_indices[indices >= 0], indices[indices >= 0], num_rows)


def _to_feature_sets(feature_lists: pa.Array) -> FeatureSets:
    return FeatureSets(
        feature_lists.flatten().to_numpy(),
        sizes_to_offsets(feature_lists.value_lengths().to_numpy()),
    )
