"""Text scoring with a Brown class-based bigram model trained on the corpus itself.

A text is tokenized into words (runs of non-whitespace characters, with A-Z lowercased) followed by
one end token. A token's probability is P(class | previous class) * P(token | class). Classes are
assigned by exchange clustering. Words seen more than once are clustered individually by context.
Singletons are clustered by suffix, which also determines the class of out-of-vocabulary words with
that suffix.

Word counts are exact. The vocabulary grows with the corpus, so it is kept as a DataFrame. A
size-limited lexicon of the most frequent words is broadcast and only the remaining words are joined
to the vocabulary, so hot keys never skew the join. Very long words, such as a URL in the footer of
many pages, are keyed by their SHA-256 so that they also fit in the lexicon.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    xxhash64,
)

from riskfold.llm.corpus import (
    doc_text,
    select_id_and_text,
    map_slices,
    broadcast_by_value,
    store,
)
from riskfold.llm.text import (
    TokenizedTexts,
    sizes_to_offsets,
    flatten_binary_array,
    mix64,
)
from riskfold.llm.word_classes import (
    BIGRAM_BLOCK_SCHEMA,
    BOUNDARY_ID,
    count_bigrams_by_block,
    run_exchange_clustering,
    pack,
    unpack,
)

# Additive smoothing: added to every token count and used as the count of the unknown word.
PSEUDO_COUNT = 0.5

_MAX_UNHASHED_WORD_BYTES = 64
_SLICE_BYTES = 4 << 20
_SLICES_PER_BIGRAM_BATCH = 3
_GROUPS_PER_SUFFIX = 64
_MIN_BLOCKS = 512
_TOKENS_PER_BLOCK = 1 << 21
_WORD_COUNT_SCHEMA = "word binary, ending int, count long"
_ENCODED_SCHEMA = "doc_ids array<long>, sizes binary, places binary, endings binary, unlisted array<binary>"
_SCORE_STATS_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, log_counts double, log_steps double"
)


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words, with their counts and clustering unit ids."""

    words: pa.Array
    counts: np.ndarray
    units: np.ndarray
    endings: int


@dataclass(frozen=True)
class ClassBigramModel:
    """A fitted class-based bigram model.

    ``vocabulary`` holds each ``word`` with its ``count`` and ``unit``, an index into ``class_of``.
    Units are ordered as the boundary, the hashed suffix buckets, then one per non-singleton word.
    ``transitions[a, b]`` is the probability of class b after class a, and ``masses`` holds the
    total smoothed count of each class.
    """

    vocabulary: DataFrame
    lexicon: Lexicon
    class_of: np.ndarray
    transitions: np.ndarray
    masses: np.ndarray
    documents: int
    tokens: int
    distinct_tokens: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Compute the log probability and perplexity of each document.

        Returns one row per input row: ``doc_id, n_tokens, n_known, base_score, score, perplexity``.

        ``score`` is the text's log10 probability, and ``base_score`` is its log10 probability under
        a smoothed unigram model. A null or empty text consists of only the end token. Rows are
        scored independently, even if their ids are null or duplicated.
        """
        lexicon = broadcast_by_value(docs.sparkSession, self.lexicon)
        class_of = broadcast_by_value(docs.sparkSession, self.class_of)
        stats_fn = partial(
            _compute_score_stats,
            lexicon,
            class_of,
            np.log10(self.transitions / self.masses),
        )
        stats_df = _encode_documents(docs, lexicon, self.vocabulary).mapInArrow(
            stats_fn, _SCORE_STATS_SCHEMA
        )
        stats_df = store(stats_df, "tallies")

        log_counts = col("log_counts") + math.log10(self.documents + PSEUDO_COUNT)
        n_known = col("n_known") + int(self.documents > 0)
        log_total = math.log10(self.tokens + PSEUDO_COUNT * (self.distinct_tokens + 1))
        scored_df = stats_df.select(
            "doc_id",
            "n_tokens",
            n_known.alias("n_known"),
            (log_counts - log_total * col("n_tokens")).alias("base_score"),
            (log_counts + col("log_steps")).alias("score"),
        )
        return scored_df.withColumn(
            "perplexity", F.pow(10, -col("score") / col("n_tokens"))
        )


@dataclass(frozen=True)
class ClassBigramLearner:
    """Trains a class bigram model. ``listed_words`` limits task memory without affecting scores.

    Clustering stops when a pass over all words improves the log likelihood by at most
    ``tolerance`` nats per token, which is roughly the relative change in perplexity.
    """

    classes: int = 64
    endings: int = 1024
    tolerance: float = 0.002
    listed_words: int = 300_000

    def fit(self, docs: DataFrame) -> ClassBigramModel:
        """Fit on the full text of every row. With empty input, all words are out of vocabulary."""
        texts_df = docs.select(doc_text().alias("text"))
        counts_df = map_slices(
            texts_df,
            partial(_count_words, self.endings),
            _WORD_COUNT_SCHEMA,
            _SLICE_BYTES,
        )
        counts_df = store(
            counts_df.groupBy("word", "ending").agg(F.sum("count").alias("count")),
            "words",
        )
        vocabulary, words_per_unit, n_word_tokens = _assign_unit_ids(
            counts_df, self.endings
        )
        lexicon = self._lexicon(vocabulary)

        lexicon_bc = broadcast_by_value(docs.sparkSession, lexicon)
        n_blocks = max(_MIN_BLOCKS, n_word_tokens // _TOKENS_PER_BLOCK)
        null_id_df = texts_df.withColumn("doc_id", lit(None))
        encoded_df = _encode_documents(
            null_id_df, lexicon_bc, vocabulary.filter(col("unit") > self.endings)
        )
        bigrams_df = encoded_df.mapInArrow(
            partial(_count_unit_bigrams, lexicon_bc, n_blocks), BIGRAM_BLOCK_SCHEMA
        )
        class_of, class_bigrams = run_exchange_clustering(
            bigrams_df, len(words_per_unit), self.classes, self.tolerance
        )

        # Each class gets one extra pseudo-count: the unknown word, or the boundary's end token.
        words_per_class = np.bincount(class_of, words_per_unit, len(class_bigrams))
        tokens_per_class = class_bigrams.sum(axis=1)
        masses = tokens_per_class + PSEUDO_COUNT * (words_per_class + 1)
        # Smooth each class's transition counts towards the marginal class distribution.
        smoothed = class_bigrams + len(class_bigrams) * masses / masses.sum()
        return ClassBigramModel(
            vocabulary=vocabulary,
            lexicon=lexicon,
            class_of=class_of,
            transitions=smoothed / smoothed.sum(axis=1, keepdims=True),
            masses=masses,
            documents=int(tokens_per_class[BOUNDARY_ID]),
            tokens=int(tokens_per_class.sum()),
            distinct_tokens=int(words_per_class.sum())
            + bool(tokens_per_class[BOUNDARY_ID]),
        )

    def _lexicon(self, vocabulary: DataFrame) -> Lexicon:
        top_k = self.listed_words
        # Filter by the minimum qualifying count first, so tasks need not each return a full top-k.
        histogram = vocabulary.groupBy("count").agg(count("*").alias("words"))
        histogram = histogram.orderBy(desc("count")).limit(top_k).toArrow()
        thresholds = histogram["count"].to_numpy()[
            np.cumsum(histogram["words"].to_numpy()) >= top_k
        ]
        top_words = vocabulary.filter(col("count") >= int(thresholds.max(initial=0)))
        top_words = top_words.orderBy(desc("count"), "word").limit(top_k).toArrow()
        words = top_words["word"].combine_chunks().cast(pa.large_binary())
        counts = top_words["count"].to_numpy()
        units = top_words["unit"].to_numpy()
        return Lexicon(words, counts, units, self.endings)


def _assign_unit_ids(
    counts_df: DataFrame, endings: int
) -> tuple[DataFrame, np.ndarray, int]:
    """Return the vocabulary with unit ids, the number of words per unit and the token total."""
    salt = pmod(xxhash64("word"), lit(_GROUPS_PER_SUFFIX))
    counts_df = counts_df.withColumn("group", col("ending") * _GROUPS_PER_SUFFIX + salt)
    is_repeated = col("count") > 1
    sizes_df = counts_df.groupBy("group").agg(
        count_if(is_repeated), count_if(~is_repeated), F.sum("count")
    )
    groups, n_repeated, n_singletons, n_tokens = map(
        np.asarray, sizes_df.toArrow().sort_by("group").columns
    )

    offsets = pa.table(
        {"group": groups, "offset": endings + sizes_to_offsets(n_repeated)[:-1]}
    )
    offsets = counts_df.sparkSession.createDataFrame(offsets)
    unit = col("offset") + row_number().over(
        Window.partitionBy("group").orderBy("word")
    )
    repeated_df = counts_df.filter(is_repeated).join(broadcast(offsets), "group")
    singletons_df = counts_df.filter(~is_repeated).select("word", "count", "ending")
    vocabulary = repeated_df.select("word", "count", unit.alias("unit")).union(
        singletons_df
    )

    suffix_units = (groups // _GROUPS_PER_SUFFIX).astype(np.int32)
    words_per_unit = np.append(
        np.bincount(suffix_units, n_singletons, 1 + endings), np.ones(n_repeated.sum())
    )
    return store(vocabulary, "vocabulary"), words_per_unit, int(n_tokens.sum())


def _get_suffix_units(words: pa.Array, endings: int) -> np.ndarray:
    """Hash the last two bytes of each word to a one-based suffix unit id."""
    data, offsets = flatten_binary_array(words)
    last_byte = data[offsets[1:] - 1]
    prev_byte = data[np.maximum(offsets[1:] - 2, offsets[:-1])]
    return (1 + mix64(prev_byte.astype(np.uint64) << 8 | last_byte) % endings).astype(
        np.int32
    )


def _to_word_keys(words: TokenizedTexts) -> pa.Array:
    """Return each word's bytes, replacing very long words with a space, digest and suffix."""
    values = words.values()
    is_long = pa.array(words.ends - words.starts > _MAX_UNHASHED_WORD_BYTES)
    if not is_long.true_count:
        return values
    long_words = values.filter(is_long).to_pylist()
    hashed_keys = [
        b" " + hashlib.sha256(word).digest() + word[-2:] for word in long_words
    ]
    return pc.replace_with_mask(values, is_long, pa.array(hashed_keys, values.type))


def _count_words(endings: int, texts: pa.RecordBatch) -> dict:
    words, counts = pc.value_counts(
        _to_word_keys(TokenizedTexts(texts["text"], lower=True))
    ).flatten()
    return {
        "word": words.cast(pa.binary()),
        "ending": _get_suffix_units(words, endings),
        "count": counts,
    }


def _encode_documents(
    docs: DataFrame, lexicon: Broadcast, vocabulary: DataFrame
) -> DataFrame:
    """Encode each slice as one row, with vocabulary lookups for non-lexicon words in ``found``."""
    encoded_df = map_slices(
        select_id_and_text(docs),
        partial(_encode_slice, lexicon),
        _ENCODED_SCHEMA,
        _SLICE_BYTES,
    )
    encoded_df = store(
        encoded_df.withColumn("slice", monotonically_increasing_id()), "encoded"
    )
    unlisted_df = encoded_df.select(
        "slice", posexplode("unlisted").alias("place", "word")
    )
    lookups_df = unlisted_df.join(vocabulary.hint("shuffle_hash"), "word").repartition(
        "slice"
    )
    lookups_df = lookups_df.groupBy("slice").applyInArrow(
        _pack_word_lookups, "slice long, found binary"
    )
    return encoded_df.drop("unlisted").join(
        lookups_df.hint("shuffle_hash"), "slice", "left"
    )


def _encode_slice(lexicon: Broadcast, docs: pa.RecordBatch) -> dict:
    """Encode a slice's words as indices into the lexicon followed by the ``unlisted`` words."""
    words = TokenizedTexts(docs["text"], lower=True)
    lexicon_words = lexicon.value.words
    encoded = _to_word_keys(words).dictionary_encode()
    dictionary_idx = (
        pc.index_in(lexicon_words, encoded.dictionary).fill_null(-1).to_numpy()
    )
    word_ids = np.full(len(encoded.dictionary), -1)
    word_ids[dictionary_idx[dictionary_idx >= 0]] = np.flatnonzero(dictionary_idx >= 0)
    unlisted = encoded.dictionary.filter(word_ids < 0)
    word_ids[word_ids < 0] = len(lexicon_words) + np.arange(len(unlisted))
    return {
        "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
        "sizes": [pack(words.counts)],
        "places": [pack(word_ids[encoded.indices.to_numpy()])],
        "endings": [pack(_get_suffix_units(unlisted, lexicon.value.endings))],
        "unlisted": pa.ListArray.from_arrays(
            [0, len(unlisted)], unlisted.cast(pa.binary())
        ),
    }


def _pack_word_lookups(words: pa.Table) -> pa.Table:
    values = np.concatenate(
        [words[name].to_numpy() for name in ("place", "unit", "count")]
    )
    return pa.table({"slice": words["slice"][:1], "found": [pack(values)]})


def _decode_slices(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield each slice's document ids and lengths, and the unit and count of each of its words."""
    for batch in batches:
        for row in batch.to_struct_array():
            sizes, word_ids, units = (
                unpack(row[n].as_py()) for n in ("sizes", "places", "endings")
            )
            counts = np.zeros_like(units)
            if row["found"].is_valid:
                known_idx, known_units, known_counts = unpack(
                    row["found"].as_py()
                ).reshape(3, -1)
                units[known_idx], counts[known_idx] = known_units, known_counts
            units = np.append(lexicon.units, units)
            counts = np.append(lexicon.counts, counts)
            yield row["doc_ids"].values, sizes, units[word_ids], counts[word_ids]


def _to_bigrams(sizes: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous and current value for each token, padding texts with ``BOUNDARY_ID``."""
    offsets = sizes_to_offsets(sizes)
    return np.insert(values, offsets[:-1], BOUNDARY_ID), np.insert(
        values, offsets[1:], BOUNDARY_ID
    )


def _count_unit_bigrams(
    lexicon: Broadcast, blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bigrams = (
        _to_bigrams(sizes, units)
        for _, sizes, units, _ in _decode_slices(lexicon.value, batches)
    )
    for group in batched(bigrams, _SLICES_PER_BIGRAM_BATCH):
        yield count_bigrams_by_block(*map(np.concatenate, zip(*group)), blocks)


def _compute_score_stats(
    lexicon: Broadcast,
    class_of: Broadcast,
    log_steps: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate the token statistics needed to score each document."""
    for doc_ids, sizes, units, counts in _decode_slices(lexicon.value, batches):
        doc_idx = np.arange(len(doc_ids))
        n_docs = len(doc_ids)
        word_to_doc = np.repeat(doc_idx, sizes)
        log_transitions = log_steps[_to_bigrams(sizes, class_of.value[units])]
        log_counts = np.bincount(word_to_doc, np.log10(counts + PSEUDO_COUNT), n_docs)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_tokens": sizes + 1,
                "n_known": np.bincount(word_to_doc[counts > 0], minlength=n_docs),
                "log_counts": log_counts.astype(float),
                "log_steps": np.bincount(
                    np.repeat(doc_idx, sizes + 1), log_transitions, n_docs
                ).astype(float),
            }
        )
