"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from riskfold.llm.corpus import select_id_and_text, broadcast_by_value, iter_text_slices
from riskfold.llm.text import (
    to_utf8_bytes,
    sizes_to_offsets,
    build_binary_array,
    flatten_binary_array,
    concat_ranges,
    slice_by_bytes,
)

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_TOKEN_ID_DTYPE = np.dtype("<u4")

_SLICE_BYTES = 2 << 20
_ENCODE_BATCH_BYTES = 64 << 10
_CACHE_BYTES = 16 << 20
_CHUNKS_PER_TEXT = 64

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents, returning one row per piece: ``doc_id, piece, start, length, token_ids``.

    ``tokenizer_path`` is a ``tokenizers`` JSON file that only the driver needs to read.
    ``end_id`` is appended to every document, so a null or empty text yields only that token.
    Only documents longer than ``capacity`` tokens are split, and all pieces but the first are full.
    ``start`` is the piece's token offset in the document, and ``token_ids`` holds its tokens as
    little-endian 32-bit integers. Each row is a document, even if its id is null or duplicated.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    # Each worker reuses its copy of the encoder, so the chunk cache persists across tasks.
    encoder = broadcast_by_value(
        docs.sparkSession, Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )
    return select_id_and_text(docs).mapInArrow(
        partial(_tokenize_batches, encoder, capacity, end_id), _PIECE_SCHEMA
    )


class Encoder:
    """Tokenizer wrapper that produces identical token ids but caches repeated words.

    A byte-level tokenizer never merges across the boundary before a space that is followed by
    non-whitespace. Texts are split into chunks at these boundaries, and each chunk's token ids are
    stored in a bounded cache. Other tokenizer types encode whole texts without caching.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_chunks = _is_plain_byte_level_bpe(config)
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[list(_UNICODE_SPACE_LEAD_BYTES)] = False
        for added_token in config["added_tokens"]:
            self._opens_word[added_token["content"].encode()[0]] = False
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._chunks = pa.array([], pa.large_binary())
        self._chunk_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        if not self._by_chunks:
            return self._encode_each(to_utf8_bytes(texts))
        data, text_offsets = flatten_binary_array(to_utf8_bytes(texts))
        is_boundary = np.zeros(len(data) + 1, np.bool_)
        space_offsets = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[space_offsets] = self._opens_word[data[space_offsets + 1]]
        # Don't split at a trailing space, since the next byte belongs to a different text.
        is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = build_binary_array(data, chunk_offsets).dictionary_encode()
        ids = self._recall(chunks.dictionary).take(chunks.indices)
        token_offsets = ids.offsets.to_numpy()[
            np.searchsorted(chunk_offsets, text_offsets)
        ]
        return pa.LargeListArray.from_arrays(token_offsets, ids.values)

    def _recall(self, chunks: pa.Array) -> pa.Array:
        """Look up token ids for distinct chunks, encoding only the cache misses."""
        chunk_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices[chunk_indices >= 0]] = np.flatnonzero(
            chunk_indices >= 0
        )

        data, offsets = flatten_binary_array(chunks)
        second_bytes = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        is_word = (data[offsets[:-1]] == ord(" ")) & self._opens_word[second_bytes]
        word_misses, other_misses = (
            np.flatnonzero((cache_indices < 0) & mask) for mask in (is_word, ~is_word)
        )
        misses = np.concatenate([word_misses, other_misses])
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
        new_ids = [
            self._encode_joined(chunks.take(word_misses)),
            self._encode_each(chunks.take(other_misses)),
        ]
        ids = pa.concat_arrays([self._chunk_ids, *new_ids])
        if self._chunks.nbytes + self._chunk_ids.nbytes < _CACHE_BYTES:
            self._chunks, self._chunk_ids = (
                pa.concat_arrays([self._chunks, chunks.take(misses)]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        """Encode word-aligned chunks in concatenated groups, then split the ids by byte offset."""
        data, offsets = flatten_binary_array(words)
        joined = build_binary_array(
            data, np.append(offsets[:-1:_CHUNKS_PER_TEXT], offsets[-1])
        )
        ids = self._encode_each(joined).values
        token_byte_offsets = sizes_to_offsets(self._token_bytes[ids.to_numpy()])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_byte_offsets, offsets), ids
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        token_counts, ids = [], []
        for batch_slice in slice_by_bytes(texts, _ENCODE_BATCH_BYTES):
            strings = [
                text.decode(errors="replace") for text in texts[batch_slice].to_pylist()
            ]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            token_counts.extend(map(len, encodings))
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    _TOKEN_ID_DTYPE,
                )
            )
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(np.array(token_counts)), np.concatenate(ids)
        )


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check whether the tokenizer is plain byte-level BPE, with one byte per token character."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            added_token["content"].isascii()
            and " " not in added_token["content"]
            and not (added_token["lstrip"] or added_token["rstrip"])
            for added_token in config["added_tokens"]
        )
    )


def _tokenize_batches(
    encoder: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Each task runs on one core, so disable tokenizer multithreading by default.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for batch in iter_text_slices(batches, _SLICE_BYTES):
        encoded = encoder.value.encode(batch["text"])
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
            _TOKEN_ID_DTYPE, copy=False
        )
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        piece_ends = (
            doc_lengths[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
        )
        piece_lengths = np.minimum(piece_ends, capacity)
        token_ids = build_binary_array(
            ids.view(np.uint8),
            sizes_to_offsets(piece_lengths) * _TOKEN_ID_DTYPE.itemsize,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_ends - piece_lengths,
                "length": piece_lengths,
                "token_ids": token_ids.cast(pa.binary()),
            }
        )
