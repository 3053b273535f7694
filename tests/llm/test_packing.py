"""Test tokenization and packing using the reference tokenizer, optimal packings and round trips."""

import os
import random
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskfold.llm.bin_packing import best_fit_decreasing, fix_dominant_sets, plan_bins
from riskfold.llm.packing import assemble_sequences, pack_pieces
from riskfold.llm.queries import TOKENIZER_FILE
from riskfold.llm.tokenizing import Encoder, tokenize_into_pieces
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    create_partitioned_df,
)

TEXT_FRAGMENTS = "a the é 漢 🙂 1 's ' . < — <|endoftext|>".split() + list(
    "   \n\t\x00\x1c\x85  "
)
LENGTHS = st.lists(st.integers(1, 30), max_size=11)


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def encoders(name):
    tokenizer_json = Path(tokenizer_path(name)).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def min_bin_count(lengths, capacity):
    packings = {()}
    for length in sorted(lengths, reverse=True):
        packings = {
            tuple(sorted([*loads[:i], load + length, *loads[i + 1 :]]))
            for loads in packings
            for i, load in enumerate([*loads, 0])
            if load + length <= capacity
        }
    return min(map(len, packings))


def get_bin_loads(patterns):
    return sorted(
        sum(Counter(p.items).elements()) for p in patterns for _ in range(p.bins)
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    encoder, tokenizer = encoders(name)
    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected_ids


@settings(deadline=None, max_examples=400)
@given(LENGTHS | st.lists(st.integers(7, 16), max_size=11))
def test_fixing_dominant_sets_preserves_optimal_bin_count(lengths):
    fixed, remaining = fix_dominant_sets(Counter(lengths), 30)
    packed_lengths = [
        size for p in fixed for size in list(Counter(p.items).elements()) * p.bins
    ]
    assert Counter(packed_lengths) + remaining == Counter(lengths)
    assert all(load <= 30 for load in get_bin_loads(fixed))
    assert len(get_bin_loads(fixed)) + min_bin_count(
        list(remaining.elements()), 30
    ) == min_bin_count(lengths, 30)


@given(st.lists(st.integers(1, 30), max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in loads if load + length <= 30), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    assert get_bin_loads(best_fit_decreasing(Counter(lengths), 30)) == sorted(loads)


def test_fixes_dominant_pairs_and_triples_and_bounds_plan_size():
    fixed, remaining = fix_dominant_sets({100: 2, 70: 5, 30: 9, 40: 2}, 100)
    assert (
        fixed == [({100: 1}, 2), ({70: 1, 30: 1}, 5), ({40: 1, 30: 2}, 2)]
        and not remaining
    )
    randrange = random.Random(1).randrange
    assert (
        len(plan_bins({length: randrange(10**12) for length in range(1, 257)}, 256))
        < 4 * 256
    )


def test_packing_round_trips_all_documents(spark):
    corpus = [
        *EDGE_CASE_DOCUMENTS,
        *[(i, generate_text(i, i)) for i in range(60)],
        (99, generate_text(0, 9000)),
    ]
    corpus += [(100, " the" * 63), (101, " the" * 64)]
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, corpus), tokenizer_path(), 64, 2), 64
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    expected = Counter()
    for doc_id, text in corpus:
        ids = [
            *encoders(TOKENIZER_FILE)[1]
            .encode(text or "", add_special_tokens=False)
            .ids,
            2,
        ]
        for piece, end in enumerate(range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)):
            expected[
                doc_id, piece, max(end - 64, 0), tuple(ids[max(end - 64, 0) : end])
            ] += 1
    actual = Counter()
    for row in packed_df.collect():
        ids = np.frombuffer(sequences[row.sequence_id].token_ids, "<u4").tolist()
        actual[
            row.doc_id, row.piece, row.start, tuple(ids[row.offset :][: row.length])
        ] += 1
    assert actual == expected
    lengths = [row.length for row in sequences.values()]
    assert max(lengths) <= 64 and len(lengths) <= sum(lengths) // 64 + 2


def test_sequences_are_contiguous_with_skewed_lengths(spark, large_table_paths):
    pieces = [(i % 700, 0, 3 if i % 2 else 1 + i % 20) for i in range(900)]
    packed_rows = pack_pieces(
        create_partitioned_df(spark, pieces, "doc_id long, piece int, length long"), 20
    ).collect()
    assert Counter(row[:3] for row in packed_rows) == Counter(pieces)
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert (
            row.offset == sequence_lengths[row.sequence_id] and row["count"] == "count"
        )
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 20
    )


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert pack_pieces(
        tokenize_into_pieces(documents(spark, []), tokenizer_path(), 8, 2), 8
    ).isEmpty()
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(
            create_partitioned_df(
                spark, [(1, 0, 9)], "doc_id long, piece int, length long"
            ),
            8,
        )
