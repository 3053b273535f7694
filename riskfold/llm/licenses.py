"""License detection using winnowing for candidate generation and banded alignment for verification.

Texts and templates are tokenized into alphanumeric words with A-Z lowercased, so comment markers
and line breaks are ignored. The winnowed word n-grams of the templates form an inverted index,
which is probed with every n-gram of a document. Each hit gives the template's implied start
position, and the template is aligned with the document in a band around that diagonal. Version
numbers are normalized on both sides first.

The index is serialized with the tasks, so the corpus is scanned once with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_max, array_sort, coalesce, lit

from riskfold.llm.corpus import doc_id, doc_text, make_text_udf
from riskfold.llm.license_templates import TEMPLATES, LicenseTemplate
from riskfold.llm.license_words import LicenseWords
from riskfold.llm.spans import build_span_fields
from riskfold.llm.text import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    distinct,
    group_into_lists,
    concat_ranges,
    records,
    window_hashes,
    window_argmin,
)

MAX_TEMPLATE_WORDS = 500_000

_MATCHES_SCHEMA = (
    "array<struct<license string, coverage double,"
    " first_word long, end_word long, start long, end long>>"
)
_ALIGNMENT_BATCH_SIZE = 4096
_LONG_TEMPLATE_WORDS = 100

# Each alignment cell bit-packs its score, matched word count and start position into one integer,
# so taking the maximum over cells propagates all three.
_FIELD_BITS = 20
_FIELD_MASK = (1 << _FIELD_BITS) - 1
_EDIT_PENALTY = 1 << 2 * _FIELD_BITS
_MATCH_SCORE = 2 * _EDIT_PENALTY + (1 << _FIELD_BITS)


class LicenseIndex:
    """Inverted index from winnowing fingerprints to license templates.

    A fingerprint is the minimum of ``window_size`` consecutive n-gram hashes. A document containing
    ``ngram_size + window_size - 1`` consecutive words of a template, or all of a shorter template,
    is guaranteed to be a candidate for alignment. The alignment may drift by ``band`` inserted or
    deleted words, capped at a quarter of the template length. Only templates that require full
    coverage may be shorter than ``ngram_size``.
    """

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        ngram_size: int = 3,
        window_size: int = 4,
        band: int = 16,
    ):
        ids_with_opening = [
            i for i, template in enumerate(templates) if template.opening
        ]
        full_template_ids = [*range(len(templates)), *ids_with_opening]
        openings = [
            templates[i]._replace(text=templates[i].opening) for i in ids_with_opening
        ]
        templates = [*templates, *openings]
        texts = pa.array([template.text for template in templates], pa.string())
        words = LicenseWords(TokenizedTexts(texts, ALPHANUMERIC_TABLE, lower=True))
        min_words = [
            1 if template.min_coverage == 1 else ngram_size for template in templates
        ]
        if (
            not templates
            or (words.counts < min_words).any()
            or len(words.hashes) > MAX_TEMPLATE_WORDS
        ):
            raise ValueError(
                f"Give templates of at least {ngram_size} words each and {MAX_TEMPLATE_WORDS} in all."
            )
        self._templates = tuple(templates)
        self._grams = distinct(np.minimum(words.counts, ngram_size))
        self._words = np.split(words.hashes, words.bounds[1:-1])
        self._whole_sizes = words.counts[full_template_ids].tolist()
        self._bands = np.clip(words.counts // 4, 1, band)

        postings = []
        for template_id, hashes in enumerate(self._words):
            ngrams = window_hashes(hashes, min(ngram_size, len(hashes)))
            offsets = distinct(window_argmin(ngrams, min(window_size, len(ngrams))))
            postings += [
                (ngrams.view(np.int64)[offset], template_id, offset)
                for offset in offsets
            ]
        fingerprints, self._posted_templates, self._posted_offsets = np.array(
            sorted(postings)
        ).T
        self._fingerprints, self._first_postings, self._postings = np.unique(
            fingerprints, return_index=True, return_counts=True
        )

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return each text's matches in position order, resolving overlaps by alignment score."""
        words = TokenizedTexts(texts, ALPHANUMERIC_TABLE, lower=True)
        covered = np.zeros(len(words), np.bool_)
        accepted = []
        for *_, template_id, coverage, start, end in sorted(
            self._alignments(LicenseWords(words))
        ):
            if not covered[start:end].any():
                covered[start:end] = True
                accepted.append(
                    (start, end, self._templates[template_id].license, coverage)
                )
        start, end, names, coverage = zip(*sorted(accepted)) if accepted else [()] * 4
        start = np.array(start, np.int64)
        end = np.array(end, np.int64)
        matches = records(
            license=pa.array(names, pa.string()),
            coverage=pa.array(coverage, pa.float64()),
            **build_span_fields(words, start, end),
        )
        return group_into_lists(matches, words.text_of(start), len(texts))

    def _candidates(self, words: LicenseWords, ngram_size: int) -> np.ndarray:
        """Return (template id, text id, implied template start) rows, deduplicated per band."""
        starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - ngram_size + 1, 0)
        )
        ngrams = window_hashes(words.hashes, ngram_size)[starts].view(np.int64)
        entries = (
            pc.index_in(ngrams, pa.array(self._fingerprints)).fill_null(-1).to_numpy()
        )
        starts = starts[entries >= 0]
        entries = entries[entries >= 0]
        postings = concat_ranges(self._first_postings[entries], self._postings[entries])
        starts = np.repeat(starts, self._postings[entries])
        template_ids = self._posted_templates[postings]
        text_ids = np.searchsorted(words.bounds, starts, "right") - 1
        diagonals = starts - self._posted_offsets[postings]
        band_ids = (diagonals - words.bounds[text_ids]) // self._bands[template_ids]
        _, unique_idx = np.unique(
            np.stack([template_ids, text_ids, band_ids]), axis=1, return_index=True
        )
        return np.stack([template_ids, text_ids, diagonals], axis=1)[unique_idx]

    def _within_reach(
        self, template_id: int, words: LicenseWords, candidates: np.ndarray
    ) -> list:
        """Return a mask of the candidates whose bag-of-words overlap meets ``min_coverage``."""
        pattern = self._words[template_id]
        band = self._bands[template_id]
        vocab, counts = np.unique(pattern, return_counts=True)
        vocab_ids = (
            pc.index_in(words.hashes, pa.array(vocab)).fill_null(len(vocab)).to_numpy()
        )

        def max_coverage(text_id: int, diagonal: int) -> float:
            window = [diagonal - band, diagonal + len(pattern) + band]
            start, end = np.clip(window, *words.bounds[text_id : text_id + 2])
            window_counts = np.bincount(vocab_ids[start:end], minlength=len(vocab) + 1)[
                :-1
            ]
            return np.minimum(window_counts, counts).sum() / len(pattern)

        min_coverage = self._templates[template_id].min_coverage
        return [
            max_coverage(text_id, diagonal) >= min_coverage
            for _, text_id, diagonal in candidates
        ]

    def _alignments(self, words: LicenseWords) -> Iterator[tuple]:
        """Yield the alignments that meet ``min_coverage``, as tuples that sort best first."""
        hashes, origins = words.hashes, words.origins
        candidates = np.concatenate(
            [self._candidates(words, ngram_size) for ngram_size in self._grams]
        )
        for template_id in distinct(candidates[:, 0]):
            hits = candidates[candidates[:, 0] == template_id]
            pattern = self._words[template_id]
            if len(pattern) > _LONG_TEMPLATE_WORDS:
                hits = hits[self._within_reach(template_id, words, hits)]
            for batch_start in range(0, len(hits), _ALIGNMENT_BATCH_SIZE):
                _, text_ids, diagonals = hits[
                    batch_start : batch_start + _ALIGNMENT_BATCH_SIZE
                ].T
                bounds = words.bounds[text_ids], words.bounds[text_ids + 1]
                alignments = banded_local_align(
                    pattern, hashes, diagonals, bounds, self._bands[template_id]
                )
                for score, n_matched, start, end in alignments.tolist():
                    if (
                        n_matched / len(pattern)
                        >= self._templates[template_id].min_coverage
                    ):
                        coverage = n_matched / self._whole_sizes[template_id]
                        span = origins[start], origins[end - 1] + 1
                        yield -score, -coverage, template_id, coverage, *span


def scan_licenses(docs: DataFrame, index: LicenseIndex | None = None) -> DataFrame:
    """Detect licenses, returning ``doc_id, licenses, coverage, matches`` for each input row.

    Each match has a ``license``, the ``coverage`` of its template's words, and a zero-based,
    end-exclusive span in words and characters. ``licenses`` holds the sorted distinct license
    names, and ``coverage`` is the maximum over the matches, or 0. Null and empty texts have no
    matches. Rows are scanned independently, including those with null or duplicate ids.
    """
    matches = make_text_udf((index or LicenseIndex()).matches, _MATCHES_SCHEMA)(
        doc_text()
    )
    return docs.select(doc_id().alias("doc_id"), matches.alias("matches")).select(
        "doc_id",
        array_sort(array_distinct("matches.license")).alias("licenses"),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("coverage"),
        "matches",
    )


def banded_local_align(
    pattern: np.ndarray,
    words: np.ndarray,
    diagonals: np.ndarray,
    bounds: tuple[np.ndarray, np.ndarray],
    band: int,
) -> np.ndarray:
    """Find the best local alignment of ``pattern`` near each diagonal, within ``bounds``.

    A match scores 2; a substitution, deletion or insertion scores -1. Each result row holds the
    score, the matched word count, and the start and exclusive end word indices.
    """
    offsets = np.arange(2 * band + 1)
    band_starts = (diagonals - band)[:, None]
    low, high = (bound[:, None] for bound in bounds)
    cells = np.zeros((len(diagonals), len(offsets)), np.int64)
    best, ends = np.zeros((2, len(diagonals)), np.int64)
    for row, word in enumerate(pattern):
        positions = band_starts + row + offsets
        is_match = (
            (words.take(positions, mode="clip") == word)
            & (positions >= low)
            & (positions < high)
        )
        previous = np.where(cells >= _EDIT_PENALTY, cells, row + offsets)
        deletion = np.pad(cells[:, 1:], ((0, 0), (0, 1))) - _EDIT_PENALTY
        cells = np.maximum(
            previous + np.where(is_match, _MATCH_SCORE, -_EDIT_PENALTY), deletion
        )
        cells = (
            np.maximum.accumulate(cells + offsets * _EDIT_PENALTY, axis=1)
            - offsets * _EDIT_PENALTY
        )
        row_max = cells.max(axis=1)
        ends = np.where(row_max > best, row + cells.argmax(axis=1) + 1, ends)
        best = np.maximum(best, row_max)
    start = band_starts[:, 0] + (best & _FIELD_MASK)
    end = band_starts[:, 0] + ends
    return np.stack(
        [best // _EDIT_PENALTY, best >> _FIELD_BITS & _FIELD_MASK, start, end], axis=1
    )
