"""Normalization of license version formats in tokenized text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskfold.llm.text import TokenizedTexts, concat_ranges

_ACRONYMS = ("gpl", "lgpl", "agpl", "mpl")
_WORD_REPLACEMENTS = {
    **dict.fromkeys(("version", "ver", "v"), ""),
    **{name: name for name in ("license", "apache", *_ACRONYMS)},
    "licence": "license",
    **{
        f"{name}v{digit}": f"{name} {digit}"
        for name in ("", *_ACRONYMS)
        for digit in string.digits
    },
}


class LicenseWords:
    """Word hashes with license versions normalized.

    "version 3", "v. 3", "v3.0" and a "3" after a license name all normalize to "3.0". ``origins``
    maps each hash to the index of its source word, and ``bounds`` holds each text's start offset.
    """

    def __init__(self, words: TokenizedTexts):
        patterns, replacements = (
            TokenizedTexts(pa.array([*terms]))
            for terms in (_WORD_REPLACEMENTS, _WORD_REPLACEMENTS.values())
        )
        hashes = words.hashes()
        digit_hashes = TokenizedTexts(pa.array([*string.digits])).hashes()
        rule_idx = (
            pc.index_in(hashes, pa.array(patterns.hashes())).fill_null(-1).to_numpy()
        )
        # Drop "version" and its abbreviations only when followed by a digit in the same text.
        precedes_digit = np.roll(np.isin(hashes, digit_hashes), -1)
        precedes_digit[words.bounds[1:][words.counts > 0] - 1] = False
        is_replaced = (rule_idx >= 0) & (
            precedes_digit | (replacements.counts[rule_idx] > 0)
        )
        applied_rules = rule_idx[is_replaced]
        origins = np.repeat(
            np.arange(len(words)),
            np.where(is_replaced, replacements.counts[rule_idx], 1),
        )
        hashes = hashes[origins]
        hashes[is_replaced[origins]] = replacements.hashes()[
            concat_ranges(
                replacements.bounds[applied_rules], replacements.counts[applied_rules]
            )
        ]

        digit_idx = np.flatnonzero(np.isin(hashes, digit_hashes))
        word_idx = origins[digit_idx]
        is_version = is_replaced[word_idx] | is_replaced[word_idx - 1] & ~np.isin(
            word_idx, words.bounds
        )
        separator = words.data[words.ends[word_idx]]
        minor_byte = words.data[words.ends[word_idx] + 1]
        has_minor = (
            (separator == ord("."))
            & (minor_byte >= ord("0"))
            & (minor_byte <= ord("9"))
        )
        major_only_idx = digit_idx[is_version & ~has_minor]
        self.hashes = np.insert(hashes, major_only_idx + 1, digit_hashes[0])
        self.origins = np.insert(origins, major_only_idx + 1, origins[major_only_idx])
        self.bounds = np.searchsorted(self.origins, words.bounds)
        self.counts = np.diff(self.bounds)
