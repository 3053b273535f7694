"""Segment routing for models, and the cutoffs that turn scores into default predictions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnan, isnotnull, lit, when

from riskfold.functions.numeric import number
from riskfold.schema import FIN, NO_FIN, REVENUE

# Probability-of-default thresholds above which a company is flagged.
DEFAULT_CUTOFF = 0.06
SEGMENT_CUTOFFS = {FIN: 0.05, NO_FIN: 0.1015}


def has_statements(indicator_col: str = REVENUE) -> Column:
    """Return whether the company filed statements, i.e. ``indicator_col`` is not null or NaN."""
    return isnotnull(indicator_col) & ~isnan(indicator_col)


def segment() -> Column:
    """Return the company's segment: ``fin`` if it has financial statements, else ``no_fin``."""
    return when(has_statements(), FIN).otherwise(NO_FIN)


def in_segment(name: str) -> Column:
    """Return a filter for one segment, in a form that allows predicate pushdown."""
    return {FIN: has_statements(), NO_FIN: ~has_statements()}[name]


def lookup_by_segment(values: Mapping[str, Column]) -> Column:
    """Look up the value for the row's ``segment``, or null if the segment is not in ``values``."""
    result = lit(None)
    for name, value in values.items():
        result = when(col("segment") == name, value).otherwise(result)
    return result


def names_by_segment(segment_names: Mapping[str, Sequence[str]]) -> Column:
    """Return the array of names for the row's ``segment``."""
    return lookup_by_segment(
        {segment: lit(list(names)) for segment, names in segment_names.items()}
    )


def lookup_cutoff(
    key_col: str, cutoffs: Mapping[str, float], otherwise: float
) -> Column:
    """Look up the cutoff for the value of ``key_col``, falling back to ``otherwise``."""
    cases = [when(col(key_col) == value, cutoff) for value, cutoff in cutoffs.items()]
    return coalesce(*cases, lit(otherwise))


def segment_cutoff() -> Column:
    """Return the cutoff for the row's ``segment``."""
    return lookup_cutoff("segment", SEGMENT_CUTOFFS, otherwise=SEGMENT_CUTOFFS[NO_FIN])


def predict(cutoff: Column | float, score_col: str = "score") -> Column:
    """Return 1 if the score is strictly above the cutoff, else 0, including for missing scores."""
    return when(number(score_col) > cutoff, 1).otherwise(0)
