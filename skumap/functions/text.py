"""Text tests and the combined text field that the classifiers read."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from skumap.functions.util import as_column


def fold_case(col) -> Column:
    """Lower-case text before keyword tests."""
    return F.lower(as_column(col))


def combined_text(name, about) -> Column:
    """Name, one space, description; a null counts as the empty string."""
    return F.concat(
        F.coalesce(as_column(name), F.lit("")),
        F.lit(" "),
        F.coalesce(as_column(about), F.lit("")),
    )


def contains_all(folded, terms: Iterable[str]) -> Column:
    """True when every term is a substring of the folded text (true for no terms).

    Null text fails: the result is false, never null.
    """
    col = as_column(folded)
    test = F.lit(True)
    for term in terms:
        test = test & col.contains(term)
    return F.coalesce(test, F.lit(False))


def contains_any(folded, terms: Iterable[str]) -> Column:
    """True when at least one term is a substring of the folded text."""
    col = as_column(folded)
    test = F.lit(False)
    for term in terms:
        test = test | col.contains(term)
    return F.coalesce(test, F.lit(False))


def letter_runs(col, size: int) -> Column:
    """Distinct runs of ``size`` letters of a text; none for shorter and null texts."""
    text = as_column(col)
    last = F.length(text) - (size - 1)
    starts = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: text.substr(i, F.lit(size))))
