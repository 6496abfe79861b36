"""Taxonomy paths such as ``Audio > Headphones > Wired``.

Client A labels are paths whose levels are joined by `` > `` (space, greater
than, space). Training splits a path fully and keeps three levels; analysis of
tagged exports splits at most twice so that level 3 keeps any deeper remainder.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skumap.functions.util import as_column

# Separator between taxonomy levels.
PATH_SEPARATOR = " > "
# The same separator as a Java regex for ``split``; it has no metacharacters.
_SEPARATOR_REGEX = " > "


def split_label_path(col) -> Column:
    """Split a path at every separator (array; empty parts are kept)."""
    return F.split(as_column(col), _SEPARATOR_REGEX, -1)


def split_tagged_path(col) -> Column:
    """Split a path at most twice: the third element keeps the remainder."""
    return F.split(as_column(col), _SEPARATOR_REGEX, 3)


def path_level(parts, index: int) -> Column:
    """Zero-based level of a split path; null when the path is shorter."""
    return F.get(as_column(parts), index)


def path_depth(col) -> Column:
    """Number of levels of a path; 0 for a null path."""
    return F.when(as_column(col).isNull(), 0).otherwise(F.size(split_label_path(col)))


def join_path(*levels) -> Column:
    """Join levels with the separator, skipping null levels."""
    return F.concat_ws(PATH_SEPARATOR, *[as_column(c) for c in levels])
