"""Name normalisation for matching scorers' display names to the player register."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tidy_name(name: Column | str) -> Column:
    """Trims white space at both ends and collapses inner runs of it to one blank."""
    col = F.col(name) if isinstance(name, str) else name
    return F.regexp_replace(F.regexp_replace(col, r"^\s+|\s+$", ""), r"\s+", " ")


def name_form(name: Column | str) -> Column:
    """Comparison form of a name: tidied and lower-cased (Unicode-aware)."""
    return F.lower(tidy_name(name))
