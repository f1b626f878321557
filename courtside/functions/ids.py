"""Fields encoded in a match id ``SEASON-EVENT-DNNNNNN``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw_digit(match_id: Column | str = "match_id") -> Column:
    """Character 16 of the id: ``1`` men, ``2`` women, ``3`` other draws."""
    return F.substring(F.col(match_id) if isinstance(match_id, str) else match_id, 16, 1)


def id_season(match_id: Column | str = "match_id") -> Column:
    """The four-digit season that opens the id, as an integer (null if not a number)."""
    col = F.col(match_id) if isinstance(match_id, str) else match_id
    return F.substring(col, 1, 4).try_cast("int")


def id_event(match_id: Column | str = "match_id") -> Column:
    """Characters 6 to 14 of the id: the nine-letter event name."""
    col = F.col(match_id) if isinstance(match_id, str) else match_id
    return F.substring(col, 6, 9)
