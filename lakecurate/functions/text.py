"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_label(text: Column) -> Column:
    """Strip leading and trailing U+0020 spaces, then lower-case by Unicode rules.

    Tabs and no-break spaces are kept, empty stays empty, null stays null. Idempotent.
    """
    return F.lower(F.trim(text))
