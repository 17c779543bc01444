"""Text cleaning and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Honorific titles removed from the start of a customer name (case-sensitive).
NAME_TITLES = ("Sr.", "Sra.", "Srta.", "Dr.", "Dra.")

# Display labels of the channel codes on the commercial reports.
CHANNEL_LABELS = {"online": "E-commerce", "store": "Loja física"}


def _title_pattern(titles: tuple[str, ...]) -> str:
    alternatives = "|".join(t.replace(".", r"\.") for t in sorted(titles, key=len, reverse=True))
    return rf"^(?:{alternatives})\s+"


def clean_name(col: Column, titles: tuple[str, ...] = NAME_TITLES) -> Column:
    """Drop one leading title followed by white space, then title-case the name.

    Title case works on space-separated words: the first letter of each word
    is upper-cased and the rest lower-cased, so ``silva-COSTA`` becomes
    ``Silva-costa`` and ``Dr.Rui`` becomes ``Dr.rui``.  NULL stays NULL.
    """
    return F.initcap(F.regexp_replace(col, _title_pattern(titles), ""))


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing space characters only; tabs stay."""
    return F.trim(col)


def relabel(col: Column, mapping: dict[str, str]) -> Column:
    """Map codes to labels by exact match; any other code gives NULL."""
    expr = None
    for code, label in mapping.items():
        expr = (F.when(col == code, F.lit(label)) if expr is None
                else expr.when(col == code, F.lit(label)))
    return expr if expr is not None else F.lit(None).cast("string")
