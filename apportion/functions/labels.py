"""Label cleaning and decoding as JVM-side column expressions.

Unit labels in the treatment sheets look like ``Name [#SNU] [uid]``,
sometimes with a tab before the bracket or trailing blanks. Age/sex profile
codes look like ``F_15_19``: a sex letter followed by an age code.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twelve age bands used by the need and treatment sheets, youngest first.
AGE_BANDS = (
    "<01", "01-04", "05-09", "10-14", "15-19", "20-24",
    "25-29", "30-34", "35-39", "40-44", "45-49", "50+",
)

# Age codes of the age/sex profile and the band label each stands for.
AGE_CODES = {
    "_0_1": "<01",
    "_1_4": "01-04",
    "_5_9": "05-09",
    "_10_14": "10-14",
    "_15_19": "15-19",
    "_20_24": "20-24",
    "_25_29": "25-29",
    "_30_34": "30-34",
    "_35_39": "35-39",
    "_40_44": "40-44",
    "_45_49": "45-49",
    "_50": "50+",
}

# Sex letters of the age/sex profile and their labels.
SEX_CODES = {"F": "Female", "M": "Male"}

# Characters removed from the right of a unit label.
TRAILING_BLANKS = " \t\r\n"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_bracket_suffix(c: str | Column) -> Column:
    """Drop everything from the first ``[`` on; labels without one pass through."""
    return F.split_part(_col(c), F.lit("["), F.lit(1))


def trim_right(c: str | Column) -> Column:
    """Remove trailing spaces, tabs, carriage returns and line feeds."""
    return F.rtrim(_col(c), F.lit(TRAILING_BLANKS))


def clean_unit_label(c: str | Column) -> Column:
    """``Name [#SNU] [uid]`` -> ``Name``; idempotent; keeps leading and inner spaces."""
    return trim_right(strip_bracket_suffix(c))


def bracket_uid(c: str | Column) -> Column:
    """Text inside the last complete ``[...]`` pair, or null when there is none."""
    col = _col(c)
    return F.when(
        col.rlike(r"\[[^\[\]]*\]"),
        F.regexp_extract(col, r"(?s).*\[([^\[\]]*)\]", 1),
    )


def _literal_map(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def decode_sex(code: str | Column) -> Column:
    """First character of a profile code as a sex label; unknown letters pass through."""
    letter = F.substring(_col(code), 1, 1)
    return F.coalesce(F.try_element_at(_literal_map(SEX_CODES), letter), letter)


def decode_age(code: str | Column) -> Column:
    """Rest of a profile code (after the first character) as an age band; unknown codes pass through."""
    rest = F.substr(_col(code), F.lit(2))
    return F.coalesce(F.try_element_at(_literal_map(AGE_CODES), rest), rest)


def has_inner_keyword(c: str | Column, word: str) -> Column:
    """Case-sensitive test that ``word`` occurs with at least one character on each side."""
    return _col(c).rlike("(?s).\\Q" + word + "\\E.")
