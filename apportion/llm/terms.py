"""Search terms: runs of letters, digits and characters beyond ASCII, with only A to Z lower-cased."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN = "".join(chr(i) for i in range(128) if not chr(i).isalnum())
"""ASCII characters that end a term."""

BYTES = bytes.maketrans((UPPER + BETWEEN).encode(), (LOWER + " " * len(BETWEEN)).encode())
"""The same for `bytes.translate`: every byte of a character beyond ASCII belongs to a term."""


def terms(text: Column) -> Column:
    """The terms of a text in order, repeats included; none for a null text."""
    plain = F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER + BETWEEN, LOWER + " " * len(BETWEEN))
    return F.array_remove(F.split(plain, " "), "")
