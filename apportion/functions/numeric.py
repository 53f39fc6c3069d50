"""Ratio arithmetic.

Shares, coverage and growth divide by amounts that can be zero (zero need,
zero history, cancelling increments). Under ANSI mode a plain ``/`` raises;
``try_divide`` returns null instead, which keeps later sums meaningful
(a NaN would poison every sum and sort above every number).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, null when ``den`` is 0 or either side is null."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))
