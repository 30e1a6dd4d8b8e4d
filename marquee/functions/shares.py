"""Shares of positive and negative reviews, as numbers and as display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percentage(count: Column | str, other: Column | str) -> Column:
    """``count / (count + other) * 100``, unrounded, in that order of operations.

    NULL when either count is NULL or both are 0.
    """
    c, o = _col(count), _col(other)
    return F.try_divide(c, c + o) * F.lit(100.0)


def share_text(count: Column | str, other: Column | str) -> Column:
    """Display text such as ``'3 (60.00%)'``.

    The two decimals are the exact fraction ``count * 100 / total`` rounded
    half up.  Integer arithmetic keeps it exact: the share in hundredths of a
    percent is ``(20000 * count + total) div (2 * total)``.  NULL when the
    counts are NULL or their total is 0.
    """
    c = _col(count).cast("bigint")
    total = c + _col(other).cast("bigint")
    numerator = c * 20000 + total
    denominator = total * 2
    # Exact integer division: the numerator minus its remainder is a multiple of
    # the denominator, so the quotient is an exact whole number.
    hundredths = F.when(
        total > 0, ((numerator - numerator % denominator) / denominator).cast("bigint")
    )
    return F.when(
        hundredths.isNotNull(),
        F.format_string(
            "%d (%d.%02d%%)", c, F.floor(hundredths / 100).cast("bigint"), hundredths % 100
        ),
    )
