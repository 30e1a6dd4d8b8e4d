"""Column expressions for raw rating text.

Ratings arrive as text (``'4.0'``, ``'4'``, ``' 4.0'``, ``'abc'``, ``'4,5'``...).
The parsed rating is the text with surrounding white space removed, read as a
plain decimal number: an optional minus sign, digits, and optionally a point
followed by digits.  Anything else (``NaN``, ``Infinity``, ``1e3``, ``4,5``,
empty) is NULL.  A *valid* rating is one of the half stars 0.5, 1.0, ..., 5.0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space around rating text: space, tab, line feed, carriage return, form
# feed and vertical tab.
SPACE = r"[ \t\n\r\f\x0B]"

# A plain decimal number with optional surrounding white space.
PLAIN_DECIMAL = rf"^{SPACE}*-?[0-9]+(\.[0-9]+)?{SPACE}*\z"

# The plain decimal numbers equal to a half star 0.5, 1.0, ..., 5.0: 1 to 4
# with an optional .0... or .50...; 5 with an optional .0...; 0.50...; leading
# zeros allowed.  One pattern match decides validity without parsing.
HALF_STAR_DECIMAL = rf"^{SPACE}*(0*[1-4](\.(0+|50*))?|0*5(\.0+)?|0+\.50*){SPACE}*\z"

# Ratings at or above this value are positive reviews, below it negative.
POSITIVE_THRESHOLD = 4.0
# The split point of the earlier form of the movie summary.
LEGACY_THRESHOLD = 3.5
# Users whose mean rating reaches this value tend to rate high.
HIGH_TENDENCY_THRESHOLD = 4.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parsed_rating(text: Column | str = "rating") -> Column:
    """Raw rating text -> DOUBLE, NULL when it is not a plain decimal number.

    Text that matches the pattern casts exactly (the cast ignores the
    surrounding white space the pattern allows).
    """
    t = _col(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def is_plain_decimal(text: Column | str = "rating") -> Column:
    """True when rating text parses (NULL for NULL text)."""
    return _col(text).rlike(PLAIN_DECIMAL)


def is_valid_rating_text(text: Column | str = "rating") -> Column:
    """True when rating text parses to a half star 0.5 .. 5.0 (NULL for NULL)."""
    return _col(text).rlike(HALF_STAR_DECIMAL)


def is_half_star(rating: Column | str) -> Column:
    """True when a parsed rating is one of 0.5, 1.0, ..., 5.0 (NULL stays NULL)."""
    r = _col(rating)
    return (r >= 0.5) & (r <= 5.0) & (F.floor(r * 2) == r * 2)


def sentiment(rating: Column | str, threshold: float = POSITIVE_THRESHOLD) -> Column:
    """'positive' at or above the threshold, 'negative' below, NULL for NULL."""
    r = _col(rating)
    return F.when(r >= threshold, F.lit("positive")).when(r < threshold, F.lit("negative"))


def rating_type(average: Column | str, threshold: float = HIGH_TENDENCY_THRESHOLD) -> Column:
    """'high' when an average rating reaches the threshold, 'low' below it."""
    a = _col(average)
    return F.when(a >= threshold, F.lit("high")).when(a < threshold, F.lit("low"))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))
