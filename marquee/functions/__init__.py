"""Column expressions shared by the operators."""

from .ratings import (
    HIGH_TENDENCY_THRESHOLD,
    LEGACY_THRESHOLD,
    POSITIVE_THRESHOLD,
    is_half_star,
    is_plain_decimal,
    is_valid_rating_text,
    parsed_rating,
    rating_type,
    sentiment,
    utc_day,
)
from .shares import percentage, share_text
from .text import flatten_for_tsv, is_blank, normalized_tag, strip_space

__all__ = [
    "HIGH_TENDENCY_THRESHOLD",
    "LEGACY_THRESHOLD",
    "POSITIVE_THRESHOLD",
    "flatten_for_tsv",
    "is_blank",
    "is_half_star",
    "is_plain_decimal",
    "is_valid_rating_text",
    "normalized_tag",
    "parsed_rating",
    "percentage",
    "rating_type",
    "sentiment",
    "share_text",
    "strip_space",
    "utc_day",
]
