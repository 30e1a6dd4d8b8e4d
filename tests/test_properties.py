"""Expressions checked against plain-Python versions on generated inputs."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.functions import is_half_star, is_valid_rating_text, parsed_rating, share_text

_SPACE = "[ \t\n\r\f\x0b]"
_PLAIN = re.compile(_SPACE + r"*(-?[0-9]+(?:\.[0-9]+)?)" + _SPACE + "*")


def python_parse(text):
    if text is None:
        return None
    m = _PLAIN.fullmatch(text)
    return float(m.group(1)) if m else None


def python_share_text(count, other):
    if count is None or other is None or count + other == 0:
        return None
    share = (Decimal(count) * 100 / Decimal(count + other)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return f"{count} ({share}%)"


# Rating-like text: digits, signs, points, commas, letters, ASCII white space
# and a few other space characters that do not count as white space here.
rating_text = st.one_of(
    st.none(),
    st.text(alphabet=" \t\n\x0b\xa0\x850123456789.-+,eENaInf", max_size=8),
    st.from_regex(r"\A[ \t\n\r\x0b\x85]?-?[0-9]{1,3}(\.[0-9]{1,3})?[ \t\r\f]?\Z"),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(rating_text, min_size=1, max_size=40))
def test_rating_parse_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "rating string")
    rows = df.select(
        "rating",
        parsed_rating("rating").alias("value"),
        is_valid_rating_text("rating").alias("valid"),
    ).collect()
    for r in rows:
        want = python_parse(r.rating)
        assert r.value == want, r.rating
        if want is None:
            assert not r.valid
        else:
            assert bool(r.valid) == (0.5 <= want <= 5.0 and want * 2 == int(want * 2)), r.rating


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(0, 10**6)), min_size=1, max_size=30))
def test_share_text_matches_exact_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "p bigint, n bigint")
    got = [r[0] for r in df.select(share_text("p", "n")).collect()]
    assert got == [python_share_text(p, n) for p, n in pairs]


def test_half_star_column_check(spark):
    df = spark.createDataFrame([(x / 4,) for x in range(-4, 30)], "r double")
    got = [r[0] for r in df.select(is_half_star("r")).collect()]
    assert got == [0.5 <= x / 4 <= 5 and (x / 4 * 2).is_integer() for x in range(-4, 30)]
