"""Format-preserving pseudonyms for personal data, as column expressions only.

Personal values found in a text are replaced by values of the same format.  Each
replacement is a permutation of all values of that format under a secret key (a
Feistel network), so equal values stay equal across documents, different values stay
different, and without the key nothing leads back.

* card numbers (valid Luhn check): all digits but the last are permuted and the
  check digit is made anew, so the pseudonym is valid too;
* IPv4 addresses: the 32-bit number is permuted;
* calendar dates: the day is permuted within its century and written in the order in
  which it stood: year first, day first, or with slashes month first.  A slash date
  that is none month first, as 25/12/1990, is read day first;
* phone and social security numbers: digits permuted, punctuation and country code kept.
  Phone numbers without country code are known in the forms usual in the United States,
  the United Kingdom, France, Germany and Spain, and keep the first digits that show the
  form; a count of nine digits written like a Spanish number is taken for one;
* e-mail addresses: letters and digits before the top-level domain are permuted;
* access keys and passwords: letters and digits of the value are permuted, however
  long it is.

Numbers and dates that fail their check are no personal data and stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import free_name, read_text_table

ROUNDS = 8  # even, so that both halves end where they began

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_KEYWORD = r"(?i:password|passwd|secret|token|api_?key)[\"']?\s{0,3}[:=]\s{0,3}[\"']?"
# National phone numbers: British and German (area code, then six digits or more), French
# (pairs), any of these without blanks, and Spanish, unless part of a longer number.
_NATIONAL = (
    r"(?:\(0[1-9]\d{1,4}\) ?|0[1-9]\d{1,4}(?: ?[/-] ?| ))"
    r"(?:\d{3,4}[ -]?\d{3,5}|\d\d(?:[ -]\d\d){2,3}|\d{3}(?:[ -]\d\d){2})"
    r"|0[1-9](?:[ .-]?\d\d){4}|0[1-9]\d{8,10}"
    r"|(?<!\d[ .,])(?:[6-9]\d\d(?: ?\d{3}){2}|[6-9]\d\d(?:[ .-]\d\d){3}|[89]\d[ -]\d{3}(?:[ -]?\d\d){2})"
    r"(?![ .]\d{3}(?!\d)|[.,]\d)"
)
# What stays of a phone number: its country code, or what shows a national form.
_PHONE_HEAD = r"(?:\+|00)\d{1,3}(?=\D)|\(?0[1-9]|[6-9](?=(?:\D?\d){8}\z)"
# Kind and pattern, in the order in which they are tried at a place.
PATTERNS = {
    "secret": rf"AKIA[0-9A-Z]{{16}}|{_KEYWORD}[A-Za-z0-9+/_-]{{8,}}+",
    "email": r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "date": r"\d{4}-\d\d-\d\d|\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4}|\d\d?-\d\d?-\d{4}",
    "ip": rf"(?!0\d(?:\.\d\d){{4}}(?!\d)){_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}",
    "card": r"\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,7}|3\d{3}([ -]?)\d{6}\2\d{5}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": r"(?:\+\d{1,3}[ .-]?|00[1-9]\d{0,2}[ .-])\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}[.-]\d{3}[.-]\d{4}"
    rf"|{_NATIONAL}",
}
_ANY = rf"(?<![A-Za-z0-9])(?=[A-Za-z0-9+(._%-])(?:{'|'.join(PATTERNS.values())})(?![A-Za-z0-9])"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(key), *parts).cast("binary"), 256)


def permuted_number(number: Column, rows: Column, columns: Column, key: str) -> Column:
    """Permute ``number`` among 0 .. rows * columns - 1.

    The number is a place in a grid; each round moves one coordinate by a keyed
    function of the other, which can be undone, so no two numbers meet.
    """

    def round_(s: Column, i: Column) -> Column:
        move = F.conv(F.substring(_digest(key, i.cast("string"), s["b"].cast("string")), 1, 15), 16, 10)
        return F.struct(
            s["b"].alias("a"),
            ((s["a"] + move.cast("long") % s["m"]) % s["m"]).alias("b"),
            s["n"].alias("m"),
            s["m"].alias("n"),
        )

    start = F.struct(
        F.floor(number / columns).cast("long").alias("a"),
        (number % columns).cast("long").alias("b"),
        rows.cast("long").alias("m"),
        columns.cast("long").alias("n"),
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start, round_, lambda s: s["a"] * columns.cast("long") + s["b"]
    )


def permuted_characters(value: Column, key: str) -> Column:
    """Permute digits among digits and letters among letters of their case; every
    other character stays.  Each half is shifted by a keyed function of the other."""

    def shifted(chars: Column, digest: Column) -> Column:
        def shift(c: Column, i: Column) -> Column:
            by = F.conv(F.substr(digest, i % 31 * 2 + F.lit(1), F.lit(4)), 16, 10).cast("int")
            code = F.ascii(c)

            def turn(first: str, size: int) -> Column:
                return F.char((code - ord(first) + by) % size + ord(first))

            return (
                F.when(c.between("0", "9"), turn("0", 10))
                .when(c.between("a", "z"), turn("a", 26))
                .when(c.between("A", "Z"), turn("A", 26))
                .otherwise(c)
            )

        return F.transform(chars, shift)

    def round_(s: Column, i: Column) -> Column:
        digest = _digest(key, i.cast("string"), F.array_join(s["b"], ""))
        return F.struct(s["b"].alias("a"), _with(digest, lambda d: shifted(s["a"], d)).alias("b"))

    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(
        F.split(F.substr(value, F.lit(1), half), "").alias("a"),
        F.split(F.substr(value, half + 1), "").alias("b"),
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start, round_, lambda s: F.array_join(F.concat(s["a"], s["b"]), "")
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _refilled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced, in order, by ``digits``."""

    def step(s: Column, c: Column) -> Column:
        digit = c.between("0", "9")
        put = F.when(digit, F.substr(digits, s["at"], F.lit(1))).otherwise(c)
        return F.struct(F.concat(s["text"], put).alias("text"), (s["at"] + digit.cast("int")).alias("at"))

    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))
    return F.aggregate(F.split(form, ""), start, step, lambda s: s["text"])


def luhn_sum(digits: Column) -> Column:
    """Luhn sum of a digit string, its last digit counted once."""

    def weighed(c: Column, i: Column) -> Column:
        d = c.cast("int")
        twice = F.when(d > 4, d * 2 - 9).otherwise(d * 2)
        return F.when(i % 2 == 1, twice).otherwise(d)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weighed), F.lit(0), lambda a, b: a + b)


def _card(value: Column, key: str) -> Column:
    def renewed(body: Column) -> Column:
        check = (10 - luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10
        return _refilled(value, F.concat(body, check.cast("string")))

    digits = _digits(value)
    body = permuted_characters(F.substr(digits, F.lit(1), F.length(digits) - 1), key + ":card")
    return F.when(luhn_sum(digits) % 10 == 0, _with(body, renewed))


def _ip(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("long"))
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda n, o: n * 256 + o)
    side = F.lit(65536)
    return _with(
        permuted_number(number, side, side, key + ":ip"),
        lambda n: F.concat_ws(".", *[(F.floor(n / 256**i) % 256).cast("string") for i in (3, 2, 1, 0)]),
    )


def _date(value: Column, key: str) -> Column:
    """A century has 36,524 days, or 36,525 if its first year is a leap year."""
    parts = F.transform(F.split(value, "[-./]"), lambda p: F.lpad(p, F.greatest(F.length(p), F.lit(2)), "0"))

    def read(*order: int) -> Column:
        return F.try_to_date(F.concat_ws("-", *[F.try_element_at(parts, F.lit(i)) for i in order]), "yyyy-MM-dd")

    slashes, year_first = value.contains("/"), F.regexp(value, F.lit(r"\A\d{4}"))
    month_first = F.when(slashes, read(3, 1, 2))

    def moved(day: Column) -> Column:
        first = F.concat(F.substring(day.cast("string"), 1, 2), F.lit("00-01-01")).cast("date")
        leap = F.dayofyear(F.concat(F.substring(day.cast("string"), 1, 2), F.lit("00-12-31")).cast("date")) == 366
        rows, columns = F.when(leap, 75).otherwise(92), F.when(leap, 487).otherwise(397)
        number = permuted_number(F.datediff(day, first), rows, columns, key + ":date")
        return F.date_add(first, number.cast("int"))

    def written(day: Column) -> Column:
        return (
            F.when(year_first, F.date_format(day, "yyyy-MM-dd"))
            .when(month_first.isNotNull(), F.date_format(day, "MM/dd/yyyy"))
            .when(slashes, F.date_format(day, "dd/MM/yyyy"))
            .when(value.contains("."), F.date_format(day, "dd.MM.yyyy"))
            .otherwise(F.date_format(day, "dd-MM-yyyy"))
        )

    valid = F.when(year_first, read(1, 2, 3)).otherwise(F.coalesce(month_first, read(3, 2, 1)))
    return F.when(valid >= F.lit("1000-01-01").cast("date"), _with(_with(valid, moved), written))


def _after(prefix: str, value: Column, suffix: str, key: str) -> Column:
    """Permute the characters between a fixed beginning and a fixed end."""
    head = F.regexp_extract(value, rf"\A(?:{prefix})", 0)
    tail = F.regexp_extract(value, rf"(?:{suffix})\z", 0)
    middle = F.substr(value, F.length(head) + 1, F.length(value) - F.length(head) - F.length(tail))
    return F.concat(head, permuted_characters(middle, key), tail)


def _pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of ``found`` (kind, value); null where its check fails."""
    kind, value = found["kind"], found["value"]
    return (
        F.when(kind == "email", _after("", value, r"\.[A-Za-z0-9-]+", key + ":email"))
        .when(kind == "secret", _after(f"AKIA|{_KEYWORD}", value, "", key + ":secret"))
        .when(kind == "date", _date(value, key))
        .when(kind == "ip", _ip(value, key))
        .when(kind == "card", _card(value, key))
        .when(kind == "ssn", _refilled(value, permuted_characters(_digits(value), key + ":ssn")))
        .when(kind == "phone", _after(_PHONE_HEAD, value, "", key + ":phone"))
    )


def pseudonymised(text: Column, key: str) -> Column:
    """``text`` taken apart: ``text`` with pseudonyms, and ``found`` with each value's
    ``kind``, ``value`` and ``pseudonym``.

    A null text gives a null ``text`` and nothing found.  Texts of any length are
    read whole.
    """

    def kind_of(value: Column) -> Column:
        case = F
        for kind, pattern in PATTERNS.items():
            case = case.when(F.regexp(value, F.lit(rf"\A(?:{pattern})\z")), kind)
        return case

    def judged(value: Column) -> Column:
        typed = F.struct(kind_of(value).alias("kind"), value.alias("value"))
        return _with(
            typed,
            lambda f: F.struct(f["kind"].alias("kind"), f["value"].alias("value"), _pseudonym(f, key).alias("pseudonym")),
        )

    def rebuilt(found: Column) -> Column:
        between = F.split(text, _ANY, -1)
        pieces = F.zip_with(
            between, found, lambda b, f: F.concat(b, F.coalesce(f["pseudonym"], f["value"], F.lit("")))
        )
        return F.struct(
            F.when(F.size(found) > 0, F.array_join(pieces, "")).otherwise(text).alias("text"),
            F.filter(found, lambda f: f["pseudonym"].isNotNull()).alias("found"),
        )

    values = F.coalesce(F.regexp_extract_all(text, F.lit(_ANY), F.lit(0)), F.array().cast("array<string>"))
    return _with(F.transform(values, judged), rebuilt)


def replace_personal_data(docs: DataFrame, key: str, text: str = "text", found: str | None = None) -> DataFrame:
    """Replace personal values in the column ``text`` by their pseudonyms.

    All rows and columns stay, repeated rows alike.  With ``found``, a column of that
    name (replacing any other) lists the values replaced.
    """
    result = free_name(docs, "pseudonymised")
    out = docs.withColumn(result, pseudonymised(F.col(text), key)).withColumn(text, F.col(result)["text"])
    if found:
        out = out.withColumn(found, F.col(result)["found"])
    return out.drop(result)


def pseudonymise_documents(spark: SparkSession, tables_dir: str, key: str = "change this key") -> DataFrame:
    """Every document with its personal data replaced, and how many values of each
    kind were.  Pass a secret ``key`` to keep the pseudonyms from being undone."""
    docs = read_text_table(spark, tables_dir, "documents").select("doc_id", "text")
    out = replace_personal_data(docs, key, found="found")
    kinds = F.transform("found", lambda f: f["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).alias(f"n_{k}") for k in PATTERNS]
    return out.select("doc_id", "text", F.size("found").alias("n_replaced"), *counts)
