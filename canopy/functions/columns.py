"""Column expressions used across the loaders, resolvers and reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or scientific number with optional sign and surrounding spaces, or
# one of the special values NaN / Infinity / inf (any case).
NUMBER_PATTERN = (
    r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*$"
)
INFINITY_PATTERN = r"^\s*[+-]?(?i:inf|infinity)\s*$"
# A mantissa with a non-zero digit: such a number must not read as zero.
NONZERO_MANTISSA_PATTERN = r"^\s*[+-]?[0-9]*\.?[0-9]*[1-9]"
DIGITS_PATTERN = r"^[0-9]+$"
# Scheme and authority of an http(s) URL: lower-case scheme, then everything up
# to the first '/', '?' or '#'.
URL_ORIGIN_PATTERN = r"^https?://[^/?#]+"
# Accepted date layouts, tried in order.
DATE_FORMATS = ("yyyy-M-d", "M/d/yyyy")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c: str | Column) -> Column:
    """True when the text reads as a finite or special double without overflow.

    Text that overflows to infinity, or a non-zero number that underflows to 0,
    is not a number.  NULL stays NULL.
    """
    text = col(c)
    value = text.try_cast("double")
    overflow = (F.abs(value) == F.lit(float("inf"))) & ~text.rlike(INFINITY_PATTERN)
    underflow = (value == F.lit(0.0)) & text.rlike(NONZERO_MANTISSA_PATTERN)
    return text.rlike(NUMBER_PATTERN) & value.isNotNull() & ~overflow & ~underflow


def to_number(c: str | Column) -> Column:
    """The double value of a text that passes ``is_number``, else NULL."""
    text = col(c)
    return F.when(is_number(text), F.trim(text).try_cast("double"))


def to_digits_int(c: str | Column) -> Column:
    """An integer when the trimmed text is only digits, else NULL."""
    text = F.trim(col(c))
    return F.when(text.rlike(DIGITS_PATTERN), text.try_cast("int"))


def to_date(c: str | Column) -> Column:
    """A date read as yyyy-M-d or else M/d/yyyy; NULL when neither fits."""
    text = F.trim(col(c))
    return F.coalesce(
        *[F.to_date(F.try_to_timestamp(text, F.lit(fmt))) for fmt in DATE_FORMATS]
    )


def split_synonyms(c: str | Column) -> Column:
    """Comma list to an array of trimmed items: order, repeats and empty items kept.

    The empty string gives an empty array and NULL stays NULL.
    """
    text = col(c)
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.transform(F.split(text, ","), lambda x: F.trim(x))
    )


def join_synonyms(c: str | Column) -> Column:
    """An array of synonyms back to one sheet cell, items joined with ', '."""
    return F.array_join(col(c), ", ")


def value_tokens(c: str | Column) -> Column:
    """The comma-separated items of an observation's values, untrimmed.

    The empty string gives no items; NULL stays NULL.  A trailing comma gives an
    empty last item.
    """
    text = col(c)
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.split(text, ",", -1)
    )


def url_origin(c: str | Column) -> Column:
    """Scheme and authority of an http(s) URL, case and port kept; NULL otherwise."""
    return F.regexp_substr(col(c), F.lit(URL_ORIGIN_PATTERN))


def url_form(c: str | Column) -> Column:
    """A URL with scheme, host case, a leading www. and one trailing / ignored."""
    text = F.lower(col(c))
    text = F.regexp_replace(text, r"^https?://", "")
    text = F.regexp_replace(text, r"^www\.", "")
    return F.regexp_replace(text, r"/$", "")


def mint_id(namespace: str, *parts: str | Column) -> Column:
    """A UUID-shaped id derived from the namespace and the given columns.

    The id is a pure function of its inputs, so a recomputed plan mints the same
    id again.  ``to_json`` of a struct keeps NULLs apart from empty strings.
    """
    payload = F.to_json(
        F.struct(F.lit(namespace).alias("ns"), *[col(p).alias(f"p{i}") for i, p in enumerate(parts)])
    )
    h = F.md5(payload)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def zone_sort_key(c: str | Column) -> Column:
    """Order key of a hardiness zone term: the number first, then the letter."""
    text = col(c)
    number = F.regexp_extract(text, r"^([0-9]+)", 1).try_cast("int")
    letter = F.regexp_extract(text, r"^[0-9]+(.*)$", 1)
    return F.struct(number.alias("number"), letter.alias("letter"), text.alias("text"))
