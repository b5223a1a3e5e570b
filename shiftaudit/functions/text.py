"""Text and number rules of the reconciliation, as Spark Column expressions.

The portal and the audit runs use JavaScript, whose white-space class and ``trim``
cover NBSP and the other Unicode spaces, while Java's ``\\s`` and Spark's
``trim`` do not.  The explicit character set below restores the JavaScript
meaning.
Numbers are parsed leniently (strip percent signs, commas and spaces, read
the longest leading number, else zero) and printed in JavaScript's shortest
form (``10``, ``0.5``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JavaScript white space: tab, LF, VT, FF, CR, space, NBSP, OGHAM SPACE MARK,
# U+2000..U+200A, LINE/PARAGRAPH SEPARATOR, NNBSP, MMSP, IDEOGRAPHIC SPACE, BOM.
JS_SPACE_CHARS = "\t\n\x0b\x0c\r \u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) \
    + "\u2028\u2029\u202f\u205f\u3000\ufeff"
# Zero-width characters removed from matching keys: ZWSP, ZWNJ, ZWJ, BOM.
ZERO_WIDTH_CHARS = "\u200b\u200c\u200d\ufeff"

# Longest leading decimal number: sign, digits, optional fraction, optional exponent.
LEADING_NUMBER = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def js_trim(c: Column) -> Column:
    """Trim JavaScript white space from both ends."""
    return F.btrim(c, F.lit(JS_SPACE_CHARS))


def is_blank(c: Column) -> Column:
    """Null, empty or only white space."""
    return c.isNull() | (js_trim(c) == "")


def match_key_part(c: Column) -> Column:
    """Matching form of a name: drop zero-width chars, trim, collapse spaces, lower-case.

    Null becomes the empty string.
    """
    no_zw = F.translate(F.coalesce(c, F.lit("")), ZERO_WIDTH_CHARS, "")
    spaced = F.translate(js_trim(no_zw), JS_SPACE_CHARS, " " * len(JS_SPACE_CHARS))
    return F.lower(F.regexp_replace(spaced, " {2,}", " "))


def parse_number(c: Column) -> Column:
    """Lenient number: strip '%', ',' and white space, read a leading number, else 0.

    Non-finite results (overflow, 'Infinity') and null give 0.
    """
    stripped = F.translate(F.coalesce(c, F.lit("")), "%," + JS_SPACE_CHARS, "")
    text = F.regexp_extract(stripped, LEADING_NUMBER, 0)
    value = F.when(text == "", F.lit(None).cast("double")).otherwise(text.try_cast("double"))
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(finite, value).otherwise(F.lit(0.0))


def js_number_text(c: Column) -> Column:
    """A double printed the way JavaScript prints numbers for typical magnitudes.

    Integral values lose the '.0'; values between 1e-7 and 1e21 are written in
    plain decimal form with the shortest digits that round-trip.
    """
    java = c.cast("string")
    # From the shortest text, so that no digit is cut or made up; 17 digits fit either way.
    exact = F.when(F.abs(c) < 1, java.try_cast("decimal(38,26)").cast("string")).otherwise(java.try_cast("decimal(38,10)").cast("string"))
    plain = F.regexp_replace(F.regexp_replace(exact, "0+$", ""), "[.]$", "")
    mid = (F.abs(c) >= F.lit(1e-3)) & (F.abs(c) < F.lit(1e7))
    short = F.regexp_replace(java, "[.]0$", "")
    return F.when(c.isNull(), F.lit(None)) \
            .when(c == 0, F.lit("0")) \
            .when(mid, short) \
            .when((F.abs(c) >= F.lit(1e-7)) & (F.abs(c) < F.lit(1e21)), plain) \
            .otherwise(java)


def js_round_percent(num: Column, den: Column) -> Column:
    """round(num/den*100, 2) half up as JavaScript computes it; 0 when den <= 0."""
    return F.when(den > 0, F.floor(num / den * F.lit(10000.0) + F.lit(0.5)) / F.lit(100.0)).otherwise(F.lit(0.0))


PIECE = 4


def pieces(text: Column) -> Column:
    """Distinct runs of up to ``PIECE`` characters of a text, the empty run included.

    A text that contains a name also holds the name's ``first_piece``.  Joining on
    the pieces finds the names in a text without comparing every text with every name.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    runs = F.transform(F.sequence(F.lit(0), F.lit(PIECE)), lambda n: F.transform(starts, lambda i: text.substr(i, n)))
    return F.array_distinct(F.flatten(runs))


def first_piece(name: Column) -> Column:
    """The first ``PIECE`` characters of a name, or all of a shorter one."""
    return name.substr(1, PIECE)
