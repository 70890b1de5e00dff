"""Column expressions shared by every report.

Each function maps a ``Column`` to a ``Column`` built only from Spark's
built-in functions, so it stays inside whole-stage code generation and
never leaves the JVM.  The parsing rules are deliberately strict: the
indicator feed mixes numbers, yes/no answers, intervals and junk in one
text column, and each report must agree on what counts as a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, newline, carriage return, form feed, vertical tab.
ASCII_SPACE = r"[ \t\n\r\f\x0B]"

# Unicode white space (the White_Space property): separators plus the ASCII
# controls and NEL.  Used where text answers may carry tabs or no-break spaces.
UNICODE_SPACE = r"[\p{Z}\t\n\x0B\f\r\x{85}]"

# The same White_Space characters listed out: tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space
# mark, en quad through hair space, line separator, paragraph separator,
# narrow no-break space, medium mathematical space, ideographic space.
UNICODE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A whole decimal number (optional sign, point and exponent) or a signed
# infinity in any case, with surrounding ASCII white space allowed.
NUMBER_PATTERN = (
    r"^" + ASCII_SPACE + r"*"
    r"(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|[+-]?(?i:inf|infinity))"
    + ASCII_SPACE + r"*$"
)

# An unsigned number at the start of the text: '18.2 [17.5-19.0]' opens with 18.2.
LEADING_NUMBER_PATTERN = r"^" + ASCII_SPACE + r"*([0-9]+(?:\.[0-9]*)?)"

# Text that is one of the common spreadsheet and dataframe missing-value
# tokens.  Matching is exact and case-sensitive.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Recoding of the literal survey answer 'None' to descriptive text.
NO_CONDITION = "Nenhuma"
NO_ACTIVITY = "Não faz"

# Fallback region for rows whose region is unknown.
UNKNOWN_REGION = "Desconhecida"

# Ratings are on a 1-5 scale; rescaling divides by this fixed maximum.
RATING_MAX = 5.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ascii(c: Column | str) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.regexp_replace(_col(c), r"^" + ASCII_SPACE + r"+|" + ASCII_SPACE + r"+$", "")


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces...)."""
    return F.btrim(_col(c), F.lit(UNICODE_SPACE_CHARS))


def to_number(c: Column | str) -> Column:
    """Text to double when it is wholly a decimal number or a signed infinity, else null.

    '1d', '0x1p3', 'NaN', '1,5' and '18.2 [17.5-19.0]' are not numbers here, even
    though a plain cast would accept some of them.
    """
    c = _col(c)
    # Spark's cast itself ignores surrounding ASCII white space.
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def whole_int(d: Column) -> Column:
    """A double to int when it is whole and fits, else null."""
    return F.when(F.rint(d) == d, d.try_cast("int"))


def to_int(c: Column | str) -> Column:
    """Year text to int: parsed as ``to_number`` and kept only when whole.

    '2016' and '2016.0' give 2016; '2015-2016', '' and '2016.5' give null.
    """
    return whole_int(to_number(c))


def yes_no_flag(c: Column | str) -> Column:
    """'yes' to 1 and 'no' to 0 after trimming Unicode white space and lower-casing."""
    s = F.lower(strip_unicode(c))
    return F.when(s == "yes", F.lit(1)).when(s == "no", F.lit(0)).cast("int")


def leading_number(c: Column | str) -> Column:
    """The unsigned number that opens the text, as a double, else null.

    A text without one extracts as '', which does not cast.
    """
    return F.regexp_extract(_col(c), LEADING_NUMBER_PATTERN, 1).try_cast("double")


def round_even(c: Column | str, digits: int = 2) -> Column:
    """Round half to even at ``digits`` places: scale, round to the nearest integer, unscale."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def rescale(c: Column | str, maximum: float = RATING_MAX) -> Column:
    """Divide a rating by a fixed maximum (1-5 becomes 0.2-1.0); not min-max scaling."""
    return _col(c).cast("double") / F.lit(float(maximum))


def wellness_index(balance_norm: Column | str, isolation_norm: Column | str,
                   support_norm: Column | str) -> Column:
    """Composite index: (balance + (1 - isolation) + support) / 3; null if any part is."""
    return (_col(balance_norm) + (F.lit(1.0) - _col(isolation_norm)) + _col(support_norm)) / F.lit(3.0)


def wellness_from_ratings(balance: str = "balance_rating", isolation: str = "isolation_rating",
                          support: str = "support_rating") -> Column:
    """Wellness index straight from the raw 1-5 ratings."""
    return wellness_index(rescale(balance), rescale(isolation), rescale(support))


def recode_exact(c: Column | str, source: str, target: str) -> Column:
    """Whole-value, case-sensitive replacement of one text by another."""
    c = _col(c)
    return F.when(c == source, F.lit(target)).otherwise(c)


def tokens_to_null(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Null out text exactly equal to a missing-value token."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def is_missing(c: Column | str, floating: bool) -> Column:
    """Null, or NaN in a floating column."""
    c = _col(c)
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def non_nan(c: Column | str) -> Column:
    """NaN becomes null; everything else is kept."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_finite(c: Column | str) -> Column:
    """True for a value that is neither null, NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def normalize_text(c: Column | str) -> Column:
    """Trim Unicode white space and lower-case."""
    return F.lower(strip_unicode(c))


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))
