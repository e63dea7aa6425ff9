"""Text cleaning and parsing expressions.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never ship rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() knows it: the Unicode White_Space
# property plus the four information separators U+001C to U+001F.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"

# The same characters listed one by one: U+0009-U+000D, U+001C-U+0020,
# U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F,
# U+3000.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Characters a store location keeps: letters of every script, digits and other
# number characters, the underscore, and white space.  Everything else is
# stray punctuation and is deleted.
LOCATION_JUNK = r"[^\p{L}\p{N}_" + WHITE_SPACE + r"]"

# The first maximal run of Unicode decimal digits.
DIGIT_RUN = r"\p{Nd}+"

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent.  Thousands separators, 'nan', 'inf' and letters fail.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The same without an exponent, and the usual form of a dollar amount.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
DOLLARS = r"^\$[0-9]+\.[0-9]+\z"

# A JSON-style integer, as an id must be written.
INTEGER_NUMBER = r"^-?[0-9]+\z"

# An ISO calendar date with four-digit year and two-digit month and day.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove white space (Unicode and U+001C-U+001F) from both ends.

    A character-set trim, not a regular expression: it runs in a single
    pass over the ends of the text.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE_CHARS))


def clean_location(c: Column | str) -> Column:
    """Delete stray punctuation from a location, then strip both ends.

    Case, underscores, accents and inner white space survive:
    ``'St. Corwin'`` gives ``'St Corwin'`` and ``'A & B'`` gives ``'A  B'``.
    Null stays null.  Deleting first and stripping second makes the result
    idempotent.
    """
    return strip_space(F.regexp_replace(_col(c), LOCATION_JUNK, ""))


def first_digit_run(c: Column | str) -> Column:
    """The first maximal run of decimal digits, or the text itself if none.

    Signs and later runs are lost: ``'-42'`` gives ``'42'`` and
    ``'P123x456'`` gives ``'123'``.
    """
    c = _col(c)
    return F.coalesce(F.regexp_substr(c, F.lit(DIGIT_RUN)), c)


def product_number(text: Column | str) -> Column:
    """Read a product id text as an int.

    Only ASCII digits that fit a 32-bit signed int give a number; other
    scripts' digits, empty text and overflow give null.
    """
    text = _col(text)
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int"))


def _decimal(text: Column, precision: int, scale: int) -> Column:
    """A plain decimal number as an exact decimal, null when it does not fit.

    Converting a number such as 1e-100000000 digit by digit takes minutes.
    Where the exponent outweighs the digits written, the value is zero or does
    not fit, whatever the digits are.  Few amounts have an exponent, so only
    those are looked at that closely.
    """
    kind = f"decimal({precision},{scale})"
    exponent = F.regexp_extract(text, r"[eE]([+-]?[0-9]+)\z", 1)
    # An exponent beyond an int is as extreme as its sign says.
    extreme = F.when(exponent.startswith("-"), F.lit(-(2**31) + 1)).otherwise(F.lit(2**31 - 1))
    power = F.when(exponent == "", F.lit(0)).otherwise(F.coalesce(exponent.try_cast("int"), extreme)).cast("long")
    is_zero = ~text.rlike(r"^[^eE]*[1-9]")
    reach = F.length(text) + precision
    scientific = F.when(is_zero | (power < -reach), F.lit(0).cast(kind)).when(power <= reach, text.try_cast(kind))
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast(kind)).when(text.rlike(DECIMAL_NUMBER), scientific)


def money(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Parse a dollar amount text to an exact decimal, null when unreadable.

    Every ``$`` is deleted wherever it stands, white space is stripped from
    both ends, and what is left must be a plain decimal number.  The value is
    rounded half up to ``scale`` places and is null when it does not fit.

    Most amounts read like ``$12.34`` and need no cleaning.  The others are read
    inside an array function, which keeps their long expression out of the code
    generated for every line: Java does not compile methods that grow too large.
    """
    c = _col(c)
    usual = F.substr(c, F.lit(2)).try_cast(f"decimal({precision},{scale})")

    def cleaned(text: Column) -> Column:
        return _decimal(strip_space(F.replace(text, F.lit("$"), F.lit(""))), precision, scale)

    return F.when(c.rlike(DOLLARS), usual).otherwise(F.transform(F.array(c), cleaned)[0])


def iso_date(c: Column | str) -> Column:
    """Read ``yyyy-MM-dd`` text as a real calendar date, else null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def json_integer(c: Column | str) -> Column:
    """Read the text of a JSON integer (bare or quoted) as a bigint, else null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_NUMBER), c.try_cast("bigint"))


def json_decimal(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Read the text of a JSON number (bare or quoted) as a rounded decimal."""
    c = _col(c)
    return _decimal(c, precision, scale)
