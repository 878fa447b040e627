"""Column expressions that turn raw export text into typed values.

Every rule checks the shape of the text with a regular expression first and only
then converts, so that Spark's lenient casts (which accept '1e2', '2017' or
'2017-1-5') never let malformed text through. A value that fails becomes NULL
and its row stays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally followed by a space or 'T' and HH:mm:ss with optional fraction.
TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?\z"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INT_SHAPE = r"^[+-]?[0-9]+\z"
MONEY_SHAPE = r"^-?[0-9]+([.][0-9]+)?\z"
NUMBER_SHAPE = r"^[+-]?[0-9]+([.][0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: str | Column) -> Column:
    """Text to timestamp_ntz; fractional seconds round half up to whole seconds.

    A date alone means midnight. Impossible dates and any other shape give NULL.
    """
    txt = _col(c)
    whole = F.regexp_replace(F.substring(txt, 1, 19), "T", " ").try_cast("timestamp_ntz")
    # Character 21 is the first fractional digit; half up means it is 5 or more.
    round_up = F.substring(txt, 21, 1) >= F.lit("5")
    rounded = F.when(round_up, whole + F.make_dt_interval(secs=F.lit(1))).otherwise(whole)
    return F.when(txt.rlike(TIME_SHAPE), rounded)


def parse_date_prefix(c: str | Column) -> Column:
    """The first ten characters as a yyyy-MM-dd date, else NULL."""
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(DATE_SHAPE), head.try_cast("date"))


def parse_int(c: str | Column, trim: bool = False) -> Column:
    """An optional sign and digits as an int; overflow and other text give NULL."""
    txt = F.trim(_col(c)) if trim else _col(c)
    return F.when(txt.rlike(INT_SHAPE), txt.try_cast("int"))


def parse_money(c: str | Column) -> Column:
    """Optional minus, digits, optional point and digits; spaces around are ignored.

    Rounds half up to two places and must fit decimal(12,2), else NULL.
    """
    txt = F.trim(_col(c))
    return F.when(txt.rlike(MONEY_SHAPE), txt.try_cast("decimal(12,2)"))


def parse_number(c: str | Column) -> Column:
    """A plain decimal number (optional sign, digits, optional fraction) as a double."""
    txt = F.trim(_col(c))
    return F.when(txt.rlike(NUMBER_SHAPE), txt.try_cast("double"))


# Conversion of each clean type from raw text.
CONVERSIONS = {
    "timestamp": parse_time,
    "date": parse_date_prefix,
    "int": parse_int,
    "int_trimmed": lambda c: parse_int(c, trim=True),
    "money": parse_money,
    "number": parse_number,
}


def cast_columns(df, types: dict[str, str]):
    """Convert the named text columns by their clean type; other columns pass through.

    Types are 'timestamp', 'date', 'int', 'int_trimmed', 'money' and 'number'. A
    value that fails becomes NULL and its row stays.
    """
    return df.select(*[CONVERSIONS[types[c]](c).alias(c) if c in types else F.col(c) for c in df.columns])
