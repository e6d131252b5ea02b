"""Typing raw feed text and other scalar helpers, all as JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Layout of a valid transaction timestamp: YYYY-MM-DD HH:MM:SS, whole seconds.
TIMESTAMP_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A valid amount: digits, optionally one decimal comma or point followed by digits.
AMOUNT_LAYOUT = r"^ *[0-9]+([.,][0-9]+)? *\z"
# The digits of a valid amount up to the third fraction digit, after a decimal comma became a point.
AMOUNT_CUT = r"^ *([0-9]+(\.[0-9]{0,3})?)"
# Amounts must stay below this many roubles after rounding to cents.
AMOUNT_LIMIT = 100_000_000
# Open end of a validity interval.
OPEN_END = "5999-12-31"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c) -> Column:
    """Text ``YYYY-MM-DD HH:MM:SS`` naming a real calendar time to ``timestamp_ntz``; else null."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_LAYOUT), c.try_cast("timestamp_ntz"))


def timestamp_is_valid(c) -> Column:
    """True when the text parses under :func:`parse_timestamp`."""
    return F.coalesce(parse_timestamp(c).isNotNull(), F.lit(False))


def rounded_amount(c) -> Column:
    """Amount text rounded to cents, halves away from zero; null when the text is no number.

    Valid text is digits with at most one decimal comma or point, surrounded
    by optional spaces. Only the first three fraction digits decide rounding
    to cents (amounts are never negative), so the number is cut after them and
    cast exactly. decimal(18,3) is held in a long; a whole part too long for it
    is far above the limit anyway, and its failed cast (null) marks it invalid.
    """
    c = _col(c)
    cut = F.regexp_extract(F.translate(c, ",", "."), AMOUNT_CUT, 1)
    return F.when(c.rlike(AMOUNT_LAYOUT), F.round(cut.try_cast("decimal(18,3)"), 2))


def amount_is_valid(c) -> Column:
    """Null amounts are valid (they stay null); other text must be a number below the limit."""
    return amount_ok(_col(c), rounded_amount(c))


def amount_ok(raw: Column, rounded: Column) -> Column:
    """Validity of an amount given its raw text and :func:`rounded_amount` of it."""
    return raw.isNull() | F.coalesce(rounded < F.lit(AMOUNT_LIMIT), F.lit(False))


def parse_amount(c) -> Column:
    """Decimal-comma or decimal-point text to ``decimal(10,2)``; null when null or invalid."""
    return money(rounded_amount(c))


def money(rounded: Column) -> Column:
    """A rounded amount below the limit as ``decimal(10,2)``, else null."""
    return F.when(rounded < F.lit(AMOUNT_LIMIT), rounded.cast("decimal(10,2)"))


def date_from_file_name(c) -> Column:
    """The DDMMYYYY date between a file name's last underscore and its extension; null if it is no valid date."""
    digits = F.regexp_extract(F.substring_index(_col(c), "_", -1), r"^([0-9]{8})\.[A-Za-z]+\z", 1)
    return F.when(digits != "", F.try_to_date(digits, "ddMMyyyy"))


def full_name(last_name, first_name, patronymic) -> Column:
    """Name parts joined by single spaces, skipping nulls ('' when all are null)."""
    return F.concat_ws(" ", _col(last_name), _col(first_name), _col(patronymic))


def run_time(value: str) -> Column:
    """A fixed run time as a ``timestamp_ntz`` literal (text, so no zone shift)."""
    return F.lit(value).cast("timestamp_ntz")
