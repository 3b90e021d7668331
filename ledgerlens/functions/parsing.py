"""Lenient parsing of typed-in amounts and sale dates as column expressions.

Both parsers return null instead of failing, so a caller can decide whether a
bad value rejects the row, fails the job or passes through.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.functions.text import strip_outer_space

# An optionally signed decimal number: digits with an optional fractional
# part, or a fractional part alone.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)$"

# A sale date: YYYY-MM-DD, optionally followed by HH:MM:SS on a 24-hour clock.
SALE_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$"

ISO_DATE = "YYYY-MM-DD"
# Parts of a date format and the digits they stand for.
DATE_FIELDS = {"YYYY": "([0-9]{4})", "MM": "([0-9]{2})", "M": "([0-9]{1,2})", "DD": "([0-9]{2})", "D": "([0-9]{1,2})"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount_text(c: Column | str) -> Column:
    """The amount text with every ``$`` and comma removed and outer space stripped."""
    return strip_outer_space(F.regexp_replace(_col(c), F.lit(r"[$,]"), F.lit("")))


def parse_amount(c: Column | str) -> Column:
    """Exact decimal value of an amount such as ``-$1,234.50``; null when not a number."""
    text = amount_text(c)
    return F.when(text.rlike(DECIMAL_NUMBER_PATTERN), text.try_cast(S.MONEY))


def is_number(c: Column | str) -> Column:
    """True when the amount text is a decimal number of any length; false for junk, null for null."""
    return amount_text(c).rlike(DECIMAL_NUMBER_PATTERN)


def amount_as_double(c: Column | str) -> Column:
    """Value of an amount text with any number of digits; null when not a number."""
    return F.when(is_number(c), amount_text(c).try_cast("double"))


def _parse_date_format(text: Column, date_format: str) -> Column:
    if date_format == ISO_DATE:
        # The shape is checked first because a cast alone also accepts forms such as a bare year.
        return F.when(text.rlike(SALE_DATE_PATTERN), text.try_cast("timestamp_ntz"))
    parts = re.split("(YYYY|MM|M|DD|D)", date_format)
    fields = [part[0] for part in parts[1::2]]
    if sorted(fields) != ["D", "M", "Y"]:
        raise ValueError(f"{date_format!r} must name year, month and day once each")
    shape = "".join(DATE_FIELDS.get(part, re.escape(part)) for part in parts)
    pattern = f"^{shape}(?: ((?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]))?$"
    year, month, day = (F.lpad(F.regexp_extract(text, pattern, fields.index(f) + 1), n, "0") for f, n in (("Y", 4), ("M", 2), ("D", 2)))
    time = F.coalesce(F.nullif(F.regexp_extract(text, pattern, 4), F.lit("")), F.lit("00:00:00"))
    iso = F.concat(year, F.lit("-"), month, F.lit("-"), day, F.lit(" "), time)
    return F.when(text.rlike(pattern), iso.try_cast("timestamp_ntz"))


def parse_sale_date(c: Column | str, formats: Sequence[str] = (ISO_DATE,)) -> Column:
    """Zone-less timestamp of a typed date in the first of ``formats`` that fits and names a real date.

    A format is made of YYYY, MM, DD (two digits each), M and D (one or two) and
    any characters between them, such as ``D/M/YYYY``.  A space and a time HH:MM:SS
    may follow; otherwise it is midnight.  Nothing depends on the session's time
    zone.  Impossible dates (``2023-02-30``) give null.
    """
    text = strip_outer_space(c)
    return F.coalesce(*[_parse_date_format(text, f) for f in formats])


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(_col(c).cast("date"), "month")
