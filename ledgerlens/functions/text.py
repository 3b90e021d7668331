"""Text standardisation: strip outer white space, then title-case.

Title case follows Python's ``str.title()``: in every maximal run of cased
letters the first letter is title-cased and the rest are lower-cased; any
other character (digit, apostrophe, hyphen, bracket, space, uncased letter)
ends the run, so ``chef's 10kg`` becomes ``Chef'S 10Kg``.

``standardize_text`` runs ``str.strip().title()`` in an Arrow UDF, once for each
distinct text of a batch, since names repeat.  It is exact by construction and much faster than
the built-in expression form (``title_case``), whose two Unicode regular
expressions dominate the cleaning job's CPU time.  ``strip_outer_space`` and
``title_case`` stay available as pure JVM expressions.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import ship_library

# Every character Python's str.strip() removes: Unicode White_Space plus the
# ASCII separators U+001C..U+001F.
OUTER_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A run of cased letters (upper, lower or title case), or a run of anything else.
CASED_RUN_PATTERN = r"[\p{IsUppercase}\p{IsLowercase}\p{IsTitlecase}]+|[^\p{IsUppercase}\p{IsLowercase}\p{IsTitlecase}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind; inner runs stay."""
    return F.btrim(_col(c), F.lit(OUTER_SPACE_CHARS))


def title_case(c: Column | str) -> Column:
    """Title-case every run of cased letters as a JVM expression; null stays null."""
    runs = F.regexp_extract_all(_col(c), F.lit(CASED_RUN_PATTERN), F.lit(0))
    return F.array_join(F.transform(runs, lambda run: F.initcap(run)), "")


def _standardize_udf():
    @F.arrow_udf("string")
    def standardize(values: pa.Array) -> pa.Array:
        texts = values.dictionary_encode()
        standard = [text.strip().title() for text in texts.dictionary.to_pylist()]
        return pa.array(standard, values.type).take(texts.indices)

    return standardize


_STANDARDIZE = None


def standardize_text(c: Column | str) -> Column:
    """Strip outer white space, then title-case (Python's ``strip().title()``)."""
    global _STANDARDIZE
    if _STANDARDIZE is None:
        _STANDARDIZE = _standardize_udf()
    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_library(spark)
    return _STANDARDIZE(_col(c))


def standardize_text_expr(c: Column | str) -> Column:
    """The same standardisation as built-in expressions only (no Python workers)."""
    return title_case(strip_outer_space(c))
