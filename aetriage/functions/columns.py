"""Scalar column expressions: parsing raw text, codes and the watchlist match."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aetriage.schemas import WATCHLIST

# A plain decimal number, optionally signed, with optional surrounding blanks.
DECIMAL = r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*$"

# A run of Unicode white space.
BLANKS = r"[\s\p{Z}\x{85}\x{1c}-\x{1f}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_yyyymmdd(c: Column | str) -> Column:
    """Text ``yyyyMMdd`` of a real calendar date as a DATE; anything else is null.

    ``try_to_date`` never fails the job; the eight-digit guard rejects text the
    pattern parser would otherwise accept in lenient forms.
    """
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def parse_age(c: Column | str) -> Column:
    """Age text as a 32-bit float when it is a plain decimal number, else null.

    Spark's cast alone accepts ``67f``, ``67d``, ``NaN`` and exponents, so the
    text is checked first.  Units are not converted.
    """
    c = _col(c)
    return F.when(c.rlike(DECIMAL), F.trim(c).try_cast(T.FloatType()))


def normalize_repeated(c: Column | str, element: T.StructType) -> Column:
    """Raw JSON text holding a list, a lone object, null or nothing, as a list.

    A lone object becomes a one-element list, null or absent becomes an empty
    list, and null list elements are dropped (``{}`` stays an element).  Elements
    are parsed one by one: one that is no object has null fields and spares the rest.
    """
    raw = _col(c)
    listed = F.transform(F.array_compact(F.from_json(raw, T.ArrayType(T.StringType()))),
                         lambda item: F.from_json(item, element))
    alone = F.when(raw.rlike(r"^\s*\{"), F.array(F.from_json(raw, element)))
    return F.coalesce(F.when(raw.rlike(r"^\s*\["), listed), alone,
                      F.array().cast(T.ArrayType(element)))


def role_code(characterization: Column | str) -> Column:
    """``PS`` for a primary suspect drug (code 1, as text or number), else ``C``."""
    return F.when(_col(characterization) == F.lit("1"), F.lit("PS")).otherwise(F.lit("C"))


def watchlist_flag(name: Column | str, terms: Iterable[str] = WATCHLIST) -> Column:
    """1 when the upper-cased name contains any term as a substring, else 0.

    Terms are literal text, tested with byte-level substring search (faster than
    one regular-expression alternation; the upper-cased name is computed once by
    subexpression elimination).  A null name and an empty term list give 0.
    """
    terms = sorted({t.upper() for t in terms if t})
    if not terms:
        return F.lit(0)
    upper = F.upper(F.coalesce(_col(name), F.lit("")))
    return reduce(lambda a, b: a | b, [upper.contains(F.lit(t)) for t in terms]).cast("int")


def bare_upper(text: Column | str) -> Column:
    """Upper-cased text freed of Unicode white space at both ends."""
    return F.regexp_replace(F.upper(text), f"^{BLANKS}|{BLANKS}$", "")


def single_spaced_upper(text: Column | str) -> Column:
    """``bare_upper`` with each inner run of white space turned into one blank."""
    return F.regexp_replace(bare_upper(text), BLANKS, " ")


def encode_sex(sex: Column | str) -> Column:
    """1 for ``1``/``M``, 0 for ``2``/``F``, -1 otherwise (exact comparison)."""
    s = _col(sex)
    return (F.when(s.isin("1", "M"), 1).when(s.isin("2", "F"), 0).otherwise(-1)
            .cast(T.ByteType()))


def report_version(version_text: Column | str) -> Column:
    """Integer report version; missing or non-integer text counts as 0."""
    return F.coalesce(F.trim(_col(version_text)).try_cast(T.IntegerType()), F.lit(0))


def year_of(date: Column | str) -> Column:
    """Calendar year of a date as a 64-bit integer (null stays null)."""
    return F.year(_col(date)).cast(T.LongType())
