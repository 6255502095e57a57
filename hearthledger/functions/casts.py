"""Lenient casts for values that arrive as loosely typed API text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Calendar dates the sources write: ISO with dashes, or the same with slashes.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_SLASH_DATE = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"

# A plain decimal numeral: optional sign, digits and/or a fraction, optional exponent.
_DECIMAL_NUMERAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Text that already ends in a UTC designator or a numeric offset.
_FULL_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]|$)"
_HAS_OFFSET = r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_milliunits(c: Column | str) -> Column:
    """Integer milliunits (1/1000 of a currency unit) to a double currency amount."""
    return _col(c).cast("double") / F.lit(1000.0)


def as_text(c: Column | str) -> Column:
    """Force a column whose landed type drifts to text."""
    return _col(c).cast("string")


def null_of(data_type: DataType | str) -> Column:
    """A typed NULL placeholder column."""
    return F.lit(None).cast(data_type)


def try_double(c: Column | str) -> Column:
    """Double from a number or numeric text; NULL when it is not a plain numeral."""
    return numeric_text(_col(c).cast("string"))


def numeric_text(c: Column | str) -> Column:
    """Parse text as a double only when, trimmed of spaces, it is a plain decimal numeral.

    Rejects forms a bare cast would accept or mangle: ``1d``, ``1f``, ``NaN``,
    ``Infinity``, ``1_000``, ``21,5`` and the empty string.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(_DECIMAL_NUMERAL), t.try_cast("double"))


def try_bool(c: Column | str) -> Column:
    """Boolean from a boolean or text such as ``true``/``false``; NULL otherwise."""
    return _col(c).cast("string").try_cast("boolean")


def try_date_text(c: Column | str, allow_slashes: bool = True) -> Column:
    """Date from ``YYYY-MM-DD`` (or ``YYYY/MM/DD``) text naming a real day, else NULL.

    Partial dates such as ``2025-01`` and impossible ones such as ``2025-13-01``
    give NULL instead of being completed or raising.
    """
    t = _col(c).cast("string")
    ok = t.rlike(_ISO_DATE)
    if allow_slashes:
        ok = ok | t.rlike(_SLASH_DATE)
        t = F.translate(t, "/", "-")
    return F.when(ok, t.try_cast("date"))


def try_instant(c: Column | str) -> Column:
    """Instant from ISO 8601 text with ``Z`` or a numeric offset; NULL if unparsable.

    Text without an offset is read as UTC, so the result never depends on the
    session time zone.
    """
    t = F.trim(_col(c).cast("string"))
    with_zone = F.when(t.rlike(_HAS_OFFSET), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(_FULL_DATE), with_zone.try_cast("timestamp"))


def try_local_ts(c: Column | str) -> Column:
    """Wall-clock timestamp from ISO text; a trailing ``Z`` or offset is ignored."""
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(_FULL_DATE), t.try_cast("timestamp_ntz"))


def round_half_even_int(c: Column | str) -> Column:
    """Round a double to the nearest integer with halves to even (62.5 -> 62, 66.6 -> 67)."""
    return F.bround(_col(c).cast("double"), 0).try_cast("int")
