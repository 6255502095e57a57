"""Filter predicates with explicit NULL handling, and small text keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matches(c: Column | str, pattern: str) -> Column:
    """Case-sensitive ``LIKE``; NULL input fails (and fails the negation too)."""
    return _col(c).like(pattern)


def not_flagged(c: Column | str) -> Column:
    """True unless the flag is true; NULL counts as not flagged."""
    return ~F.coalesce(_col(c), F.lit(False))


def differs(c: Column | str, value) -> Column:
    """Inequality that keeps NULL: ``NULL`` differs from any value."""
    return ~_col(c).eqNullSafe(F.lit(value))


def on_or_after(c: Column | str, start) -> Column:
    """Inclusive lower bound; NULL fails."""
    return _col(c) >= F.lit(start)


def domain_of(entity_id: Column | str) -> Column:
    """Text before the first dot of an entity id (the whole id when it has none)."""
    return F.split_part(_col(entity_id), F.lit("."), F.lit(1))


def storage_key(entity_id: Column | str) -> Column:
    """Entity id with dots replaced by underscores."""
    return F.translate(_col(entity_id), ".", "_")
