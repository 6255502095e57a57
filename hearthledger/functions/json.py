"""JSON access over text columns holding API objects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parsed(text: Column) -> Column:
    """The value of JSON text under the field ``v``; NULL unless the whole text is one JSON value.

    The parser ignores what follows the first value. Text with anything after
    it breaks at least one of the two wrappings.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    return F.when(listed, F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))))


def valid_json(c: Column | str) -> Column:
    """The text itself when it parses as JSON, otherwise NULL (empty and truncated text fail)."""
    t = _col(c)
    return F.when(_parsed(t).isNotNull(), t)


def json_text(c: Column | str, path: str) -> Column:
    """Value at a ``$.a.b`` path as unquoted text.

    NULL when the column is NULL, empty, malformed (including truncated) or
    lacks the path, or when the value is JSON null. The text is parsed once
    into a variant (several fields of one column share the parse through
    common-subexpression elimination) and fields are read from the binary
    variant, not re-parsed.
    """
    return F.try_variant_get(_parsed(_col(c)), f"$.v{path[1:]}", "string")


def json_fragment(c: Column | str, path: str) -> Column:
    """Value at a path as JSON text (objects and arrays stay JSON); NULL if absent or JSON null.

    The fragment is re-serialised from a parsed variant, so non-ASCII text is
    kept as is (not as escapes); object keys come out in sorted order.
    """
    v = F.try_variant_get(_parsed(_col(c)), f"$.v{path[1:]}", "variant")
    return F.when(~F.is_variant_null(v), F.to_json(v))
