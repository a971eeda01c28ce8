"""Text and byte column functions: decoding, splitting, defaults and composite keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bytes_to_text(c: ColumnOrName) -> Column:
    """UTF-8 bytes as text; each invalid sequence becomes U+FFFD. NULL stays NULL."""
    return F.make_valid_utf8(col(c).cast("string"))


def is_valid_text(c: ColumnOrName) -> Column:
    """True when the bytes are valid UTF-8 (NULL for NULL)."""
    return F.is_valid_utf8(col(c).cast("string"))


def quote_regex(literal: str) -> str:
    """A Java regular expression matching ``literal`` verbatim.

    A single ordinary character stays as it is, which Java splits at without a pattern.
    """
    if len(literal) == 1 and literal not in "\\.$|()[{^?*+":
        return literal
    return "\\Q" + literal.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_fields(c: ColumnOrName, delimiter: str = ",") -> Column:
    """Split text at every ``delimiter``; no quoting, empty and trailing fields kept."""
    return F.split(col(c), quote_regex(delimiter), -1)


def field_at(array: ColumnOrName, index: int) -> Column:
    """Zero-based array element, NULL when out of range."""
    return F.get(col(array), index)


def null_default(c: ColumnOrName, default: str = "") -> Column:
    """Replace NULL with ``default``."""
    return F.coalesce(col(c), F.lit(default))


def composite_key(separator: str, *parts: ColumnOrName) -> Column:
    """Join parts with ``separator``; NULL parts count as empty, so the key is never NULL.

    Parts are not escaped: a part that contains the separator makes the key ambiguous.
    """
    return F.concat_ws(separator, *[null_default(p) for p in parts])


def text_to_bytes(*parts: ColumnOrName) -> Column:
    """Concatenate text (and numbers rendered as text) and serialise as UTF-8."""
    return F.concat(*[col(p).cast("string") for p in parts]).cast("binary")
