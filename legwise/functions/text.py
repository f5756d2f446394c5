"""Text columns: splitting delimited lines, dates and numbers in text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Both patterns use possessive repeats, which neither recurse nor go back, so a
# line may hold any number of quoted pieces.
_ALL_FIELDS_QUOTED = r'^"[^"]*+"(?:;"[^"]*+")*+$'
_FIELD = r';((?:[^";]++|"[^"]*+")*+)'


def split_quoted_semicolon(line: Column) -> Column:
    """Split a ``;``-separated line, ignoring separators inside double quotes,
    and drop the quotes that enclose a field.

    Lines whose fields are all simply quoted (nearly every line) drop the outer
    quotes and split on the literal ``";"``. In other lines a field runs to the
    next ``;`` outside quotes. With an odd number of quotes, the first one
    closes a piece that began with the line.
    """
    simple = F.split(F.substring(line, F.lit(2), F.length(line) - 2), '";"', -1)
    odd = (F.length(line) - F.length(F.translate(line, '"', ""))) % 2 == 1
    found = F.regexp_extract_all(F.concat(F.when(odd, F.lit(';"')).otherwise(F.lit(";")), line), F.lit(_FIELD), F.lit(1))
    whole = F.transform(found, lambda p, i: F.when(odd & (i == 0), F.substring(p, F.lit(2), F.length(p))).otherwise(p))
    general = F.transform(whole, lambda p: F.regexp_replace(p, r'^"(.*)"$', "$1"))
    return F.when(line.rlike(_ALL_FIELDS_QUOTED), simple).otherwise(general)


def split_plain(line: Column, sep: str) -> Column:
    """Split on every occurrence of a literal separator (no quoting)."""
    import re

    return F.split(line, re.escape(sep), -1)


def field(parts: Column, k: int) -> Column:
    """The k-th field (1-based), NULL when the line is shorter or the field empty."""
    return F.nullif(F.try_element_at(parts, F.lit(k)), F.lit(""))


def first_iso_date(c: Column) -> Column:
    """First ``yyyy-MM-dd`` found in a text, as a date (NULL if none or invalid)."""
    found = F.regexp_extract(c, r"(\d{4}-\d{2}-\d{2})", 1)
    return F.try_to_date(F.nullif(found, F.lit("")), "yyyy-MM-dd")


def plain_decimal(c: Column) -> Column:
    """Double only for a plain decimal number written with a point."""
    return F.when(c.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), c.cast("double"))


def comma_decimal(c: Column) -> Column:
    """Double from a number that may use a decimal comma; NULL when not numeric."""
    t = F.regexp_replace(c, ",", ".")
    return F.when(t.rlike(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"), F.trim(t).cast("double"))
