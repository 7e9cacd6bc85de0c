"""Metric label sets as Spark columns.

Samples carry labels as text ``{name="value",...}`` with ``\\``, ``"`` and
newline escaped. A series is a metric name plus its label set, compared as a
set of pairs whatever the order: the sorted array of (key, value) entries is
the grouping key (``lkey``); ``labels`` is the map rebuilt from it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PAIR = r'([a-zA-Z_][a-zA-Z0-9_]*)="([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_BACKSLASH_STANDIN = "\u0000"


def unescape(c: Column) -> Column:
    """Undo label-value escaping: ``\\\\`` -> ``\\``, ``\\"`` -> ``"``, ``\\n`` -> newline."""
    s = F.replace(c, F.lit("\\\\"), F.lit(_BACKSLASH_STANDIN))
    s = F.replace(s, F.lit('\\"'), F.lit('"'))
    s = F.replace(s, F.lit("\\n"), F.lit("\n"))
    return F.replace(s, F.lit(_BACKSLASH_STANDIN), F.lit("\\"))


def parse_labels(text: Column) -> Column:
    """Label text -> map<string,string> (keys in text order)."""
    names = F.regexp_extract_all(text, F.lit(_PAIR), 1)
    values = F.transform(F.regexp_extract_all(text, F.lit(_PAIR), 2), unescape)
    return F.map_from_arrays(names, values)


def label_key(labels: Column) -> Column:
    """Order-free grouping key of a label map: its entries sorted by key."""
    return F.array_sort(F.map_entries(labels))


def key_to_map(lkey: Column) -> Column:
    """Label map of a grouping key."""
    return F.map_from_entries(lkey)


def label(labels: Column, name: str) -> Column:
    """A label's value, '' when absent."""
    return F.coalesce(F.try_element_at(labels, F.lit(name)), F.lit(""))


def with_labels(labels: Column, add: dict[str, str | Column], only_if_absent: bool = False) -> Column:
    """``labels`` with ``add`` merged in; existing keys are replaced unless ``only_if_absent``."""
    if not add:
        return labels
    keys = list(add)
    extra = F.create_map(*[x for k in keys for x in (F.lit(k), F.lit(add[k]))])
    if only_if_absent:
        kept = F.map_filter(extra, lambda k, v: ~F.map_contains_key(labels, k))
        return F.map_concat(labels, kept)
    base = F.map_filter(labels, lambda k, v: ~k.isin(keys))
    return F.map_concat(base, extra)


def without_label(labels: Column, name: str) -> Column:
    """``labels`` minus one key."""
    return F.map_filter(labels, lambda k, v: k != F.lit(name))
