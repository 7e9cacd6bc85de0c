"""Catalog text cleaning as built-in Spark expressions (no Python UDFs).

White space means Unicode white space plus the ASCII separators U+001C to
U+001F, the set Python's ``str.strip``/``str.split`` use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WS = r"[\s\x{1c}-\x{1f}]"
_STRIP = rf"(?U)^{WS}+|{WS}+$"

# Leading SKU prefixes removed once, case-insensitively (the first is a Cyrillic С, U+0421).
SKU_PREFIXES = ["1С_", "ERP-", "ART-", "OLD-"]

# Ordered category rules: the first key contained in the lower-cased text picks the category.
CATEGORY_RULES: list[tuple[list[str], str]] = [
    (["fan", "вентилятор", "ventilator"], "вентиляторы"),
    (["grille", "решетка", "ızgarası"], "решетки для вентиляторов"),
    (["lock", "замок", "hinge", "петля"], "промышленная фурнитура"),
    (["connector", "разъем", "konnektör"], "промышленные разъемы"),
    (["seal", "уплотнитель", "conta"], "уплотнители"),
    (["gland", "ввод"], "кабельные вводы"),
]


def strip_ws(c: Column) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(c, _STRIP, "")


def _blank_to_null(c: Column) -> Column:
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("string"))


def normalize_sku(c: Column) -> Column:
    """Normal form of a supplier SKU.

    In order: strip white space; remove one leading prefix of ``SKU_PREFIXES``
    ignoring case (Unicode rules); upper-case; ``_`` -> ``-``; collapse runs of
    ``-``; an empty result is NULL. Not idempotent by design.
    """
    alternatives = "|".join(SKU_PREFIXES)
    s = strip_ws(c)
    s = F.regexp_replace(s, f"(?iu)^(?:{alternatives})", "")
    s = F.upper(s)
    s = F.translate(s, "_", "-")
    s = F.regexp_replace(s, "-{2,}", "-")
    return _blank_to_null(c).otherwise(F.nullif(s, F.lit("")))


def _is_shouted(word: Column) -> Column:
    """A word with a cased letter and no lower-case or title-case letter."""
    return word.rlike(r"\p{IsUppercase}") & ~word.rlike(r"[\p{IsLowercase}\p{IsTitlecase}]")


def normalize_name(c: Column) -> Column:
    """Tidy a product name: trim, single spaces, shouted words capitalised.

    NULL or '' gives NULL; text of only white space gives ''. A word longer
    than one character written all in capitals becomes its first letter in
    title case and the rest lower case; other words are kept.
    """
    words = F.split(strip_ws(c), rf"(?U){WS}+")
    fixed = F.transform(
        words,
        lambda w: F.when((F.length(w) > 1) & _is_shouted(w), F.initcap(w)).otherwise(w),
    )
    return _blank_to_null(c).otherwise(F.array_join(fixed, " "))


def normalize_category(c: Column, rules: list[tuple[list[str], str]] | None = None) -> Column:
    """Map category text onto catalog categories by ordered substring rules.

    NULL or '' gives 'other'. Otherwise the stripped, lower-cased text is
    tested against the keys in order; the first contained key picks the
    category, and no match keeps the lower-cased text.
    """
    rules = CATEGORY_RULES if rules is None else rules
    text = F.lower(strip_ws(c))
    out = None
    for keys, category in rules:
        for key in keys:
            cond = F.instr(text, key) > 0
            out = F.when(cond, F.lit(category)) if out is None else out.when(cond, F.lit(category))
    out = text if out is None else out.otherwise(text)
    return F.when(c.isNull() | (c == ""), F.lit("other")).otherwise(out)


def pack_specifications(cols: list[str]) -> Column:
    """JSON object of the given columns whose value is neither NULL nor ''.

    Values are written as JSON strings (dates as yyyy-MM-dd) in column order;
    non-ASCII text is kept unescaped. ``to_json`` leaves NULL fields out.
    """
    fields = []
    for name in cols:
        value = F.col(name).cast("string")
        fields.append(F.nullif(value, F.lit("")).alias(name))
    return F.to_json(F.struct(*fields))
