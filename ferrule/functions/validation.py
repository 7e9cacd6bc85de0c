"""Cell rules of the warehouse feeds, as Spark column expressions.

A feed cell arrives as text. Each rule returns the reason a cell breaks it, or
NULL when the cell passes:

* ``null``       a NOT NULL column is NULL;
* ``too_long``   text longer than its limit, counted in Unicode code points;
* ``bad_date``   not a real calendar day written yyyy-MM-dd;
* ``bad_number`` not an optional sign, digits and an optional point with digits
                 (surrounding white space allowed);
* ``overflow``   a number with too many integer digits for its decimal type
                 (after rounding to four places, half away from zero).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
REASONS = ("bad_date", "bad_number", "null", "overflow", "too_long")


@dataclass(frozen=True)
class CellRule:
    """How one feed column is checked and typed.

    kind is ``text``, ``date`` or ``decimal``; precision/scale apply to
    decimals; max_len to text; not_null to any kind.
    """

    column: str
    kind: str = "text"
    max_len: int | None = None
    not_null: bool = False
    precision: int = 15
    scale: int = 4

    def typed(self, c: Column) -> Column:
        """The cell cast to its table type (NULL for a cell that breaks the rule)."""
        if self.kind == "date":
            return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
        if self.kind == "decimal":
            dtype = f"decimal({self.precision},{self.scale})"
            return F.when(c.rlike(NUMBER_PATTERN), F.regexp_replace(c, r"^\s+|\s+$", "").try_cast(dtype))
        return c

    def reason(self, c: Column, typed: Column | None = None) -> Column:
        """Why the cell breaks the rule, or NULL if it passes; ``typed`` is its typed value if a column has it already."""
        typed = self.typed(c) if typed is None else typed
        checks = []
        if self.not_null:
            checks.append((c.isNull(), "null"))
        if self.kind == "text" and self.max_len is not None:
            checks.append((F.length(c) > self.max_len, "too_long"))
        if self.kind == "date":
            checks.append((c.isNotNull() & typed.isNull(), "bad_date"))
        if self.kind == "decimal":
            # Most cells have a value, which settles both.
            broken = c.isNotNull() & typed.isNull()
            checks.append((broken & ~c.rlike(NUMBER_PATTERN), "bad_number"))
            checks.append((broken, "overflow"))
        if not checks:
            return F.lit(None).cast("string")
        expr = None
        for cond, label in checks:
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        return expr


def violations_array(rules: list[CellRule]) -> Column:
    """Array of (column_name, reason, value) for every cell of a row that breaks its rule."""
    checked = [r for r in rules if r.not_null or r.max_len is not None or r.kind != "text"]
    if not checked:
        return F.array().cast("array<struct<column_name:string,reason:string,value:string>>")
    cells = F.array(
        *[
            F.struct(
                F.lit(r.column).alias("column_name"),
                r.reason(F.col(r.column)).alias("reason"),
                F.col(r.column).cast("string").alias("value"),
            )
            for r in checked
        ]
    )
    return F.filter(cells, lambda x: x["reason"].isNotNull())
