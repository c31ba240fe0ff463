"""Text forms of items and itemsets, as Python prints them, built from column expressions.

Reports show itemsets the way Python prints strings, tuples and lists:
``'a'``, ``('a', 'b')``, ``['a', 'b']``.  A string literal uses single quotes
unless the text holds a single quote and no double quote; backslashes, the
chosen quote and control characters are escaped.  Everything runs inside the
JVM, so rendering stays in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's escapes for the three named control characters.
_NAMED_ESCAPES = [("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")]


def _escape_controls(c: Column) -> Column:
    for raw, escaped in _NAMED_ESCAPES:
        c = F.replace(c, F.lit(raw), F.lit(escaped))
    # Remaining C0 controls and DEL print as \xNN.
    for code in list(range(0, 9)) + list(range(11, 13)) + list(range(14, 32)) + [127]:
        c = F.replace(c, F.lit(chr(code)), F.lit("\\x%02x" % code))
    return c


def py_str_literal(c: Column) -> Column:
    """The Python ``repr`` of a string column: ``it's`` becomes ``"it's"``."""
    c = c.cast("string")
    backslashed = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    use_double = (F.instr(c, "'") > 0) & (F.instr(c, '"') == 0)
    single = F.concat(F.lit("'"), _escape_controls(F.replace(backslashed, F.lit("'"), F.lit("\\'"))), F.lit("'"))
    double = F.concat(F.lit('"'), _escape_controls(backslashed), F.lit('"'))
    return F.when(use_double, double).otherwise(single)


def py_tuple_literal(itemset: Column) -> Column:
    """The Python ``repr`` of a tuple of strings: ``('a', 'b')``, and ``('a',)`` for one item."""
    parts = F.array_join(F.transform(itemset, py_str_literal), ", ")
    return F.when(F.size(itemset) == 1, F.concat(F.lit("("), parts, F.lit(",)"))).otherwise(
        F.concat(F.lit("("), parts, F.lit(")"))
    )


def bare_singleton(itemset: Column) -> Column:
    """``('a')``: one item between single quotes, verbatim, with no escaping."""
    return F.concat(F.lit("('"), F.element_at(itemset, 1), F.lit("')"))


def tuple_style_entry(itemset: Column) -> Column:
    """One entry of a tuple-style level line: ``('a')`` for size 1, a tuple literal above."""
    return F.when(F.size(itemset) == 1, bare_singleton(itemset)).otherwise(py_tuple_literal(itemset))


def list_style_entry(itemset: Column) -> Column:
    """One entry of a list-style level line: ``'a'`` for size 1, a tuple literal above."""
    return F.when(F.size(itemset) == 1, py_str_literal(F.element_at(itemset, 1))).otherwise(
        py_tuple_literal(itemset)
    )
