"""Quoting for Spark SQL expression text built from column names and constants.

Expressions with many nodes (the Wilson bound, the 24 breakdown sums) are cheaper to
build as one `F.expr` than as dozens of Column calls, each a round trip to the JVM.
Only column names and constants of the report specification go into such text, and
both are quoted here; data values never do.
"""

from __future__ import annotations


def ident(name: str) -> str:
    """A column name as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value) -> str:
    """A Python constant as a SQL literal (strings quoted, floats as doubles)."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return repr(float(value)) + "D"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def in_list(values) -> str:
    return ", ".join(literal(v) for v in values)
