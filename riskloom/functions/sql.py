"""Turn Python values and names into SQL expression text."""

import math
from collections.abc import Iterable, Mapping


def literal(value: str | float | bool | None) -> str:
    """The SQL literal of a value. Floats become doubles, and text is never read as a ``${variable}``."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def quoted(name: str) -> str:
    """A column name as an identifier, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"


def array_of(values: Iterable) -> str:
    """An array of literals."""
    return f"array({', '.join(map(literal, values))})"


def is_in(expression: str, values: Iterable) -> str:
    """Whether the expression equals one of the values."""
    listed = ", ".join(map(literal, values))
    return f"{expression} IN ({listed})" if listed else "false"


def lookup(expression: str, table: Mapping, default: str | float | None = None) -> str:
    """The value that a short table gives the expression, else ``default``."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in table.items()
    )
    return (
        f"CASE {expression} {branches} ELSE {literal(default)} END"
        if table
        else literal(default)
    )


def total(terms: Iterable[str]) -> str:
    """The sum of the terms, added from left to right."""
    return f"({' + '.join(terms)})"


def struct_of(fields: Mapping[str, str]) -> str:
    """A struct of named expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def explode_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """A generator that turns each input row into the given rows of named expressions."""
    return f"inline(array({', '.join(map(struct_of, rows))}))"


def transform_columns(columns: Iterable[str], *steps: str) -> str:
    """An array of the columns' values, each put through the steps, which call it ``x``.

    A step appears once in the plan however many columns there are, and sees the step before
    it as a ready value. That keeps generated code small enough for the JVM to compile.
    """
    values = f"array({', '.join(columns)})"
    for step in steps:
        values = f"transform({values}, x -> {step})"
    return values
