"""Daily series from formulas over component volumes and other series, such as ``100 * [Power generation] / [own_use]``."""

from __future__ import annotations

import ast
import re

from pyspark.sql import Column, DataFrame, functions as F

NAME = re.compile(r"\[([^\]]*)\]")


def _names(formula: str) -> list[str]:
    return NAME.findall(formula)


def _expression(formula: str, value_of: dict[str, Column]) -> Column:
    """The formula as a column; a division by 0 gives NULL. Raises ValueError for anything but arithmetic."""
    names = _names(formula)
    places = iter(range(len(names)))

    def column(node: ast.expr) -> Column:
        match node:
            case ast.BinOp(left, op, right):
                a, b = column(left), column(right)
                match op:
                    case ast.Add():
                        return a + b
                    case ast.Sub():
                        return a - b
                    case ast.Mult():
                        return a * b
                    case ast.Div():
                        return F.when(b != 0, a / F.when(b != 0, b))
            case ast.UnaryOp(ast.USub(), operand):
                return -column(operand)
            case ast.UnaryOp(ast.UAdd(), operand):
                return column(operand)
            case ast.Constant(int() | float() as number) if not isinstance(number, bool):
                return F.lit(float(number))
            case ast.Name(name) if name.startswith("series_"):
                return value_of[names[int(name.removeprefix("series_"))]]
        raise ValueError("only names in square brackets, numbers, + - * / and round brackets are allowed")

    try:
        return column(ast.parse(NAME.sub(lambda _: f" series_{next(places)} ", formula).strip(), mode="eval").body)
    except (SyntaxError, KeyError, IndexError) as error:
        raise ValueError("the formula can't be read") from error


def check_series(formulas: dict[str, str], components: set[str]) -> tuple[list[str], dict[str, str]]:
    """Names of the valid series, each after those it needs, and the reason for each invalid one."""
    order: list[str] = []
    reasons: dict[str, str] = {}
    for name, formula in formulas.items():
        unknown = [n for n in _names(formula) if n not in formulas and n not in components]
        if unknown:
            reasons[name] = f"unknown name {unknown[0]}"
            continue
        try:
            _expression(formula, {n: F.lit(0.0) for n in _names(formula)})
        except ValueError as error:
            reasons[name] = str(error)
    left = [name for name in formulas if name not in reasons]
    while left:
        needs = {name: [n for n in _names(formulas[name]) if n in formulas and n not in order] for name in left}
        ready = [name for name in left if not needs[name]]
        if not ready:
            break
        order += ready
        left = [name for name in left if name not in ready]

    def reaches(start: str) -> set[str]:
        seen, todo = set(), [start]
        while todo:
            more = [n for n in _names(formulas[todo.pop()]) if n in formulas and n not in seen]
            seen.update(more)
            todo += more
        return seen

    for name in left:
        others = reaches(name)
        reasons[name] = "depends on itself" if name in others else f"needs the invalid series {min(others & (set(reasons) | set(left)))}"
    return order, reasons


def derived_series(breakdown: DataFrame, formulas: dict[str, str], components: set[str]) -> DataFrame:
    """series, gas_day and value for each valid formula and each gas day of ``breakdown``.

    A value is NULL where a component or series it needs has none, or a divisor is 0. A series named like a component
    stands for itself. See :func:`check_series` for the series left out.
    """
    order, _ = check_series(formulas, components)
    schema = "series string, gas_day date, value double"
    if not order:
        return breakdown.sparkSession.createDataFrame([], schema)
    used = sorted({n for name in order for n in _names(formulas[name]) if n not in formulas})
    volume = lambda name: F.sum(F.when(F.col("component") == name, F.col("volume_mcm")))
    days = breakdown.groupBy("gas_day").agg(F.count("*").alias("_n"), *[volume(name).alias(f"component_{i}") for i, name in enumerate(used)])
    value_of = {name: F.col(f"component_{i}") for i, name in enumerate(used)}
    for i, name in enumerate(order):
        days = days.withColumn(f"value_{i}", _expression(formulas[name], value_of).cast("double"))
        value_of[name] = F.col(f"value_{i}")
    listed = F.array(*[F.struct(F.lit(name).alias("series"), F.col(f"value_{i}").alias("value")) for i, name in enumerate(order)])
    return days.select("gas_day", F.explode(listed).alias("_s")).select("_s.series", "gas_day", "_s.value")
