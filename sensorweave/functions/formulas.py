"""Formulas that users type, turned into Spark columns.

The text is read as one arithmetic expression in ``x``. Only numbers, ``x``, the operators
below and the listed functions exist; everything else is refused before Spark sees anything.
Formula text never reaches the SQL parser and is never run as Python.
"""

from __future__ import annotations

import ast
import operator
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Functions of one number.
SINGLE = (
    "abs acos asin atan cbrt ceil cos cosh degrees exp floor ln log log10 log2 radians sign sin sinh sqrt tan tanh"
).split()

#: Functions of several numbers, with how many they take.
SEVERAL = {
    "atan2": (2, 2, F.atan2), "pow": (2, 2, F.pow), "power": (2, 2, F.pow), "mod": (2, 2, F.try_mod),
    "nullif": (2, 2, F.nullif), "try_divide": (2, 2, F.try_divide), "pi": (0, 0, F.pi),
    "coalesce": (1, 99, F.coalesce), "greatest": (2, 99, F.greatest), "least": (2, 99, F.least),
}

#: Division and remainder by zero give NULL.
OPERATORS = {
    ast.Add: operator.add, ast.Sub: operator.sub, ast.Mult: operator.mul, ast.Div: F.try_divide, ast.Mod: F.try_mod, ast.Pow: F.pow,
    ast.UAdd: lambda a: a, ast.USub: operator.neg, ast.Not: operator.invert, ast.And: operator.and_, ast.Or: operator.or_,
    ast.Lt: operator.lt, ast.LtE: operator.le, ast.Gt: operator.gt, ast.GtE: operator.ge, ast.Eq: operator.eq, ast.NotEq: operator.ne,
}


def formula_column(formula: str, x: Column) -> Column:
    """The formula's value as a double, with ``x`` bound to a column; NULL where it has no result.

    Conditions may stand in ``if(condition, then, else)`` alone. Raises ValueError for any other text.
    """
    try:
        tree = ast.parse(re.sub(r"\bif\s*\(", "if_(", formula.strip()), mode="eval").body
        return _number(tree, x.cast("double")).cast("double")
    except (SyntaxError, RecursionError, MemoryError) as exc:
        raise ValueError(f"not a formula in x: {formula!r}") from exc


def _number(node: ast.expr, x: Column) -> Column:
    match node:
        case ast.Constant(value=int() | float()) if not isinstance(node.value, bool):
            return F.lit(float(node.value))
        case ast.Name(id="x"):
            return x
        case ast.BinOp() if type(node.op) in OPERATORS:
            return OPERATORS[type(node.op)](_number(node.left, x), _number(node.right, x))
        case ast.UnaryOp(op=ast.UAdd() | ast.USub()):
            return OPERATORS[type(node.op)](_number(node.operand, x))
        case ast.Call(func=ast.Name(id=name), args=args, keywords=[]):
            return _call(name.lower(), args, x)
    raise ValueError(f"not allowed in a formula: {ast.unparse(node)}")


def _call(name: str, args: list[ast.expr], x: Column) -> Column:
    if name == "if_" and len(args) == 3:
        return F.when(_condition(args[0], x), _number(args[1], x)).otherwise(_number(args[2], x))
    if name == "round" and len(args) == 2 and isinstance(args[1], ast.Constant) and type(args[1].value) is int:
        return F.round(_number(args[0], x), args[1].value)
    if name in ("round", *SINGLE) and len(args) == 1:
        return getattr(F, name)(_number(args[0], x)).cast("double")
    least, most, function = SEVERAL.get(name, (1, 0, None))
    if not least <= len(args) <= most:
        raise ValueError(f"no such function in formulas: {name} with {len(args)} values")
    return function(*(_number(a, x) for a in args))


def _condition(node: ast.expr, x: Column) -> Column:
    match node:
        case ast.Compare(ops=[op], comparators=[right]) if type(op) in OPERATORS:
            return OPERATORS[type(op)](_number(node.left, x), _number(right, x))
        case ast.BoolOp(values=[first, *others]):
            out = _condition(first, x)
            for other in others:
                out = OPERATORS[type(node.op)](out, _condition(other, x))
            return out
        case ast.UnaryOp(op=ast.Not()):
            return ~_condition(node.operand, x)
    raise ValueError(f"not a condition: {ast.unparse(node)}")
