"""Formulas in x: values, missing results and refused text."""

import math

import pytest
from pyspark.sql import functions as F

from sensorweave.functions.formulas import formula_column

VALUES = {
    "x * 9 / 5 + 32": lambda x: x * 9 / 5 + 32,
    "-x ** 2 + 3 % 2": lambda x: -(x**2) + 1,
    "1 / (x - 2)": lambda x: None if x == 2 else 1 / (x - 2),
    "x % 0": lambda x: None,
    "SQRT(abs(x)) + pi()": lambda x: math.sqrt(abs(x)) + math.pi,
    "if(x > 1 and not x == 3, 10, greatest(x, 0, -1))": lambda x: 10 if x > 1 and x != 3 else max(x, 0),
    "round(x / 3, 2) + ceil(x)": lambda x: round(x / 3, 2) + math.ceil(x),
    "ln(pow(2, x))": lambda x: x * math.log(2),
}


def test_values(spark):
    rows = [-1.5, 0.5, 2.0, 3.0]
    df = spark.createDataFrame([(x,) for x in rows], "x double")
    got = df.select("x", *[formula_column(f, F.col("x")).alias(str(i)) for i, f in enumerate(VALUES)]).collect()
    for row in got:
        assert list(row)[1:] == pytest.approx([None if (v := f(row["x"])) is None else v for f in VALUES.values()])


@pytest.mark.parametrize("text", [
    "", "y + 1", "x; 1", "x x", "'x'", "x.y", "x[0]", "lambda: x", "x if x else 1", "True", "sqrt(x, 2)", "x > 1", "(select 1)", "x +",
    "reflect('java.lang.Math', 'abs', x)", "`reflect`('java.lang.System','nanoTime')", "reflect/**/('java.lang.System','nanoTime')",
    "(SELECT max(value) FROM readings)", "__import__('os')", "java_method('a', 'b')", "(" * 5000 + "x" + ")" * 5000, "sqrt(*x)", "x -- comment",
])
def test_refused(spark, text):
    with pytest.raises(ValueError):
        formula_column(text, F.lit(1.0))
