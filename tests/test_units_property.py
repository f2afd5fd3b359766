import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridgeline.functions.units import parse_quantity, quantity_status
from ridgeline.spec import ENGINE_RULE, MAX_POWER_RULE, MILEAGE_RULE

DECIMAL = re.compile(r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
NAN = re.compile(r" *[+-]?nan", re.IGNORECASE)


def python_rule(text, rule):
    """The parse rule written out in plain Python: (status, value)."""
    if text is None:
        return "null", None
    rest = text
    for chars in rule.strip_sets:
        rest = rest.rstrip(chars)
    if NAN.fullmatch(rest):
        return "null", None
    if DECIMAL.fullmatch(rest):
        return "value", float(rest)
    if rule.empty_is_null and rest == "":
        return "null", None
    return "error", None


ALPHABET = " 0123456789.+-kmplCbh/gnaNAc"


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=9)), min_size=1, max_size=300))
def test_column_rule_equals_python_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    for rule in (MILEAGE_RULE, ENGINE_RULE, MAX_POWER_RULE):
        got = df.select(
            "i", quantity_status(F.col("s"), rule).alias("status"), parse_quantity(F.col("s"), rule, "s", "null").alias("v")
        ).orderBy("i").collect()
        expected = [python_rule(v, rule) for v in values]
        assert [(r["status"], r["v"]) for r in got] == expected
