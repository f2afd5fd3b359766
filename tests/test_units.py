import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ridgeline.functions.units import ERROR, GAP, VALUE, parse_quantity, quantity_status
from ridgeline.spec import ENGINE_RULE, MAX_POWER_RULE, MILEAGE_RULE


def _parse(spark, values, rule, errors="raise"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    out = df.select("i", parse_quantity(F.col("s"), rule, "s", errors).alias("v")).orderBy("i")
    return [r["v"] for r in out.collect()]


def test_mileage_strips_both_units_without_converting(spark):
    assert _parse(spark, ["23.4 kmpl", "17.3 km/kg", "0.0 kmpl", "23.40 kmpl", "23 kmpl"], MILEAGE_RULE) == [
        23.4, 17.3, 0.0, 23.4, 23.0
    ]


def test_engine_and_power(spark):
    assert _parse(spark, ["1248 CC", "1248"], ENGINE_RULE) == [1248.0, 1248.0]
    assert _parse(spark, ["74 bhp", "74bhp", "74.0 bhp", "0", " bhp", "bhp"], MAX_POWER_RULE) == [
        74.0, 74.0, 74.0, 0.0, None, None
    ]


def test_null_and_nan_are_gaps(spark):
    for rule in (MILEAGE_RULE, ENGINE_RULE, MAX_POWER_RULE):
        assert _parse(spark, [None, "nan", "NaN", "NAN"], rule) == [None] * 4


@pytest.mark.parametrize(
    "value,rule",
    [
        (" kmpl", MILEAGE_RULE),
        ("5 l/kg", MILEAGE_RULE),
        ("1248 cc", ENGINE_RULE),
        (" CC", ENGINE_RULE),
        ("1.5d", ENGINE_RULE),
        ("0x1p3", ENGINE_RULE),
        ("inf", MAX_POWER_RULE),
        ("6.1 l/100km", MILEAGE_RULE),
    ],
)
def test_unparsable_text_fails_the_job(spark, value, rule):
    with pytest.raises(PySparkException):
        _parse(spark, [value], rule)


def test_null_errors_mode_and_status(spark):
    assert _parse(spark, ["1248 cc", "1248 CC"], ENGINE_RULE, errors="null") == [None, 1248.0]
    df = spark.createDataFrame([("74 bhp",), (" bhp",), ("x bhp",), (None,)], "s string")
    got = [r[0] for r in df.select(quantity_status(F.col("s"), MAX_POWER_RULE)).collect()]
    assert got == [VALUE, GAP, ERROR, GAP]
