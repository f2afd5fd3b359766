import pytest
from pyspark.sql import functions as F

from ridgeline.operators.features import scaler_stats, standardise
from ridgeline.operators.ridge import moments


def test_population_deviation_and_constant_columns(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0), (10.0, 7.0)], "x double, c double")
    m = moments(df, [F.col("x"), F.col("c")], F.lit(0.0))
    mean_x, scale_x = scaler_stats(m.means[0], m.stddevs[0], m.mins[0], m.maxs[0])
    mean_c, scale_c = scaler_stats(m.means[1], m.stddevs[1], m.mins[1], m.maxs[1])
    assert (mean_x, scale_x) == pytest.approx((4.0, 3.5355339), rel=1e-7)
    assert (mean_c, scale_c) == (7.0, 1.0)
    later = spark.createDataFrame([(10.0, 9.0)], "x double, c double")
    got = later.select(standardise(F.col("x"), mean_x, scale_x), standardise(F.col("c"), mean_c, scale_c)).first()
    assert got[0] == pytest.approx(1.697056, rel=1e-6) and got[1] == 2.0
