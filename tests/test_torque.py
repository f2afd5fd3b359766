import pytest

from ridgeline.functions.torque import torque_nm, torque_rpm
from ridgeline.plans.price_variants import price_with_torque
from pyspark.sql import functions as F


def test_torque_and_speed_from_text(spark):
    expected = {
        "11.5@ 4,500(kgm@ rpm)": (112.776475, 4500.0), "190Nm@ 1750-2750rpm": (190.0, 2750.0), "250 nm": (250.0, None),
        "22.4 KGM at 1750-2750rpm": (22.4 * 9.80665, 2750.0), "110(11.2)@ 4800": (110.0, 4800.0), "": (None, None),
        "NM": (None, None), "380Nm(38.7kgm)@ 2500rpm": (380.0, 2500.0), None: (None, None), "12,3.5.6": (123.5, 6.0),
    }
    rows = spark.createDataFrame([(t,) for t in expected], "torque string")
    for r in rows.select("torque", torque_nm(F.col("torque")), torque_rpm(F.col("torque"))).collect():
        assert (r[1], r[2]) == pytest.approx(expected[r[0]])


def test_prices_with_torque(spark, sf001):
    found = price_with_torque(spark, sf001).toPandas()
    assert len(found) == spark.read.parquet(f"{sf001}/score_listings.parquet").count()
    assert found["prediction"].notna().all() and found["torque_nm"].isna().any()
