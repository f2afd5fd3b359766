import glob

import pytest
from pyspark.sql import functions as F

from ridgeline.operators.row_index import with_row_index
from ridgeline.sources.predictions import (
    _packed,
    read_original_layout,
    read_predictions_csv,
    write_original_layout,
    write_positioned,
    write_predictions_csv,
)


def _predictions(spark, n=5000):
    return spark.range(n).select(
        ((F.col("id") * 7919) % n * 3 + 11).alias("row_id"), (F.col("id") * 1.5e4 - 3.25).alias("prediction")
    ).repartition(7)


def test_csv_folder_ascends_across_files(spark, scratch):
    preds = _predictions(spark)
    out = f"{scratch}/preds"
    write_predictions_csv(preds, out, in_order=True)
    seen = []
    for part in sorted(glob.glob(f"{out}/*/part-*.csv")):
        with open(part) as fh:
            lines = fh.read().splitlines()
        assert lines[0] == "row_id,prediction"
        seen += [int(line.split(",")[0]) for line in lines[1:]]
    assert seen == sorted(seen) and len(seen) == 5000
    back = {r["row_id"]: r["prediction"] for r in read_predictions_csv(spark, out).collect()}
    assert back == {r["row_id"]: r["prediction"] for r in preds.collect()}


def test_a_run_that_stops_while_writing_keeps_the_earlier_output(spark, scratch):
    out = f"{scratch}/preds"
    write_predictions_csv(_predictions(spark), out)
    broken = _predictions(spark).withColumn("prediction", F.when(F.col("row_id") > 11, -1.0).otherwise(F.raise_error(F.lit("stop"))))
    with pytest.raises(Exception, match="stop"):
        write_predictions_csv(broken, out)
    expected = {tuple(r) for r in _predictions(spark).collect()}
    assert {tuple(r) for r in read_predictions_csv(spark, out).collect()} == expected
    write_predictions_csv(_predictions(spark, 10), out)
    assert read_predictions_csv(spark, out).count() == 10


def test_original_layout_single_file(spark, scratch):
    preds = _predictions(spark, 3000)
    out = f"{scratch}/orig"
    write_original_layout(preds, out)
    files = glob.glob(f"{out}/*/part-*")
    assert len(files) == 1
    with open(files[0]) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == ",0" and len(lines) == 3001
    expected = [r["prediction"] for r in preds.orderBy("row_id").collect()]
    assert [float(x.split(",")[1]) for x in lines[1:]] == expected
    assert [int(x.split(",")[0]) for x in lines[1:]] == list(range(3000))
    assert read_original_layout(spark, out).count() == 3000


def test_single_file_is_written_from_packed_blocks(spark, scratch):
    rows = spark.range(2500).select(F.col("id").alias("position"), F.when(F.col("id") % 7 > 0, F.col("id") / 3).alias("prediction"))
    rows = rows.repartition(5)
    assert _packed(rows).count() == 3  # the writing task sorts these, not 2,500 lines
    write_positioned(rows, scratch)
    got = [tuple(r) for r in read_original_layout(spark, scratch).orderBy("position").collect()]
    assert got == [(i, i / 3 if i % 7 else None) for i in range(2500)]
    (file,) = glob.glob(f"{scratch}/*/part-*")
    with open(file) as fh:
        assert [line.split(",")[0] for line in fh] == ["", *map(str, range(2500))]


def test_row_index_is_gapless_for_composite_keys(spark):
    df = spark.range(20000).select((F.col("id") % 13).cast("string").alias("f"), (F.col("id") * 31 % 20000).alias("n"))
    got = sorted((r["f"], r["n"], r["i"]) for r in with_row_index(df.repartition(9), ["f", "n"], "i").collect())
    assert [i for _, _, i in got] == list(range(20000))
