import os

import pytest
from pyspark.errors import PySparkException

from ridgeline.sources.csv_files import read_csv, read_export_lines


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write(text)


def test_types_tokens_quotes_and_order(spark, scratch):
    _write(scratch, "a.csv", 'id,price,note,sold\n1,NA,"x ""q"", y",2020-01-01\n2,3.5,,2020-01-02\n\n3,null,z,2020-01-03\n')
    df = read_csv(spark, f"{scratch}/*.csv")
    assert df.dtypes == [("row_id", "bigint"), ("id", "bigint"), ("price", "double"), ("note", "string"), ("sold", "string")]
    rows = [tuple(r) for r in df.orderBy("row_id").collect()]
    assert rows == [(0, 1, None, 'x "q", y', "2020-01-01"), (1, 2, 3.5, None, "2020-01-02"), (2, 3, None, "z", "2020-01-03")]


def test_files_in_order_with_windows_line_ends(spark, scratch):
    _write(scratch, "b.csv", "k,flag\r\n2,true\r\n3,FALSE\r\n")
    _write(scratch, "a.csv", "k,flag\n1,False\n")
    df = read_csv(spark, f"{scratch}/*.csv")
    assert [tuple(r) for r in df.orderBy("row_id").collect()] == [(0, 1, False), (1, 2, True), (2, 3, False)]


def test_line_numbers_of_files_read_in_several_blocks(spark, scratch):
    for name, n in (("a.csv", 900), ("b.csv", 5), ("c.csv", 400)):
        _write(scratch, name, "".join(f"{name}:{k}\n" for k in range(1, n + 1)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = read_export_lines(spark, f"{scratch}/*.csv").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(lines) == 1305
    assert all(r["line"] == f"{os.path.basename(r['file_name'])}:{r['line_no']}" for r in lines)


def test_malformed_line_is_an_error(spark, scratch):
    _write(scratch, "c.csv", 'a,b\n1,2\n3,4,5\n')
    with pytest.raises(PySparkException):
        read_csv(spark, f"{scratch}/*.csv").collect()
    with pytest.raises(PySparkException):
        read_csv(spark, f"{scratch}/*.csv", schema={"a": "bigint", "b": "bigint"}).collect()


def test_given_schema_skips_inference_and_checks_values(spark, scratch):
    _write(scratch, "d.csv", "a,b\n1,x\n")
    assert read_csv(spark, f"{scratch}/*.csv", schema={"a": "double", "b": "string"}).dtypes[1] == ("a", "double")
    with pytest.raises(PySparkException):
        read_csv(spark, f"{scratch}/*.csv", schema={"a": "bigint", "b": "bigint"}).collect()
