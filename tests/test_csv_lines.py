import csv

import pytest

from ridgeline.sources import csv_lines
from ridgeline.spec import LISTING_COLUMNS

HEADER = ",".join(LISTING_COLUMNS)


def _lines(spark, texts, file_name="f.csv"):
    rows = [(file_name, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_quotes_tokens_and_types(spark):
    # Listing lines made up for the test, with the usual dirt.
    texts = [
        HEADER + "\r",
        'Aria 1.0,2017,NA,"45,000",Diesel,Dealer,Manual,First Owner,23.4 kmpl,1248 CC,74 bhp,"190Nm@ 2,000rpm",5\r',
        'Aria ""Q"",2018,350000,45000,Diesel,Dealer,Manual,First Owner,,1248 CC,74 bhp,"x ""q"", y",5.0',
        "",
        "\r",
        "Aria,2019,1,2,Petrol ,Dealer,Manual,First owner,23 kmpl,1248,74bhp,t,5.0,extra",
        'Aria,2019,1,2,Petrol,Dealer,Manual,First Owner,23 kmpl,1248,74bhp,"cut short',
        "Aria,2019,3.50 Lakh,2,Petrol,Dealer,Manual,First Owner,23 kmpl,1248,74bhp,t,5",
        "Aria,2020,100,2000,CNG,Dealer",
        HEADER,
        '"Aria",2021,100,2000,CNG,Dealer,Manual,null,None,#N/A,N/A,nan,"NULL"',
    ]
    classified = csv_lines.classify_lines(_lines(spark, texts))
    status = {r["line_no"]: r["status"] for r in classified.collect()}
    assert status == {
        1: "header", 2: "bad_number", 3: "row", 4: "blank", 5: "blank", 6: "field_count",
        7: "field_count", 8: "bad_number", 9: "row", 10: "bad_number", 11: "row",
    }
    rows = {r["line_no"]: r for r in csv_lines.typed_rows(classified).collect()}
    assert rows[3]["name"] == 'Aria ""Q""' and rows[3]["mileage"] is None and rows[3]["torque"] == 'x "q", y'
    assert rows[3]["seats"] == 5.0 and rows[3]["selling_price"] == 350000
    assert rows[9]["transmission"] is None and rows[9]["seats"] is None and rows[9]["km_driven"] == 2000
    assert rows[11]["name"] == "Aria" and rows[11]["owner"] is None and rows[11]["seats"] is None
    rejected = {r["line_no"]: r["reason"] for r in csv_lines.quarantine(classified).collect()}
    assert rejected == {2: "bad_number", 6: "field_count", 7: "field_count", 8: "bad_number", 10: "bad_number"}
    summary = csv_lines.file_summary(classified).collect()[0]
    assert (summary["n_lines"], summary["n_rows"], summary["n_blank"], summary["header_ok"]) == (11, 3, 2, True)
    assert summary["n_field_count"] + summary["n_bad_number"] == 5


def _python_fields(text):
    """Brute-force reading of one line with Python's csv module."""
    if text.count('"') % 2:
        return None
    return next(csv.reader([text]))


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_matches_python_csv_reader(spark, data_dir, which):
    lines = spark.read.parquet(f"{data_dir}/{which}/listing_csv_lines.parquet")
    classified = csv_lines.classify_lines(lines).collect()
    nulls = set(csv_lines.NULL_TOKENS)
    for r in classified:
        if r["status"] in ("header", "blank"):
            continue
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        fields = _python_fields(text)
        if fields is None or len(fields) > 13:
            assert r["status"] == "field_count", text
            continue
        assert r["status"] in ("row", "bad_number"), text
        expected = [None if f in nulls else f for f in fields] + [None] * (13 - len(fields))
        assert [r[c] for c in LISTING_COLUMNS] == expected, text


def test_type_inference(spark):
    texts = [HEADER, "a,1,2.5,x,,,,,,,,,True", "b,-2,3,4,,,,,,,,,false", "c,+3,1e3,5.0,,,,,,,,,NA"]
    lines = csv_lines.classify_lines(_lines(spark, texts))
    got = {r["column_name"]: (r["inferred_type"], r["n_null"]) for r in csv_lines.infer_types(lines).collect()}
    assert got["name"] == ("string", 0) and got["year"] == ("bigint", 0)
    assert got["selling_price"] == ("double", 0) and got["km_driven"] == ("string", 0)
    assert got["fuel"] == ("double", 3) and got["seats"] == ("boolean", 1)


def test_type_inference_of_a_file_without_data(spark):
    found = csv_lines.infer_types(csv_lines.classify_lines(_lines(spark, [HEADER, ""]))).collect()
    assert {r["column_name"] for r in found} == set(LISTING_COLUMNS) and len(found) == 13
    assert {(r["inferred_type"], r["n_null"]) for r in found} == {("double", 0)}


def test_bad_header_is_reported(spark):
    lines = _lines(spark, ["name,year", "a,1"], "g.csv").unionByName(_lines(spark, [HEADER, "a,1"], "h.csv"))
    assert csv_lines.header_problems(lines) == ["g.csv"]
    with pytest.raises(ValueError, match="g.csv"):
        csv_lines.check_headers(lines)
    summary = {r["file_name"]: r["header_ok"] for r in csv_lines.file_summary(csv_lines.classify_lines(lines)).collect()}
    assert summary == {"g.csv": False, "h.csv": True}
