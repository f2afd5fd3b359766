import random

from pyspark.sql import functions as F

from ridgeline.llm import fingerprints
from ridgeline.llm.fingerprints import (
    difference,
    fingerprint,
    likeness,
    likeness_of_unrelated,
    paragraph_digests,
    read_fingerprint,
    write_fingerprint,
)


def likeness_of(left, right):
    """Likeness of two columns of digests."""
    left, right = F.col(left), F.col(right)
    return likeness(fingerprint(left), fingerprint(right), left, right)


def test_likeness_is_the_share_of_common_paragraphs(spark):
    rng = random.Random(4)
    lines = [f"paragraph number {i}" for i in range(300)]
    rows = [(None, None), ("", "a"), ("same\n\n text", "same\n\n text"), (" \n ", None)]
    for k in (1, 5, 40, 250):
        for _ in range(5):
            left = rng.sample(lines, k)
            right = left[: rng.randrange(k + 1)] + rng.sample(lines, rng.randrange(k + 1))
            rows.append(("\n".join(left), "\n".join(right)))
    keyed = [(k, *row) for k, row in enumerate(rows)]
    pairs = spark.createDataFrame(keyed, "k int, a string, b string").select(
        "k", "a", "b", paragraph_digests(F.col("a")).alias("x"), paragraph_digests(F.col("b")).alias("y")
    )
    grouped = dict(likeness_of_unrelated(pairs.select("k", F.col("x").alias("left"), F.col("y").alias("right")), "k").collect())
    assert len(grouped) == len(rows)
    for r in pairs.select("*", likeness_of("x", "y").alias("found")).collect():
        left, right = ({line.strip() for line in (t or "").split("\n")} - {""} for t in (r["a"], r["b"]))
        assert (len(r["x"]), len(r["y"])) == (len(left), len(right))
        expected = len(left & right) / len(left | right) if left | right else 1.0
        assert abs(r["found"] - expected) < 1e-12
        assert abs(grouped[r["k"]] - expected) < 1e-12


def test_written_fingerprints_give_away_what_differs(spark):
    rows = []
    for n in (1, 30, 200, 1500):
        lines = [f"line {i} of {n}" for i in range(n)]
        rows.append(("\n".join(lines), "\n".join([*lines[n // 10 :], "a new line"])))
    digests = spark.createDataFrame(rows, "a string, b string").select(
        paragraph_digests(F.col("a")).alias("x"), paragraph_digests(F.col("b")).alias("y")
    )
    written = digests.select("x", "y", *[write_fingerprint(fingerprint(F.col(c))).alias(f"{c}_text") for c in "xy"])
    found = difference(read_fingerprint(F.col("x_text")), read_fingerprint(F.col("y_text")))
    for r in written.select("x", "y", found.alias("found")).collect():
        assert set(r["found"]["left"]) == set(r["x"]) - set(r["y"])
        assert set(r["found"]["right"]) == set(r["y"]) - set(r["x"])


def test_fingerprint_ignores_the_order_of_paragraphs_and_nothing_else(spark):
    rows = [("a\nb",), ("b\na",), ("a\nb\nc",), (None,), ("",)]
    texts = spark.createDataFrame(rows, "text string")
    found = [r[0] for r in texts.select(write_fingerprint(fingerprint(paragraph_digests(F.col("text"))))).collect()]
    assert found[0] == found[1] != found[2]
    assert found[3] == found[4] == "18"  # the size of an empty table


def test_an_edit_changes_only_the_paragraphs_next_to_it(spark):
    rng = random.Random(5)
    spaced = " ".join(f"w{rng.randrange(500)}" for _ in range(300))
    unspaced = "".join(chr(rng.randrange(0x4E00, 0x5E00)) for _ in range(300))
    short = "a short note of twenty words or so that is written on one line and has its last word changed today"
    rows = [
        (spaced, "new " + spaced, 0.9), (spaced, spaced[:700] + " new " + spaced[700:], 0.9),
        (unspaced, "\u4e00" + unspaced, 0.9), (short, short.replace("today", "again"), 0.3),
    ]
    pairs = spark.createDataFrame(rows, "a string, b string, least double")
    pairs = pairs.select("least", paragraph_digests(F.col("a")).alias("x"), paragraph_digests(F.col("b")).alias("y"))
    found = pairs.select("least", likeness_of("x", "y").alias("found"))
    for r in found.collect():
        assert r["least"] <= r["found"] < 1


def test_unrelated_pairs_are_read_once(spark, monkeypatch):
    # Every further reading moves all digests again.
    read, sizes = fingerprints._read_once, []

    def noted(pairs, key, growth):
        sizes.append(growth)
        return read(pairs, key, growth)

    monkeypatch.setattr(fingerprints, "_read_once", noted)
    numbers = F.sequence(F.lit(1), F.lit(60))
    left, right = (F.transform(numbers, lambda i: F.xxhash64("id", F.lit(side), i)).alias(side) for side in ("left", "right"))
    found = likeness_of_unrelated(spark.range(300).select("id", left, right), "id").collect()
    assert len(found) == 300 and {r["likeness"] for r in found} == {0.0}
    assert len(sizes) == 1
