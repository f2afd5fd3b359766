import re
from hashlib import sha256

from ridgeline.llm.decontamination import find_contamination
from ridgeline.llm.queries import document_contamination


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def by_hand(text, benchmark):
    """Words, words hit and items found, by comparing every window with every other."""
    words, hit, items = words_of(text), set(), set()
    for item, its_text in benchmark:
        its_words = words_of(its_text)
        size = min(len(its_words), 10)
        windows = {tuple(its_words[i : i + size]) for i in range(len(its_words) - size + 1)} if size else ()
        for i in range(len(words) - size + 1):
            if size and tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                items.add("" if item is None else str(item))
    return len(words), len(hit), sorted(items)


def check(spark, make_docs, rows, benchmark):
    items = spark.createDataFrame(benchmark, "item_id bigint, text string")
    found = find_contamination(make_docs(rows), items).collect()
    got = sorted((str(r["doc_id"]), r["n_words"], r["n_hit"], r["items"]) for r in found)
    assert got == sorted((str(k), *by_hand(t, benchmark)) for k, t in rows)


def test_contamination_equals_comparing_all_windows(spark, make_docs, odd_rows):
    # Made up for the test.
    long = " ".join(f"w{i * i % 97}" for i in range(60))
    benchmark = [
        (1, long), (1, long), (2, " ".join(long.split()[20:45])), (3, "to be"), (4, "Ünï-code 5 Wörter sind das"),
        (None, " ".join(f"n{i}" for i in range(12))), (5, ""), (6, None), (7, "tick tock " * 9), (8, "the same short text"),
    ]
    rows = odd_rows + [
        (20, "before " + " ".join(long.split()[7:17]).upper() + " after"), (21, " ".join(long.split()[7:16])),
        (22, long.replace(" ", " -- ")), (23, "or not to be, to be"), (24, "tick tock " * 40), (25, "ÜNÏ-CODE 5 WÖRTER"),
        (26, "ünï-code 5 wörter sind das"), (27, "x y " + " ".join(f"n{i}" for i in range(12)) + " " + long), (27, "to be"),
        (28, " ".join(long.split()[:30] + ["new"] + long.split()[30:])),
    ]
    check(spark, make_docs, rows, benchmark)
    check(spark, make_docs, rows, [(1, " \n")])
    check(spark, make_docs, [], benchmark)


def test_contamination_report(spark, sf001):
    benchmark = [tuple(r) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", "text").collect()]
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    found = document_contamination(spark, sf001).collect()
    assert len(found) == len(texts) and any(r["contaminated"] for r in found)
    for r in found:
        n_words, n_hit, items = by_hand(texts[r["doc_id"]], benchmark)
        digest = sha256(",".join(items).encode()).hexdigest()
        assert tuple(r) == (r["doc_id"], n_words, n_hit, len(items), digest, n_hit > 0)
