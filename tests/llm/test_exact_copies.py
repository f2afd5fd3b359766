from collections import defaultdict
from hashlib import sha256

from ridgeline.llm.exact_dedup import drop_exact_copies, exact_copies


def expected_copies(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    found = set()
    for doc_id, text in rows:
        group = groups[text or ""]
        keep = max((k for k in group if k is not None), default=None)
        found.add((doc_id, sha256((text or "").encode()).hexdigest(), keep, len(group), doc_id == keep))
    return found


def test_matches_brute_force(make_docs, odd_rows):
    rows = odd_rows + [(k, f"text {k % 7}") for k in range(100, 200)]
    got = exact_copies(make_docs(rows)).collect()
    assert {tuple(r) for r in got} == expected_copies(rows)
    assert len(got) == len(expected_copies(rows))


def test_keeps_one_row_of_each_text_with_all_columns(make_docs, odd_rows):
    docs = make_docs(odd_rows).withColumnRenamed("source", "digest").withColumnRenamed("lang", "keep_id")
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    texts = [r["text"] or "" for r in left.collect()]
    assert sorted(texts) == sorted({text or "" for _, text in odd_rows})


def test_empty_table(make_docs):
    assert exact_copies(make_docs([])).count() == 0
    assert drop_exact_copies(make_docs([])).count() == 0
