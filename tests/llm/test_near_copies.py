import random
from collections import Counter

import numpy as np
import pyarrow as pa

from ridgeline.llm.blocks import text_bytes
from ridgeline.llm.near_dedup import drop_near_copies, near_copies, signatures, similarities
from ridgeline.llm.words import shingle_counts


def shingles(text):
    words = [w.decode() for w in (text or "").lower().encode().split()]
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) if words else Counter()


def similarity(a, b):
    return sum((a & b).values()) / max(sum((a | b).values()), 1)


def expected_groups(rows):
    """Number of each row's group, by comparing all pairs."""
    bags = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (rows[i][1] or "") == (rows[j][1] or "") or similarity(bags[i], bags[j]) >= 0.8:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


def versions(seed, n_texts=12, n_copies=8):
    """Texts with copies that have a few words changed, and a passage that all of them share."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    common = rng.choices(words, k=60)
    rows = []
    for k in range(n_texts):
        text = rng.choices(words, k=rng.choice([8, 40, 200])) + common * (k % 2)
        for _ in range(n_copies):
            copy = list(text)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), " ".join(copy)))
    return rows


def test_groups_match_all_pairs(make_docs, odd_rows):
    rows = versions(1) + [(None if k is None else k + 1000, text) for k, text in odd_rows]
    expected = expected_groups(rows)
    got = near_copies(make_docs(rows)).collect()
    assert len(got) == len(rows)
    sizes = Counter(expected)
    by_group = {}
    for (doc_id, _), group in zip(rows, expected, strict=True):
        by_group.setdefault(group, []).append(doc_id)
    smallest = {g: min((i for i in ids if i is not None), default=None) for g, ids in by_group.items()}
    want = Counter((doc_id, smallest[g], sizes[g]) for (doc_id, _), g in zip(rows, expected, strict=True))
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in got) == want
    assert sum(r["kept"] for r in got) == len(by_group)


def test_keeps_one_row_of_each_group_with_all_columns(make_docs):
    rows = versions(2, n_texts=4)
    docs = make_docs(rows).withColumnRenamed("source", "bands").withColumnRenamed("lang", "node")
    left = drop_near_copies(docs)
    assert left.columns == docs.columns
    assert left.count() == len(set(expected_groups(rows)))


def test_empty_table(make_docs):
    assert near_copies(make_docs([])).count() == 0


def test_signatures_estimate_weighted_similarity():
    left = ["a b c d e f g " * 6 + " ".join(f"x{i}" for i in range(40))]
    right = ["a b c d e f g " * 3 + " ".join(f"x{i}" for i in range(50))]
    owners, hashes, counts = shingle_counts(*text_bytes(pa.array(left + right)))
    signed = signatures(owners, hashes, counts, 2, registers=4000)
    agree = np.mean(signed[0] == signed[1])
    exact = similarity(shingles(left[0]), shingles(right[0]))
    assert abs(similarities(pa.array(left), pa.array(right))[0] - exact) < 1e-12
    assert abs(agree - exact) < 0.035  # four standard errors
