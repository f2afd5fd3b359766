import random
from collections import Counter

import pytest

from ridgeline.llm.repeated_passages import remove_repeated_passages


def expected_rest(texts, window):
    """(bytes, removed, runs, rest) of each text, by counting every window."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + window] for d in data for i in range(len(d) - window + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - window + 1):
            if seen[d[i : i + window]] > 1:
                gone[i : i + window] = b"\1" * window
        runs = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(d)))
        yield len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone, strict=True) if not g)


@pytest.mark.parametrize("window", [8, 50, 200])
def test_matches_counting_every_window(make_docs, odd_rows, window):
    rng = random.Random(window)
    passages = ["".join(rng.choices("abcdé ", k=rng.randrange(window // 2, window * 3))) for _ in range(12)]
    texts = ["".join(rng.choice(passages) if rng.random() < 0.4 else "".join(rng.choices("abcdefgh", k=rng.randrange(window)))
                     for _ in range(rng.randrange(12))) for _ in range(60)]
    texts += ["ab" * window * 2, "a" * (window + 1), "a" * (window - 1), *(text for _, text in odd_rows)]
    got = remove_repeated_passages(make_docs(list(enumerate(texts))), window).orderBy("doc_id").collect()
    expected = list(expected_rest(texts, window))
    assert [(r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got] == expected


def test_empty_table(make_docs):
    assert remove_repeated_passages(make_docs([])).count() == 0
