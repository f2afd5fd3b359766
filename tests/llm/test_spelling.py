import random
from collections import Counter

import pytest

from ridgeline.llm.spelling import group_spellings


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b))) and len(b) == len(a) + 1


def by_hand(words, min_length, min_count):
    n = {w: c for w, c in Counter(words).items() if w is not None and len(w) >= min_length and c >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n)


@pytest.mark.parametrize("max_group", [20_000, 3])  # 3: almost every group is halved again
def test_forms_equal_comparing_all_pairs(spark, max_group):
    rng = random.Random(3)
    short = ["".join(rng.choice("abé") for _ in range(rng.randint(1, 7))) for _ in range(3000)]
    long = "".join(rng.choice("abcdefgh") for _ in range(3000))
    words = short + [long] * 4 + [long[:-1]] * 2 + [long[1:]] * 2 + [None, "", "", "\U0001f600a", "\U0001f600b"] * 2
    # A chain in which each word stands for the next.
    words += ["chainaa"] * 1 + ["chainab"] * 2 + ["chainbb"] * 4 + ["chaibbb"] * 8 + ["chabbbb"] * 16 + ["chbbbbb"] * 32
    table = spark.createDataFrame([(w,) for w in words], "word string")
    for min_length, min_count in ((1, 1), (5, 2)):
        found = group_spellings(table, min_length, min_count, max_group)
        assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        assert sorted(map(tuple, found.collect())) == by_hand(words, min_length, min_count)


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([], "word string")).collect() == []
