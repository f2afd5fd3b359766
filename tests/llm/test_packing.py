import random
from collections import Counter, defaultdict
from itertools import combinations

from ridgeline.llm.bpe import configured_vocabulary, encode_texts
from ridgeline.llm.packing import bucket_lengths, pack


def padding(histogram, lengths):
    return sum(n * (min(b for b in lengths if b >= size) - size) for size, n in histogram.items())


def test_bucket_lengths_pad_least():
    rng = random.Random(2)
    for _ in range(30):
        histogram = {rng.randrange(60): rng.randrange(1, 50) for _ in range(9)}
        sizes = sorted(histogram)
        for n in (1, 2, 4):
            every = ([*some, sizes[-1]] for k in range(n) for some in combinations(sizes[:-1], k))
            assert padding(histogram, bucket_lengths(histogram, n)) == min(padding(histogram, b) for b in every)


def test_whole_texts_in_batches_within_the_budget(make_docs, odd_rows):
    rows = [(k, text) for k, (_, text) in enumerate(odd_rows)]
    rows += [(k + 100, " é".join(["w"] * (k % 90))) for k in range(300)]
    found = pack(make_docs(rows), max_length=64, n_buckets=4, batch_words=256).collect()
    texts, batches = defaultdict(dict), defaultdict(list)
    for r in found:
        texts[r["doc_id"]][r["piece"]] = r["text"]
        batches[r["batch"]].append(r)
    assert {k: "".join(parts[p] for p in sorted(parts)) for k, parts in texts.items()} == {k: t or "" for k, t in rows}
    assert sorted(batches) == list(range(len(batches)))
    for batch in batches.values():
        assert len({r["padded_length"] for r in batch}) == 1
        assert len(batch) * batch[0]["padded_length"] <= 256
        assert sorted(r["slot"] for r in batch) == list(range(len(batch)))
        assert all(len((r["text"] or "").encode().split()) <= r["padded_length"] for r in batch if "\x00" not in r["text"])
    # Only the last batch of a bucket may have room left.
    room = Counter(b[0]["padded_length"] for b in batches.values() if (len(b) + 1) * b[0]["padded_length"] <= 256)
    assert max(room.values(), default=0) <= 1


def test_lengths_are_tokens_also_without_spaces(make_docs):
    rng = random.Random(6)
    letters = "".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(700))
    texts = [letters, f"a b {letters[:50]} c {letters} d", "0123456789" * 40, "plain words, and signs!", "x\u3000" * 90]
    found = pack(make_docs(enumerate(texts)), max_length=64, batch_words=256)
    rows = encode_texts(found, configured_vocabulary()).collect()
    for r in rows:
        assert len(r["ids"]) == r["n_tokens"] <= r["padded_length"] <= 64
    for k, text in enumerate(texts):
        assert "".join(r["text"] for r in sorted(rows, key=lambda r: r["piece"]) if r["doc_id"] == k) == text


def test_empty_table(make_docs):
    assert pack(make_docs([])).count() == 0
