import os
import random

import pytest
from tokenizers import Tokenizer

from ridgeline.llm.bpe import decode_ids, encode_texts, load_vocabulary
from ridgeline.llm.lexicon import Lexicon, compile_lexicon
from ridgeline.llm.blocks import text_bytes

import pyarrow as pa


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts(seed=5):
    rng = random.Random(seed)
    pieces = ["Hello", "WORLD's", " ", "\n", "ΣΑΣ", "İ", "ß", "é", "é", "1234", "½", "don't", "!!!???", "aaaaaaaaa", "<|endoftext|>",
              "<|startoftext|>", "\x00", "​", "\U0001f600", "日本語", "unbelievably", "xqzj", "'LL", "_", " ", "ǅ", "Ⅷ", "ﬁ"]
    return ["".join(rng.choices(pieces, k=rng.randrange(1, 25))) for _ in range(3000)]


def test_encodes_and_decodes_as_the_tokenizers_library(make_docs, odd_rows, path):
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    rows = [*odd_rows, *((k + 100, text) for k, text in enumerate(odd_texts()))]
    vocabulary = load_vocabulary(path)
    for row in decode_ids(encode_texts(make_docs(rows), vocabulary), vocabulary).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids, repr(row["text"])
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_replaces_a_column_called_ids_and_takes_an_empty_table(make_docs, path):
    vocabulary = load_vocabulary(path)
    docs = make_docs([(1, "a b")]).withColumnRenamed("source", "ids")
    assert encode_texts(docs, vocabulary).first()["text"] == "a b"
    assert decode_ids(encode_texts(make_docs([]), vocabulary), vocabulary).count() == 0


def test_lexicon_finds_exactly_its_words():
    rng = random.Random(1)
    words = {"".join(rng.choices("abc", k=rng.randrange(1, 7))): k for k in range(400)}
    asked = ["".join(rng.choices("abc", k=rng.randrange(0, 8))) for _ in range(2000)]
    data, bounds = text_bytes(pa.array(asked))
    lexicon = Lexicon(compile_lexicon({w.encode(): k for w, k in words.items()}))
    found = lexicon.values(data, bounds[:-1], bounds[1:] - bounds[:-1])
    assert found.tolist() == [words.get(w, -1) for w in asked]
