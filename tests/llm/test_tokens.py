import json
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tierstream.llm.bpe import encode_by_halves, encode_decode
from tierstream.llm.pieces import PieceEncoder, read_vocabulary
from tierstream.llm.textbytes import text_bytes
from tierstream.llm.token_counts import TokenCounter, token_counts

BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

ODD_TEXTS = [
    None,
    "",
    " ",
    "a",
    "two  spaces and\n\n\tmore   ",
    "don't  'stop'  we'll",
    "café é    x 　y 中文 中文",
    "mid<|endoftext|>dle <|endoftext|> <|startoftext|>end",
    "x" * 5000,
    "ab1" * 3000 + " tail",
    "\U0001f600 \U0001f600\U0001f601" * 40,
    "word " * 20000,
    "\x85 \x1c a\x0bb\x0cc",
]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, "kept") for i, t in enumerate(ODD_TEXTS + ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


def test_counts_equal_the_library(texts):
    tokenizer = Tokenizer.from_file(BYTE_FILE)
    got = texts.select("doc_id", "n_tokens", token_counts("text", read_vocabulary(BYTE_FILE)).alias("n")).collect()
    assert len(got) == 2 * len(ODD_TEXTS)
    for row in got:
        text = ODD_TEXTS[row.doc_id % len(ODD_TEXTS)] or ""
        assert row.n == len(tokenizer.encode(text, add_special_tokens=False)), text[:40]
        assert row.n_tokens == "kept"


def test_ids_and_decoded_text_equal_the_library(texts):
    tokenizer = Tokenizer.from_file(WORD_FILE)
    for row in texts.select("doc_id", encode_decode("text", read_vocabulary(WORD_FILE)).alias("c")).collect():
        ids = tokenizer.encode(ODD_TEXTS[row.doc_id % len(ODD_TEXTS)] or "", add_special_tokens=False).ids
        assert row.c.ids == ids
        assert row.c.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_an_empty_table_has_no_rows(texts):
    none = texts.where("false")
    assert none.select(token_counts("text", read_vocabulary(BYTE_FILE))).count() == 0
    assert none.select(encode_decode("text", read_vocabulary(WORD_FILE))).collect() == []


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text("abAB'st12.,!é", min_size=20, max_size=300), st.text(min_size=20, max_size=200), st.text("aeh", min_size=50, max_size=400)))
def test_halves_join_to_the_whole_encoding(text):
    for path in (WORD_FILE, BYTE_FILE):
        tokenizer = Tokenizer.from_file(path) if path not in _TOKENIZERS else _TOKENIZERS[path]
        _TOKENIZERS[path] = tokenizer
        assert encode_by_halves(tokenizer, text, leaf=12) == tokenizer.encode(text, add_special_tokens=False).ids


_TOKENIZERS = {}


def test_a_full_memory_keeps_the_pieces_in_use(monkeypatch):
    monkeypatch.setattr("tierstream.llm.pieces.REMEMBERED", 4)
    encoded = []
    encoder = PieceEncoder(lambda pieces: encoded.extend(pieces) or [len(p) for p in pieces])
    assert encoder.values(["a", "bb", "ccc"]) == [1, 2, 3]
    assert encoder.values(["bb", "dddd", "ccc", "e"]) == [2, 4, 3, 1]
    assert encoded == ["a", "bb", "ccc", "dddd", "e"]


def test_words_are_encoded_once_whatever_punctuation_follows():
    counter = TokenCounter(read_vocabulary(BYTE_FILE))
    counter.count(*text_bytes(pa.array(["a word, a word. A (word) word; word's word!?"])))
    assert [p for p in counter.encoder.known if "word" in p] == [" word", " (word", " word's"]


@pytest.mark.parametrize("special", ["<|endoftext|>", "sep", "end.", " x"])
def test_counts_with_other_special_tokens(special):
    made = json.loads(read_vocabulary(BYTE_FILE))
    made["added_tokens"][0]["content"] = special
    vocabulary = json.dumps(made)
    texts = ["the end. <|endoftext|> sep, separate x.", "endsep.end.! (x) it's we'll. 'Tis", "É été. naïve\nÑandú... ǅ a_b c1,2"]
    counted = TokenCounter(vocabulary).count(*text_bytes(pa.array(texts)))
    tokenizer = Tokenizer.from_str(vocabulary)
    assert counted.tolist() == [len(tokenizer.encode(t, add_special_tokens=False)) for t in texts]
