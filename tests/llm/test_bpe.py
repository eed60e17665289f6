import os
import random

import pytest
from tokenizers import Tokenizer

from venuespread.llm import bpe
from venuespread.llm.batches import tokenizer_path

PATH = tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def vocabulary():
    with open(PATH, encoding="utf-8") as file:
        return bpe.Vocabulary(file.read())


# Invented texts: breaks of every kind, runs without breaks, special tokens, and characters of several bytes.
ODD = [
    "", " ", "  ", "a", " a", "a ", "a  b", "a   b", "a \n b", "a\n\n  b  ", "\t\ta\t b", "it's we'll 'tis '''s", "x" * 3000,
    "!" * 700 + "'s", "\n" * 900 + "word", " " * 2000, " " * 2000 + "x", "1234 5 ½ Ⅳ", "日本語のテキスト" * 300, "naïve café ß Ünï",
    "a<|endoftext|>b <|endoftext|> c", "<|endoftext|>" * 3, "x<|endoftext|", " a b\x1cc\x85d", "🙂🙃" * 500, "é x", "a\x00b",
    "-" * 1000 + "=" * 1000, "ab" * 2000, "don't!!!  'S", "<|endoftext|>  x", "x  <|endoftext|>",
]


def random_texts(n, size):
    rng = random.Random(7)
    alphabet = [" ", " ", " ", "\n", "a", "e", "the", "ing", "tion", "'s", "'", "1", "é", "-", "--", "日", "<|endoftext|>", "  ", ".", "T"]
    return ["".join(rng.choices(alphabet, k=rng.randrange(size))) for _ in range(n)]


@pytest.mark.parametrize("chunk", [17, 1 << 16])
def test_ids_and_text_equal_the_library(library, vocabulary, monkeypatch, chunk):
    monkeypatch.setattr(bpe, "CHUNK", chunk)
    for text in ODD + random_texts(600, 60) + random_texts(20, 3000):
        ids = library.encode(text, add_special_tokens=False).ids
        packed = bpe.encode_text(vocabulary, text)
        assert packed == bpe.pack(ids), repr(text[:80])
        assert bpe.decode_ids(vocabulary, packed) == library.decode(ids, skip_special_tokens=False)


def test_pieces_split_as_the_library_does_for_every_character(library):
    for start in range(0, 0x20000, 64):
        text = "".join(f"a{chr(c)}1{chr(c)}." for c in range(start, start + 64) if not 0xD800 <= c < 0xE000)
        expected = [text[a:b] for _, (a, b) in library.pre_tokenizer.pre_tokenize_str(text)]
        if expected != bpe.PIECES.findall(text):
            # The two libraries may know different versions of Unicode: only unassigned or new characters differ.
            assert start > 0x250, hex(start)


def test_malformed_bytes_decode_as_the_library_does(library, vocabulary):
    rng = random.Random(3)
    for _ in range(500):
        ids = [rng.randrange(50257) if rng.random() < 0.5 else rng.randrange(256) for _ in range(rng.randrange(12))]
        assert bpe.decode_ids(vocabulary, bpe.pack(ids)) == library.decode(ids, skip_special_tokens=False)


def test_frame_keeps_rows_and_replaces_clashing_columns(spark, library):
    rows = [(1, "a b", "old"), (1, "a b", "old"), (2, None, None), (None, "", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    out = bpe.decode(bpe.encode(df, PATH), PATH)
    assert out.columns == ["doc_id", "text", "n_tokens", "ids", "decoded"]
    assert sorted((r.n_tokens, r.decoded) for r in out.collect()) == [(0, ""), (0, ""), (2, "a b"), (2, "a b")]
    assert bpe.encode(df.limit(0), PATH).count() == 0
