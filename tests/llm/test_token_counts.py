"""Token counts against the library's own encoding of whole texts."""

import random

import pytest
from tokenizers import Tokenizer

from docsift.llm import token_counts
from docsift.llm.queries import BYTE_VOCABULARY, vocabulary_path

DICE = random.Random(5)
TEXTS = [
    None, "", " ", "\n\n  \t x", "It's we'll THEY'RE 'tis", "a<|endoftext|>b <|endoftext|>", "<|endoftext|", "  two  spaces  ",
    "é\u0085b \x1c  c　　d 12³½ ४२", "Ⱟ\U00010940\U000323b0x\U0001df90 new", "日本語のテキスト", "🙂🙂 ok",
    "ab" * 3000, "word " * 3000, "Same text.", "Same text.",
    *["".join(DICE.choices("ab '\n\t1.é<|_ s", k=200)) for _ in range(150)],
]


@pytest.mark.parametrize("held", [2_000_000, 100])
def test_counts_equal_the_library(spark, monkeypatch, held):
    monkeypatch.setattr(token_counts, "LISTED_BYTES", held)
    path = vocabulary_path(name=BYTE_VOCABULARY)
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i // 2, t, 1, "x") for i, t in enumerate(TEXTS)],  # each key twice
                                 "doc_id long, text string, row int, piece string").repartition(3)
    got = sorted(map(tuple, token_counts.count_tokens(docs, path).collect()))
    assert got == sorted((i // 2, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False)))
                         for i, t in enumerate(TEXTS))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    found = token_counts.count_tokens(docs, vocabulary_path(name=BYTE_VOCABULARY))
    assert found.columns == ["doc_id", "n_bytes", "n_tokens"] and found.count() == 0
