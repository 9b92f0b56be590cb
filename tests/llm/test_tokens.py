"""Token ids, compared with the tokenizers library on ordinary and odd texts."""

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rodovia.llm.tokens import token_ids, tokenizer_file


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_file()


def test_ids_equal_those_of_the_tokenizers_library(path):
    rng = random.Random(4)
    parts = ["word", " ", "  ", "\n", "\t", "é", "ß", "漢字", "🙂", "'s", "12", ".", "<|endoftext|>", "<|endof", "text|>", " ", "A", ",", " ", "'"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(4000)]
    texts += ["<|endoftext|>", " <|endoftext|> <|endoftext|>\n", "a <|endoftext|>b", "", None, "word " * 50_000]
    ids, first = token_ids(pa.array(texts, pa.string()), path)
    whole = Tokenizer.from_file(os.path.splitext(path)[0] + ".json")
    expected = [e.ids for e in whole.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == expected
