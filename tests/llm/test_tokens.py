"""Packed ids are the tokenizer's ids, for odd texts too."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm.tokens import PackedEncoder

TEXTS = ["", " ", "one two  three\n four", "a" + "\n" * 2_000_000 + "b", " \t" * 600_000, "x" * 30_000 + " y",
         "end <|endoftext|> of<|endoftext|>text", "<|endoftext|>", "<|endoftext| >", " word  word " * 4000]


@pytest.mark.parametrize("text", TEXTS, ids=range(len(TEXTS)))
def test_ids_of_odd_texts(text):
    folder = os.environ["TOKENIZER_DIR"]
    expected = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(PackedEncoder(folder).encode(text), "<u4").tolist() == expected
