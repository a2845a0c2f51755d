from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hourglass.llm.bpe import WordBpe, with_tokens

FILE = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(str(FILE))
BPE = WordBpe.from_json(FILE.read_text())


def check(text: str) -> None:
    expected = LIBRARY.encode(text, add_special_tokens=False).ids
    found = BPE.encode(text)
    assert found.tolist() == expected, text
    assert BPE.decode(found) == LIBRARY.decode(expected, skip_special_tokens=False)


@settings(max_examples=400, deadline=None)
@given(st.text(max_size=40))
def test_any_text_equals_the_library(text):
    check(text)


@settings(max_examples=600, deadline=None)
@given(st.text(alphabet="aeiothnrslcdumpgy' 1", max_size=60))
def test_words_of_common_letters_equal_the_library(text):
    check(text)


@pytest.mark.parametrize(
    "text",
    ["", " \n\t　", "ΣΑΣ Σ σας", "İstanbul DŽ ﬁ ½ ² Ⅷ", "été it's we'll 'tis 2024", "a<|endoftext|>B <|startoftext|", "aaaaaaaaaaaaaaaaaaa ", "x" * 5000, "\x00\x1c\x85\xa0​🙂🏽"],
)
def test_odd_texts_equal_the_library(text):
    check(text)


def test_failed_guesses_are_merged_exactly():
    words = [t.removesuffix("</w>") for t in BPE.tokens[600:20_000] if t.isascii() and t.removesuffix("</w>").isalpha()]
    pairs = [a + b for a, b in zip(words, words[7:])]
    exact = [BPE.merged(BPE.symbols(w + "</w>")) for w in pairs]
    assert BPE.encode_words(pairs) == exact
    assert any(BPE.guess(w) != e for w, e in zip(pairs, exact))


def test_rows_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "Tea, tea", "x"), (1, "Tea, tea", "x"), (None, None, None), (3, "", "y")], "doc_id long, text string, decoded string")
    rows = with_tokens(docs, BPE).collect()
    assert [(r.doc_id, len(r.token_ids), r.decoded) for r in rows] == [(1, 3, "tea</w> ,</w> tea</w>")] * 2 + [(None, 0, ""), (3, 0, "")]
    assert with_tokens(docs.limit(0), BPE).count() == 0
    assert np.array(rows[0].token_ids).dtype.kind == "i"
