from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hourglass.llm import words as w


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="aAbé \n\t\x00. ", max_size=30)), max_size=6), st.sampled_from([1, 3, 8, 1 << 18]))
def test_words_equal_those_of_a_regular_expression(texts, piece):
    kept, w.PIECE_BYTES = w.PIECE_BYTES, piece
    try:
        found = w.hashed_words(pa.array(texts, pa.string()), w.Splitter.by_space())
    finally:
        w.PIECE_BYTES = kept
    fold = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    expected = [re.findall(r"[^\x20\x09-\x0D]+", fold(t)) for t in texts]
    assert np.diff(found.offsets).tolist() == [len(x) for x in expected]
    flat = [x for row in expected for x in row]
    raw = found.data.tobytes()
    assert [fold(raw[a:b].decode()) for a, b in zip(found.starts, found.ends)] == flat
    by_word = dict(zip(flat, found.hashes.tolist()))
    assert len(set(by_word.values())) == len(by_word)
    assert [by_word[x] for x in flat] == found.hashes.tolist()


def test_kinds_split_letters_from_signs():
    found = w.hashed_words(pa.array(["ab,,c $$$ É1"]), w.Splitter.by_kind(lower=False))
    raw = found.data.tobytes()
    assert [raw[a:b].decode() for a, b in zip(found.starts, found.ends)] == ["ab", ",,", "c", "$$$", "É1"]


def test_shingle_sets_are_distinct_and_short_texts_are_one_shingle():
    texts = ["a b c d e a b c d e", "A  b\nc", "a b c", "", None, "a b c d e"]
    sets = w.shingle_sets(w.hashed_words(pa.array(texts), w.Splitter.by_space()))
    assert [len(s) for s in sets] == [5, 1, 1, 0, 0, 1]
    assert sets[1] == sets[2]
    assert sets[5][0] in sets[0]
