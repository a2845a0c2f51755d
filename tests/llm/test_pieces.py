from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hourglass.llm import pieces
from hourglass.llm.pieces import PieceEncoder, byte_level_cuts, piece_ids

LIBRARY = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
LIBRARY.encode_special_tokens = True
SIGNS = st.text(st.one_of(st.sampled_from("ab'stredvmll \t\n\"5½é.\xa0"), st.characters(exclude_categories=["Cs"])), max_size=20)


def rows(encoder: PieceEncoder, texts: list[str]) -> list[list[int]]:
    ids, at = encoder.encode(texts)
    return [ids[a:b].tolist() for a, b in zip(at, at[1:])]


@settings(max_examples=300, deadline=None)
@given(st.lists(SIGNS, max_size=6))
def test_ids_equal_the_librarys(texts):
    encoder = PieceEncoder(byte_level_cuts, partial(piece_ids, LIBRARY))
    expected = [LIBRARY.encode(t, add_special_tokens=False).ids for t in texts]
    assert rows(encoder, texts) == expected
    assert rows(encoder, texts) == expected  # now from known pieces


@pytest.mark.parametrize("known", [0, 3])
def test_few_known_pieces(monkeypatch, known):
    monkeypatch.setattr(pieces, "KNOWN_PIECES", known)
    encoder = PieceEncoder(byte_level_cuts, partial(piece_ids, LIBRARY))
    for text in ("one two three", "two four, five", ""):
        assert rows(encoder, [text, text]) == [LIBRARY.encode(text, add_special_tokens=False).ids] * 2


def test_pieces_with_equal_hashes_keep_their_tokens(monkeypatch):
    monkeypatch.setattr(pieces, "mixed", lambda h: h * 0)
    encoder = PieceEncoder(byte_level_cuts, partial(piece_ids, LIBRARY))
    assert rows(encoder, ["tea cup", "cup"]) == [LIBRARY.encode(t, add_special_tokens=False).ids for t in ("tea cup", "cup")]
