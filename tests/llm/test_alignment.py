from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hourglass.llm.alignment import aligned_texts, overlaps, with_corpus_links
from hourglass.llm.bpe import byte_signs

FOLDER = Path(os.environ["TOKENIZER_DIR"])
BYTE_LEVEL, BLANK_PREFIXED = (FOLDER / "byte_bpe_50k.json").read_text(), (FOLDER / "piece_bpe_32k.model").read_bytes()
# U+2581 stands for a blank in the second vocabulary, so its tokens don't keep that text's bytes.
TEXTS = ["tea and  unbelievable cakes\n", "tea and cakes", None, "", " ", "a▁b", "über 東京 \U0001F600", "<|endoftext|> <s> a", "\n\n  x\t", "tea " * 20_000]


@given(st.integers(1, 60).flatmap(lambda n: st.tuples(*[st.sets(st.integers(1, n)).map(lambda s: sorted({*s, n}))] * 2)), st.integers(1, 9))
def test_overlaps_equal_brute_force(ends, steps):
    a, b = ends
    found = overlaps(np.array(a), np.array(b), steps)
    pairs = [(i, j) for i, (p, q) in enumerate(zip([0, *a], a)) for j, (r, s) in enumerate(zip([0, *b], b)) if max(p, r) < min(q, s)]
    assert list(zip(found.a.tolist(), found.b.tolist())) == pairs
    common = sorted({*a} & {*b})
    assert found.n_groups == len(common)
    assert found.a_groups.tolist() == np.searchsorted(common, a).tolist()
    assert found.b_groups.tolist() == np.searchsorted(common, b).tolist()


def brute_force(text):
    """Token counts, digest of the groups and links of one text, by loops."""
    first, second = Tokenizer.from_str(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_proto=BLANK_PREFIXED)
    first.encode_special_tokens = True
    byte_of = {sign: byte for byte, sign in byte_signs().items()}
    data = f" {text}".encode()
    a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(data.decode(), add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p := second.id_to_piece(i)) else p.replace("▁", " ").encode()) for i in second.encode(text)]
    if not text or b"".join(t for _, t in a) != data or b"".join(t for _, t in b) != data:
        return (0, 0, 0, 0, ""), Counter()
    groups, links, at_a, at_b, i, j = [], Counter(), len(a[0][1]), len(b[0][1]), 0, 0
    group = ([a[0][0]], [b[0][0]])
    while True:
        links[a[i][0], b[j][0]] += 1
        step_a, step_b = at_a <= at_b, at_b <= at_a
        if step_a and step_b:
            groups.append("|".join(",".join(map(str, ids)) for ids in group))
            group = ([], [])
        if at_a == at_b == len(data):
            return (len(a), len(b), len(groups), links.total(), hashlib.sha256(";".join(groups).encode()).hexdigest()), links
        if step_a:
            i += 1
            at_a += len(a[i][1])
            group[0].append(a[i][0])
        if step_b:
            j += 1
            at_b += len(b[j][1])
            group[1].append(b[j][0])


@pytest.mark.parametrize("broadcast_pairs", [0, 10**6])
def test_whole_table_equals_brute_force(spark, broadcast_pairs):
    rows = [(text, number) for number, text in enumerate(TEXTS)] + [(TEXTS[0], 0), (TEXTS[1], None)]
    docs = spark.createDataFrame([(*row, 7) for row in rows], "text string, doc_id long, n_a int")
    found = with_corpus_links(aligned_texts(docs, BYTE_LEVEL, BLANK_PREFIXED), broadcast_pairs).collect()
    expected = {text: brute_force(text or "") for text in TEXTS}
    docs_of = Counter(pair for text, _ in rows for pair in expected[text][1])
    highest = {a: max(n for (x, _), n in docs_of.items() if x == a) for a, _ in docs_of}
    wanted = []
    for text, doc_id in rows:
        counts, links = expected[text]
        best = sum(n for pair, n in links.items() if docs_of[pair] == highest[pair[0]])
        wanted.append((doc_id, *counts, best, sum(n * docs_of[pair] for pair, n in links.items())))
    order = lambda row: (row[0] is not None, row[0] or 0)
    assert sorted(((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum) for r in found), key=order) == sorted(wanted, key=order)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert with_corpus_links(aligned_texts(docs, BYTE_LEVEL, BLANK_PREFIXED)).count() == 0
