from __future__ import annotations

import hashlib

import pytest
import zstandard

from hourglass.llm import middle
from hourglass.llm.middle import Frames, fill_in_middle, frames_sha256, frames_text, framed_texts, middle_last, original, original_frames

TEXTS = [(1, "tea and cake"), (2, None), (3, ""), (4, "a <S> mark"), (5, "東京 \U0001F600 über" * 9000), (6, "x"), (6, "x"), (None, "no id"), (7, "< <S <P M> S>P>")]
TEXTS += [(i, f"text number {i}") for i in range(100, 200)]


@pytest.mark.parametrize("form", ["psm", "spm", "plain"])
@pytest.mark.parametrize("size", [1, 3, 5, 100])
def test_every_cut_can_be_undone(monkeypatch, form, size):
    monkeypatch.setattr(middle, "FRAME_CHARS", size)
    text = "<M P>é<S"
    for first in range(len(text) + 1):
        for second in range(first, len(text) + 1):
            output = middle_last(Frames.of(text), form, first, second)
            parts = {"psm": ["<P>", text[:first], "<S>", text[second:], "<M>", text[first:second]], "spm": ["<S>", text[second:], "<P>", text[:first], "<M>", text[first:second]]}
            assert "".join(output.texts()) == "".join(parts.get(form, [text]))
            assert output.n == sum(map(len, output.texts()))
            assert "".join(original(output, form).texts()) == text


def test_only_cut_frames_are_decompressed(monkeypatch):
    monkeypatch.setattr(middle, "FRAME_CHARS", 10)
    text, opened = Frames.of("0123456789" * 9), []
    monkeypatch.setattr(Frames, "text", lambda self, i, read=Frames.text: opened.append(i) or read(self, i))
    middle_last(text, "psm", 25, 60)
    assert set(opened) == {2}


def test_whole_table(spark):
    docs = spark.createDataFrame([(text, doc, 5) for doc, text in TEXTS], "text string, doc_id long, n int")
    rows = fill_in_middle(framed_texts(docs)).withColumn("back", original_frames("output", "form"))
    rows = rows.select("*", frames_text("output").alias("text"), frames_sha256("output").alias("sha"), frames_text("back").alias("again")).collect()
    assert sorted((r.doc_id or 0, r.again) for r in rows) == sorted((doc or 0, text or "") for doc, text in TEXTS)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = r.again
        h = hashlib.sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in (0, 8, 16, 24))
        n = len(text)
        a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
        form = "plain" if not n or "<S>" in text or h3 % 100 >= 90 else "spm" if h4 % 100 < 20 else "psm"
        expected = {"plain": text, "psm": f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "spm": f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"}[form]
        counts = (None, None) if form == "plain" else (a, b - a)
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.text) == (n, form, *counts, expected)
        assert r.sha == hashlib.sha256(expected.encode()).hexdigest()
        stream = zstandard.ZstdDecompressor().stream_reader(b"".join(r.output.data), read_across_frames=True)
        assert stream.read() == expected.encode()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle(framed_texts(docs)).count() == 0
