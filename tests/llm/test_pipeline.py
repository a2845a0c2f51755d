from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"
WORDS = [f"{a}{b}" for a in ("tea", "cake", "rain", "stone", "river", "light") for b in ("", "s", "er", "ing", "y")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents: sentences are good, runs of signs are bad; with odd rows among them."""
    draw = random.Random(1)
    folder = str(tmp_path_factory.mktemp("tables"))
    good = [" ".join(draw.choices(WORDS, k=40)) + "." for _ in range(60)]
    bad = [" ".join(draw.choices(["###", "$$$", "1234", "&&&"], k=40)) for _ in range(60)]
    texts = dict(enumerate([*good, *bad]))
    item = " ".join(draw.choices(WORDS, k=30))
    texts |= {200: f"A line that two documents share.\n{good[0]}", 201: f"A line that two documents share.\n{good[1]} more", 202: f"{good[2]} {item}", 203: None, 204: ""}
    rows = [(i, text, "en", "web", len(text or "")) for i, text in texts.items()]
    rows += [rows[3], rows[3]]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_takes_effect(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["quality"](spark, docs, tables)
    ids = {r.doc_id for r in kept.collect()}
    assert len(ids & set(range(60))) >= 57 and len(ids & set(range(60, 120))) <= 3
    lines = {r.doc_id: r for r in stages["repeated lines"](spark, docs, tables).collect()}
    assert "share" in lines[200].text and "share" not in lines[201].text
    assert all(r.n_chars == len(r.text) for r in lines.values())
    unique = {r.doc_id for r in stages["near duplicates"](spark, docs, tables).collect()}
    assert 0 in unique and not {200, 201} & unique and {203, 204} <= unique
    clean = {r.doc_id for r in stages["benchmark leaks"](spark, docs, tables).collect()}
    assert clean == {r.doc_id for r in docs.collect()} - {202}
    tokens = {r.doc_id: r.token_ids for r in stages["encoding"](spark, docs, tables).collect()}
    library = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    assert tokens[5] == library.encode(docs.where("doc_id = 5").first().text, add_special_tokens=False).ids
    assert not tokens[203] and not tokens[204]


def test_stages_keep_columns_and_take_an_empty_table(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        found = stage(spark, docs.limit(0), tables)
        assert found.columns == docs.columns, name
        assert found.count() == 0, name
