from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from hourglass.llm.token_files import map_shard, mounted_path, read_token_files, write_token_files

FILE = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = [(9, "tea and cake"), (-3, "Überall <|endoftext|>"), (4, None), (5, ""), (7, "word " * 30_000), (7, "second row"), (None, "no id")]


def test_files_hold_every_document_in_order(spark, scratch):
    docs = spark.createDataFrame([(text, doc, 1) for doc, text in DOCS], "text string, doc_id long, start int")
    folder = write_token_files(docs, FILE.read_text(), f"file://{scratch}/tokens")
    rows = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(str(FILE))
    expected = sorted((doc is not None, doc or 0, [*library.encode(text or "", add_special_tokens=False).ids, 0]) for doc, text in DOCS)
    found = [(r.doc_id is not None, r.doc_id or 0, np.frombuffer(r.token_ids, "<u4").tolist()) for r in rows]
    assert sorted(found) == expected
    assert [f[:2] for f in found] == [e[:2] for e in expected]
    assert [r.start for r in rows] == np.cumsum([0, *[r.n_tokens for r in rows]])[:-1].tolist()
    shards = spark.read.parquet(f"{folder}/shards").collect()
    whole = np.concatenate([map_shard(folder, s.shard, s.bytes_per_id)[0] for s in sorted(shards)])
    assert whole.tolist() == [i for f in found for i in f[2]]


def test_empty_table_and_remote_folder(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(spark, write_token_files(docs, FILE.read_text(), f"{scratch}/none")).count() == 0
    with pytest.raises(ValueError, match="mounts"):
        mounted_path("s3a://bucket/tokens")
