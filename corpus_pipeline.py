"""From raw documents to token ids, in stages that each filter or change what the last one left.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; `run` writes its result as
Parquet in the session's shared work folder and hands the next stage what it reads back.

All stages but the last keep the columns of `docs`, extra ones included, and take an empty table. NULL
texts count as empty. Rows that repeat a doc_id count as one document, so they stay or go together.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.bpe import WordBpe, with_tokens
from hourglass.llm.decontamination import benchmark_passages
from hourglass.llm.line_dedup import LineIndex
from hourglass.llm.quality import QualityModel
from hourglass.llm.shingle_join import near_duplicate_groups
from hourglass.sources.sinks import materialize

# Documents that score less are rejected.
LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Empty texts are scored like others."""
    model = QualityModel.fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(model.score(F.col("text")) >= LEAST_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep a line that several documents hold only in the first of them."""
    kept = LineIndex.of(docs).deduplicate(docs).select(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates. Texts without words are in no group."""
    others = near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item. Items without text match nothing."""
    leaks = benchmark_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with the vocabulary in the folder that TOKENIZER_DIR names."""
    tokenizer = WordBpe.from_json(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8"))
    return with_tokens(docs.select("doc_id", "text"), tokenizer).select("doc_id", "token_ids")


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put the documents of a folder through all stages."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
