"""Text-preparation jobs over the tables of one folder, each `(spark, tables_dir) -> DataFrame`."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.alignment import aligned_texts, with_corpus_links
from hourglass.llm.bpe import WordBpe, with_tokens
from hourglass.llm.decontamination import benchmark_passages
from hourglass.llm.licenses import license_notices
from hourglass.llm.line_dedup import LineIndex
from hourglass.llm.main_text import with_main_text
from hourglass.llm.middle import fill_in_middle, frames_sha256, framed_texts, original_frames
from hourglass.llm.quality import QualityModel
from hourglass.llm.shingle_join import near_duplicate_groups
from hourglass.llm.token_files import read_token_files, write_token_files
from hourglass.llm.toxicity import ToxicityModel
from hourglass.llm.url_filter import Rule, judged_urls
from hourglass.llm.vector_search import top_products
from hourglass.sources.sinks import fresh_dir

URL_RULES = (Rule.of("block", "net/"), Rule.of("allow", "example.net/en/"), Rule.of("block", "example.com/de/"), Rule.of("allow", "org/fr/"))


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = with_main_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how many lines it had, how many went as repeats, and a digest of what stays."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = LineIndex.of(docs).deduplicate(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def _fold(doc_id: str, folds: int):
    return F.crc32(F.col(doc_id).cast("string")) % folds


def _scored(docs: DataFrame, score, held_out) -> DataFrame:
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out from learning."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels")
    model = QualityModel.fit(docs, labels.where(_fold("doc_id", 5) != 0))
    return _scored(docs, model.score(F.col("text")), _fold("doc_id", 5) == 0)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out from learning."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels")
    model = ToxicityModel.fit(docs, labels.where(_fold("doc_id", 4) != 2))
    return _scored(docs, model.score(F.col("text")), _fold("doc_id", 4) == 2)


def _tokenizer_json(name: str, folder: str | None) -> str:
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def corpus_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and describe each document as the files have it."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    tokenizer = _tokenizer_json("byte_bpe_50k.json", tokenizer_dir)
    rows = read_token_files(spark, write_token_files(docs, tokenizer, fresh_dir(spark, "token-files")))
    return rows.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def word_bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document the number of word-piece tokens and digests of the ids and of their text."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_digests(with_tokens(docs, WordBpe.from_json(_tokenizer_json("word_bpe_49k.json", tokenizer_dir))))


def token_digests(tokens: DataFrame) -> DataFrame:
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the documents: matched share and span of each."""
    return license_notices(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, word for word or nearly so."""
    return benchmark_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near duplicates of every document, named by its smallest doc_id."""
    return near_duplicate_groups(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others."""
    return top_products(_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector")))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each page, by rules for hosts and sections and by its path's template."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return judged_urls(pages, URL_RULES).drop("url")


def middle_last_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its middle moved to the end: form, lengths, and digests of the new text
    and of the text rebuilt from it."""
    moved = fill_in_middle(framed_texts(_table(spark, tables_dir, "documents")))
    return moved.select(
        *("doc_id", "n", "form", "prefix_chars", "middle_chars"),
        frames_sha256("output").alias("output_sha256"),
        frames_sha256(original_frames("output", "form")).alias("restored_sha256"),
    )


def token_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how common their links are."""
    files = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    aligned = aligned_texts(_table(spark, tables_dir, "documents"), _tokenizer_json("byte_bpe_50k.json", tokenizer_dir), (files / "piece_bpe_32k.model").read_bytes())
    return with_corpus_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
