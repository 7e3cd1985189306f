"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.llm import (credentials, decontamination, html_text, language, multiset_hash, packing, repeated_passages,
                         simhash, source_divergence, token_store, toxicity, warc)
from lograft.llm.storage import shared_folder
from lograft.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _ids_crc32() -> Column:
    return F.crc32("ids").alias("ids_crc32")


def _draw(modulus: int) -> Column:
    """The fold of a document among ``modulus``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def _of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into token files and read them back: where each starts, its length and checksum."""
    folder = shared_folder(spark, "tokens")
    files = token_store.save_documents(_table(spark, data_dir, "documents"), _vocabulary(), folder, end_id=0)
    return token_store.load_documents(files).select(
        "doc_id", "start", F.expr("cast(length(ids) div 4 as bigint)").alias("n_tokens"), _ids_crc32())


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of up to 2048 tokens: one row per piece of a document."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), _vocabulary(), end_id=1, size=2048)
    return pieces.select("doc_id", "start", F.expr("cast(length(ids) div 4 as bigint)").alias("length"),
                         _ids_crc32(), "doc_tokens", "sequence_id", "offset")


def edited_document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paragraph-sum fingerprints of all documents and of their edited versions, with how alike they are."""
    return multiset_hash.edited_fingerprints(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by centroids learned from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    held_out = _draw(5) == 0
    model = language.learn(docs.where(~held_out))
    return language.identify(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole but for a few edits, with the item and its edit distance."""
    return decontamination.leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the strong findings, and the spans of all findings."""
    found = credentials.find_secrets(_table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("strong", _of_kind(kind))).cast("bigint").alias(f"n_{kind}")
              for kind in credentials.STRONG]
    every = F.array_sort(F.concat("strong", "linked"), lambda a, b: F.when(a["start"] < b["start"], -1).when(
        a["start"] > b["start"], 1).when(a["end"] < b["end"], -1).when(a["end"] > b["end"], 1).otherwise(0))
    return found.select("doc_id", *counts, F.sha2(listed(F.col("strong")), 256).alias("base_sha256"),
                        listed(every).alias("spans"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is to be toxic, learned from two thirds of the labelled ones."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    machine = toxicity.learn(docs, labels.where(_draw(3) != 1))
    return toxicity.score(docs, machine).select(
        "doc_id", F.coalesce(_draw(3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, without what surrounds the article."""
    pages = _table(spark, data_dir, "pages")
    return html_text.extract(pages, html_text.learn_tag_costs(pages)).withColumn("n_chars", F.length("text").cast("bigint"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages, each payload once, and read every capture back through the index."""
    index = warc.write_archive(_table(spark, data_dir, "pages"), shared_folder(spark, "archive"))
    return warc.read_captures(warc.captures(index)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that an earlier document holds; a digest of what is kept of each document."""
    cleaned = repeated_passages.without_repeats(_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that tell each source."""
    return source_divergence.divergence(_table(spark, data_dir, "documents"))
