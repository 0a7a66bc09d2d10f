"""One function per question about a folder of corpus tables, each taking ``(spark, base_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import centroids, decontaminate, language_id, license_scan, line_rules, packing, simhash, span_dedup, subword_lm, toxicity, url_rules, vector_codes
from ridelake.session import read_table

#: Verdict, host and path of the written URL rules.
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def _held_out(parts: int, share: int = 2):
    """True for the documents that a model must not learn from: one of ``parts`` shares, chosen by id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == share, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which language is each document in, by a model learnt from three quarters of them?"""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.fit(docs.where(~_held_out(4)))
    found = language_id.identify(docs, model)
    return found.select("doc_id", _held_out(4).alias("held_out"), F.col("language").alias("lang_pred"), "score", "accepted")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where does each piece of a document lie in the training sequences?"""
    docs = read_table(spark, base_dir, "documents")
    pieces = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context_size", "step_id")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are near copies of each other?"""
    groups = simhash.near_duplicate_groups(read_table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are still worth keeping once their failing lines are gone?"""
    return line_rules.judge_documents(read_table(spark, base_dir, "documents")).drop("clean_text")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold which benchmark items?"""
    return decontaminate.find_benchmark_items(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document once passages that an earlier one has are removed?"""
    return span_dedup.remove_repeated_spans(read_table(spark, base_dir, "documents"))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which licenses does each document name or quote?"""
    found = license_scan.find_notices(read_table(spark, base_dir, "documents"))
    joined = lambda *lists: F.array_join(F.sort_array(F.array_distinct(F.concat(*(F.col(c)["label"] for c in lists)))), ",")
    score = F.when(F.size("phrases") > 0, F.lit(1.0)).otherwise(F.coalesce(F.array_max(F.col("notices")["similarity"]), F.lit(0.0)))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(F.col("phrases")["word"]).alias("first_word"), F.array_max(F.col("phrases")["word"]).alias("last_word"),
        joined("phrases").alias("base_labels"), joined("phrases", "notices").alias("labels"), score.alias("score"), "notices",
    )


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely is each document, by language models learnt from six sevenths of them?"""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    scored = subword_lm.score_documents(docs, docs.where(~_held_out(7)), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return scored.select("doc_id", _held_out(7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages may be used, judged by their URL?"""
    return url_rules.judge_urls(read_table(spark, base_dir, "pages"), URL_RULES)


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How toxic is each document, by a model learnt from four fifths of the labelled ones?"""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~_held_out(5, 0))
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # About as many labels as the model learns from, so they can be broadcast and no text is shuffled for the join.
    share = toxicity.SAMPLE / max(labels.count(), toxicity.SAMPLE)
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(toxicity.KEYS)) < share * toxicity.KEYS)
    model = toxicity.fit(docs.join(F.broadcast(chosen), "doc_id"))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def clustered_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of 40 clusters is each embedding in?"""
    return centroids.cluster_vectors(read_table(spark, base_dir, "embeddings"))


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is each embedding's code of eight bytes, and how much does the code lose?"""
    return vector_codes.encode_vectors(read_table(spark, base_dir, "embeddings"))
