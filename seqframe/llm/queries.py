"""The corpus jobs: each reads the tables of one folder and returns a row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.llm import byte_pairs, decontamination, fingerprints, language_model, license_scan, line_templates, middles, near_duplicates, quality_rules, sentence_pieces, source_audit, token_counts, url_rules


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is quoted from which benchmark items."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_quotes(documents, _table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.array_compact(F.transform("matches", lambda m: m["item"]))))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1,024 tokens."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(documents, tokenizer_path("byte_bpe_50k.json")).drop("text")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of each document; ``score`` is the best share of a template found."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = license_scan.scan_licenses(documents, license_scan.PHRASES + license_scan.NAMES + license_scan.NOTICES)
    phrases = F.filter("licenses", lambda m: m["label"].isin([t.label for t in license_scan.PHRASES]))
    starts = F.transform(phrases, lambda m: m["start"].cast("long"))
    labels = [F.array_join(F.array_sort(F.array_distinct(F.transform(m, lambda m: m["label"]))), ",") for m in (phrases, F.col("licenses"))]
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels[0].alias("base_labels"), labels[1].alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda m: m["share"])), F.lit(0.0)).alias("score"),
    )


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each page, judged by its URL alone."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, url_rules.SITES + url_rules.PATTERNS).select("page_id", "host", "path", "rule", "verdict")


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the sentences that recur across documents."""
    return line_templates.drop_recurring(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to (four-word shingles, 85 per cent)."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicates(documents, size=4, percent=85)


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept out of training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(True))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good text, learned from four fifths of the quality labels."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = quality_rules.score_quality(documents, _table(spark, tables_dir, "labels"), learn=~held_out(5, 0))
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint, and how like it is to an edited copy and to the next document."""
    return fingerprints.compare_with_next(_table(spark, tables_dir, "documents"))


def document_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable each document is under a model of six sevenths of the documents."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return language_model.score_texts(documents, learn=~held_out(7, 2)).select(
        "doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_byte_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and digests of them and of what they decode to."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = byte_pairs.encode_texts(documents, byte_pairs.load_ranks(tokenizer_path("byte_bpe_50k.tiktoken")))
    return encoded.select(
        "doc_id", F.floor(F.length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece tokens of each document, and digests of them and of what they decode to."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = sentence_pieces.encode_texts(documents, tokenizer_path("piece_bpe_32k.model"), decoded=True)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document as a fill-in-the-middle example, with digests of the example and of the text rebuilt from it."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    moved = middles.fill_in_middle(documents, "doc_id")
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
        digest(middles.restored(F.col("output"), F.col("form"))).alias("restored_sha256"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of each language differ in their terms, pair by pair and term by term."""
    return source_audit.audit_sources(_table(spark, tables_dir, "documents").select("text", "lang", "source"))
