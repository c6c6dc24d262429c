"""Turn the raw documents into training tokens, stage by stage.

Each stage takes the documents that the one before it kept and returns what it keeps itself, with
the same columns; the last returns tokens. ``run`` writes every stage's result to the session's
shared checkpoint folder, so a stage that fails can be repeated from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.llm import byte_pairs, decontamination, line_templates, near_duplicates, quality_rules
from seqframe.llm.batches import set_apart, written
from seqframe.llm.queries import tokenizer_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose probability of being good text is under 0.3.

    Null and empty texts are judged as texts without words; all columns stay as they are.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    narrow, whole = set_apart(docs, "doc_id", "text")
    return whole(quality_rules.score_quality(narrow, labels).filter("score >= 0.3"))


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out sentences that recur across documents; every document stays."""
    cut = line_templates.drop_recurring(docs)
    length = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return cut.withColumns(length).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies.

    Repeated rows stay once. Documents without words or without an id all stay.
    """
    groups = near_duplicates.near_duplicates(docs.select("doc_id", "text")).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("rows"), F.bool_or(F.col("component_id") != F.col("doc_id")).alias("copy"))
    found = written(groups.filter("doc_id is not null and (copy or rows > 1)"), "copies")
    once = docs.join(found.select("doc_id"), "doc_id", "left_anti")
    repeated = docs.join(found.filter("not copy").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(repeated).select(*docs.columns)


def remove_benchmark_quotes(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote the benchmark in a twentieth of their words or more."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, the number of tokens and the packed token ids of each document.

    Fails if the tokens of a document don't decode to its text.
    """
    encoded = byte_pairs.encode_texts(docs.select("doc_id", "text", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("digest")), byte_pairs.load_ranks(tokenizer_path("byte_bpe_50k.tiktoken")))
    wrong = F.raise_error(F.concat(F.lit("the tokens don't decode to the text of document "), F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))))
    ids = F.when(F.sha2("decoded", 256) == F.col("digest"), F.col("ids")).otherwise(wrong.cast("binary"))
    return encoded.select("doc_id", F.floor(F.length("ids") / 4).alias("n_tokens"), ids.alias("ids"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", cut_boilerplate),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_quotes),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
