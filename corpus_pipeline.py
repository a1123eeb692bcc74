"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the same columns; the last returns the place of every document's
pieces in the sequences.  ``run`` writes each result to the shared checkpoint
folder and reads it again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlytics.llm.crf_quality import fit_quality, quality_score
from bizlytics.llm.jobs import GOOD_SCORE, vocabulary
from bizlytics.llm.near_copies import document_number, near_copies
from bizlytics.llm.packing import pack, token_pieces
from bizlytics.llm.pii import fit_secrets, personal_spans, redacted
from bizlytics.llm.rules import fit_rules, rule_verdict
from bizlytics.session import shared_dir
from bizlytics.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the line classifier, fitted on all labelled ones, finds bad."""
    model = fit_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return docs.where(quality_score(model) >= GOOD_SCORE)


def keep_usual(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a fixed rule or whose statistics are anomalous."""
    forest = fit_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return docs.where(rule_verdict(forest)["kept"])


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and those without an id.

    Different texts with one id are different documents."""
    first = near_copies(docs).where("kept").select("document")
    numbered = docs.withColumn("document", document_number("doc_id", "text"))
    return numbered.join(first, "document", "left_semi").dropDuplicates(["document"]).drop("document") \
        .unionByName(docs.where("doc_id is null"))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind in brackets."""
    spans = personal_spans(fit_secrets(docs))
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted(F.col("text"), spans))) \
        .withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into as few sequences of 1,024 as possible."""
    pieces = token_pieces(docs, vocabulary("byte_bpe_50k.tiktoken", None))
    return pack(pieces.drop("ids")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", keep_usual),
    ("near-duplicates", keep_one_copy),
    ("personal data", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = shared_dir(spark, "pipeline")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
