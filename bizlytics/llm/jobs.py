"""The operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir
from ..sources.tables import read_table
from .crf_quality import fit_quality, quality_score
from .html_text import page_text
from .language import fit_language, predicted_language
from .line_dedup import LineIndex
from .lm_score import lm_scores
from .near_copies import near_copies
from .packing import pack, token_pieces
from .periodic_runs import periodic_runs
from .pii import KINDS, by_format, fit_secrets, listed, personal_spans
from .rules import fit_rules, rule_verdict
from .vector_links import linked_vectors
from .word_bpe import encoded

#: Scores from here on count as good quality.
GOOD_SCORE = 0.3


def fold(key: str, folds: int) -> Column:
    """Number of a row's fold, 0 to ``folds`` - 1."""
    return F.crc32(F.col(key).cast("string")) % folds


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt without fold 0 of five."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    model = fit_quality(docs, labels.where(fold("doc_id", 5) != 0))
    return docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), quality_score(model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt without fold 2 of four."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language(docs.where(fold("doc_id", 4) != 2))
    return docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"),
                       predicted_language(model).alias("found")).select("doc_id", "held_out", "found.*")


def rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics and verdict of every document."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    forest = fit_rules(docs, labels)
    return docs.select("doc_id", rule_verdict(forest).alias("found")).select("doc_id", "found.*")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return read_table(spark, data_dir, "pages").select("page_id", "url", page_text().alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicate texts of every document."""
    return near_copies(read_table(spark, data_dir, "documents"))


def frequent_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, those dropped as common to many, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    index = LineIndex(spark, shared_dir(spark, "line_index"))
    index.add(docs, "documents")
    return index.cleaned(docs).select("doc_id", "lines.n_lines", "lines.n_dropped",
                                      F.sha2("lines.kept", 256).alias("kept_sha256"))


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", personal_spans(fit_secrets(docs)).alias("found"))
    found = found.withColumn("base", by_format(F.col("found")))
    base = KINDS[:4]
    return found.select("doc_id", *[F.size(F.col("base")[kind]).cast("long").alias(f"n_{kind}") for kind in base],
                        F.sha2(listed(F.col("base"), base), 256).alias("base_sha256"),
                        listed(F.col("found"), KINDS).alias("spans"))


def vocabulary(name: str, tokenizer_dir: str | None) -> str:
    """Path of a vocabulary file, by default in the folder $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def language_model_scores(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How much every document reads like those labelled good and not toxic."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    return lm_scores(docs, labels.where("quality = 1 and toxic = 0"),
                     vocabulary("byte_bpe_50k.tiktoken", tokenizer_dir))


def word_encodings(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digests of every document's token ids and of their decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encoded(docs, vocabulary("word_bpe_49k.json", tokenizer_dir), digests=True) \
        .withColumnsRenamed({"ids": "ids_sha256", "decoded": "decoded_sha256"})


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every document's pieces in training sequences of 1,024 tokens."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"),
                          vocabulary("byte_bpe_50k.tiktoken", tokenizer_dir))
    return pack(pieces.drop("ids")).withColumnRenamed("id", "doc_id")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of periodic runs, the longest one (ties: the first, then
    the shortest period), and digests of all runs and of the text without repeats."""
    found = docs.select("doc_id", periodic_runs().alias("found")).select("doc_id", "found.*")
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        (-F.col("longest.shorter")).alias("length"), F.col("longest.period").alias("period"),
        F.floor(-1000 * F.col("longest.shorter") / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
