"""Corpus jobs over the landed tables. Each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.copies import exact_copies
from sessionflow.llm.languages import fit_languages, identify_languages
from sessionflow.llm.likelihood import likelihood
from sessionflow.llm.lines import drop_shared_lines
from sessionflow.llm.mixing import mix_sources
from sessionflow.llm.nearcopies import near_copies
from sessionflow.llm.negatives import hard_negatives
from sessionflow.llm.packing import pack_documents
from sessionflow.llm.passages import drop_repeated_passages
from sessionflow.llm.periodic import periodic_runs
from sessionflow.llm.tokens import read_tokens, write_tokens
from sessionflow.llm.toxicity import ToxicityModel, fit_toxicity, toxicity
from sessionflow.llm.vectors import near_vectors
from sessionflow.session import work_dir

TOXIC_FROM = 0.3


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def fold(ids: str, folds: int) -> Column:
    """A fixed fold per document, by which rows are held out of training."""
    return F.crc32(F.col(ids).cast("string").cast("binary")) % folds


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines found in ten or more documents are dropped everywhere; one digest row per document."""
    cleaned = drop_shared_lines(read(spark, tables_dir, "documents"), min_documents=10)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document enters a mix whose sources weigh 1, 2, 3 in turn."""
    return mix_sources(read(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of equal texts, and the document of it that stays."""
    return exact_copies(read(spark, tables_dir, "documents")).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """Trained on labelled documents, without the quarter that is held out."""
    documents, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    return fit_toxicity(documents.where(fold("doc_id", 4) != 2), labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic."""
    documents = read(spark, tables_dir, "documents")
    scores = documents.select("doc_id", toxicity(documents, toxicity_model(spark, tables_dir)).alias("score"))
    return scores.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from two thirds of the documents."""
    documents = read(spark, tables_dir, "documents")
    model = fit_languages(documents.where(fold("doc_id", 3) != 1))
    return identify_languages(documents, model).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token ids in document order, and reads the files back."""
    path = work_dir(spark, "token-files")
    write_tokens(read(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of all documents stands in sequences of at most 2048 tokens, with a digest of its ids."""
    packed = pack_documents(read(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=0, capacity=2048)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by sharing at least three quarters of their five-word shingles."""
    return near_copies(read(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def near_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of one label linked by a cosine of 0.93 or more."""
    return near_vectors(read(spark, tables_dir, "embeddings"), similarity=0.93)


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 400 bytes or more that occur twice are removed wherever they are."""
    cleaned = drop_repeated_passages(read(spark, tables_dir, "documents"), length=400)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of each document under a byte model and under word counts, learned from six sevenths."""
    scored = likelihood(read(spark, tables_dir, "documents"), learn=fold("doc_id", 7) != 2)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def periodic_word_runs(docs: DataFrame) -> DataFrame:
    """Per document its runs of repeated words: how many, the longest, and digests of all and of what is left."""
    found = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run.length.alias("length"), (-run.start).alias("before"), (-run.period).alias("less"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start.cast("string"), run.length.cast("string"), run.period.cast("string")), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        "longest.length",
        (-F.col("longest.less")).alias("period"),
        F.expr("1000 * longest.length div -longest.less").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth embedding."""
    found = hard_negatives(vectors, anchor=F.col("vec_id") % 100 == 0)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
