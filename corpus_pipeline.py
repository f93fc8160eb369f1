"""Prepares documents for training: toxic ones go, copies and near copies go, sources are mixed and packed.

Each stage takes (spark, docs, tables_dir), works on all rows the stage before it kept, and
returns a DataFrame. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.copies import exact_copies
from sessionflow.llm.mixing import mix_sources, mixed_documents
from sessionflow.llm.nearcopies import near_copies
from sessionflow.llm.packing import pack_documents
from sessionflow.llm.queries import TOXIC_FROM, read, tokenizer_file, toxicity_model
from sessionflow.llm.rows import keep_rows
from sessionflow.llm.toxicity import toxicity
from sessionflow.session import staged


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that are probably toxic."""
    return docs.where(toxicity(docs, toxicity_model(spark, tables_dir)) < TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return keep_rows(docs, exact_copies(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of similar texts."""
    return keep_rows(docs, near_copies(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources meet their target weights."""
    return mixed_documents(docs, mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the mix into sequences of at most 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=0, capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each stage's rows are written before the next reads them."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
