"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns what it
keeps, with the columns of ``documents``; the last packs them into sequences of
token ids.  Stages hand over by Parquet tables on shared storage, so a lost
executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.benchmark_leaks import find_leaks
from carestar.llm.exact_copies import Copies
from carestar.llm.near_copies import without_near_copies
from carestar.llm.packing import pack
from carestar.llm.queries import WORD_END_ID, read_table, tokenizer_file, toxicity_model
from carestar.llm.tables import saved
from carestar.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return score_toxicity(docs, toxicity_model(spark, sf_dir)).where("predicted = 0").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose texts are equal but for white space."""
    return Copies(docs).without_copies()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each class of near copies."""
    return without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = saved(find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct(), "leaking")
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["doc_id"]), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents, placed in sequences of 4096 tokens."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"), WORD_END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the packed pieces with their token ids."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
