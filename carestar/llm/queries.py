"""The text operators as named jobs over a folder of landed tables.

Each function takes a session and the folder that holds ``documents``,
``labels``, ``pages`` and ``benchmark`` as Parquet, applies one operator to
its whole table with production settings and returns the result.
Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.benchmark_leaks import find_leaks
from carestar.llm.exact_copies import Copies
from carestar.llm.languages import fit_languages, predict_languages
from carestar.llm.near_copies import near_copies
from carestar.llm.packing import pack
from carestar.llm.token_counts import count_tokens
from carestar.llm.token_files import read_documents, write_token_files
from carestar.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from carestar.llm.url_rules import judge_urls

WORD_END_ID = 2  # follows each document in files and sequences
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: the crc32 of its id as text leaves ``part``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 4096 tokens."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list each document as the files hold it."""
    files = write_token_files(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), WORD_END_ID)
    return read_documents(files)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens; one row per piece with a checksum of its ids."""
    return piece_digests(pack(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), WORD_END_ID))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Packed pieces with length and checksum in place of their ids."""
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's URL by the host and path rules."""
    return judge_urls(read_table(spark, folder, "pages"), spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of it that they hold."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose texts are equal but for white space, and mark the one that stays."""
    return Copies(read_table(spark, folder, "documents")).marks()


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near copies of every document, named by its smallest id."""
    return near_copies(read_table(spark, folder, "documents")).select("doc_id", "class_id", "class_size")


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Toxicity learned from the labelled documents that are not held out."""
    labels = read_table(spark, folder, "labels").where(~held_out(5, 0)).select("doc_id", "toxic")
    return fit_toxicity(read_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with a mark on those that training never saw."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_toxicity(docs, toxicity_model(spark, folder)).select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document from its text, with a mark on those that training never saw."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~held_out(3, 1)))
    return predict_languages(docs, model).select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")
