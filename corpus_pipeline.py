"""From raw documents to token ids: five stages, each saved before the next one starts.

``run(spark, data_dir)`` reads ``documents`` and ``benchmark`` from a data folder.  Every stage but the last
returns rows with the columns of ``documents``, and works on all rows that the stage before it kept.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfit.llm.byte_pairs import encode_documents
from logfit.llm.language_bitmask import UNDECIDED, identify_languages, learn_languages
from logfit.llm.near_duplicates import near_duplicate_classes
from logfit.llm.secret_forest import find_secrets, labelled_findings, mask_secrets, train_forest
from logfit.llm.string_tiling import benchmark_tiles
from logfit.llm.tokenizers import tokenizer_file
from logfit.session import cut_lineage, python_batches, read_table

#: A document stays if one language holds this share of its n-grams.  Random letters reach 0.06, three words of a clean text 0.25.
KNOWN_SHARE = 0.1
#: Documents handed to Python at a time.  They are long rows, and Spark's usual 10,000 of them take much memory in every task.
BATCH_DOCUMENTS = 1000

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def saved(stage: Stage) -> Stage:
    """A stage whose rows are written as Parquet and read again, with few documents at a time in Python."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        with python_batches(spark, BATCH_DOCUMENTS):
            return cut_lineage(stage(spark, docs, data_dir), stage.__name__.replace("_", "-"))

    return run_stage


@saved
def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the corpus's languages.

    If no document names its language, all with letters stay.
    """
    model = learn_languages(docs)
    if not model.langs:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    identified = identify_languages(docs, model, least_share=KNOWN_SHARE)
    return identified.where(F.col("lang_pred") != UNDECIDED).select(*docs.columns)


@saved
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicate documents keep the one with the smallest id."""
    classes = near_duplicate_classes(docs)
    kept = classes.where("doc_id = class_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


@saved
def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that give away a benchmark item."""
    tiles = benchmark_tiles(read_table(spark, data_dir, "benchmark"), docs["text"])
    return docs.where(F.size(tiles) == 0)


@saved
def mask_found_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a mark in place of every secret; all documents stay."""
    return mask_secrets(docs, find_secrets(docs, train_forest(labelled_findings(spark)), path_col="source"))


@saved
def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document: doc_id, n_tokens and ids (little-endian, 32 bits)."""
    encoded = encode_documents(docs, tokenizer_file(spark, "byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", F.expr("cast(octet_length(ids) / 4 as bigint)").alias("n_tokens"), "ids")


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", mask_found_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stage(spark, docs, data_dir)
    return docs
