"""Corpus jobs over the tables of a data folder; each returns one row per document, vector or finding."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logfit.llm.byte_pairs import encode_documents
from logfit.llm.exact_duplicates import exact_duplicates
from logfit.llm.filter_audit import audit_filters, document_failures
from logfit.llm.histogram_sort import shard_documents
from logfit.llm.language_bitmask import identify_languages, learn_languages
from logfit.llm.near_duplicates import near_duplicate_classes
from logfit.llm.projection_forest import nearest
from logfit.llm.secret_forest import find_secrets, labelled_findings, train_forest
from logfit.llm.string_tiling import benchmark_tiles
from logfit.llm.suffix_tree import score_texts
from logfit.llm.token_files import read_token_files, write_token_files
from logfit.llm.tokenizers import tokenizer_file
from logfit.llm.toxicity_grammar import learn_toxicity, score_toxicity
from logfit.llm.vector_codes import encode_vectors, learn_codebooks, usable_vectors
from logfit.session import cut_lineage, read_table, shared_scratch


def key_fold(key: Column, folds: int) -> Column:
    """A stable fold of a row by the CRC-32 of its key as text."""
    return F.crc32(key.cast("string")) % folds


def token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as token files and read them back: position, length and checksum of every document."""
    path = shared_scratch(spark, "token-files")
    tokenizer = tokenizer_file(spark, "byte_bpe_50k.json", tokenizer_dir)
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer, end_token=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them by key."""
    docs = read_table(spark, data_dir, "documents")
    held_out = key_fold(F.col("doc_id"), 4) == 2
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def byte_pair_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document by a rank file and decode it again: length and digests of both."""
    ranks = tokenizer_file(spark, "byte_bpe_50k.tiktoken", tokenizer_dir)
    return encode_documents(read_table(spark, data_dir, "documents"), ranks).select(
        "doc_id",
        F.expr("cast(octet_length(ids) / 4 as bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where secrets stand in the documents; the secrets themselves are given as digests."""
    found = find_secrets(read_table(spark, data_dir, "documents"), train_forest(labelled_findings(spark)), path_col="source")
    return found.select("doc_id", "position", F.length("found").alias("n_chars"), "times", F.sha2("found", 256).alias("secret_sha256"), "score")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of documents and the benchmark items that they give away."""
    docs = read_table(spark, data_dir, "documents")
    tiles = benchmark_tiles(read_table(spark, data_dir, "benchmark"), docs["text"])
    return docs.select("doc_id", F.explode(tiles).alias("tile")).select("doc_id", "tile.*")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from nine tenths of them by key."""
    docs = read_table(spark, data_dir, "documents")
    return score_texts(docs, key_fold(docs["doc_id"], 10) == 0)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from three quarters of the labels by key."""
    labels = read_table(spark, data_dir, "labels")
    docs = read_table(spark, data_dir, "documents")
    model = learn_toxicity(docs, labels.where(key_fold(labels["doc_id"], 4) != 2))
    held_out = (key_fold(F.col("doc_id"), 4) == 2).alias("held_out")
    return score_toxicity(docs, model).select("doc_id", held_out, "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of nearly equal size, with each document's place."""
    docs = read_table(spark, data_dir, "documents")
    return shard_documents(docs).select(
        "doc_id", "size", F.coalesce(F.crc32("text"), F.lit(0).cast("long")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source in each of their 120 orders, and how much of it was good or toxic."""
    failures = document_failures(read_table(spark, data_dir, "documents"), part_col="source")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    filters = {"A": "short", "B": "repetitive", "C": "capitals", "D": "symbols", "E": "copy"}
    return audit_filters(
        failures.join(labels, "doc_id", "left"), {letter: F.col(name) for letter, name in filters.items()}, F.col("part"),
        {"good": F.col("good"), "toxic": F.col("toxic")},
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16-byte code of every vector, with its error and that of all vectors with the same label."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"), parts=16)
    books = learn_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    codes = cut_lineage(encode_vectors(vectors, books).select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error"), "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, codes["label"].eqNullSafe(by_label["of"])).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of those that hold the same text, white space aside."""
    found = exact_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
