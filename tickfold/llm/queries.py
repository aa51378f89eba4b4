"""Queries that run each operator on a dataset with production settings to give auditable reports.

A dataset directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic),
``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url, html) as ``<name>.parquet``.
"""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, length, lower, lpad

from tickfold.llm.collisions import LshSearch
from tickfold.llm.embeddings import embedding_groups
from tickfold.llm.exact import exact_duplicate_groups
from tickfold.llm.katz import train_and_score
from tickfold.llm.mixing import plan_mixture, round_robin_weights
from tickfold.llm.packing import tokenize_and_split, pack
from tickfold.llm.simhash import simhash_groups
from tickfold.llm.templates import extract_articles
from tickfold.llm.token_files import read_token_files, write_token_files
from tickfold.llm.tokenizer import Vocabulary
from tickfold.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tickfold.scratch import scratch_folder

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
SEQUENCE_END_ID = 2
FILE_END_ID = 0
SOURCE_WEIGHTS, MAX_EPOCHS = (1, 2, 3), 3
MIN_COSINE = 0.98
TOXICITY_THRESHOLD = 0.3
LANGUAGE_MODEL_FOLDS = 7
TOXICITY_FOLDS = 4
HELD_OUT_FOLD = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the dataset directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(num_folds: int) -> Column:
    """Return whether a document's ID hashes to the fold that is held out from training."""
    return (F.crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(HELD_OUT_FOLD)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum ID in its near-duplicate group."""
    documents = read_corpus_table(spark, data_dir, "documents")
    groups = simhash_groups(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def checksummed_pieces(documents: DataFrame) -> DataFrame:
    """Split documents to fit training sequences and add a CRC-32 of each piece's token IDs."""
    vocabulary = Vocabulary.from_file(TOKENIZER_FILE, SEQUENCE_END_ID)
    pieces = tokenize_and_split(documents, vocabulary, SEQUENCE_TOKENS)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return each piece's sequence and offset."""
    pieces = checksummed_pieces(read_corpus_table(spark, data_dir, "documents"))
    return pack(pieces.drop("ids"), SEQUENCE_TOKENS)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read them back to get each document's offset, length and checksum."""

    @arrow_udf("long")
    def crc32(token_lists: pa.Array) -> pa.Array:
        ids = token_lists.values.to_numpy().astype("<i4", copy=False)
        bounds = pairwise(token_lists.offsets.to_pylist())
        return pa.array(
            [zlib.crc32(ids[start:end]) for start, end in bounds], pa.int64()
        )

    path = scratch_folder(spark, "tokens")
    documents = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        documents, path, Vocabulary.from_file(TOKENIZER_FILE, FILE_END_ID)
    )
    tokenized = read_token_files(spark, path)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz model and an add-one unigram model."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_training = ~is_held_out(LANGUAGE_MODEL_FOLDS)
    return train_and_score(
        documents, scratch_folder(spark, "model"), is_training
    ).select(
        "doc_id",
        (~col("learnt")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label and its group's canonical ID."""
    groups = embedding_groups(
        read_corpus_table(spark, data_dir, "embeddings"), LshSearch(MIN_COSINE)
    )
    return groups.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the canonical ID and size of its exact-duplicate group."""
    return exact_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    articles = extract_articles(read_corpus_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mixture."""
    documents = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mixture(
        documents, round_robin_weights(SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out fold."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(TOXICITY_FOLDS)
    )
    return train_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and term matches."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(documents, toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_held_out(TOXICITY_FOLDS).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "hits",
        "quoted_hits",
    )
