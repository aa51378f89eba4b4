"""Corpus pipeline: filter, deduplicate, mix and pack raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns, regardless of their names. Null text is treated
as empty, text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tickfold.llm import queries
from tickfold.llm.exact import drop_exact_duplicates
from tickfold.llm.mixing import mix_documents, round_robin_weights
from tickfold.llm.packing import pack
from tickfold.llm.simhash import drop_near_duplicates
from tickfold.llm.steps import staged
from tickfold.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the dataset's labelled documents.

    Duplicate rows get the same prediction.
    """
    return drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the lowest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash near-duplicate cluster, choosing the lowest id (nulls last)."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of the word count.

    Every copy of an upsampled document keeps the original id.
    """
    weights = round_robin_weights(queries.SOURCE_WEIGHTS)
    return mix_documents(docs, weights, max_epochs=queries.MAX_EPOCHS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence, including duplicates and null ids.

    Each chunk includes its token ids, which ``assemble_sequences`` uses to build the sequences.
    """
    return pack(queries.checksummed_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each stage's output as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
