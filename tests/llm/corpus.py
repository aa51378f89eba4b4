"""Helpers for building small test corpora. All words and documents are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block bucket component component_id copies count digest document fingerprint first found "
    "group host ids item keep_id key length lot offset quality row rows score shard size stays "
    "target template text_key toxic weight words"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 2000) -> str:
    """Generate random text with a Zipf-like distribution: a few frequent words, many rare ones."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(num_words))


def tokenize(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty and long text, and duplicate ids and rows."""
    text = generate_text(1, 60)
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n", "a"),
        (4, text, "b"),
        (4, text, "b"),
        (4, generate_text(2, 40), "a"),
        (5, text.replace(" ", " \n"), "É"),
        (None, text, None),
        (None, "only null ids have this", "a"),
        (None, "only null ids have this", "a"),
        (-6, "One", "b"),
        (7, "ÉTÉ été\u00a0x\x1c\x00 😀\x0bEnd", "b"),
        (2**62, generate_text(3, 60_000), "c"),
    ]


def with_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def documents(spark, rows: list[tuple], partitions: int = 3):
    """Build a DataFrame from ``(doc_id, text[, source])`` rows and add ``CONFLICTING_COLUMNS``."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(partitions)
    )


def connected_components(num_nodes: int, has_edge) -> list[set[int]]:
    """Return each node's connected component, computed by brute force over all pairs."""
    components = [{node} for node in range(num_nodes)]
    for i in range(num_nodes):
        for j in range(i):
            if components[i] is not components[j] and has_edge(i, j):
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
    return components


def least(ids) -> int | None:
    return min((x for x in ids if x is not None), default=None)
