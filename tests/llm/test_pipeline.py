"""End-to-end tests for the corpus pipeline and the report queries on the sample corpus."""

import zlib
from collections import Counter
from importlib import resources

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import assert_rows_equal, collect_dicts, collect_tuples
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tickfold import llm
from tickfold.llm import queries
from tickfold.llm.steps import staged
from tickfold.llm.tokenizer import Vocabulary

# Synthetic text built from words that the sample corpus's labels mark as toxic.
TOXIC_TEXT = "you pathetic idiot, you worthless clown"


def run_stages(spark, docs, data_dir):
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = docs = staged(stage(spark, docs, data_dir))
    return outputs


def ids(df) -> Counter:
    return Counter(doc_id for (doc_id,) in collect_tuples(df.select("doc_id")))


def test_each_stage_transforms_previous_stage_output(spark, sample_dir):
    base_text = generate_text(9, 5000)
    rows = edge_case_rows() + [
        (20, TOXIC_TEXT, "a"),
        (21, base_text, "a"),
        (22, f"{base_text.upper()} more", "b"),
    ]
    input_df = documents(spark, rows)
    filtered_df, exact_deduped_df, near_deduped_df, mixed_df, packed_df = run_stages(
        spark, input_df, sample_dir
    ).values()

    assert all(
        df.dtypes == input_df.dtypes
        for df in (filtered_df, exact_deduped_df, near_deduped_df, mixed_df)
    )
    assert ids(input_df) - ids(filtered_df) == {20: 1}
    assert ids(filtered_df) - ids(exact_deduped_df) == {2: 1, 4: 1, 5: 1, None: 2}
    assert ids(exact_deduped_df) - ids(near_deduped_df) == {3: 1, 22: 1}
    assert ids(mixed_df) == {1: 3, 4: 6, None: 3, -6: 3, 7: 3, 21: 3, 2**62: 1}
    assert ids(packed_df.filter("piece = 0")) == ids(mixed_df)
    assert (
        packed_df.groupBy("sequence_id").sum("length").groupBy().max().first()[1]
        == 1024
    )


def test_empty_dataset_returns_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = spark.createDataFrame([], "doc_id long, toxic int")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])


@pytest.fixture
def sample(sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "labels"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        yield lambda sql: connection.sql(sql).fetchall()


def test_exact_duplicates_match_reference_sql(spark, sample_dir, sample):
    sql = (resources.files(llm) / "exact_duplicates.sql").read_text()
    assert_rows_equal(queries.exact_duplicates(spark, sample_dir), sample(sql))


def test_token_index_matches_tokenizer_output(spark, sample_dir, sample):
    tokenizer = Tokenizer.from_str(
        Vocabulary.from_file(queries.TOKENIZER_FILE, 0).definition
    )
    expected, offset = [], 0
    for doc_id, text in sample("SELECT doc_id, text FROM documents ORDER BY doc_id"):
        tokens = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc_id, offset, len(tokens), zlib.crc32(tokens)))
        offset += len(tokens)
    assert_rows_equal(queries.token_file_index(spark, sample_dir), expected)


def test_toxicity_model_trained_on_few_labels_classifies_holdout_set(
    spark, sample_dir, sample
):
    labels = dict(sample("SELECT doc_id, toxic FROM labels"))
    scores = collect_dicts(queries.toxicity_scores(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in scores
    )
    eval_rows = [row for row in scores if row["held_out"] and row["doc_id"] in labels]
    confusion = Counter((labels[row["doc_id"]], row["predicted"]) for row in eval_rows)
    assert (
        confusion[1, 1] > confusion[1, 0] and confusion[0, 1] <= 0.02 * confusion[0, 0]
    )
