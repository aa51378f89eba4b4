"""Tests for encoding, token files and packing against the tokenizer library run on full texts."""

import random
import struct
from collections import defaultdict
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal, collect_dicts, collect_tuples
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tickfold.llm.packing import assemble_sequences, best_fit, tokenize_and_split, pack
from tickfold.llm.token_files import (
    TokenFileLayout,
    read_token_files,
    write_token_files,
)
from tickfold.llm.tokenizer import Encoder, Vocabulary

EOS_TOKEN_ID = 2


def reference_encoder(vocabulary: Vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [
        EOS_TOKEN_ID
    ]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file("byte_bpe_50k.json", EOS_TOKEN_ID)


@pytest.fixture(scope="module")
def encode(vocabulary):
    return reference_encoder(vocabulary)


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoding_matches_reference(file):
    fragments = [*"  \n\n\t\r\x0b\x1c\x00\x85\xa0\u2003\u3000\ufeff.,!?'aZé9中😀"]
    fragments += ["'s", "'ll", "...", " the", "<|endoftext|>"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(5000)]
    vocabulary = Vocabulary.from_file(file, EOS_TOKEN_ID)
    encoder = Encoder(vocabulary)
    expected = list(map(reference_encoder(vocabulary), texts))
    assert encoder.encode(pa.array(texts)[7:]).to_pylist() == expected[7:]
    assert encoder.encode(pa.array(["", ""])).to_pylist() == [
        [EOS_TOKEN_ID],
        [EOS_TOKEN_ID],
    ]


def test_encoding_matches_reference_for_any_character_in_or_after_word(
    vocabulary, encode
):
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x10100)])
    texts = [f"{char}. a{char}s {char}'s {char}{char})," for char in characters]
    assert Encoder(vocabulary).encode(pa.array(texts)).to_pylist() == list(
        map(encode, texts)
    )


@pytest.mark.parametrize("text", ["a", ".", "é.", "only words", "1 2 ?!", "word\n"])
def test_encodes_batch_with_only_words_or_no_words(vocabulary, encode, text):
    assert Encoder(vocabulary).encode(pa.array([text])).to_pylist() == [encode(text)]


def test_words_are_not_pretokenized_twice(vocabulary, encode, monkeypatch):
    encoder, recorded_texts = Encoder(vocabulary), []
    original_whole = encoder._whole

    def spy_whole(texts):
        recorded_texts.extend(texts.to_pylist())
        return original_whole(texts)

    monkeypatch.setattr(encoder, "_whole", spy_whole)
    text = "Plain words) café, café. größer, слово. words) 中文"
    assert encoder.encode(pa.array([text])).to_pylist() == [encode(text)]
    assert sorted(recorded_texts) == [")", ",", "."]


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_files_round_trip_sorted_by_doc_id(
    spark, setting, tmp_path, vocabulary, encode, encoding, stored_as
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    rows = edge_case_rows() + [(n, generate_text(n, 200)) for n in range(10, 400)]
    layout = TokenFileLayout(encoding, row_group_bytes=16 * 1024, page_bytes=4096)
    write_token_files(documents(spark, rows), str(tmp_path), vocabulary, layout)

    stored_df = read_token_files(spark, str(tmp_path))
    assert_rows_equal(
        stored_df.select("doc_id", "token_ids"),
        [(row[0], encode(row[1])) for row in rows],
    )
    doc_ids, starts, sizes, tokens = zip(
        *sorted(collect_tuples(stored_df), key=lambda row: row[1])
    )
    assert list(doc_ids) == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert sizes == tuple(map(len, tokens)) and starts == (0, *accumulate(sizes[:-1]))

    footers = [
        pq.read_metadata(path) for path in (tmp_path / "tokens").glob("*.parquet")
    ]
    assert len(footers) > 1 and all(footer.num_row_groups > 1 for footer in footers)
    column = footers[0].row_group(0).column(3)
    assert stored_as in str(column.encodings) and column.has_offset_index
    assert footers[0].row_group(0).column(0).has_column_index


def test_reading_offsets_pushes_down_filter_and_prunes_token_ids(
    spark, tmp_path, vocabulary, capsys
):
    write_token_files(
        documents(spark, [(1, "a b"), (2, "c")]), str(tmp_path), vocabulary
    )
    offset_df = (
        read_token_files(spark, str(tmp_path)).filter("doc_id = 2").select("start")
    )
    offset_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,2)" in plan and "token_ids" not in plan
    assert_rows_equal(offset_df, [(3,)])


def test_empty_input_returns_no_tokens_or_sequences(spark, tmp_path, vocabulary):
    write_token_files(documents(spark, []), str(tmp_path), vocabulary)
    assert_rows_equal(read_token_files(spark, str(tmp_path)), [])
    assert_rows_equal(
        pack(tokenize_and_split(documents(spark, []), vocabulary, 8), 8), []
    )


def test_best_fit_picks_fullest_bin_with_enough_capacity():
    assert best_fit([6, 7, 3, 4, 10, 1], 10) == ([0, 1, 1, 0, 4, 5], [0, 0, 7, 6, 0, 0])


def test_packs_each_token_once_and_splits_only_long_documents(
    spark, vocabulary, encode
):
    capacity = 128
    rows = edge_case_rows() + [(n, generate_text(n, n % 70)) for n in range(10, 300)]
    rows += [(300 + n, " a" * n) for n in (capacity - 1, capacity, 2 * capacity - 1)]
    expected = []
    for doc_id, text, *_ in rows:
        token_ids = encode(text)
        for chunk, end in enumerate(range(len(token_ids), 0, -capacity)[::-1]):
            chunk_tokens = token_ids[max(end - capacity, 0) : end]
            content = struct.pack(f"<{len(chunk_tokens)}I", *chunk_tokens)
            expected.append(
                (doc_id, chunk, end - len(chunk_tokens), len(chunk_tokens), content)
            )

    packed_df = pack(
        tokenize_and_split(documents(spark, rows), vocabulary, capacity),
        capacity,
        group_size=40,
    )
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    sequences = dict(
        collect_tuples(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    assert max(map(len, sequences.values())) == 4 * capacity
    assert sum(map(len, sequences.values())) == sum(len(row[-1]) for row in expected)
    for chunk in collect_dicts(packed_df):
        assert sequences[chunk["sequence_id"]][4 * chunk["offset"] :].startswith(
            chunk["ids"]
        )


def test_underfilled_bins_merge_across_groups_without_gaps(spark):
    chunks_df = (
        with_conflicting_columns(spark.range(200))
        .drop("length")
        .selectExpr("*", "3 AS length")
    )
    packed_df = pack(chunks_df, capacity=600, group_size=6)
    assert set(packed_df.columns) == {*chunks_df.columns, "sequence_id"}
    offsets_by_sequence = defaultdict(list)
    for sequence_id, offset in collect_tuples(
        packed_df.select("sequence_id", "offset")
    ):
        offsets_by_sequence[sequence_id].append(offset)
    assert [sorted(offsets) for offsets in offsets_by_sequence.values()] == [
        list(range(0, 600, 3))
    ]


def test_packed_sequence_count_is_near_optimal(spark):
    chunks_df = spark.range(20_000).selectExpr("1 + pmod(xxhash64(id), 700) AS length")
    packed_df = pack(chunks_df, 1024, group_size=2000)
    sequence_count, lower_bound = packed_df.selectExpr(
        "count(DISTINCT sequence_id)", "sum(length) / 1024"
    ).first()
    assert lower_bound <= sequence_count < 1.005 * lower_bound


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(SparkRuntimeException, match="from 1 to 8"):
        pack(spark.range(8, 10).toDF("length"), 8)
