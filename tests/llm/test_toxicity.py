"""Tests for fuzzy matching, context weighting and held-out accuracy, using fictional insults."""

import random
from functools import cache
from itertools import product

import pytest

from tests.compare import assert_rows_equal, collect_dicts, collect_tuples
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tickfold.llm.abuse import AbuseDetector, Lexicon
from tickfold.llm.fuzzy import LexiconMatcher, Match, allowed_edits
from tickfold.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)

INSULTS = ("snarglet", "blorthead", "grumk")
LEXICON = Lexicon(dict.fromkeys(INSULTS, 1.0), ordinary=frozenset(["grump"]))


@cache
def edits(word: str, term: str) -> int:
    """Return the edit distance (insertions, deletions, substitutions, adjacent transpositions)."""
    if not word or not term:
        return len(word + term)
    costs = [edits(word[1:], term) + 1, edits(word, term[1:]) + 1]
    costs.append(edits(word[1:], term[1:]) + (word[0] != term[0]))
    if len(word) > 1 and word[:2] == term[1::-1]:
        costs.append(edits(word[2:], term[2:]) + 1)
    return min(costs)


def test_automaton_matches_all_words_within_allowed_edit_distance():
    terms = ["abc", "abcab", "abcba", "bcabca", "abcabcabc"]
    matcher = LexiconMatcher(terms)
    for word in (
        "".join(letters) for n in range(1, 9) for letters in product("abcx", repeat=n)
    ):
        candidates = [(edits(word, term), term) for term in terms]
        expected = min(
            (pair for pair in candidates if pair[0] <= allowed_edits(pair[1])),
            default=None,
        )
        if all(letter not in word[i + 1 : i + 3] for i, letter in enumerate(word)):
            assert matcher.match(word) == expected
        elif expected:
            assert matcher.match(word).edits <= expected[0]


@pytest.mark.parametrize("word", ["$n4rgl37", "snaaaargleeet", "sn@rg1et"])
def test_leetspeak_and_repeated_letters_count_as_zero_edits(word):
    assert LexiconMatcher(INSULTS).match(word) == Match(0, "snarglet")


@pytest.mark.parametrize("word", ["nsarglet", "narglet", "znarglet", "asnarglet"])
def test_matches_words_with_first_letter_edits(word):
    assert LexiconMatcher(INSULTS).match(word) == Match(1, "snarglet")


@pytest.mark.parametrize(
    "word, evidence",
    [("zo*k", 0.7), ("z**k", 0.49), ("zooork", 0.7), ("zoork", 0), ("work", 0)],
)
def test_short_terms_allow_masking_and_repetition_but_not_substitution(word, evidence):
    detector = AbuseDetector(Lexicon({"zork": 1.0}, ordinary=frozenset(["zoork"])))
    assert detector.read(word).evidence == pytest.approx(evidence)


@pytest.mark.parametrize(
    "text, evidence",
    [
        ("What a Snarglet!", 1),
        ("what a snagrlet", 0.7),
        ("what a bl*rth*ad", 0.49),
        ("what a grump, a snargle tree", 0.7),
        ("you are a snarglet", 2),
        ("I said you are a snarglet", 2),
        ("the word snarglet is rude", 0.3),
        ("they wrote “you are a snarglet”", 0.09),
        ("> you snarglet\nplease stop", 0.3),
        ('"fine" snarglet "fine"', 1),
        ("you a b c d e snarglet", 1),
    ],
)
def test_evidence_is_weighted_by_spelling_and_context(text, evidence):
    assert AbuseDetector(LEXICON).read(text).evidence == pytest.approx(evidence)


@pytest.mark.parametrize("opening, closing", ['""', "“”", "„“", "«»"])
def test_detects_quotations_of_any_length_within_paragraph(opening, closing):
    detector = AbuseDetector(LEXICON)
    long_text = generate_text(0, 500)
    for text, evidence in [
        (f"{opening}{long_text} snarglet{closing}", 0.3),
        (f"{opening}one line\nand snarglet{closing}", 0.3),
        (f"{opening}{long_text}{closing} snarglet {opening}fine{closing}", 1),
        (f"{opening}left open\r\n \r\nsnarglet {opening}fine{closing}", 1),
    ]:
        assert detector.read(text).evidence == pytest.approx(evidence)


def test_trained_model_flags_held_out_abuse_but_not_quotations(spark):
    rng = random.Random(0)

    def make_text(doc_id):
        insults = rng.choices(INSULTS, k=2) if doc_id % 8 == 0 else ["grump", "fine"]
        return " ".join(
            f"{generate_text(2 * doc_id + n, 30)} {word}"
            for n, word in enumerate(insults)
        )

    rows = [(n, make_text(n)) for n in range(800)]
    rows += [(n, "copies use harmless rarities, grumk") for n in range(800, 1200, 8)]
    labels = [(n, int(n % 8 == 0)) for n, _ in rows if n >= 200] + [
        (None, 1),
        (1, None),
    ]
    labels = spark.createDataFrame(labels * 2, "doc_id long, toxic int")
    model = train_toxicity(documents(spark, rows), labels, calibration_rows=500)
    assert set(model.lexicon.weights) == set(INSULTS) and model.lexicon.ordinary == {
        "grump"
    }

    held_out = rows[:200] + [
        (-8, f"{generate_text(0, 50)} you sn4rglett, you blorthaed")
    ]
    held_out += [(-1, f'{generate_text(0, 50)} the report said "snarglet" is rude')]
    scores_df = score_toxicity(documents(spark, held_out), model)
    assert_rows_equal(
        scores_df.selectExpr("doc_id", "score >= 0.3"),
        [(n, n % 8 == 0) for n, _ in held_out],
    )


@pytest.mark.parametrize(
    "word, weight",
    [
        ("plonk", 0.5),
        ("plonkers", 0.8),
        ("plonkish", 0.5),
        ("plonkton", 0),
        ("plonkological", 0),
    ],
)
def test_word_uses_longest_stem_weight_unless_allowlisted(word, weight):
    lexicon = Lexicon({}, frozenset(["plonkton"]), stems={"plonk": 0.5, "plonker": 0.8})
    assert AbuseDetector(lexicon).weigh(word) == weight


def test_learns_stem_from_rare_variants_unless_all_come_from_one_text(spark):
    suffixes = ["".join(letters) for letters in product("aeiou", "dlnrst")]
    rows = [
        (n, f"{generate_text(n, 30)} plonk{suffix}")
        for n, suffix in enumerate(suffixes)
    ]
    variants_text = " ".join(f"fern{suffix}" for suffix in suffixes)
    rows += [(n, variants_text) for n in range(30, 40)]
    rows += [(n, generate_text(n, 30) + " plonkton" * (n < 42)) for n in range(40, 400)]
    labels_df = spark.createDataFrame(
        [(n, int(n < 40)) for n, _ in rows], "doc_id long, toxic int"
    )
    model = train_toxicity(documents(spark, rows), labels_df)
    assert set(model.lexicon.stems) == {
        "plon",
        "plonk",
        *(f"plonk{vowel}" for vowel in "aeiou"),
    }
    assert not model.lexicon.weights

    unseen = enumerate(
        f"{generate_text(500, 30)} {word}"
        for word in ("plonkish", "plonkton", "fernish")
    )
    scores_df = score_toxicity(documents(spark, list(unseen)), model)
    assert_rows_equal(
        scores_df.selectExpr("doc_id", "score >= 0.3"),
        [(0, True), (1, False), (2, False)],
    )


def train_lexicon(spark, toxic: list[str], clean: list[str], **options) -> Lexicon:
    rows = list(enumerate(toxic + clean))
    label_rows = [(n, int(n < len(toxic))) for n, _ in rows]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    return train_toxicity(documents(spark, rows), labels_df, **options).lexicon


def test_learns_term_from_fixed_phrase_and_deduplicates_both_classes(spark):
    toxic = [f"{generate_text(n, 20)} utter grumk" for n in range(20)]
    clean = [f"{generate_text(n, 20)} utter joy" for n in range(20, 200)]
    lexicon = train_lexicon(
        spark, toxic + toxic[:1] * 50, clean + ["grumk is rude"] * 50
    )
    assert lexicon.weights == pytest.approx({"grumk": 20 / 22})


def test_allowlist_is_not_truncated_and_exceeding_max_terms_raises(spark):
    letters = [chr(0x4E00 + n) for n in range(317)]
    words = [
        f"blorthead{first}{second}" for first, second in product(letters, repeat=2)
    ]
    clean = [" ".join(words), " ".join(reversed(words))]
    assert (
        len(train_lexicon(spark, [], clean, seed_terms=INSULTS).ordinary)
        == len(words)
        > 100_000
    )
    with pytest.raises(ValueError, match="max_terms"):
        train_lexicon(
            spark, [], ["grump grumm", "grumm grump"], seed_terms=INSULTS, max_terms=1
        )


def test_scores_edge_cases_without_truncation_and_drops_only_toxic_rows(spark):
    toxic_row = (9, generate_text(4, 60_000) + " you snarglet" * 5, None)
    input_df = documents(spark, [*edge_case_rows(), toxic_row])
    model = ToxicityModel(LEXICON)
    scores = collect_dicts(score_toxicity(input_df, model))
    assert len(scores) == input_df.count() and all(
        0 < row["score"] < 1 for row in scores
    )
    assert_rows_equal(
        drop_toxic(input_df, model, 0.3),
        collect_tuples(documents(spark, edge_case_rows())),
    )


def test_training_without_labels_uses_only_seed_terms(spark):
    empty_df = documents(spark, [])
    labels_df = spark.createDataFrame([], "doc_id long, toxic int")
    model = train_toxicity(empty_df, labels_df, seed_terms=["grumk"])
    assert model == ToxicityModel(Lexicon({"grumk": 1.0}))
    assert_rows_equal(score_toxicity(empty_df, model), [])
