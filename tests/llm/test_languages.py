"""Tests for the language models against a reference formula, and for identifying and rejecting synthetic languages."""

import math
import random
from collections import Counter

import pytest

from lotline.llm import languages
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text

SYLLABLES = {
    "north": "sk ja rn ul ve th or",
    "south": "la mi so ra ne ve ña",
    "east": "да ни ко ру",
}


def make_labelled_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "lang string, text string").coalesce(2)


@pytest.fixture(scope="module")
def lessons() -> list[tuple[str, str]]:
    rng = random.Random(3)
    return [
        (lang, random_text(rng, rng.randint(3, 30), syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(200)
    ]


@pytest.fixture(scope="module")
def identifier(spark, lessons) -> languages.LanguageIdentifier:
    return languages.train(
        make_labelled_df(
            spark, [*lessons, (None, "qqq"), ("north", None), ("silent", "123")]
        )
    )


def cross_entropy(train_texts: list[str], text: str) -> float:
    def extract_four_grams(sentence: str) -> list[str]:
        return [
            f"   {sentence} "[start : start + 4] for start in range(len(sentence) + 1)
        ]

    counts_by_order = [
        Counter(
            ngram
            for train_text in train_texts
            for ngram in extract_four_grams(train_text)
        )
    ]
    while len(counts_by_order) < 4:
        counts_by_order.insert(0, Counter(ngram[1:] for ngram in counts_by_order[0]))
    bits = 0.0
    for ngram in extract_four_grams(text):
        probability = 2.0**-16
        for order, counts in enumerate(counts_by_order, 1):
            count_of_counts = Counter(counts.values())
            discount = (count_of_counts[1] + 1) / (
                count_of_counts[1] + 2 * count_of_counts[2] + 2
            )
            if successor_counts := [
                n for other, n in counts.items() if other[:-1] == ngram[-order:-1]
            ]:
                discounted_count = max(counts[ngram[-order:]] - discount, 0)
                probability = (
                    discounted_count + discount * len(successor_counts) * probability
                ) / sum(successor_counts)
        bits -= math.log2(probability)
    return bits / (len(text) + 1)


def test_cross_entropy_matches_interpolated_kneser_ney(spark, lessons, identifier):
    prediction = languages.predict_language(
        documents(spark, [(1, "SKJA, thorul… 12 vexor!")]), identifier
    ).first()
    expected = cross_entropy(
        [text for lang, text in lessons if lang == "north"], "skja thorul vexor"
    )
    assert (prediction.lang_pred, prediction.cross_entropy, prediction.n_scored) == (
        "north",
        pytest.approx(expected),
        18,
    )


def test_identifies_unseen_texts_and_rejects_unknown_language(spark, identifier):
    rng = random.Random(4)
    syllables_by_lang = SYLLABLES | {"unknown": "ot al em is ur an"}
    rows = [
        (lang, random_text(rng, rng.randint(5, 300), syllables))
        for lang, syllables in syllables_by_lang.items()
        for _ in range(40)
    ]
    for row in languages.predict_language(
        make_labelled_df(spark, rows), identifier
    ).collect():
        assert (
            row.rejected
            == (row.score < 0.5)
            == (row.lang == "unknown")
            == (row.lang_pred != row.lang)
        )


def test_only_rows_without_letters_are_undetermined(spark, identifier):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "12 + 3 \N{COMBINING ACUTE ACCENT}"),
        (2, "\N{GOTHIC LETTER AHSA}"),
    ]
    predictions = languages.predict_language(
        documents(spark, rows, "score", "rejected"), identifier
    ).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = {
        row.doc_id: (row.score, row.rejected)
        for row in predictions
        if row.lang_pred not in SYLLABLES
    }
    assert undetermined == dict.fromkeys([1, 901, 902, 903], (0, True))
    assert languages.predict_language(documents(spark, []), identifier).collect() == []


@pytest.mark.parametrize(
    ("rows", "answer"), [([], "und"), ([("b", "the same"), ("a", "the same")], "a")]
)
def test_minimally_trained_model_rejects_nothing_and_breaks_ties_by_name(
    spark, rows, answer
):
    prediction = languages.predict_language(
        documents(spark, [(1, "other")]), languages.train(make_labelled_df(spark, rows))
    ).first()
    assert (prediction.lang_pred, prediction.rejected) == (
        answer,
        False,
    ) and 0 <= prediction.score <= 1


def test_max_ngrams_limits_model_size_without_losing_accuracy(spark, lessons):
    pruned_identifier = languages.train(make_labelled_df(spark, lessons), max_ngrams=60)
    assert (
        max(len(model.shares.hashes) for model in pruned_identifier.models.values())
        <= 4 * 60
    )
    assert (
        languages.predict_language(make_labelled_df(spark, lessons), pruned_identifier)
        .filter("lang != lang_pred")
        .count()
        == 0
    )
