"""Tests for fuzzy matching, context classification and lexicon accuracy on held-out rows. The insults are made up."""

import random

import pyarrow as pa
import pytest

from lotline.llm import toxicity
from lotline.llm.levenshtein import TermTrie, max_edits_for_term
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sorted_rows, random_text

LEXICON = toxicity.Lexicon(
    dict.fromkeys(["nitwit", "dunderhead", "oaf", "clod-"], 0.9),
    harmless=frozenset({"nitpit"}),
)


def reference_edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for a in source:
        prev_row, row = row, [row[0] + 1]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def test_levenshtein_automata_match_reference_edit_distance():
    rng = random.Random(7)
    words = ["".join(rng.choices("abé", k=rng.randint(1, 13))) for _ in range(1500)]
    terms = sorted(set(words[:60]))
    expected = []
    for word in words:
        candidates = [
            (reference_edit_distance(word, term), n)
            for n, term in enumerate(terms)
            if term[0] == word[0]
        ]
        expected.append(
            min(
                (
                    candidate
                    for candidate in candidates
                    if candidate[0] <= max_edits_for_term(terms[candidate[1]])
                ),
                default=None,
            )
        )
    actual = zip(*TermTrie(terms).nearest(pa.array(words)), strict=True)
    assert [
        (edits, term_index) if term_index >= 0 else None for term_index, edits in actual
    ] == expected
    assert {match[0] for match in expected if match} == {0, 1, 2}


def test_context_separates_quotation_from_abuse(spark):
    cases = {
        "What a NITWIT!": ("plain", True),
        "You n*twit": ("aimed", True),
        "you utter dundrhed, you nitwjt": ("aimed", True),
        'He shouted "go home, you nitwit" and left': ("quoted", False),
        "Il a crié «nitwit» hier": ("quoted", False),
        '"Fine" nitwit "fine"': ("plain", True),
        "The word nitwit is rude": ("mentioned", False),
        "They said that I was an oaf": ("reported", False),
        "They said no. Oaf!": ("plain", True),
        "Such clodhoppers": ("plain", True),
        "a lone nitwt": ("plain", False),
        "you nitpit, you loaf, you oak, you clot": (None, False),
    }
    scored_rows = toxicity.score(
        documents(spark, list(enumerate(cases))), LEXICON
    ).collect()
    assert {
        row.text: (row.matches[0].context if row.matches else None, row.score >= 0.5)
        for row in scored_rows
    } == cases
    assert all(
        row.text[match.start :].lower().startswith(match.word)
        for row in scored_rows
        for match in row.matches
    )


def test_edge_case_rows_score_zero_and_long_text_is_not_truncated(spark):
    rows = [*EDGE_CASE_ROWS, (1, "calm " * 500_000 + "oaf")]
    scored_df = toxicity.score(
        documents(spark, rows, "score", "matches", "weight"), LEXICON
    )
    actual = scored_df.selectExpr("doc_id", "round(score, 9)").collect()
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, 0.9 * (doc_id == 1)) for doc_id, _ in rows
    )
    assert toxicity.score(documents(spark, []), LEXICON).collect() == []


def test_learns_toxic_terms_without_overfitting_to_duplicate_texts(spark):
    rng = random.Random(8)
    insults = ["grobnak", "zwifflet", "quorp"]

    def make_example(toxic: int) -> tuple[str, int]:
        return (
            f"{random_text(rng, 20)} {rng.choice(insults) if toxic else 'grobnik'} {random_text(rng, 20)}",
            toxic,
        )

    train_rows = [make_example(int(n % 8 == 0)) for n in range(400)] + [
        ("quorp amid peculiar xylophones", 1)
    ] * 50
    train_df = spark.createDataFrame(
        [*train_rows, (None, 1), ("quorp", None)], "text string, toxic int"
    ).coalesce(2)
    lexicon = toxicity.train_lexicon(train_df)
    assert sorted(lexicon.weights) == sorted(insults) and "grobnik" in lexicon.harmless

    held_out_rows = [make_example(n % 2) for n in range(100)] + [
        ("you zwiflet", 1),
        ("you grobnik", 0),
    ]
    scored_df = toxicity.score(
        spark.createDataFrame(held_out_rows, train_df.schema).coalesce(2), lexicon
    )
    assert scored_df.filter("int(score >= 0.5) != toxic").collect() == []


def test_learns_stem_from_individually_rare_word_forms(spark):
    rng = random.Random(9)

    def make_examples_df(n_rows: int):
        rows = [
            (
                f"{random_text(rng, 40)} {'snurg' * (n % 8 == 0)}{random_text(rng, 1)}",
                int(n % 8 == 0),
            )
            for n in range(n_rows)
        ]
        return spark.createDataFrame(rows, "text string, toxic int").coalesce(2)

    lexicon = toxicity.train_lexicon(make_examples_df(200))
    assert "snurg-" in lexicon.weights
    assert (
        toxicity.score(make_examples_df(100), lexicon)
        .filter("int(score >= 0.5) != toxic")
        .collect()
        == []
    )


@pytest.mark.parametrize(
    "rows", [[], [("calm", 0)], [("oaf", 1)], [("", 1), ("oaf", 1), ("calm", 0)]]
)
def test_too_few_labels_produce_empty_lexicon(spark, rows):
    lexicon = toxicity.train_lexicon(
        spark.createDataFrame(rows, "text string, toxic int").coalesce(1)
    )
    assert (
        not lexicon.weights
        and toxicity.score(documents(spark, [(1, "oaf")]), lexicon).first().score == 0
    )
