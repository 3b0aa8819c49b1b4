"""Tests for URL rules on hand-written cases and for boosted trees on held-out URLs. All URLs are fictitious."""

import random

from lotline.llm import url_filters
from lotline.llm.boosting import Booster
from lotline.llm.queries import URL_RULES
from tests.llm.corpus import sorted_rows, random_text, has_no_python_udfs


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    cases = [
        (
            "https://A.Example.COM/en/x?y=/z#w",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        (
            "x://net/es/\nhttp://b.com/",
            "net",
            "/es/\nhttp://b.com/",
            "net/es/",
            "block",
        ),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        ("://" + "a" * 100_000, "a" * 100_000, "", None, "allow"),
        *[(url, "", "", None, "allow") for url in (None, None, "", "example.com/en/")],
    ]
    pages_df = spark.createDataFrame([case[:1] for case in cases], "url string")
    empty_model = url_filters.train(
        spark.createDataFrame([], "url string, verdict string")
    )
    conflicting_columns_df = pages_df.selectExpr(
        "url", "1 AS host", "2 AS features", "3 AS page", "4 AS block_score"
    )
    classified_df = url_filters.judge(conflicting_columns_df, empty_model, URL_RULES)
    assert sorted_rows(
        classified_df.select("url", "host", "path", "rule", "verdict").collect()
    ) == sorted_rows(cases)
    assert classified_df.select(
        "features", "page", "block_score"
    ).distinct().collect() == [(2, 3, 0.5)]
    assert (
        has_no_python_udfs(classified_df)
        and url_filters.judge(pages_df.limit(0), empty_model).collect() == []
    )


def test_boosted_trees_learn_from_lexical_features_and_domain_suffix(spark):
    rng = random.Random(2)

    def make_example() -> tuple[str, str]:
        site = random_text(rng, 1)
        page = random_text(rng, 2).replace(" ", "/")
        token = rng.getrandbits(60)
        allowed = [
            f"https://{site}.test/{page}",
            f"https://{site}.example/{page}?page=2",
        ]
        blocked = [
            f"https://{site}.test/r?id={token}&s=1&t=2",
            f"https://{site}.invalid/{page}",
        ]
        return rng.choice(
            [(url, "allow") for url in allowed] + [(url, "block") for url in blocked]
        )

    train_df, held_out_df = (
        spark.createDataFrame(
            [make_example() for _ in range(size)], "url string, truth string"
        )
        for size in (600, 300)
    )
    model = url_filters.train(
        train_df.withColumnRenamed("truth", "verdict"), Booster(n_trees=4)
    )
    assert (
        url_filters.judge(held_out_df, model).filter("verdict = truth").count() >= 297
    )


def test_single_tree_leaf_values_equal_newton_step(spark):
    rows = (
        [([0, 5], False)] * 30
        + [([1, 5], True)] * 20
        + [([2, 5], True)] * 10
        + [([2, 5], None)]
    )
    model = Booster(n_trees=1, learning_rate=1).fit(
        spark.createDataFrame(rows, "features array<int>, label boolean")
    )
    (tree,) = model.trees
    newton_step = 30 * 0.5 / (30 * 0.25 + 1)
    assert (model.bias, tree.splits, tree.values[2], tree.values[3]) == (
        0,
        {1: (0, 0)},
        -newton_step,
        newton_step,
    )
