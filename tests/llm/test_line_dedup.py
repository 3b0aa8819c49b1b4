"""Tests for line deduplication against a dictionary-based reference, with and without broadcasting the index."""

import random
from collections import defaultdict

import numpy as np
import pytest

from lotline.llm.line_dedup import LineIndex, drop_repeated_lines
from lotline.llm.perfect_hash import PerfectHash
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sorted_rows, random_text


@pytest.fixture(params=["in_place", "at_shards"])
def either_way(request):
    if request.param == "at_shards":
        request.getfixturevalue("no_broadcast")


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_key, result = defaultdict(list), []
    for doc_id, text in rows:
        for key in set(map(normalize_line, (text or "").split("\n"))):
            doc_ids_by_key[key].append(doc_id or 0)
    max_doc_id_by_key = {
        key: max(ids)
        for key, ids in doc_ids_by_key.items()
        if len(key) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if max_doc_id_by_key.get(normalize_line(line), doc_id) == doc_id
        ]
        result.append(
            (
                doc_id,
                "old",
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


@pytest.mark.parametrize("n_keys", [1, 2, 64, 20_000])
def test_perfect_hash_is_minimal_and_compact(n_keys):
    keys, unknown_keys = np.random.default_rng(n_keys).integers(
        2**64, size=(2, n_keys, 2), dtype=np.uint64
    )
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert (
        perfect_hash.slots(unknown_keys).max() < n_keys
        and 8 * perfect_hash.bits.nbytes < 3 * n_keys + 512
    )


def test_keeps_duplicate_lines_only_in_last_document(spark, either_way):
    rng = random.Random(5)
    line_pool = [random_text(rng, rng.randint(1, 6)) for _ in range(150)] + [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
    ] * 3
    transforms = (str, str.upper, " \v{}\r".format, "\N{NO-BREAK SPACE}{}".format)
    rows = [
        (n, "\n".join(rng.choice(transforms)(rng.choice(line_pool)) for _ in range(6)))
        for n in range(1, 120)
    ]
    boilerplate = "a notice that a third of all pages carry"
    rows += [
        (n, f"{boilerplate}\n{boilerplate}") for n in (None, *range(200, 260), 259)
    ] + EDGE_CASE_ROWS

    docs_df = documents(spark, rows, "n_lines", "holder")
    index = LineIndex.build(docs_df, keys_per_shard=16)
    actual = drop_repeated_lines(docs_df, index=index, probes_per_task=40).collect()
    assert sorted_rows(actual) == sorted_rows(reference_line_dedup(rows))
    assert index.n_shards > 4 and sum(row.n_dropped for row in actual) > 300


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "a line that no other document has")]]
)
def test_drops_nothing_without_duplicates(spark, either_way, rows):
    assert drop_repeated_lines(
        documents(spark, rows, "shard")
    ).collect() == reference_line_dedup(rows)
