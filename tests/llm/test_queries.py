"""Tests for the queries and the corpus pipeline on the sample tables and a small synthetic corpus."""

import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from lotline.definitions import build_definition_sql
from lotline.llm import queries
from lotline.runtime import materialize
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, apply_random_edits, random_text
from tests.llm.test_packing import WORDS, validated_sequence_lengths

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, n_chars bigint, score string"
)


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))


@pytest.mark.parametrize(
    "name", ["dedup_lines", "search_embeddings", "group_near_duplicates"]
)
def test_query_matches_sql_definition(spark, sample_dir, name):
    conn = duckdb.connect()
    for table in ("documents", "embeddings"):
        conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    expected = conn.sql(build_definition_sql(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, sample_dir).toArrow(), expected)


def test_token_id_and_decoded_text_digests_match_sentencepiece(spark, sample_dir):
    processor = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path("piece_bpe_32k.model")
    )
    expected = []
    for doc_id, text in read_column_by_id(sample_dir, "documents", "text").items():
        ids = processor.encode(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), processor.decode(ids))
        )
        expected.append((doc_id, len(ids), *digests))
    assert sorted(
        queries.encode_sentence_pieces(spark, sample_dir).collect()
    ) == sorted(expected)


def test_toxicity_accuracy_on_held_out_rows(spark, sample_dir):
    labels = read_column_by_id(sample_dir, "labels", "toxic")
    rows = queries.score_toxicity(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.98


def test_language_id_accuracy_on_held_out_rows(spark, sample_dir):
    langs = read_column_by_id(sample_dir, "documents", "lang")
    rows = queries.identify_languages(spark, sample_dir).collect()
    assert (
        np.mean([row.lang_pred == langs[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )
    assert len(rows) == len(langs) and np.mean([row.rejected for row in rows]) <= 0.02


def test_pseudonymization_replaces_pii_and_preserves_texts_without_digits(
    spark, sample_dir
):
    texts = read_column_by_id(sample_dir, "documents", "text")
    for doc_id, text, *_ in queries.pseudonymize_documents(spark, sample_dir).collect():
        pii_values = re.findall(
            r"[\w.]+@[\w.]+|\d+\.\d+\.\d+\.\d+|\(\d+\) \d+-\d+", texts[doc_id]
        )
        assert not any(value in text for value in pii_values)
        assert text == texts[doc_id] or re.search(r"\d|AKIA", text)


def test_url_model_agrees_with_rule_based_labels(spark, sample_dir):
    rows = queries.filter_urls(spark, sample_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(
        read_column_by_id(sample_dir, "pages", "url")
    )
    assert (
        np.mean(
            [
                (row.block_score > 0.5) == (row.verdict == "block")
                for row in rows
                if row.rule
            ]
        )
        >= 0.95
    )
    assert {row.verdict for row in rows if row.rule is None} == {"allow", "block"}


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    rng = random.Random(9)
    boilerplate = "bake lili monu rase tivo wuba"
    texts = dict(enumerate(random_text(rng, 80) for _ in range(400)))
    texts |= {
        500: None,
        501: "123",
        502: "это совсем другой язык " * 5,
        503: apply_random_edits(rng, texts[0], 1),
    }
    # The email address is fictitious.
    texts |= {n: f"{texts[n]}\n{boilerplate}" for n in (1, 2, 3)} | {
        4: f"{texts[4]} bake@lili.monu"
    }
    rows = [
        (n, text, "ba" if n < 500 else None, len(text or ""), "old")
        for n, text in texts.items()
    ]
    spark.createDataFrame([*rows, rows[9]], DOCUMENTS_SCHEMA).coalesce(2).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    stage_dfs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df: stage_dfs.append(materialize(df)) or stage_dfs[-1],
    )
    packed_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(
        df.columns == ["doc_id", "text", "lang", "n_chars", "score"]
        for df in stage_dfs[:-1]
    )
    assert stage_dfs[-2].filter("n_chars != length(text) OR score != 'old'").isEmpty()

    lang_filtered, line_deduped, near_deduped, pseudonymized = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs[:-1]
    )
    assert texts.keys() - lang_filtered.keys() == {
        500,
        501,
        502,
    } and lang_filtered.keys() - near_deduped.keys() == {503}
    assert [n for n in sorted(line_deduped) if line_deduped[n] != texts[n]] == [1, 2]
    assert [n for n in pseudonymized if pseudonymized[n] != near_deduped[n]] == [4]
    tokenizer = Tokenizer.from_file(WORDS)
    token_ids = {
        n: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for n, text in pseudonymized.items()
    }
    assert sorted((row.doc_id, row.ids_crc32) for row in packed_rows) == sorted(
        (n, zlib.crc32(token_ids[n])) for n in token_ids
    )
    sequence_lengths = validated_sequence_lengths(packed_rows, 2048)
    assert len(sequence_lengths) <= sum(sequence_lengths) / 2048 + 2


@pytest.mark.parametrize(
    ("name", "lost"),
    [
        ("language_id", [901, 902, 903]),
        ("line_dedup", []),
        ("near_dedup", [904]),
        ("pii", []),
    ],
)
def test_stage_handles_edge_case_rows_and_preserves_conflicting_columns(
    spark, name, lost
):
    conflicting_columns = (
        "score",
        "rejected",
        "n_lines",
        "pii_kinds",
        "others",
        "row",
        "a.b",
    )
    docs_df = documents(spark, EDGE_CASE_ROWS, *conflicting_columns).selectExpr(
        "*", "NULL::STRING AS lang", "NULL::BIGINT AS n_chars"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes and {
        row[column] for row in rows for column in conflicting_columns
    } == {"old"}
    assert Counter(row.doc_id for row in rows) + Counter(lost) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
