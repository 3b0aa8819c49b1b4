"""Queries that run each corpus operator on a full table with production parameters. All take ``(spark, data_dir)``."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm import languages, sentence_pieces, toxicity, url_filters
from lotline.llm.line_dedup import drop_repeated_lines
from lotline.llm.near_duplicates import find_near_duplicates
from lotline.llm.neighbours import nearest_neighbours
from lotline.llm.odd_sketches import Sketcher
from lotline.llm.packing import pack
from lotline.llm.pieces import tokenize_and_chunk
from lotline.llm.pseudonyms import pseudonymize
from lotline.llm.tables import read_corpus_table
from lotline.llm.url_filters import Rule
from lotline.operators.lookup import Lookup

PSEUDONYM_KEY_CONF = "spark.lotline.pseudonyms.secret"
SEQUENCE_LENGTH = 2048
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

_log = logging.getLogger(__name__)


def encode_sentence_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning the token count and hashes of the token ids and decoded text."""
    model_path = model_path or get_tokenizer_path("piece_bpe_32k.model")
    return sentence_pieces.encode_and_decode(
        _read_texts(spark, data_dir), model_path
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(ids::ARRAY<STRING>, ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines found in at least three documents, returning line counts and a hash of the remaining text."""
    deduped_df = drop_repeated_lines(_read_texts(spark, data_dir), min_documents=3)
    return deduped_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text for toxicity, using a lexicon fitted on the labelled training split."""
    texts_df = _read_texts(spark, data_dir)
    labels_df = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    label_lookup = Lookup.build(
        labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id"
    )
    scored_df = toxicity.score(
        texts_df, toxicity.train_lexicon(label_lookup.join(texts_df, "inner"))
    )
    predicted = F.expr("int(score >= 0.5) AS predicted")
    n_matches = F.size("matches").alias("n_matches")
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, n_matches
    )


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII pseudonymized, along with the count and kinds of replaced values."""
    return pseudonymize(
        _read_texts(spark, data_dir), get_pseudonym_key(spark)
    ).selectExpr(
        "doc_id",
        "text",
        "size(pii_kinds) AS n_replaced",
        "array_join(array_distinct(pii_kinds), ',') AS kinds",
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language, using models fitted on the training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions_df = languages.predict_language(
        docs.select("doc_id", "text"), languages.train(docs.filter(~held_out()))
    )
    return predictions_df.select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by rule, falling back to a tree model trained on the rule-labelled URLs."""
    pages_df = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    classified_df = url_filters.judge(
        pages_df,
        url_filters.train(url_filters.apply_rules(pages_df, URL_RULES)),
        URL_RULES,
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each vector whose id is divisible by 20."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings_df.filter("vec_id % 20 = 0"), embeddings_df, k=20
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 80% similarity on four-word shingles."""
    return find_near_duplicates(
        _read_texts(spark, data_dir), Sketcher(shingle_words=4, percent=80)
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences, returning each chunk's position and a checksum of its token ids."""
    return build_packing_plan(_read_texts(spark, data_dir), tokenizer_path)


def build_packing_plan(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    tokenizer_path = tokenizer_path or get_tokenizer_path("word_bpe_49k.json")
    chunks_df = tokenize_and_chunk(
        docs, tokenizer_path, SEQUENCE_LENGTH, end_id=0, by_word=True
    )
    return pack(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def held_out() -> Column:
    """Return a predicate for the 20% holdout split, which also includes documents with a null id."""
    return F.expr("coalesce(crc32(string(doc_id)) % 5 = 0, true)")


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the key from the session config, falling back to an insecure default meant only for testing."""
    if key := spark.conf.get(PSEUDONYM_KEY_CONF, None):
        return key
    _log.warning(
        "%s is not set, so the pseudonyms are made with a public key and anyone can undo them.",
        PSEUDONYM_KEY_CONF,
    )
    return "public trial key"


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
