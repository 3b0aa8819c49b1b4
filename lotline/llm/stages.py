"""Pipeline stages that turn raw documents into packed training sequences. All but the last preserve the input columns.

Extra columns may have any name, and empty input yields empty output. Rows with a null id are processed but excluded
from model training. The first stage drops null and empty texts; later stages would pass them through and pack each as a
single EOS token. Duplicate rows remain until near-duplicate removal, and long texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.sql import quoted
from lotline.llm import languages
from lotline.llm.line_dedup import drop_repeated_lines
from lotline.llm.near_duplicates import drop_near_duplicates
from lotline.llm.odd_sketches import Sketcher
from lotline.llm.pseudonyms import pseudonymize
from lotline.llm.queries import held_out, build_packing_plan, get_pseudonym_key


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in the ``lang`` column."""
    predictions_df = languages.predict_language(
        _nest_passthrough_columns(docs), languages.train(docs.filter(~held_out()))
    )
    return _restore_passthrough_columns(predictions_df.filter("NOT rejected"), docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate long lines found in at least three documents, keeping each only in the last of those documents."""
    return _recompute_n_chars(
        _restore_passthrough_columns(
            drop_repeated_lines(_nest_passthrough_columns(docs), min_documents=3), docs
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group, using 80% similarity on five-word shingles."""
    return drop_near_duplicates(docs, Sketcher(shingle_words=5, percent=80))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with format-preserving pseudonyms."""
    return _restore_passthrough_columns(
        pseudonymize(_nest_passthrough_columns(docs), get_pseudonym_key(spark)), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return build_packing_plan(docs)


def _nest_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting all non-text columns in a struct so operators cannot overwrite them."""
    passthrough_cols = (quoted(name) for name in docs.columns if name != "text")
    return docs.select("doc_id", "text", F.struct(*passthrough_cols).alias("others"))


def _restore_passthrough_columns(
    nested_df: DataFrame, original_df: DataFrame
) -> DataFrame:
    return nested_df.select(
        *(
            name if name == "text" else f"others.{quoted(name)}"
            for name in original_df.columns
        )
    )


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )
