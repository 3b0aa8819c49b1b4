"""Pipeline that filters, deduplicates, pseudonymises and packs raw documents into training sequences."""

from pyspark.sql import DataFrame, SparkSession

from lotline.llm import stages
from lotline.llm.tables import read_corpus_table
from lotline.runtime import materialize

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("line_dedup", stages.remove_repeated_lines),
    ("near_dedup", stages.remove_near_duplicates),
    ("pii", stages.replace_personal_data),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing the output of each stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
