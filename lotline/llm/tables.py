"""Reader for the corpus tables. Each is a ``<name>.parquet`` file or directory under a common data directory."""

from pyspark.sql import DataFrame, SparkSession

from lotline.runtime import tune_session
from lotline.sources.tables import repartition_single_file, table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    path = table_path(data_dir, name)
    tune_session(spark, path)
    return repartition_single_file(spark.read.parquet(path), path)
