"""Reader for the clerks' correction files: headerless UTF-8 text with LF as the only line separator."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.operators.frames import number_rows, union_all
from lotline.runtime import checkpoint


def read_correction_files(spark: SparkSession, **dirs_by_origin: str) -> DataFrame:
    """Read one row per line: ``line_text``, ``source_file``, ``line_no`` and the directory's keyword as ``origin``.

    ``line_id`` orders the lines by origin, file and position.
    """

    def read_lines(origin: str, directory: str) -> DataFrame:
        lines = spark.read.text(str(directory), lineSep="\n", recursiveFileLookup=True)
        sort_key = F.struct(
            "_metadata.file_block_start", F.monotonically_increasing_id()
        ).alias("place")
        source_file = F.col("_metadata.file_path").alias("source_file")
        return lines.select(
            F.lit(origin).alias("origin"),
            source_file,
            sort_key,
            F.col("value").alias("line_text"),
        )

    all_lines = checkpoint(
        union_all(*(read_lines(*source) for source in dirs_by_origin.items()))
    )
    numbered = number_rows(
        all_lines, ["origin", "source_file"], ["place"], "line_no"
    ).drop("place")
    return numbered.withColumn("line_id", F.struct("origin", "source_file", "line_no"))
