"""Read-only helpers for any Hadoop-compatible file system."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return a file's size in bytes, or None for a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return None if status.isDirectory() else status.getLen()


def total_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path, or 0 if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def path_fingerprint(spark: SparkSession, path: str) -> list[str]:
    """Return the path, size and modification time of a file or of each directory entry, to detect table changes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = fs.listStatus(hadoop_path)
    return sorted(
        f"{entry.getPath().toString()} {entry.getLen()} {entry.getModificationTime()}"
        for entry in entries
    )


def count_data_files(spark: SparkSession, folder: str) -> int:
    """Count a directory's entries, excluding marker and hidden files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/[^_.]*")
    return len(fs.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    if not (statuses := fs.globStatus(hadoop_path)):
        return []
    # Fetch all paths in one Py4J call. NUL is a safe delimiter because paths cannot contain it.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` of every file under a directory, including zero-byte files, which Spark's readers skip."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    # Fetch all URIs in one Py4J call. A space is a safe delimiter because they are percent-encoded.
    uris = spark._jvm.org.apache.hadoop.util.StringUtils.join(
        " ", files_df._jdf.inputFiles()
    ).split()
    uris_df = spark.createDataFrame(pa.table({"address": pa.array(uris, pa.string())}))
    decoded_uri = F.url_decode(F.replace("address", F.lit("+"), F.lit("%2B")))
    return uris_df.select(
        F.regexp_replace(decoded_uri, "^([^/]*:)///", "$1/").alias("path")
    )
