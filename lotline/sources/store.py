"""File-based store for the tables that jobs publish. Every write can be retried without duplicating rows."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotline.functions.sql import quoted
from lotline.runtime import new_scratch_path
from lotline.sources import files


@dataclass(frozen=True)
class FileFormat:
    name: str
    write_options: dict[str, str] = field(default_factory=dict)
    read_options: dict[str, str] = field(default_factory=dict)


_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

PARQUET = FileFormat(
    "parquet",
    {"compression": "zstd", "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"},
)
TEXT = FileFormat("text")
JSON_LINES = FileFormat("json", {"ignoreNullFields": "false"}, {"mode": "FAILFAST"})
# Null is written as an empty field and '' as a quoted empty field. The reader distinguishes them only if ``nullValue``
# is a sentinel that never occurs in the data, hence the Unicode noncharacters.
_CSV_READ_OPTIONS = {
    "multiLine": "true",
    "nullValue": "\ufdd0null\ufdd0",
    "mode": "FAILFAST",
}
CSV = FileFormat("csv", _CSV_DIALECT, _CSV_DIALECT | _CSV_READ_OPTIONS)


@dataclass(frozen=True)
class Store:
    spark: SparkSession
    folder: str

    @classmethod
    def open(cls, spark: SparkSession, folder: str | None) -> "Store":
        """Open the store at ``folder``, defaulting to a new scratch path on shared storage."""
        return cls(spark, str(folder or new_scratch_path(spark, "run")))

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def within(self, subfolder: str) -> "Store":
        return Store(self.spark, self.path(subfolder))

    def has(self, table: str) -> bool:
        return files.exists(self.spark, self.path(table))

    def is_complete(self, table: str) -> bool:
        """Return whether the table's last ``write`` completed, based on its ``_SUCCESS`` marker."""
        return self.has(f"{table}/_SUCCESS")

    def read(
        self, table: str, schema: StructType, file_format: FileFormat = PARQUET
    ) -> DataFrame:
        """Read a table, or return an empty DataFrame if it is missing. For CSV, ``schema`` must be the one written."""
        if not self.has(table):
            return self.empty(schema)
        reader = (
            self.spark.read.format(file_format.name)
            .options(**file_format.read_options)
            .schema(schema)
        )
        return reader.load(self.path(table)).select(*map(quoted, schema.names))

    def empty(self, schema: StructType) -> DataFrame:
        return (
            self.spark.range(1)
            .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
            .limit(0)
        )

    def write(
        self,
        table: str,
        df: DataFrame,
        file_format: FileFormat = PARQUET,
        by: Sequence[str] = (),
        order_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the whole table, partitioned on the ``by`` columns and sorted as in ``replace_partitions``."""
        _build_writer(df, file_format, by, order_by).option(
            "partitionOverwriteMode", "static"
        ).save(self.path(table))

    def keep(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the whole table and read it back."""
        self.write(table, df)
        return self.read(table, df.schema)

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        by: Sequence[str],
        file_format: FileFormat = PARQUET,
        order_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving all other partitions untouched.

        ``order_by`` sorts each partition across its files. End it with a key column so ties can be split across tasks.
        """
        _build_writer(df, file_format, by, order_by).option(
            "partitionOverwriteMode", "dynamic"
        ).save(self.path(table))

    def replace_years(
        self,
        table: str,
        df: DataFrame,
        years: Iterable[int] | None = None,
        file_format: FileFormat = PARQUET,
        order_by: Sequence[str] = (),
        **subpartition: str,
    ) -> None:
        """Overwrite the year partitions present in ``df``, and clear those in ``years`` that no longer have rows.

        If ``years`` is None, every stored year is in scope, including the null partition. ``subpartition`` specifies
        values for additional partition columns, limiting the overwrite to that part of each year.
        """
        if years is None and not subpartition:
            self.write(table, df, file_format, ["year"], order_by)
            return
        subpath = "".join(f"/{name}={value}" for name, value in subpartition.items())
        partition_paths = files.glob_paths(
            self.spark, self.path(f"{table}/year=*{subpath}")
        )
        stored_years = {
            path.removesuffix(subpath).rpartition("=")[2] for path in partition_paths
        }
        if target_years := (
            stored_years if years is None else stored_years & set(map(str, years))
        ):
            for year in target_years - set(map(str, collect_distinct_years(df))):
                self.write(
                    f"{table}/year={year}{subpath}",
                    df.drop("year").limit(0),
                    file_format,
                )
        df = df.withColumns(
            {name: F.lit(value) for name, value in subpartition.items()}
        )
        self.replace_partitions(
            table, df, ["year", *subpartition], file_format, order_by
        )

    def versions(self, table: str) -> list[str]:
        """List the committed versions of a table stored as one directory per version, oldest first."""
        markers = files.glob_paths(self.spark, self.path(f"{table}/*/_SUCCESS"))
        return sorted(f"{table}/{marker.split('/')[-2]}" for marker in markers)

    def current(self, table: str) -> str | None:
        """Return the path of a table's latest committed version, or of the table itself if it is unversioned."""
        candidates = [table] if self.is_complete(table) else self.versions(table)
        return self.path(candidates[-1]) if candidates else None

    def add_version(self, table: str, df: DataFrame) -> DataFrame:
        """Write the next version of a table. The previous version stays intact, so ``df`` may be derived from it."""
        latest_version = max(
            (int(version.rpartition("/")[2]) for version in self.versions(table)),
            default=0,
        )
        return self.keep(f"{table}/{latest_version + 1:06d}", df)


def collect_distinct_years(df: DataFrame) -> list[int | None]:
    """Collect the distinct ``year`` values to the driver, which is safe given their low cardinality."""
    return [row.year for row in df.select("year").distinct().collect()]


def _build_writer(
    df: DataFrame, file_format: FileFormat, by: Sequence[str], order_by: Sequence[str]
) -> DataFrameWriter:
    output_df = df.orderBy(*by, *order_by) if order_by else df
    writer = output_df.write.format(file_format.name).options(
        **file_format.write_options
    )
    return writer.mode("overwrite").partitionBy(*by)
