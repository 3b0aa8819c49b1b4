"""Incremental append and upsert sinks on plain Parquet that are idempotent when a batch is replayed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lotline.operators.frames import union_all
from lotline.operators.lookup import Lookup
from lotline.sources import files
from lotline.sources.store import Store


def append_batch(
    store: Store, table_name: str, df: DataFrame, batch_id: int, by: Sequence[str] = ()
) -> None:
    """Append a batch to a table partitioned by the ``by`` columns and ``batch_id``."""
    store.replace_partitions(
        table_name, df.withColumn("batch_id", F.lit(batch_id)), [*by, "batch_id"]
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which the current row for a key is the one from the latest batch.

    Each batch writes only its changed rows, to its own directory. Permit tables are partitioned by year and by a hash
    bucket of the permit number, so a batch reads only the partitions containing its permits. Partitions that have
    changed since their last snapshot are periodically compacted into a new one, and readers skip the older versions.
    """

    store: Store
    name: str
    keys: Sequence[str]
    schema: StructType
    batches_per_snapshot: int = 20
    parts_per_year: int = 4

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's changed rows, which must be unique by key, and return them as read back from storage."""
        version = self._write(df, batch_id, "changes")
        if (batch_id + 1) % self.batches_per_snapshot == 0:
            paths_to_compact = [
                path
                for paths in self._folders(batch_id).values()
                if len(paths) > 1
                for path in paths
            ]
            self._write(
                self._latest(self._load(paths_to_compact)), batch_id, "snapshot"
            )
        return self.store.read(version, self.schema)

    def read(self, as_of: int | None = None, among: Lookup | None = None) -> DataFrame:
        """Return the latest row per key, optionally as of a batch; ``among`` filters on some or all key columns."""
        return self._latest(self._versions(as_of, among))

    def after_and_before(self, batch_id: int, among: Lookup) -> DataFrame:
        """Return a batch's post-image (``sign`` 1) and pre-image (``sign`` -1) rows for the keys in ``among``."""
        values = F.struct(*self._values)
        prior_batch_id = F.when(F.col("batch_id") < batch_id, F.col("batch_id"))
        aggregates = (
            F.max_by(values, "batch_id").alias("after"),
            F.max_by(values, prior_batch_id).alias("before"),
        )
        row_images = (
            self._versions(batch_id, among).groupBy(*self.keys).agg(*aggregates)
        )
        signed = row_images.selectExpr(
            *self.keys, "stack(2, 1L, after, -1L, before) AS (sign, row)"
        )
        return signed.filter("row IS NOT NULL").select(*self.keys, "sign", "row.*")

    def plus(self, deltas: DataFrame, batch_id: int) -> DataFrame:
        """For a table of sums, add ``deltas`` to the totals from earlier batches and return the affected rows."""
        sums = [F.sum(name).alias(name) for name in self._values]
        combined = union_all(
            self.read(batch_id - 1), deltas.withColumn("changed", F.lit(True))
        )
        return (
            combined.groupBy(*self.keys)
            .agg(F.max("changed").alias("changed"), *sums)
            .filter("changed")
        )

    @property
    def _values(self) -> list[str]:
        return [name for name in self.schema.names if name not in self.keys]

    def _latest(self, versions: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*self._values), "batch_id").alias("row")
        return (
            versions.groupBy(*self.keys)
            .agg(latest)
            .select(*self.keys, "row.*")
            .select(*self.schema.names)
        )

    def _part(self, available_keys: Sequence[str]) -> Column:
        """Derive a row's partition value from ``available_keys``, using glob wildcards for missing partition keys."""
        if not {"year", "permit_number"} <= set(self.keys):
            return F.lit("all")
        year = "coalesce(string(year), 'none')" if "year" in available_keys else "'*'"
        bucket = (
            f"pmod(xxhash64(permit_number), {self.parts_per_year})"
            if "permit_number" in available_keys
            else "'*'"
        )
        return F.expr(f"concat_ws('_', {year}, {bucket})")

    def _write(self, df: DataFrame, batch_id: int, kind: str) -> str:
        version = f"{self.name}/{batch_id:010d}-{kind}"
        batch_id_col = F.lit(batch_id).cast("bigint").alias("batch_id")
        output_df = df.select(
            *self.schema.names, batch_id_col, self._part(self.keys).alias("part")
        )
        self.store.write(version, output_df.hint("rebalance", "part"), by=["part"])
        return version

    def _versions(self, as_of: int | None, among: Lookup | None) -> DataFrame:
        partitions = ["*"]
        if among is not None:
            # Safe to collect: the range of years is bounded, so there are few partitions.
            partitions = [
                partition
                for (partition,) in among.table.select(self._part(among.keys))
                .distinct()
                .collect()
            ]
        versions = self._load(
            [
                path
                for paths in self._folders(as_of, partitions).values()
                for path in paths
            ]
        )
        return versions if among is None else among.join(versions, "left_semi")

    def _load(self, paths: Sequence[str]) -> DataFrame:
        read_schema = StructType([*self.schema, StructField("batch_id", LongType())])
        return (
            self.store.spark.read.schema(read_schema).parquet(*paths)
            if paths
            else self.store.empty(read_schema)
        )

    def _folders(
        self, as_of: int | None, partitions: Sequence[str] = ("*",)
    ) -> dict[str, list[str]]:
        """List the committed paths to read per partition, excluding the ``as_of`` snapshot, which a retry rewrites."""
        committed = set(self.store.versions(self.name))
        partition_paths = {}
        pattern = self.store.path(f"{self.name}/*/part={{{','.join(partitions)}}}")
        for path in sorted(files.glob_paths(self.store.spark, pattern)):
            *_, version, partition = path.split("/")
            batch_id, kind = version.split("-")
            is_visible = (
                as_of is None
                or int(batch_id) < as_of
                or (int(batch_id), kind) == (as_of, "changes")
            )
            if is_visible and f"{self.name}/{version}" in committed:
                partition_paths[partition] = (
                    [path]
                    if kind == "snapshot"
                    else [*partition_paths.get(partition, ()), path]
                )
        return partition_paths
