"""Storage for map layers and their derived lookup tables, which are cached per layer version."""

import uuid
from dataclasses import dataclass
from hashlib import sha256
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from lotline import __version__
from lotline.runtime import Saver
from lotline.sources import files
from lotline.sources.store import Store
from lotline.sources.tables import table_path


@dataclass(frozen=True)
class LayerStore:
    """Map layers written by a refresh or merge job. Missing layers fall back to the input tables."""

    store: Store
    data_dir: str

    @classmethod
    def open(cls, spark: SparkSession, layer_dir: str, data_dir: str) -> "LayerStore":
        if not files.exists(spark, str(layer_dir)):
            raise FileNotFoundError(f"There are no map layers in {layer_dir}.")
        return cls(Store.open(spark, layer_dir), data_dir)

    def has(self, layer: str) -> bool:
        return self.store.has(layer)

    def path(self, layer: str) -> str:
        if not self.has(layer):
            return table_path(self.data_dir, layer)
        if current_path := self.store.current(layer):
            return current_path
        raise FileNotFoundError(
            f"{self.store.path(layer)} is only half written; repeat the job that stores it."
        )

    def saver(self, *layers: str) -> Saver:
        """Return a ``Saver`` that caches tables derived from ``layers`` until the layers' files change.

        Cached tables are identified by schema. Each writer uses its own directory, so jobs can run concurrently.
        """
        spark = self.store.spark
        fingerprints = [
            files.path_fingerprint(spark, self.path(layer)) for layer in layers
        ]

        def save(
            rows: DataFrame, **aggregates: Column
        ) -> tuple[DataFrame, dict[str, Any]]:
            table = f"derived/{sha256(repr((__version__, fingerprints, rows.dtypes)).encode()).hexdigest()[:32]}"
            if not self.store.versions(table):
                self.store.write(f"{table}/{uuid.uuid4().hex}", rows)
            cached = self.store.read(self.store.versions(table)[0], rows.schema)
            return (
                cached,
                cached.agg(*(expr.alias(name) for name, expr in aggregates.items()))
                .first()
                .asDict(),
            )

        return save
