"""Bin packing of document chunks into as few training sequences as possible, without splitting any chunk.

Chunks are randomly assigned to shards of a few thousand, which pack almost as tightly as the full dataset. Each shard
is optimised with an island-model genetic algorithm, whose islands are Spark tasks that receive only the chunk lengths.
After each epoch, an island's best packing migrates to the next island. Each shard uses its best final packing.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.llm.genetic import Island
from lotline.runtime import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

_PACKING_SCHEMA = "shard bigint, island int, lengths array<int>, packing array<int>"


@dataclass(frozen=True)
class EvolutionConfig:
    """Per-shard genetic algorithm settings. An island stops early once it reaches the lower bound on the bin count."""

    shard_pieces: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children_per_epoch: int = 40
    seed: int = 0


def pack(
    chunks: DataFrame, capacity: int = 2048, config: EvolutionConfig | None = None
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence. Chunks in a sequence are contiguous.

    Every row is a separate chunk, including duplicates. Raises ``ValueError`` if a ``length`` is null or outside 1 to
    ``capacity``. Which chunks are packed together depends on the input order.
    """
    config = config or EvolutionConfig()
    rows = chunks.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece"), F.col("length").cast("int")
    )
    # Materialize the row ids so that sharding is balanced regardless of row content and stable across retries.
    rows, metrics = materialize_with_metrics(
        rows.withColumn("row_no", F.monotonically_increasing_id()),
        n_pieces=F.count("*"),
        n_fitting=F.count_if(F.col("length").between(1, capacity)),
    )
    if metrics["n_fitting"] < metrics["n_pieces"]:
        raise ValueError(
            f"{metrics['n_pieces'] - metrics['n_fitting']} pieces have no length from 1 to {capacity}."
        )
    n_shards = metrics["n_pieces"] // config.shard_pieces + 1
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("row_no"), F.lit(n_shards)))

    assignments = _evolve(rows, n_shards, capacity, config).select(
        "shard", F.posexplode("packing").alias("item", "home")
    )
    items = rows.withColumn(
        "item",
        F.row_number().over(Window.partitionBy("shard").orderBy("length", "row_no"))
        - 1,
    )
    bin_window = Window.partitionBy("shard", "home").orderBy(F.desc("item"))
    return items.join(assignments, ["shard", "item"]).select(
        "piece.*",
        (F.col("home").cast("bigint") * n_shards + F.col("shard")).alias("sequence_id"),
        (F.sum("length").over(bin_window) - F.col("length")).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its chunks' ``ids`` concatenated in order, their ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    concat_expr = (
        "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids"
    )
    by_sequence = packed.groupBy("sequence_id").agg(parts)
    return by_sequence.selectExpr(
        "sequence_id", concat_expr, "parts.doc_id AS doc_ids", "parts.offset AS offsets"
    )


def _evolve(
    rows: DataFrame, n_shards: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return each shard's best ``packing``: the bin of each chunk, in ascending order of chunk length."""
    packings = rows.groupBy("shard").agg(
        F.sort_array(F.collect_list("length")).alias("lengths")
    )
    packings = packings.withColumn(
        "island", F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1)))
    )
    # Set the partition count explicitly, because the island data is too small for size-based partitioning.
    n_partitions = min(
        n_shards * config.islands, get_shuffle_partitions(rows.sparkSession)
    )
    for epoch in range(config.epochs):
        islands = packings.repartition(n_partitions, "shard", "island").groupBy(
            "shard", "island"
        )
        packings = materialize(
            islands.applyInArrow(
                _make_epoch_runner(epoch, capacity, config), _PACKING_SCHEMA
            )
        )
    return packings.groupBy("shard").agg(
        F.expr("min(struct(array_max(packing), packing)).packing AS packing")
    )


def _make_epoch_runner(
    epoch: int, capacity: int, config: EvolutionConfig
) -> Callable[[pa.Table], pa.Table]:
    def run_epoch(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        island_id = table["island"][0].as_py()
        rng = np.random.default_rng([config.seed, shard, island_id, epoch])
        island = Island(
            np.array(table["lengths"][0].values, np.int64),
            capacity,
            config.population,
            rng,
        )
        if epoch == 0:
            island.seed()
        else:
            for packing in sorted(table["packing"].to_numpy(), key=np.ndarray.tobytes):
                island.admit(packing.astype(np.int64))
        island.evolve(config.children_per_epoch)

        packings = [*island.population, island.population[0]]
        target_islands = [island_id] * len(island.population) + [
            (island_id + 1) % config.islands
        ]
        shard_rows = table.take([0] * len(packings))
        return pa.table(
            {
                "shard": shard_rows["shard"],
                "island": pa.array(target_islands, pa.int32()),
                "lengths": shard_rows["lengths"].cast(pa.list_(pa.int32())),
                "packing": pa.array(packings, pa.list_(pa.int32())),
            }
        )

    return run_epoch
