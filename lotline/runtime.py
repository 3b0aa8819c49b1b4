"""Spark session setup, shared scratch storage, and reliable checkpoints that survive executor loss."""

import sys
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlparse

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lotline.sources import files

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated classes: a job generates a few hundred, and a stream generates the same ones every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}
# On-disk input bytes per initial shuffle partition on a cluster. AQE coalesces partitions that turn out small.
_INPUT_BYTES_PER_PARTITION = 256 << 20

# A function such as ``checkpoint_observed`` that saves a DataFrame and returns the saved copy and its named aggregates.
Saver = Callable[..., tuple[DataFrame, dict[str, Any]]]


def start_session(
    app_name: str = "lotline", settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. Job results do not depend on these settings."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def tune_session(spark: SparkSession, input_path: str | None = None) -> None:
    """Tune shuffles and the streaming state store for the cluster and input size, preserving existing settings."""
    # Rows are narrow but expensive to process, so even a small shuffle benefits from using all cores.
    defaults = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k"}
    cores = spark.sparkContext.defaultParallelism
    # By default, partition discovery runs one task per directory, and that overhead far exceeds the listing itself.
    defaults["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = str(
        4 * cores
    )
    if is_local_mode(spark):
        defaults[PARTITIONS_SETTING] = str(cores)
    else:
        needs_input_size = (
            input_path and spark.conf.get(PARTITIONS_SETTING, None) is None
        )
        input_bytes = (
            files.total_size(spark, str(input_path)) if needs_input_size else 0
        )
        defaults[PARTITIONS_SETTING] = str(
            max(4 * cores, 200, input_bytes // _INPUT_BYTES_PER_PARTITION)
        )
        # Streaming state never expires in these jobs, so store it off-heap in RocksDB.
        defaults["spark.sql.streaming.stateStore.providerClass"] = (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        )
        defaults[
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
        ] = "true"
    for setting, value in defaults.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Configure and return the checkpoint directory (``spark.checkpoint.dir``), which all executors must share.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lotline-")
    if not current_dir or urlparse(checkpoint_dir).path.rstrip("/") not in current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/lotline/{prefix}-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(PARTITIONS_SETTING))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so it can be reused without recomputation."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_observed(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and collect small aggregate metrics in the same pass."""
    return _save_with_metrics(checkpoint, rows, aggregates)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch path as Parquet and read it back.

    Unlike a checkpoint, the copy is compressed, supports column pruning and has its own size estimate. A checkpoint
    inherits its plan's estimate, which every join multiplies, so iterative algorithms must use this instead.
    """
    scratch_path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(scratch_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and collect small aggregate metrics in the same pass."""
    return _save_with_metrics(materialize, rows, aggregates)


def _save_with_metrics(
    save: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    aggregates: dict[str, Column],
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    saved = save(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return saved, observation.get


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_modules_by_value(*module_names: str) -> None:
    """Register modules to be pickled by value, so they do not need to be installed on executors."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
