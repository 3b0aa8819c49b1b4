"""Helpers for running NumPy kernels over size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Target input size per kernel call, as kernels use tens of bytes of memory per byte of text. Longer texts aren't split.
_SLICE_SIZE = 2 << 20
# Each batch is held in memory twice on both the JVM and Python sides, and Spark's default batch limit is 64 MB.
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_slices(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType | str,
    by: str,
) -> DataFrame:
    """Apply a kernel to batch slices bounded by the number of text bytes or list elements in column ``by``."""
    conf = df.sparkSession.conf
    if conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        conf.set(_MAX_BATCH_BYTES_CONF, 2 * _SLICE_SIZE)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Python workers are reused across tasks. Sharing the system allocator lets Arrow and NumPy reuse each
        # other's freed memory, and allows all of it to be released when the task ends.
        pa.set_memory_pool(pool := pa.system_memory_pool())
        for batch in batches:
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(batch[by].type)
                else pc.binary_length
            )
            end_offsets = np.cumsum(length_fn(batch[by]).fill_null(0).to_numpy())
            for start, end in iter_key_runs(
                end_offsets
                * round(end_offsets[-1] / _SLICE_SIZE)
                // (end_offsets[-1] + 1)
            ):
                yield from kernel(batch.slice(start, end - start))
        pool.release_unused()

    return df.mapInArrow(process_partition, schema)


def iter_key_runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the start and exclusive end index of each run of equal keys."""
    if len(keys):
        yield from pairwise(
            [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no key spans batches. All rows for a key must fit in memory."""
    pending_batches: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start or (
            pending_batches and pending_batches[0][key][0].as_py() != keys[0]
        ):
            yield pa.concat_batches([*pending_batches, batch.slice(0, last_key_start)])
            pending_batches = []
        pending_batches.append(batch.slice(last_key_start))
    if pending_batches:
        yield pa.concat_batches(pending_batches)


def add_columns(
    df: DataFrame,
    kernel: Callable[..., Sequence],
    input_cols: Sequence[str],
    schema: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``kernel`` to slices of ``input_cols``.

    The first input column determines the slice size. Each task has its own copy of the kernel.
    """
    added_schema = StructType.fromDDL(schema)
    excluded_names = {name.lower() for name in (*added_schema.names, *drop)}
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in excluded_names
    ]
    input_indices = [df.columns.index(name) for name in input_cols]
    output_schema = StructType(
        [*(df.schema[i] for i in passthrough_indices), *added_schema]
    )
    output_names = output_schema.names

    def append_columns(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        new_columns = kernel(*(batch[i] for i in input_indices))
        yield pa.record_batch(
            [*(batch[i] for i in passthrough_indices), *new_columns], output_names
        )

    positional_df = df.toDF(*(f"column_{i}" for i in range(len(df.columns))))
    return map_slices(
        positional_df,
        append_columns,
        output_schema,
        by=positional_df.columns[input_indices[0]],
    )
