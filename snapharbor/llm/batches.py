"""Run a numpy kernel over a DataFrame in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapharbor.llm.arrays import counts_to_offsets, parent_indices, run_offsets
from snapharbor.llm.texts import TextBuffer

# Bounds task memory, since a kernel's working arrays are tens of times the size of its input. Rows are never split.
BATCH_BYTES = 1 << 19

# A kernel takes a batch and its options, and yields its output as tuples of numpy or Arrow columns.
KernelOutput = Iterator[tuple]
Kernel = Callable[..., KernelOutput]


def map_batches(df: DataFrame, kernel: Kernel, schema: str, **options) -> DataFrame:
    """Apply ``kernel`` to each batch without a shuffle."""
    return _map_in_arrow(df, kernel, schema, options, small_batches)


def map_groups(
    df: DataFrame, key: Sequence[str], kernel: Kernel, schema: str, **options
) -> DataFrame:
    """Apply ``kernel`` to batches of complete groups, sorted by the numeric ``key``. Callers must bound group size."""
    sorted_df = df.repartition(*key).sortWithinPartitions(*key)
    return _map_in_arrow(
        sorted_df,
        kernel,
        schema,
        options,
        lambda batches: _rebatch_by_group(small_batches(batches), key),
    )


def small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches in half until each fits in ``BATCH_BYTES`` or has a single row."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > BATCH_BYTES:
            yield from small_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
            )
        elif len(batch):
            yield batch


def columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return columns as numpy arrays, upcasting signed integers to int64. The columns must not contain nulls."""
    return [_to_numpy_upcast(batch[name]) for name in names]


def keys(
    batch: pa.RecordBatch, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document key columns for the given rows."""
    return batch["doc"].to_numpy()[row_indices], batch["tag"].to_numpy()[row_indices]


def unnest(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Flatten a list-of-structs column into row indices and one array per field. Null lists are treated as empty."""
    counts = pc.list_value_length(column).fill_null(0).to_numpy()
    return parent_indices(counts), *map(_to_numpy_upcast, column.flatten().flatten())


def nest(row_indices: np.ndarray, n_rows: int, **fields: np.ndarray) -> pa.Array:
    """Build a list-of-structs column, the inverse of ``unnest``. ``row_indices`` must be in ascending order."""
    elements = pa.StructArray.from_arrays(
        [_to_arrow(values) for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(row_indices, minlength=n_rows)), elements
    )


def pack_records(
    row_indices: np.ndarray, n_rows: int, record_dtype: str, *fields: np.ndarray
) -> pa.Array:
    """Like ``nest``, but pack each row's records into one binary value.

    Use this for columns that only kernels read: Spark transfers binary values much faster than lists.
    """
    records = np.rec.fromarrays(fields, dtype=np.dtype(record_dtype))
    offsets = (
        counts_to_offsets(np.bincount(row_indices, minlength=n_rows)) * records.itemsize
    )
    return TextBuffer(np.frombuffer(records.tobytes(), np.uint8), offsets).to_arrow()


def unpack_records(column: pa.Array, record_dtype: str) -> tuple[np.ndarray, ...]:
    """Decode the output of ``pack_records`` into row indices and one array per field."""
    packed = TextBuffer.of(column)
    records = packed.data.view(record_dtype)
    row_indices = parent_indices(np.diff(packed.offsets) // records.itemsize)
    return row_indices, *(
        _to_numpy_upcast(records[name]) for name in records.dtype.names
    )


def _map_in_arrow(
    df: DataFrame, kernel: Kernel, schema: str, options: dict, rebatch: Callable
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @wraps(kernel, assigned=["__name__"])
    def apply_kernel(batches):
        for batch in rebatch(batches):
            for output in kernel(batch, **options):
                arrays = [
                    _to_arrow(values).cast(dtype)
                    for values, dtype in zip(output, arrow_schema.types, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(apply_kernel, spark_schema)


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in batches:
        last_group_start = run_offsets(*columns(batch, *key))[-2]
        if last_group_start:
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _to_numpy_upcast(column: pa.Array | np.ndarray) -> np.ndarray:
    values = np.ascontiguousarray(column)
    return values.astype(np.int64, copy=False) if values.dtype.kind == "i" else values


def _to_arrow(values: pa.Array | np.ndarray | Sequence) -> pa.Array:
    """Convert to an Arrow array, reinterpreting uint64 as int64 because Spark has no unsigned types."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        return pa.array(values.view(np.int64))
    return values if isinstance(values, pa.Array) else pa.array(values)
