"""Filter out records with a unique hash before materializing them as Spark rows.

Most fingerprints in a corpus are unique, and processing them as rows would cost more than all downstream stages.
Instead, records are packed into a few binary values per hash range and shuffled once. Only those with a duplicate hash
are emitted as rows.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapharbor.llm import arrays
from snapharbor.llm.batches import Kernel, small_batches
from snapharbor.llm.texts import TextBuffer

# Size in bytes of a task's sort buffer, and the approximate size of each hash range.
SORT_BYTES = 4 << 20

# A hash with at least this many records is always kept, so any further records need not be co-located.
_FREQUENT_HASH_THRESHOLD = 8

# Takes records sorted by hash and the offsets of the runs of equal hashes; returns a mask of the runs to keep.
HashPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def has_company(records: np.ndarray, runs: np.ndarray) -> np.ndarray:
    return np.diff(runs) > 1


def make_duplicate_predicate(count_field: str) -> HashPredicate:
    """Build a duplicate predicate for pre-aggregated records whose occurrence count is in ``count_field``."""
    return lambda records, runs: arrays.segment_sums(records[count_field], runs) > 1


def filter_by_hash(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    n_records: int,
    predicate: HashPredicate,
    distinct: bool = False,
) -> DataFrame:
    """Apply ``kernel`` to ``df`` and return the records whose hash satisfies ``predicate`` or is frequent.

    ``schema`` must have fixed-width fields, starting with the 64-bit hash. ``n_records`` is the estimated record count
    and determines the number of hash ranges. If ``distinct`` is set, identical records alone do not make a hash a
    duplicate, and copies may be dropped. To avoid skew, a hot hash sends only a few records per sort buffer to its own
    range. Which records are sent depends on row order, so ``df`` must come from a materialized table that gives retried
    tasks the same order.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    dtype = np.dtype(
        [(field.name, field.type.to_pandas_dtype()) for field in arrow_schema]
    )
    n_ranges = n_records * dtype.itemsize // SORT_BYTES + 1

    def partition_by_hash(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = (
            np.rec.fromarrays(fields, dtype=dtype)
            for batch in small_batches(batches)
            for fields in kernel(batch)
        )
        for records in _coalesce_chunks(parts):
            records, surplus = _split_surplus(records, distinct)
            range_ids = (_get_hashes(records) >> 33).view(np.int64) * n_ranges >> 31
            range_offsets = arrays.run_offsets(range_ids)
            yield _pack_batch(range_ids[range_offsets[:-1]], records, range_offsets)
            yield _pack_batch(
                np.array([int(_get_hashes(records).sum()) % n_ranges]),
                surplus,
                np.array([0, len(surplus)]),
            )

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in groupby(
            _unpack_batches(batches, dtype), key=lambda part: part[0]
        ):
            buffer = np.empty(0, dtype)
            for records in _coalesce_chunks(records for _, records in parts):
                buffer, surplus = _split_surplus(
                    _concat_records([buffer, records]), distinct
                )
                yield pa.record_batch(
                    [surplus[name] for name in dtype.names], arrow_schema
                )
            runs = arrays.run_offsets(_get_hashes(buffer))
            filtered = buffer[
                np.repeat(
                    predicate(buffer, runs)
                    | (np.diff(runs) >= _FREQUENT_HASH_THRESHOLD),
                    np.diff(runs),
                )
            ]
            yield pa.record_batch(
                [filtered[name] for name in dtype.names], arrow_schema
            )

    packed = df.mapInArrow(partition_by_hash, "range long, records binary")
    return (
        packed.repartition("range")
        .sortWithinPartitions("range")
        .mapInArrow(filter_partition, spark_schema)
    )


def _get_hashes(records: np.ndarray) -> np.ndarray:
    return records[records.dtype.names[0]].astype(np.uint64)


def _concat_records(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.asarray(part).view(np.uint8) for part in parts]).view(
        parts[0].dtype
    )


def _coalesce_chunks(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, n_bytes = [], 0
    for part in parts:
        buffer.append(part)
        n_bytes += part.nbytes
        if n_bytes >= SORT_BYTES:
            yield _concat_records(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield _concat_records(buffer)


def _split_surplus(
    records: np.ndarray, distinct: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by hash and split off each hot hash's surplus, provided both parts still meet the frequency threshold."""
    records = records.take(np.argsort(_get_hashes(records)))
    if distinct:
        records = records.take(
            arrays.run_offsets(*(records[name] for name in records.dtype.names))[:-1]
        )
    runs = arrays.run_offsets(_get_hashes(records))
    hot_runs = np.flatnonzero(np.diff(runs) >= 2 * _FREQUENT_HASH_THRESHOLD)
    is_surplus = arrays.span_mask(
        runs[hot_runs] + _FREQUENT_HASH_THRESHOLD, runs[hot_runs + 1], len(records)
    )
    return records.compress(~is_surplus), records.compress(is_surplus)


def _pack_batch(
    range_ids: np.ndarray, records: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    values = TextBuffer(records.view(np.uint8), offsets * records.itemsize).to_arrow()
    return pa.record_batch({"range": range_ids, "records": values})


def _unpack_batches(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in small_batches(batches):
        range_ids = batch["range"].to_numpy()
        values = TextBuffer.of(batch["records"])
        run_starts = arrays.run_offsets(range_ids)[:-1]
        for range_id, part in zip(
            range_ids[run_starts], np.split(values.data, values.offsets[run_starts[1:]])
        ):
            yield range_id, part.view(dtype)
