"""Moving many small values between tasks as a few packed rows.

A row for each n-gram or window of a corpus costs more in row overhead than in
data. Here a task packs the values that go to one bucket into binary columns,
so the shuffle moves plain arrays. Row counts follow the tasks and buckets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def bucket_count(spark: SparkSession) -> int:
    """How many buckets to deal values into: four for each shuffle partition, since a call holds one whole bucket."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def packed_schema(names: Iterable[str]) -> str:
    return ", ".join(["bucket int", *(f"{n} binary" for n in names)])


def _planes(values: np.ndarray) -> bytes:
    """First the lowest byte of every value, then the next: high bytes that stay the same compress to nothing."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def pack(buckets: np.ndarray, columns: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row for each bucket that occurs, holding its values of every column in their order (nothing of an empty column)."""
    if not len(buckets):
        return
    order = np.argsort(buckets, kind="stable")
    found, starts = np.unique(buckets[order], return_index=True)
    cuts = [*starts.tolist(), len(order)]
    dealt = [values[order] if len(values) else values for values in columns.values()]
    yield pa.RecordBatch.from_arrays(
        [pa.array(found.astype(np.int32)),
         *(pa.array([_planes(v[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()) for v in dealt)],
        names=["bucket", *columns])


def unpack(table: pa.Table, name: str, dtype: type) -> np.ndarray:
    """The values that all rows hold in one packed column."""
    size = np.dtype(dtype).itemsize
    rows = [np.frombuffer(x.as_buffer(), np.uint8) for x in table.column(name) if x.is_valid]
    out = np.empty((sum(map(len, rows)) // size, size), np.uint8)
    at = 0
    for row in rows:
        n = len(row) // size
        out[at : at + n] = row.reshape(size, n).T
        at += n
    return out.reshape(-1).view(dtype)


def small_batches(spark: SparkSession) -> None:
    """Let the session hand texts to Python some hundred at a time.

    Spark's default of 10,000 rows suits numbers; as many texts or pages take
    hundreds of megabytes in each task, outside of the heap and in Python.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
