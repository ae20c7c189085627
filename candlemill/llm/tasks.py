"""Helpers for running Python code in Spark tasks with bounded memory."""

import ctypes
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 2**20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about two chunks for the rest of the session, unless a size is already configured.

    Spark's default suits narrow rows. With text columns it produces batches of tens of megabytes, whose buffers both
    the JVM and the worker retain for reuse.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, 2 * CHUNK_BYTES)


def release_memory() -> None:
    """Return this process's freed memory to the operating system.

    Workers are reused across jobs, and their allocators would otherwise retain the peak memory of earlier tasks.
    """
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(ctypes.c_size_t(0))


def _batch_udf(
    func: Callable[..., pa.Array], data_type: DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF with a bounded batch size. Each task's copy releases freed memory before its first batch."""
    limit_arrow_batch_size(SparkSession.active())
    started = False

    def process_batch(*columns):
        nonlocal started
        if not started:
            release_memory()
            started = True
        return func(*columns)

    return F.arrow_udf(process_batch, data_type)


def iter_chunks(texts: pa.Array) -> Iterator[slice]:
    """Return row slices of about ``CHUNK_BYTES`` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // CHUNK_BYTES, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def chunk_udf(func: Callable[..., Sequence], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` per chunk. Chunks are sized by the first column, which must be text."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_chunks(*columns):
        parts = [
            pa.array(func(*(column[rows] for column in columns)), arrow_type)
            for rows in iter_chunks(columns[0])
        ]
        return pa.chunked_array(parts, arrow_type).combine_chunks()

    return _batch_udf(process_chunks, data_type)


def row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Like ``chunk_udf``, but calls ``func`` once per row with Python values."""
    return chunk_udf(
        lambda *columns: list(map(func, *(column.to_pylist() for column in columns))),
        return_type,
    )


def large_row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Like ``row_udf``, but accepts columns of any type and converts only one row at a time to Python values."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_rows(*columns):
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*columns)],
            arrow_type,
        )

    return _batch_udf(process_rows, data_type)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[dict[str, np.ndarray]], Sequence[np.ndarray]],
    return_type: str,
) -> DataFrame:
    """Group by a numeric key and apply ``func`` to each group's columns to produce the output columns.

    Unlike ``applyInArrow``, this passes thousands of small groups to Python in one batch. The caller must bound the
    group size.
    """
    schema = DataType.fromDDL(return_type)
    arrow_schema = pa.schema(to_arrow_type(schema).fields)

    def process_groups(table: pa.Table, bounds: Sequence[int]) -> pa.RecordBatch:
        columns = {name: table[name].to_numpy() for name in table.column_names}
        groups = (
            {name: values[a:b] for name, values in columns.items()}
            for a, b in zip(bounds, bounds[1:])
        )
        return pa.record_batch(
            [np.concatenate(part) for part in zip(*map(func, groups))],
            schema=arrow_schema,
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*pending_batches, batch])
            starts = [0, *(np.flatnonzero(np.diff(table[key].to_numpy())) + 1)]
            if len(starts) > 1:
                yield process_groups(table, starts)
            pending_batches = table.slice(starts[-1]).to_batches()
        if pending_batches:
            table = pa.Table.from_batches(pending_batches)
            yield process_groups(table, [0, len(table)])

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Broadcast ``args`` and return a getter that tasks call to obtain ``factory(*args)``.

    A Python worker retains broadcast values across tasks. The object is cached alongside the arguments,
    so it is built once per worker and its caches stay warm.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            release_memory()
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


class BoundedCache(dict):
    """A dictionary that computes missing values and evicts all entries once they use about ``megabytes``."""

    _ENTRY_BYTES = 130

    def __init__(self, compute: Callable, megabytes: float):
        super().__init__()
        self._compute = compute
        self._limit = megabytes * 2**20
        self._used = 0

    def __missing__(self, key):
        if self._used > self._limit:
            self.clear()
            self._used = 0
        self._used += self._ENTRY_BYTES + 3 * len(key)
        value = self[key] = self._compute(key)
        return value
