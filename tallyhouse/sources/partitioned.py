"""Partitioned writes that use concurrent output writers to avoid a sort.

By default a task sorts all its rows by partition, to write one file at a time. For wide rows the
sort takes many times the task's input size, filling memory and then spilling to disk.
"""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Maximum open files per task. At this limit, Spark falls back to sorting the remaining rows.
MAX_CONCURRENT_WRITERS = 40

_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_active_writes: Counter[str] = Counter()
_active_writes_lock = threading.Lock()


def write_partitioned(rows: DataFrame, column: str, path: str, **options) -> None:
    """Write Parquet to `path`, partitioned by `column`."""
    with _enable_concurrent_writers(rows.sparkSession):
        rows.write.options(**options).partitionBy(column).parquet(path)


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent writers until the session's last active write ends, unless already set.

    Spark reads the config at both planning and execution time, so it must stay set in between.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _active_writes_lock:
        owns_conf = (
            session_id in _active_writes
            or spark.conf.get(_CONCURRENT_WRITERS_KEY, None) is None
        )
        if owns_conf:
            spark.conf.set(_CONCURRENT_WRITERS_KEY, MAX_CONCURRENT_WRITERS)
            _active_writes[session_id] += 1
    try:
        yield
    finally:
        if owns_conf:
            with _active_writes_lock:
                _active_writes[session_id] -= 1
                if not _active_writes[session_id]:
                    del _active_writes[session_id]
                    spark.conf.unset(_CONCURRENT_WRITERS_KEY)
