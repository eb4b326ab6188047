"""Task sizing for steps that fan out rows or hold them in memory.

Adaptive query execution coalesces partitions by compressed input size. Narrow rows compress so
well that one task can receive millions of them, and downstream fan-out isn't taken into account.
"""

from math import ceil

from pyspark.sql import SparkSession

ROWS_PER_TASK = 1_500_000
_MIN_ROWS_PER_TASK = 50_000


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that caps tasks at `ROWS_PER_TASK` narrow rows and avoids idle cores."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_TASK
    )
    return max(ceil(n_rows / ROWS_PER_TASK), usable_cores, 1)
