"""A durable, append-only log of small records."""

import json
from bisect import bisect_left

from pyspark.sql import SparkSession

from tallyhouse.sources.folders import Folder


class Journal:
    """Immutable JSON records numbered from 0, each written atomically to its own file."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._length = 0

    def __len__(self) -> int:
        """Return the number of records, including any appended since the last call.

        Uses exponential then binary search, as a long-running stream leaves too many files to list.
        """
        lower, step = self._length, 1
        while not self._lacks(lower + step - 1):
            lower, step = lower + step, step * 2
        length = lower + bisect_left(
            range(lower, lower + step - 1), True, key=self._lacks
        )
        self._length = length
        return length

    def read(self, entry: int) -> dict:
        return json.loads(self._folder.read_text(_file_name(entry)))

    def write(self, entry: int, record: dict) -> None:
        """Append a record at index `entry`, the journal length that the caller last observed."""
        self._folder.create_text(_file_name(entry), json.dumps(record, indent=1))

    def _lacks(self, entry: int) -> bool:
        return not self._folder.has(_file_name(entry))


def _file_name(entry: int) -> str:
    return f"{entry:010d}.json"
