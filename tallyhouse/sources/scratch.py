"""Scratch space on shared cluster storage, where intermediate results survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import TallyhouseError
from tallyhouse.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Each application's scratch directory, keyed by (application id, shared folder).
_own_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Must be set except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise TallyhouseError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder.

    Its contents are deleted when the enclosing `scratch_scope` exits, or else on application exit.
    """
    return f"{_scope_folder.get() or _get_application_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data written in this context when it exits, such as after a batch."""
    with Folder(spark, _get_application_scratch_dir(spark)).temporary(
        "scope"
    ) as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch space as Parquet and read them back.

    This truncates the lineage, freezes nondeterministic values, and gives the planner accurate
    size statistics, so that it broadcasts the result only if it is small.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_application_scratch_dir(spark: SparkSession) -> str:
    shared_dir = get_shared_folder(spark)
    cache_key = spark.sparkContext.applicationId, shared_dir
    if cache_key not in _own_folders:
        _own_folders[cache_key] = Folder(spark, shared_dir).make_until_exit(
            "tallyhouse"
        )
    return _own_folders[cache_key]
