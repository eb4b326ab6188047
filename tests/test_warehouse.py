from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error, when

from tallyhouse.errors import SchemaMismatchError, TallyhouseError, UnknownVersionError
from tallyhouse.operators.upsert import upsert
from tallyhouse.session import run_concurrently
from tallyhouse.sources.journal import Journal
from tallyhouse.sources.scratch import materialize, scratch_scope, get_shared_folder
from tallyhouse.sources.warehouse import Warehouse
from tests.support import table, values


def test_time_travel_by_version_number_and_timestamp(spark, warehouse):
    for day in (1, 10):
        with warehouse.publishing(at=datetime(2024, 1, day)) as draft:
            draft.overwrite("t", table(spark, day=[day]))

    reopened = Warehouse(spark, warehouse.folder.path)
    assert values(reopened.read("t"), "day") == [10]
    assert values(reopened.read("t", 0), "day") == [1]
    assert reopened.version("t", as_of=datetime(2024, 1, 9)).number == 0
    assert reopened.version("t", as_of=datetime(2024, 1, 10)).number == 1
    for invalid_kwargs in (
        {"number": 2},
        {"number": -1},
        {"as_of": datetime(2023, 12, 31)},
    ):
        with pytest.raises(UnknownVersionError):
            reopened.read("t", **invalid_kwargs)
    with pytest.raises(UnknownVersionError):
        reopened.read("other")


def test_multi_table_commit_is_atomic(spark, warehouse):
    warehouse.overwrite("a", table(spark, x=[1]))
    with pytest.raises(Exception, match="broken"), warehouse.publishing() as draft:
        draft.overwrite("a", table(spark, x=[2]))
        assert values(draft.read("a"), "x") == [2]
        assert values(warehouse.read("a"), "x") == [1]
        draft.overwrite(
            "b", spark.range(1).select(raise_error("broken").cast("int").alias("x"))
        )

    assert warehouse.tables() == ["a"]
    assert [version.number for version in warehouse.history("a")] == [0]


def test_versions_are_numbered_per_table(spark, warehouse):
    for name in "abba":
        warehouse.overwrite(name, table(spark, x=[1]))
    assert [version.number for version in warehouse.history("a")] == [1, 0]


def test_table_can_be_overwritten_from_itself(spark, warehouse):
    original_df = warehouse.overwrite("t", table(spark, x=[1]))
    assert values(
        warehouse.overwrite("t", original_df.withColumn("x", col("x") + 1)), "x"
    ) == [2]


def test_restore_creates_version_without_copying_files(spark, warehouse):
    original_df = warehouse.overwrite("t", table(spark, x=[1]))
    warehouse.overwrite("t", table(spark, x=[2]))
    with warehouse.publishing() as draft:
        draft.restore("t", 0)

    history = [(v.number, v.operation, v.restored_from) for v in warehouse.history("t")]
    assert history == [(2, "RESTORE", 0), (1, "WRITE", None), (0, "WRITE", None)]
    assert warehouse.read("t").inputFiles() == original_df.inputFiles()


def test_schema_evolution_requires_merge_schema(spark, warehouse):
    warehouse.overwrite("t", table(spark, old=["x"], kept=[1]))
    evolved_df = table(spark, new=[True], kept=[2])
    with pytest.raises(SchemaMismatchError, match="new.*old"):
        warehouse.overwrite("t", evolved_df)
    with pytest.raises(SchemaMismatchError, match="kept"):
        warehouse.overwrite("t", table(spark, kept=["2"]), merge_schema=True)

    merged_df = warehouse.overwrite("t", evolved_df, merge_schema=True)
    assert (merged_df.columns, values(merged_df)) == (
        ["old", "kept", "new"],
        [(None, 2, True)],
    )
    assert warehouse.read("t", 0).columns == ["old", "kept"]


def test_commit_timestamps_are_monotonic(spark, warehouse):
    with warehouse.publishing(at=datetime(2999, 1, 1)) as draft:
        draft.overwrite("t", table(spark, x=[1]))
    with pytest.raises(TallyhouseError), warehouse.publishing(
        at=datetime(2024, 1, 1)
    ) as draft:
        draft.overwrite("t", table(spark, x=[2]))
    warehouse.overwrite("t", table(spark, x=[3]))
    assert [version.committed_at[:4] for version in warehouse.history("t")] == [
        "2999",
        "2999",
    ]


def test_only_latest_stream_batch_can_be_replayed(warehouse):
    for batch_id, is_new in ((0, True), (1, True), (1, False)):
        with warehouse.publishing() as draft:
            assert draft.claim_batch("orders", batch_id) is is_new
    with pytest.raises(TallyhouseError, match="behind"):
        warehouse.draft().claim_batch("orders", 0)


def test_journal_record_cannot_be_overwritten(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    journal.write(0, {"by": "first"})
    with pytest.raises(FileExistsError):
        journal.write(0, {"by": "second"})
    assert (len(journal), journal.read(0)) == (1, {"by": "first"})


def test_reopened_journal_reports_correct_length(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for index in range(18):
        assert len(journal) == len(Journal(spark, str(tmp_path))) == index
        journal.write(index, {})


@pytest.mark.parametrize("few_keys", [True, False])
def test_upsert_rewrites_only_affected_partitions(
    spark, warehouse, monkeypatch, few_keys
):
    monkeypatch.setattr("tallyhouse.operators.upsert.is_small", lambda _: few_keys)
    df = table(spark, key=[1, 2, 3, 4], part=["a", "a", "b/c", None])
    warehouse.overwrite("t", df, partition_by="part")
    with warehouse.publishing() as draft:
        upsert(
            draft, "t", table(spark, key=[2, 4, 9]), table(spark, key=[2], part=["d"])
        )

    assert values(warehouse.read("t")) == [(1, "a"), (2, "d"), (3, "b/c")]
    assert warehouse.version("t").changed_since(warehouse.version("t", 0)) == [
        "a",
        "d",
        "none",
    ]


def test_route_writes_configured_columns_to_each_table(spark, warehouse):
    df = table(spark, n=[1, 2, 3], note=["a", "b", "c"])
    destination = when(col("n") < 3, "low").otherwise("high")
    columns_by_table = {"low": ["n"], "high": ["n", "note"], "unused": ["note"]}
    for append in (False, False, True):
        with warehouse.publishing() as draft:
            draft.route(df, destination, columns_by_table, append=append)

    assert values(warehouse.read("low")) == [(1,), (1,), (2,), (2,)]
    assert values(warehouse.read("high")) == [(3, "c"), (3, "c")]
    assert warehouse.read("unused").isEmpty()


def test_create_views_exposes_tables_to_sql(spark, warehouse):
    warehouse.overwrite("named_table", table(spark, x=[1, 2]))
    warehouse.create_views()
    assert (
        spark.sql("SELECT count(*) FROM IDENTIFIER(:t)", {"t": "named_table"}).first()[
            0
        ]
        == 2
    )


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    def create_scratch_file():
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    existing_file = create_scratch_file()
    with scratch_scope(spark):
        scoped_files = [
            create_scratch_file(),
            *run_concurrently(spark, create_scratch_file),
        ]
        assert all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert (
        existing_file.exists()
        and create_scratch_file().parents[1] == existing_file.parents[1]
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(TallyhouseError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
