"""Tests for table compaction and catalog registration."""

import pytest

from tallyhouse.cli import main
from tallyhouse.plans.maintenance import compact
from tests.support import table, values


@pytest.fixture
def appended(spark, warehouse):
    """Return a warehouse whose table `t` has two writes to partition `a` and one to `b`."""
    warehouse.overwrite(
        "t", table(spark, key=[1, 2], part=["a", "b"]), partition_by="part"
    )
    with warehouse.publishing() as txn:
        txn.append("t", table(spark, key=[3], part=["a"]))
        txn.set_properties("t", position=3)
    return warehouse


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(appended):
    for expected in (["a"], []):
        with appended.publishing() as txn:
            assert compact(txn, "t") == expected

    compacted_version, fragmented_version, _ = appended.history("t")
    assert compacted_version.changed_since(fragmented_version) == ["a"]
    assert compacted_version.properties == {"position": 3}
    assert len(appended.read("t").inputFiles()) == 2
    assert values(appended.read("t")) == values(appended.rows(fragmented_version))


def test_cli_compacts_table(appended, capsys):
    assert main(["compact", appended.folder.path, "t"]) == 0
    assert "1 partition" in capsys.readouterr().out
