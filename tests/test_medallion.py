"""End-to-end pipeline tests on four handwritten order lines, including stage failure handling."""

import logging
import os
import time
from datetime import timedelta

import pytest

from tallyhouse.cli import main
from tallyhouse.errors import RunFailedError
from tallyhouse.plans import jobs
from tallyhouse.plans.medallion import run_medallion
from tallyhouse.plans.runner import RetryPolicy, Stage, get_last_run, run_stages
from tallyhouse.silver.enrichment import SILVER_TABLE
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    ORDERS_HEADER,
    run_reference_query,
    table,
    values,
    write_files,
)

NO_WAIT_RETRY_POLICY = RetryPolicy(wait=timedelta(0))

# Customers and addresses are synthetic.
_ANN_ORDER_FIELDS = (
    "11/8/2016,11/11/2016,Second Class,C1,Ann,Consumer,Testland,X,Upper,05408,East"
)
_BOB_ORDER_FIELDS = (
    "1/2/2017,1/5/2017,First Class,C2,Bob,Corporate,Testland,Y,Lower,75001"
)
FILES = {
    "Orders.csv": [
        ORDERS_HEADER,
        f"1,CA-1,{_ANN_ORDER_FIELDS},P1,Furniture,Chairs,Plain,10.125,2,0.2,1.5",
        f'2,CA-1,{_ANN_ORDER_FIELDS},P2,Furniture,Tables,"Label, 8 1/2"" x 11""",20.25,1,0,2.5',
        f"3,CA-2,{_BOB_ORDER_FIELDS},South,P1,Furniture,Chairs,Plain,5.5,3,0.1,-1",
        f'4,CA-3,{_BOB_ORDER_FIELDS},,P3,Office Supplies,Paper,"Env ""A"", big",7,3,0.1,-1',
    ],
    "Returns.csv": ["Returned,Order ID", "Yes,CA-1", "yes,CA-1", "Yes,CA-1", "No,CA-2"],
    "People.csv": ["Person,Region", "P East,East", "P South,South"],
}


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("raw"), FILES)


@pytest.fixture(scope="module")
def built(spark, raw_dir):
    return run_medallion(spark, raw_dir)


def statuses(run):
    return [(outcome.status, outcome.attempts) for outcome in run.outcomes]


def stage(name, failures=0, error=OSError):
    """Create a stage that writes table `name`, then raises on its first `failures` attempts."""
    attempts = []

    def build(txn):
        attempts.append(name)
        txn.overwrite(name, txn.spark.range(1))
        if len(attempts) <= failures:
            raise error("storage is away")

    return Stage(name, (name,), build)


def test_silver_preserves_quotes_and_leading_zeros(built):
    assert values(built.read(SILVER_TABLE), "row_id", "postal_code", "product_name")[
        1::2
    ] == [
        (2, "05408", 'Label, 8 1/2" x 11"'),
        (4, "75001", 'Env "A", big'),
    ]


def test_failed_stage_is_retried_after_delay(warehouse, monkeypatch):
    delays = []
    monkeypatch.setattr("tallyhouse.plans.runner.sleep", delays.append)
    run = run_stages(warehouse, [stage("a", failures=2), stage("b")])
    assert statuses(run) == [("succeeded", 3), ("succeeded", 1)]
    assert delays == [30, 30]


def test_failed_stage_commits_no_partial_output_and_run_resumes(spark, warehouse):
    stages = [stage("a"), stage("b", failures=4), stage("c")]
    failed_run = run_stages(warehouse, stages, NO_WAIT_RETRY_POLICY)
    assert statuses(failed_run) == [("succeeded", 1), ("failed", 4), ("blocked", 0)]
    assert warehouse.tables() == ["a"]
    with pytest.raises(RunFailedError, match="storage is away"):
        failed_run.raise_for_failure()

    reopened = Warehouse(spark, warehouse.folder.path)
    assert get_last_run(reopened) == failed_run
    assert (
        statuses(run_stages(reopened, stages))
        == [("reused", 0)] + [("succeeded", 1)] * 2
    )
    assert statuses(run_stages(reopened, stages)) == [("succeeded", 1)] * 3


@pytest.mark.parametrize(
    "resume, first_stage", [(True, ("reused", 0)), (False, ("succeeded", 1))]
)
def test_interrupted_run_resumes_or_restarts(warehouse, resume, first_stage):
    stages = [stage("a"), stage("b", failures=1, error=SystemExit)]
    with pytest.raises(SystemExit):
        run_stages(warehouse, stages)
    assert statuses(run_stages(warehouse, stages, resume=resume)) == [
        first_stage,
        ("succeeded", 1),
    ]


def test_running_upstream_stage_invalidates_downstream_stages(warehouse):
    stages = [stage("a"), stage("b"), stage("c", failures=1)]
    run_stages(warehouse, stages[1:], RetryPolicy(retries=0))
    assert statuses(run_stages(warehouse, stages)) == [("succeeded", 1)] * 3


@pytest.mark.parametrize(
    "dawdle",
    [
        lambda spark: spark.range(10**13).selectExpr("max(hash(id))").first(),
        lambda _: time.sleep(2),
    ],
    ids=["in a Spark job", "between jobs"],
)
def test_timed_out_attempt_is_not_committed(warehouse, dawdle):
    def build(txn):
        txn.overwrite("slow", txn.spark.range(1))
        dawdle(txn.spark)

    policy = RetryPolicy(retries=0, time_limit=timedelta(seconds=1))
    (outcome,) = run_stages(
        warehouse, [Stage("slow", ("slow",), build)], policy
    ).outcomes
    assert "StageTimeoutError" in outcome.error
    assert warehouse.tables() == []


def test_medallion_restart_resumes_from_failed_stage(spark, awkward_source):
    def count_reference_rows(*job_names):
        return sum(
            run_reference_query(awkward_source, job_name).num_rows
            for job_name in job_names
        )

    bronze_row_count = count_reference_rows(
        "bronze_orders", "bronze_returns", "bronze_people"
    )
    assert values(jobs.medallion_restart(spark, awkward_source)) == [
        (1, "bronze", "succeeded", 1, bronze_row_count),
        (1, "gold", "blocked", 0, 0),
        (1, "silver", "failed", 4, 0),
        (2, "bronze", "reused", 0, bronze_row_count),
        (2, "gold", "succeeded", 1, count_reference_rows("medallion_full_run")),
        (2, "silver", "succeeded", 1, count_reference_rows("bronze_orders")),
    ]


def run_incremental_loads(command, tmp_path):
    """Run the CLI command after each batch of input files. Return the raw and warehouse paths."""
    header, *orders = FILES["Orders.csv"]
    first_batch = {
        "orders/1.csv": [header, orders[0], orders[2]],
        "People.csv": FILES["People.csv"],
    }
    first_batch["returns/1.csv"] = FILES["Returns.csv"][:1]
    second_batch = {
        "orders/2.csv": [header, orders[1], orders[3]],
        "returns/2.csv": FILES["Returns.csv"],
    }
    warehouse_path = str(tmp_path / "warehouse")
    for batch in (first_batch, second_batch, {}):
        raw_path = write_files(tmp_path / "raw", batch)
        assert main([command, raw_path, warehouse_path]) == 0
    return raw_path, warehouse_path


@pytest.mark.parametrize(
    "name, doubtful",
    [
        ("People.csv", "Q East,East"),
        ("Orders.csv", f"5,CA-4,{_ANN_ORDER_FIELDS},P1,A,B,Plain,$5,1,0,1"),
    ],
)
def test_strict_mode_fails_before_silver_on_invalid_data(
    spark, warehouse, tmp_path, name, doubtful
):
    raw_path = write_files(tmp_path / "raw", FILES | {name: [*FILES[name], doubtful]})
    with pytest.raises(RunFailedError, match="DataQualityError"):
        run_medallion(
            spark, raw_path, warehouse.folder.path, RetryPolicy(retries=0), strict=True
        )
    assert SILVER_TABLE not in warehouse.tables()
