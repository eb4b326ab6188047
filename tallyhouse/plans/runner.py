"""Run pipeline stages sequentially, with retries, timeouts and resumption of incomplete runs."""

import logging
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import timedelta
from itertools import takewhile
from time import sleep

from pyspark.sql import SparkSession

from tallyhouse.errors import RunFailedError, StageTimeoutError
from tallyhouse.sources.journal import Journal
from tallyhouse.sources.warehouse import Draft, Warehouse

SUCCEEDED = "succeeded"
REUSED = "reused"
FAILED = "failed"
BLOCKED = "blocked"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage. `build` writes its `tables` to a draft, which is published on success.

    `inputs` identifies the stage's dependencies other than its upstream stages.
    """

    name: str
    tables: tuple[str, ...]
    build: Callable[[Draft], None]
    inputs: str = ""


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries, the delay before each retry, and the timeout per attempt."""

    retries: int = 3
    wait: timedelta = timedelta(seconds=30)
    time_limit: timedelta = timedelta(hours=2)


@dataclass(frozen=True)
class StageOutcome:
    stage: str
    status: str
    attempts: int = 0
    error: str | None = None
    inputs: str = ""

    @property
    def is_done(self) -> bool:
        return self.status in (SUCCEEDED, REUSED)


@dataclass(frozen=True)
class PipelineRun:
    """The state of a run, numbered from 1. Stages that have not run yet are marked as blocked."""

    number: int
    outcomes: list[StageOutcome]

    def raise_for_failure(self) -> None:
        for outcome in self.outcomes:
            if outcome.status == FAILED:
                raise RunFailedError(
                    f"stage {outcome.stage} failed {outcome.attempts} times: {outcome.error}"
                )


def run_stages(
    warehouse: Warehouse,
    stages: Sequence[Stage],
    policy: RetryPolicy = RetryPolicy(),
    *,
    resume: bool = True,
) -> PipelineRun:
    """Run the stages in order, stopping at the first one that exhausts its retries.

    Each outcome is recorded in the warehouse as soon as it is known. If `resume` is set and the
    previous run is incomplete, its completed stages are reused as long as their inputs are
    unchanged. After a complete run, all stages run again.
    """
    journal = _journal(warehouse)
    last_run = get_last_run(warehouse)
    completed = {
        outcome.stage: outcome.inputs
        for outcome in last_run.outcomes
        if outcome.is_done
    }
    is_resumed = resume and len(completed) < len(last_run.outcomes)
    # Rerunning a stage invalidates all downstream stages, even those that completed before.
    reused = list(
        takewhile(lambda s: is_resumed and completed.get(s.name) == s.inputs, stages)
    )
    run = PipelineRun(
        last_run.number + 1,
        [
            StageOutcome(s.name, REUSED if s in reused else BLOCKED, inputs=s.inputs)
            for s in stages
        ],
    )
    journal.write(len(journal), asdict(run))
    for index, stage in enumerate(stages):
        if stage in reused:
            continue
        run.outcomes[index] = _run_stage(warehouse, stage, policy)
        journal.write(len(journal), asdict(run))
        if not run.outcomes[index].is_done:
            break
    return run


def get_last_run(warehouse: Warehouse) -> PipelineRun:
    """Return the last recorded state of the latest run, or an empty run 0 if there is none."""
    journal = _journal(warehouse)
    if len(journal) == 0:
        return PipelineRun(0, [])
    record = journal.read(len(journal) - 1)
    return PipelineRun(
        record["number"], [StageOutcome(**outcome) for outcome in record["outcomes"]]
    )


def _journal(warehouse: Warehouse) -> Journal:
    return Journal(warehouse.spark, warehouse.folder.path_of("_runs"))


def _run_stage(warehouse: Warehouse, stage: Stage, policy: RetryPolicy) -> StageOutcome:
    attempt = 1
    while True:
        try:
            with warehouse.publishing() as draft, _time_limit(
                warehouse.spark, policy.time_limit
            ):
                stage.build(draft)
            return StageOutcome(stage.name, SUCCEEDED, attempt, inputs=stage.inputs)
        except Exception as error:
            log.warning("attempt %d at stage %s failed: %s", attempt, stage.name, error)
            if attempt > policy.retries:
                return StageOutcome(
                    stage.name, FAILED, attempt, f"{type(error).__name__}: {error}"
                )
        sleep(policy.wait.total_seconds())
        attempt += 1


@contextmanager
def _time_limit(spark: SparkSession, limit: timedelta) -> Iterator[None]:
    """Cancel the block's Spark jobs after `limit`, and raise even if the block then completes."""
    sc = spark.sparkContext
    job_tag = f"tallyhouse-attempt-{uuid.uuid4().hex}"
    finished = threading.Event()
    timed_out = threading.Event()

    def cancel_on_timeout() -> None:
        wait_seconds = limit.total_seconds()
        # Cancellation only affects running jobs, so repeat it to catch jobs submitted later.
        while not finished.wait(wait_seconds):
            timed_out.set()
            sc.cancelJobsWithTag(job_tag)
            wait_seconds = 1

    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    sc.addJobTag(job_tag)
    try:
        yield
    finally:
        finished.set()
        sc.removeJobTag(job_tag)
        if timed_out.is_set():
            raise StageTimeoutError(f"the attempt took longer than {limit}")
