"""Test that task retries, such as those after executor loss, do not change results."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

from pyspark import TaskContext

from tallyhouse.llm.jobs import read_table
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.session import get_session, map_concurrently
from tests.llm.test_jobs import OPERATORS
from tests.support import assert_same_table


def fail_first_task_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after its last batch."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    return df.mapInArrow(inject_failure, df.schema)


def compare_with_retries(source_dir, shared_dir):
    spark = get_session(
        {
            "spark.master": "local[*,2]",
            "spark.checkpoint.dir": shared_dir,
            "spark.driver.memory": "2g",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        }
    )
    documents_df = read_table(spark, source_dir, "documents")

    def assert_same_result_after_retry(operator):
        retried_result = operator(fail_first_task_attempt(documents_df)).toArrow()
        assert_same_table(retried_result, operator(documents_df).toArrow())

    with spark:
        map_concurrently(
            spark,
            assert_same_result_after_retry,
            [drop_near_duplicates, *OPERATORS.values()],
        )


def test_operators_are_deterministic_under_task_retries(odd_corpus, tmp_path):
    # Enabling task retries requires a dedicated SparkSession, which needs a separate process.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        pool.submit(compare_with_retries, odd_corpus, str(tmp_path)).result()
