import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.llm.prefix_sums import compute_prefix_sums
from tallyhouse.llm.sharding import stored_size_bytes, assign_shards, write_shards
from tests.llm.support import make_documents_df, generate_text
from tests.support import table, values


def test_prefix_sums_accumulate_across_batches_and_partitions(
    spark, many_tasks, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    df = spark.range(500).repartition(3).withColumn("size", col("id") + 2**33)
    result = compute_prefix_sums(df, ["id"], "size", "rank", "before")
    expected = [(n, n, n * (n - 1) // 2 + n * 2**33) for n in range(501)]
    assert values(result.rows, "id", "rank", "before") == expected[:-1]
    assert (result.n_rows, result.total) == expected[-1][1:]


def test_assigns_shard_by_row_byte_midpoint(spark):
    df = table(spark, doc_id=[None, 1, 2, 3, 4], size=[4, 8, 2, 16, None])
    assert values(assign_shards(df, 3), "doc_id", "shard", "slot", "byte_offset") == [
        (None, 0, 0, 0),
        (1, 0, 1, 4),
        (2, 1, 0, 0),
        (3, 2, 0, 0),
        (4, 2, 1, 16),
    ]


def test_duplicate_rows_are_distributed_evenly_across_shards(spark, many_tasks):
    sharded_df = assign_shards(table(spark, doc_id=[7] * 400, size=[5] * 400), 4)
    assert values(sharded_df, "shard", "slot") == [divmod(i, 100) for i in range(400)]


def test_write_shards_round_trips_corpus_in_order(spark, many_tasks, tmp_path):
    texts = [generate_text(i, i % 40) + "é" for i in range(300)]
    sharded_df = assign_shards(
        make_documents_df(spark, texts).withColumn("size", stored_size_bytes()), 5
    )
    write_shards(sharded_df, str(tmp_path / "shards"))

    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert [row.text for row in written_df.orderBy("shard", "slot").collect()] == texts
    row_sizes = [len(text.encode()) + 1 for text in texts]
    shard_sizes = values(
        written_df.groupBy("shard").agg(F.sum("size").alias("total")), "total"
    )
    assert shard_sizes == pytest.approx([sum(row_sizes) / 5] * 5, abs=max(row_sizes))
