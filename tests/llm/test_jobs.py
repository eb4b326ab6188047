"""Test jobs against their reference SQL queries, and every operator on edge-case inputs."""

import re
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from tallyhouse.llm import jobs
from tallyhouse.llm.boilerplate import with_boilerplate_removed
from tallyhouse.llm.context_mixing import fit_context_mixer, with_mixer_scores
from tallyhouse.llm.decontamination import remove_spans, with_contamination
from tallyhouse.llm.html_text import with_visible_text
from tallyhouse.llm.language import fit_language_classifier, with_language
from tallyhouse.llm.packing import assign_sequences
from tallyhouse.llm.quality import fit_quality, with_quality
from tallyhouse.llm.sharding import stored_size_bytes, assign_shards
from tallyhouse.llm.text_rules import with_text_rules
from tallyhouse.llm.toxicity import fit_toxicity, with_toxicity
from tallyhouse.llm.unigrams import count_tokens, unigram_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_reference_query,
    make_labels_df,
    generate_text,
    make_df,
)
from tests.support import assert_same_table, get_executed_plan

EXPECTED_SCHEMAS = {
    jobs.language_model_scores: """doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint,
        train_tokens bigint, base_score double, score double, bits_per_byte double""",
    jobs.toxicity_grades: """doc_id bigint, severity double, toxic boolean,
        grade_probabilities array<double>""",
    jobs.packed_sequences: """doc_id bigint, piece int, start bigint, length bigint,
        ids_crc32 bigint, sequence_id bigint, offset bigint""",
    jobs.predicted_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    jobs.page_texts: "page_id bigint, url string, title string, text string",
    jobs.simhash_groups: "doc_id bigint, fingerprint string, component_id bigint",
    jobs.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
}
REFERENCE_QUERY_NAMES = {
    jobs.quality_rule_verdicts: "quality_rule_verdicts",
    jobs.balanced_shards: "shard_placement",
    jobs.benchmark_overlap: "benchmark_overlap",
}
CONFLICTING_COLUMN_NAMES = (
    """id label rank count document found first words window start line host position
    row part _document _found _row _words _lookup__document __rank""".split()
)


@pytest.mark.parametrize("source", ["medium_source", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("job", REFERENCE_QUERY_NAMES)
def test_job_matches_reference_query(spark, request, job, source):
    source_dir = request.getfixturevalue(source)
    assert_same_table(
        job(spark, source_dir).toArrow(),
        run_reference_query(source_dir, REFERENCE_QUERY_NAMES[job]),
    )


@pytest.mark.parametrize("source", ["small_source", "odd_corpus"])
def test_base_scores_match_reference_query(spark, request, source):
    source_dir = request.getfixturevalue(source)
    scores = jobs.language_model_scores(spark, source_dir).toArrow()
    expected = run_reference_query(source_dir, "unigram_base_scores")
    assert_same_table(scores.select(expected.column_names), expected)
    assert all(-1e9 < score < 0 for score in scores["score"].to_pylist())


@pytest.mark.parametrize("job", EXPECTED_SCHEMAS)
def test_empty_input_returns_empty_result_with_expected_schema(
    spark, empty_corpus, job
):
    result_df = job(spark, empty_corpus)
    assert result_df.dtypes == [
        tuple(column.split()) for column in EXPECTED_SCHEMAS[job].split(",")
    ]
    assert result_df.collect() == []


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of each intermediate DataFrame written to Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return plans


@pytest.mark.parametrize("job", [jobs.quality_rule_verdicts, jobs.benchmark_overlap])
def test_native_jobs_avoid_python_udfs_and_text_shuffles(
    spark, small_source, settings, stored_plans, job
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = "\n".join([get_executed_plan(job(spark, small_source)), *stored_plans])
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    assert shuffle_inputs and not any(
        re.search(r"(\[|, )text#\d+[,\]]", node) for node in shuffle_inputs
    )


def make_sample_labels(rows):
    return make_labels_df(rows.sparkSession, [0, 1, None, 1, 0, 1])


def decontaminated(rows):
    benchmark_df = make_df(
        rows.sparkSession, "benchmark", [(1, "a a"), (2, generate_text("long", 40))]
    )
    return remove_spans(with_contamination(rows, benchmark_df))


OPERATORS = {
    "bits_per_byte": lambda rows: with_mixer_scores(
        rows, fit_context_mixer(rows, n_counters=999)
    ),
    "base_score": lambda rows: unigram_scores(rows, count_tokens(rows), max_common=4),
    "severity": lambda rows: with_toxicity(
        rows, fit_toxicity(rows, make_sample_labels(rows))
    ),
    "n_repeat_words": with_text_rules,
    "clean_text": with_boilerplate_removed,
    "shard": lambda rows: assign_shards(
        rows.withColumn("size", stored_size_bytes()), 4
    ),
    "offset": lambda rows: assign_sequences(
        rows.withColumn("length", lit(3)), 8, order_by=()
    ),
    "lang_pred": lambda rows: with_language(rows, fit_language_classifier(rows)),
    "text": lambda rows: with_visible_text(rows, "text"),
    "predicted": lambda rows: with_quality(
        rows, fit_quality(rows, make_sample_labels(rows))
    ),
    "n_hit": decontaminated,
}


@pytest.mark.parametrize("added", OPERATORS)
def test_operators_preserve_null_long_and_duplicate_rows_and_conflicting_columns(
    spark, added
):
    rows = [(doc_id, text, "xx", "host") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    long_text = generate_text("long", 60_000).replace(". ", "\nmenu\n") + " a" * 60_000
    rows += [
        *rows[:5],
        (None, None),
        (None, "menu"),
        (3, "menu"),
        (4, "Menu"),
        (5, long_text),
    ]
    extra_columns = {name: lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    documents_df = make_df(spark, "documents", rows).withColumns(extra_columns)
    if added != "text":
        documents_df = documents_df.withColumn(added.upper(), lit(None).cast("date"))

    result = OPERATORS[added](documents_df).toArrow()
    assert result.num_rows == len(rows)
    assert result[added].null_count == 0 and added.upper() not in result.column_names
    assert all(result[name].unique().to_pylist() == ["mine"] for name in extra_columns)
    assert {name for name in result.column_names if name.startswith("_")} <= set(
        extra_columns
    )


def test_jobs_run_without_library_installed_on_executors(
    odd_corpus, tmp_path, monkeypatch
):
    script = f"""
import sys
sys.path.insert(0, {str(Path(jobs.__file__).parents[2])!r})
from tallyhouse.llm import jobs
from tallyhouse.session import get_session
spark = get_session({{"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2"}})
for job in (jobs.page_texts, jobs.quality_scores):
    assert job(spark, {odd_corpus!r}).collect()
"""
    monkeypatch.delenv("PYTHONPATH", raising=False)
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, check=True, timeout=300
    )
