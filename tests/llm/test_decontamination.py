from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import decontamination
from tallyhouse.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    remove_spans,
    with_contamination,
)
from tallyhouse.sources.scratch import materialize
from tests.llm.support import collect_ordered_by_id, make_documents_df, make_df
from tests.support import get_executed_plan, values


def words(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


@pytest.mark.parametrize(
    "rule", [ContaminationRule(), ContaminationRule(max_broadcast_windows=4)]
)
def test_reports_hits_items_and_spans_regardless_of_pass_count(spark, rule):
    items = [
        (10, words(0, 20)),
        (9, words(5, 18)),
        (7, "Tiny item"),
        (8, None),
        (None, "unnamed"),
    ]
    texts = [
        words(0, 12),
        f"x {words(0, 14).upper().replace(' ', '_-')} x TINY, item!",
        words(0, 25),
        "tiny",
        "unnamed",
        None,
    ]
    result_df = with_contamination(
        make_documents_df(spark, texts), make_df(spark, "benchmark", items), rule
    )
    assert values(
        result_df, "doc_id", "n_words", "n_hit", "items", "spans", "contaminated"
    ) == [
        (0, 12, 0, [], [], False),
        (1, 18, 16, ["10", "7"], [(1, 15), (16, 18)], True),
        (2, 25, 20, ["10", "9"], [(0, 20)], True),
        (3, 1, 0, [], [], False),
        (4, 1, 1, [], [(0, 1)], True),
        (5, 0, 0, [], [], False),
    ]


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    documents_df = make_documents_df(spark, [words(0, 260), words(0, 261), "", None])
    clean_df = drop_contaminated(
        documents_df, make_df(spark, "benchmark", [(1, words(0, 13))])
    )
    assert values(clean_df) == values(documents_df)[1:]


def test_remove_spans_preserves_surrounding_text(spark):
    texts = [
        "  Keep;\nRED fox, Élan! red-fox",
        "(red fox) stays",
        "red fox",
        " clean  text ",
        None,
    ]
    benchmark_df = make_df(spark, "benchmark", [(1, "red fox")])
    result_df = with_contamination(make_documents_df(spark, texts), benchmark_df)
    assert collect_ordered_by_id(remove_spans(result_df), "text") == [
        "  Keep;\nÉlan! ",
        "(stays",
        "",
        *texts[3:],
    ]


def spans_by_brute_force(tokens, items, ngram_size):
    ngrams = [
        item[i : i + ngram_size]
        for item in items
        for i in range(max(len(item) - ngram_size, 0) + 1)
    ]
    hit_positions = set()
    for start in range(len(tokens)):
        for ngram in ngrams:
            if tokens[start : start + len(ngram)] == ngram:
                hit_positions.update(range(start, start + len(ngram)))
    next_positions = {position + 1 for position in hit_positions}
    return list(
        zip(
            sorted(hit_positions - next_positions),
            sorted(next_positions - hit_positions),
        )
    )


@pytest.mark.parametrize("hardship", ["none", "nothing is small", "all hashes collide"])
def test_nested_and_adjacent_spans_match_brute_force(
    spark, settings, monkeypatch, hardship
):
    if hardship == "nothing is small":
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        monkeypatch.setattr(decontamination, "broadcast_if_small", materialize)
    elif hardship == "all hashes collide":
        monkeypatch.setattr(F, "xxhash64", lambda *columns: F.hash(*columns) % 1)
    items = [Random(-size).choices("abcd", k=size) for size in (1, 2, 3, 9, 14)]
    token_lists = [Random(size).choices("abcd", k=size) for size in range(60)]
    benchmark_df = make_df(spark, "benchmark", enumerate(map(" ".join, items)))
    result_df = with_contamination(
        make_documents_df(spark, map(" ".join, token_lists)),
        benchmark_df,
        ContaminationRule(4),
    )

    expected = [spans_by_brute_force(tokens, items, 4) for tokens in token_lists]
    assert collect_ordered_by_id(result_df, "spans") == expected
    assert collect_ordered_by_id(result_df, "n_hit") == [
        sum(end - start for start, end in spans) for spans in expected
    ]


def test_long_fully_contaminated_text_yields_single_span(spark):
    benchmark_df = make_df(spark, "benchmark", [(1, "la " * 13)])
    result_df = with_contamination(
        make_documents_df(spark, ["la " * 300_000]), benchmark_df
    )
    assert values(result_df, "n_hit", "spans") == [(300_000, [(0, 300_000)])]
    assert drop_contaminated(
        make_documents_df(spark, ["la " * 300_000]), benchmark_df
    ).isEmpty()


def test_removing_few_spans_does_not_shuffle_documents(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    benchmark_df = make_df(spark, "benchmark", [(1, "red fox")])
    result_df = with_contamination(
        make_documents_df(spark, ["a red fox", "clean"]), benchmark_df
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(remove_spans(result_df))
