from collections import Counter
from random import Random

from pyspark.sql.functions import lit

from tallyhouse.llm.boilerplate import (
    BoilerplateThresholds,
    drop_boilerplate,
    with_boilerplate_removed,
)
from tallyhouse.llm.text_rules import with_text_rules
from tests.llm.support import (
    collect_ordered_by_id,
    make_documents_df,
    generate_text,
    make_df,
)
from tests.support import values


def test_text_metrics_match_expected_values(spark):
    metrics_df = with_text_rules(
        make_documents_df(spark, ["a b c\n\na b c\n \n \n#😀 <x>\nA b c", None])
    )
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words".split()
    assert values(metrics_df, *columns) == [(0, 11, 14, 3, 1, 6), (1, 0, 0, 0, 0, 0)]


def test_repeated_words_match_brute_force(spark):
    texts = [Random(size).choices("abc", k=size) for size in range(40)]

    def count_repeated_words(words):
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        return len(
            {
                start + i
                for start, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for i in range(3)
            }
        )

    metrics_df = with_text_rules(make_documents_df(spark, map(" ".join, texts)))
    assert collect_ordered_by_id(metrics_df, "n_repeat_words") == list(
        map(count_repeated_words, texts)
    )


def test_texts_fail_under_fifty_words_or_over_half_repeated(spark):
    def make_text(n_distinct, n_repeated):
        return " ".join([*map(str, range(n_distinct)), *["x"] * n_repeated])

    metrics_df = with_text_rules(
        make_documents_df(
            spark,
            [make_text(49, 0), make_text(50, 0), make_text(25, 25), make_text(25, 26)],
        )
    )
    assert collect_ordered_by_id(metrics_df, "base_failed") == [
        True,
        False,
        False,
        True,
    ]


def test_removes_lines_repeated_within_host(spark):
    rows = [
        (0, "Page 1 of 9\nfirst story\n\n---\npage 2 of 9", None, "a"),
        (1, "a second and much longer story\n---\n PAGE 7 OF 9!", None, "a"),
        (2, "page of\n---", None, "a"),
        (3, "Page 1 of 9", None, "b"),
        (4, None, None, "b"),
        *[(doc_id, "no host", None, None) for doc_id in (5, 6, 7)],
    ]
    thresholds = BoilerplateThresholds(tolerated=2, min_chars=1)
    cleaned_df = with_boilerplate_removed(make_df(spark, "documents", rows), thresholds)
    assert values(
        cleaned_df, "doc_id", "clean_text", "n_removed_lines", "depleted"
    ) == [
        (0, "first story\n\n---", 2, True),
        (1, "a second and much longer story\n---", 1, False),
        (2, "---", 1, True),
        (3, "Page 1 of 9", 0, False),
        (4, "", 0, True),
        *[(doc_id, "", 1, True) for doc_id in (5, 6, 7)],
    ]
    assert cleaned_df.filter("n_kept_chars != length(clean_text)").isEmpty()


def test_document_frequency_ignores_duplicate_lines_and_rows(spark):
    rows = [(1, "menu\nmenu\nmenu", None, "a")] * 4 + [(2, "menu", None, "a")]
    cleaned_df = with_boilerplate_removed(
        make_df(spark, "documents", rows), BoilerplateThresholds(tolerated=2)
    )
    assert values(cleaned_df, "n_removed_lines") == [0] * 5


def test_applies_lower_of_count_and_share_thresholds(spark):
    texts = [
        generate_text(i, 9) + "\nten" * (i < 10) + "\neleven" * (i < 11)
        for i in range(100)
    ]
    documents_df = make_documents_df(spark, texts)
    for thresholds in (
        BoilerplateThresholds(10, max_share=0.5),
        BoilerplateThresholds(50, max_share=0.1),
    ):
        cleaned_df = with_boilerplate_removed(documents_df, thresholds)
        assert collect_ordered_by_id(cleaned_df, "clean_text") == [
            text.replace("\neleven", "") for text in texts
        ]


def test_drop_boilerplate_cleans_text_and_preserves_other_columns(spark):
    texts = ["menu\nthe first story", "the second story\nmenu", "menu", None]
    conflicting_columns = {
        name: lit("mine") for name in ("row", "depleted", "clean_text")
    }
    documents_df = make_documents_df(spark, texts).withColumns(conflicting_columns)
    cleaned_df = drop_boilerplate(
        documents_df, BoilerplateThresholds(tolerated=2, min_chars=1)
    )
    assert cleaned_df.dtypes == documents_df.dtypes
    assert values(cleaned_df, "doc_id", "text", *conflicting_columns) == [
        (0, "the first story", "mine", "mine", "mine"),
        (1, "the second story", "mine", "mine", "mine"),
    ]
