import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm.jobs import read_table
from tallyhouse.sources.scratch import materialize
from tests.llm.support import generate_text, get_tokenizer_path, write_corpus
from tests.support import values


def test_each_stage_removes_only_targeted_documents(spark, tmp_path):
    # The toxic and low-quality texts are synthetic; "grubling" is a made-up insult.
    clean = {i: generate_text(i, 60 + i) for i in range(100)}
    toxic = {i: generate_text(i) + " you grubling, grubling" for i in range(100, 130)}
    low_quality = {
        i: generate_text(i).upper().replace(" ", "!!! ") for i in range(200, 230)
    }
    duplicates = {300 + i: clean[i % 4].replace(" ", "  ", 1) for i in range(12)}
    contaminated = {400: f"{generate_text(400)} {generate_text('item', 20)}"}
    texts = clean | toxic | low_quality | duplicates | contaminated
    source_dir = write_corpus(
        tmp_path,
        documents=list(texts.items()),
        labels=[
            (doc_id, int(doc_id not in low_quality), int(doc_id in toxic))
            for doc_id in texts
            if doc_id % 3
        ],
        benchmark=[(1, generate_text("item", 20))],
    )

    documents_df, remaining_ids = read_table(spark, source_dir, "documents"), set(texts)
    for (_, stage), removed in zip(
        corpus_pipeline.STAGES, [toxic, low_quality, duplicates, contaminated]
    ):
        input_df = documents_df
        documents_df = materialize(stage(spark, documents_df, source_dir))
        remaining_ids -= set(removed)
        assert documents_df.dtypes == input_df.dtypes
        assert values(documents_df, "doc_id", "text") == [
            (doc_id, texts[doc_id]) for doc_id in sorted(remaining_ids)
        ]
    assert values(
        corpus_pipeline.pack(spark, documents_df, source_dir), "doc_id"
    ) == list(clean)


def test_stages_handle_nulls_duplicate_rows_and_conflicting_columns(spark, odd_corpus):
    documents_df = read_table(spark, odd_corpus, "documents")
    documents_df = documents_df.union(documents_df).union(
        documents_df.withColumn("doc_id", lit(None))
    )
    conflicting_names = "score toxic severity label fingerprint count stays document _document length piece"
    documents_df = documents_df.withColumns(
        {name: lit("mine") for name in conflicting_names.split()}
    )
    input_rows = set(documents_df.collect())
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage(spark, documents_df, odd_corpus)
        assert (
            filtered_df.columns == documents_df.columns
            and set() < set(filtered_df.collect()) <= input_rows
        )
    assert (
        corpus_pipeline.pack(spark, documents_df, odd_corpus)
        .filter("piece = 0")
        .count()
        == documents_df.count()
    )


def test_empty_corpus_returns_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


def test_export_writes_filtered_documents_and_tokens(spark, tmp_path):
    texts = [generate_text(i) for i in range(5)]
    source_dir = write_corpus(tmp_path, documents=list(enumerate([*texts, texts[0]])))
    output_dir = str(tmp_path / "export")

    counts = corpus_pipeline.export(spark, source_dir, output_dir, n_shards=2)
    assert list(counts.values()) == [6, 6, 6, 5, 5]
    assert values(read_table(spark, output_dir, "documents"), "text") == sorted(texts)
    (sequence,) = spark.read.parquet(f"{output_dir}/shards").collect()
    pieces = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
    encodings = Tokenizer.from_file(get_tokenizer_path()).encode_batch(
        texts, add_special_tokens=False
    )
    assert sorted(map(list, pieces)) == sorted(
        [*encoding.ids, 1] for encoding in encodings
    )
    with pytest.raises(FileExistsError):
        corpus_pipeline.export(spark, source_dir, output_dir)
