"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `docs` is the previous stage's output and `sf_dir` is
the source directory containing `labels` and `benchmark`. The four filter stages return retained
rows unchanged, with all columns. Null text is treated as empty, duplicate rows are retained until
near-duplicate removal, and empty input produces empty output.

When run as a script, writes the filtered documents and their token sequences to a new directory.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.jobs import (
    N_SHARDS,
    read_table,
    build_sequence_layout,
    build_training_sequences,
)
from tallyhouse.llm.quality import drop_low_quality, fit_quality
from tallyhouse.llm.sharding import write_shards
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.toxicity import drop_toxic, fit_toxicity
from tallyhouse.session import get_session
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.scratch import materialize, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose expected grade is toxic. Keep all if there are no labels."""
    labels = read_table(spark, sf_dir, "labels", "doc_id", "toxic")
    return drop_toxic(docs, fit_toxicity(docs, labels))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents more likely to be low quality than not. Keep all if there are no labels."""
    labels = read_table(spark, sf_dir, "labels", "doc_id", "quality")
    return drop_low_quality(docs, fit_quality(docs, labels))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping the lowest document ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps benchmark passages."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark", "item_id", "text")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk a sequence and a position within it."""
    return build_sequence_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_classifier", remove_low_quality),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to shared storage."""
    *_, layout = _run_stages(spark, sf_dir, STAGES).values()
    return layout


def export(
    spark: SparkSession, sf_dir: str, output_dir: str, n_shards: int = N_SHARDS
) -> dict[str, int]:
    """Write the filtered `documents` and their packed sequence `shards` to a new directory.

    Returns the document counts for the source and after each filter stage.
    """
    output = Folder(spark, output_dir)
    if output.has(""):
        raise FileExistsError(output_dir)
    with scratch_scope(spark):
        results = _run_stages(spark, sf_dir, STAGES[:-1])
        *_, filtered_docs = results.values()
        filtered_docs.write.parquet(output.path_of("documents.parquet"))
        counts = {name: docs.count() for name, docs in results.items()}
    with scratch_scope(spark):
        sequences = build_training_sequences(
            read_table(spark, output_dir, "documents"), n_shards
        )
        write_shards(sequences, output.path_of("shards"))
    return counts


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it for training."
    )
    parser.add_argument(
        "source", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a new folder for the kept documents and the shards"
    )
    parser.add_argument(
        "--shards", type=int, default=N_SHARDS, help="how many shards to write"
    )
    args = parser.parse_args(argv)
    counts = export(get_session(), args.source, args.output, args.shards)
    for name, n_documents in counts.items():
        print(f"{name:<28}{n_documents:>16,}")


def _run_stages(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Callable]]
) -> dict[str, DataFrame]:
    """Return the source documents and each stage's materialized output, keyed by stage name."""
    docs = read_table(spark, sf_dir, "documents")
    results = {"source": docs}
    for name, stage in stages:
        results[name] = docs = materialize(stage(spark, docs, sf_dir))
    return results


if __name__ == "__main__":
    main()
