"""Helpers for building small synthetic test corpora."""

import os
import random
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.definitions import build_sql_definition

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO\tthree",
    "ÉCOLE école İstanbul ΟΔΟΣ.a Kelvin",
    "no break em\x1cfile\x85next",
    "東京 😀😀 é \x00 nul",
    "12345 !!! ### $%&|<>*",
    "same\nsame\n\n\n \n \nsame \nSame\r\nsame",
    "a a a a a a a a a a a a a a a a a a a a",
    "a b c x a b c y a b a b a b",
    "it's <|endoftext|> <|ENDOFTEXT|> o'clock's' 3.14",
]


def generate_text(
    seed, n_words=80, syllables=("ka", "lo", "mi", "ren", "tu", "sa", "pe", "dor", "a")
):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def make_arrow_table(name, rows):
    """Build an Arrow table from tuples, filling omitted trailing columns with nulls."""
    schema = pa.schema(SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_documents_df(spark, texts):
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, "documents", enumerate(texts))


def make_labels_df(spark, labels):
    return make_df(spark, "labels", enumerate(labels)).select("doc_id", "quality")


def collect_ordered_by_id(df, column):
    """Collect a column's values, ordered by `doc_id`."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def write_corpus(output_dir, **tables):
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def run_reference_query(source_dir, name):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for table in SCHEMAS:
            connection.read_parquet(f"{source_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(build_sql_definition(name)))


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
