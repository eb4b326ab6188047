import gzip

import pytest

from tallyhouse.bronze.feeds import PEOPLE, RETURNS
from tallyhouse.bronze.inference import infer_column_types
from tallyhouse.bronze.ingest import (
    count_lines_by_file,
    load_bronze,
    read_quarantined_records,
)
from tallyhouse.sources.csv_lines import unpack_archive
from tests.support import table, values, write_files


def load(warehouse, raw_dir, feed=RETURNS):
    with warehouse.publishing() as txn:
        load_bronze(txn, str(raw_dir), [feed])
    return warehouse.read(feed.table)


def test_every_line_is_loaded_rejected_or_skipped(warehouse, tmp_path):
    # The malformed lines are synthetic.
    valid_lines = ["Order-ID,Note,RETURNED", '007,"a,""b""",Yes', '"",x, no']
    malformed_lines = ['"1"x,,Yes', '"1,,Yes', "1,Yes", "1,,Yes,"]
    raw_dir = write_files(
        tmp_path / "raw",
        {
            "returns/a b+c.csv": [
                *valid_lines,
                "",
                "  ",
                valid_lines[0],
                *malformed_lines,
            ],
            "returns/2024/twice.csv": ["Returned,Order ID,order_id", "Yes,1,1"],
        },
    )
    bronze_df = load(warehouse, raw_dir)

    assert values(bronze_df, "order_id", "returned") == [(None, " no"), ("007", "Yes")]
    assert values(count_lines_by_file(warehouse, RETURNS)) == [
        ("returns", "a b+c.csv", True, 2, 4, 3),
        ("returns", "twice.csv", False, 0, 1, 0),
    ]
    reasons = dict(
        values(read_quarantined_records(warehouse, RETURNS), "line_text", "reason")
    )
    assert reasons == dict.fromkeys(malformed_lines, "malformed") | {
        "Yes,1,1": "bad_header"
    }


def test_rerun_overwrites_rows_and_ingestion_timestamp(warehouse, tmp_path):
    raw_dir = write_files(
        tmp_path / "raw", {"Returns.csv": ["Returned,Order ID", "Yes,1", "Yes,1"]}
    )
    first, second = (
        values(load(warehouse, raw_dir), "_ingestion_timestamp") for _ in range(2)
    )
    assert len(second) == 2 and first[0] == first[1] < second[0] == second[1]


def test_people_feed_accepts_region_file(warehouse, tmp_path):
    raw_dir = write_files(
        tmp_path / "raw", {"Region.csv": ["Region,Person", "East,Abe"]}
    )
    assert values(load(warehouse, raw_dir, PEOPLE), "person", "region") == [
        ("Abe", "East")
    ]
    with pytest.raises(FileNotFoundError, match="returns"):
        load(warehouse, raw_dir, RETURNS)


def test_handles_crlf_bom_and_gzip(warehouse, tmp_path):
    csv_bytes = "\N{BYTE ORDER MARK}Returned,Order ID\r\nYes,é\r\nNo,2".encode()
    (tmp_path / "returns").mkdir()
    (tmp_path / "returns/plain.csv").write_bytes(csv_bytes)
    (tmp_path / "returns/packed.csv.gz").write_bytes(gzip.compress(csv_bytes))
    assert values(load(warehouse, tmp_path), "order_id") == ["2", "2", "é", "é"]


def test_skips_repeated_bom_header_in_concatenated_files(warehouse, tmp_path):
    csv_lines = ["\N{BYTE ORDER MARK}Returned,Order ID", "Yes,1"]
    raw_dir = write_files(tmp_path / "raw", {"Returns.csv": csv_lines * 2})
    assert values(load(warehouse, raw_dir), "order_id") == ["1", "1"]


def test_skips_archived_line_only_on_exact_header_match(spark, warehouse, tmp_path):
    header = "Returned,Order ID"
    bom_header = "\N{BYTE ORDER MARK}" + header
    archive_df = table(
        spark,
        file_name=["bare"] * 3 + ["marked"] * 3,
        line_no=[1, 2, 3] * 2,
        line_text=[header, header, bom_header, bom_header, bom_header, header],
    )
    unpack_archive(archive_df, str(tmp_path / "returns"))
    assert values(load(warehouse, tmp_path), "file_name", "returned") == [
        ("bare", "\N{BYTE ORDER MARK}Returned"),
        ("marked", "Returned"),
    ]


def test_file_header_applies_to_all_input_splits(warehouse, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    files = {
        "returns/a.csv": ["Returned,Order ID", *(f"Yes,{n}" for n in range(1000))],
        "returns/b.csv": ["Order ID,Returned", *(f"{n},No" for n in range(1000))],
    }
    bronze_df = load(warehouse, write_files(tmp_path / "raw", files))
    assert len(bronze_df.inputFiles()) > 10
    expected = sorted(
        (returned, str(n)) for returned in ("Yes", "No") for n in range(1000)
    )
    assert values(bronze_df, "returned", "order_id") == expected


def test_unpacks_large_archived_file_into_part_files(spark, warehouse, tmp_path):
    lines = ["Returned,Order ID", *(f"Yes,{n}" for n in range(40)), "Returned,Order ID"]
    archive_df = table(
        spark, file_name=["long.csv"] * 42, line_no=range(1, 43), line_text=lines
    )
    unpack_archive(archive_df, str(tmp_path / "returns"), lines_per_part=10)
    load(warehouse, tmp_path)

    assert len(list(tmp_path.glob("returns/**/part-*.txt"))) == 5
    assert values(count_lines_by_file(warehouse, RETURNS)) == [
        ("returns", "long.csv", True, 40, 0, 1)
    ]


def test_unpacking_preserves_long_file_names_and_carriage_returns(
    spark, warehouse, tmp_path
):
    name = "返品/" * 200 + ".csv"
    lines = ["Returned,Order ID", 'Yes,"a\rb"', "No,c\r"]
    archive_df = table(spark, file_name=[name] * 3, line_no=[1, 2, 3], line_text=lines)
    unpack_archive(archive_df, str(tmp_path / "returns"))
    assert values(load(warehouse, tmp_path), "order_id") == ["a\rb", "c\r"]
    assert values(count_lines_by_file(warehouse, RETURNS)) == [
        ("returns", name, True, 2, 0, 0)
    ]


def test_infers_narrowest_type_that_fits_all_values(spark):
    columns = {
        "int": ["007", "-2147483648"],
        "bigint": ["1", "2147483648"],
        "double": ["1", "9223372036854775808"],
        "string": ["1", " 2"],
    }
    inferred_df = infer_column_types(
        table(spark, file_name=["f", "f"], **columns), list(columns)
    )
    assert values(
        inferred_df, "column_name", "inferred_type", "leading_zero_values"
    ) == sorted((name, name, int(name == "int")) for name in columns)
