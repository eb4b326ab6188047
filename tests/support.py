"""Helpers for building test data and comparing results."""

import math
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.definitions import build_sql_definition
from tallyhouse.schemas import SOURCE_SCHEMAS
from tallyhouse.silver.cleaning import clean_orders

LOADED_AT = datetime(2023, 3, 6)
ORDERS_HEADER = (
    "Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,"
    "City,State,Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales,Quantity,"
    "Discount,Profit"
)

# A valid order line with a synthetic customer and address.
_DEFAULT_ORDER_LINE = {
    "row_id": 1,
    "order_id": "O-1",
    "order_date": "3/1/2023",
    "ship_date": "3/5/2023",
    "ship_mode": "Ground",
    "customer_id": "C-1",
    "customer_name": "Ann Example",
    "segment": "Household",
    "country": "Testland",
    "city": "Testville",
    "state": "Upper Test",
    "postal_code": "05408",
    "region": "East",
    "product_id": "P-1",
    "category": "Furniture",
    "sub_category": "Chairs",
    "product_name": "Plain Chair",
    "sales": "10",
    "quantity": "1",
    "discount": "0",
    "profit": "2",
    "ingested_at": LOADED_AT,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def line(**overrides):
    return _DEFAULT_ORDER_LINE | overrides


def make_return_notice(order_id, returned="Yes", ingested_at=LOADED_AT):
    return {"order_id": order_id, "returned": returned, "ingested_at": ingested_at}


def make_manager(person, region):
    return {"person": person, "region": region, "ingested_at": LOADED_AT}


def make_change_record(change_id, changed_at, is_delete=False, **overrides):
    return line(
        change_id=change_id, changed_at=changed_at, is_delete=is_delete, **overrides
    )


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def _make_arrow_table(table_name, rows):
    columns = [column.split() for column in SOURCE_SCHEMAS[table_name].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    return pa.Table.from_pylist(list(rows), schema)


def make_source_df(spark, table_name, rows=()):
    """Create a DataFrame from dictionaries using the schema of a source table."""
    return spark.createDataFrame(_make_arrow_table(table_name, rows))


def make_clean_orders_df(spark, lines):
    return clean_orders(make_source_df(spark, "raw_orders", lines))


def write_source(source_dir, **tables):
    """Write each source table as Parquet and return the directory. Omitted tables are empty."""
    for name in SOURCE_SCHEMAS:
        pq.write_table(
            _make_arrow_table(name, tables.get(name, [])),
            source_dir / f"{name}.parquet",
        )
    return str(source_dir)


def write_files(base_dir, files):
    """Write text files from a mapping of relative paths to lines and return the directory."""
    for name, lines in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(
            "".join(f"{text}\n" for text in lines), encoding="utf-8"
        )
    return str(base_dir)


def get_executed_plan(df):
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df):
    """Return the scan's output row count. The plan must have a single scan and no shuffles."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def values(df, *columns):
    """Collect rows as sorted tuples, or as sorted scalars if exactly one column is given."""
    rows = sort_rows(df.select(*(columns or ["*"])).collect())
    return [row[0] for row in rows] if len(columns) == 1 else rows


def sort_rows(rows):
    def nulls_first_key(row):
        return [(value is not None, value) for value in row]

    return sorted(map(tuple, rows), key=nulls_first_key)


def query_source(source_dir, sql):
    """Query a source directory with DuckDB. The `lines` view holds the enriched order lines."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
        connection.sql(build_sql_definition("enriched_lines")).create_view("lines")
        return pa.table(connection.sql(sql))


def query_source_rows(source_dir, sql):
    columns = query_source(source_dir, sql).columns
    return sort_rows(zip(*(column.to_pylist() for column in columns)))


def run_reference_query(source_dir, job_name):
    return query_source(source_dir, build_sql_definition(job_name))


def assert_same_table(actual, expected):
    """Assert equal columns, types and rows, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    sorted_tables = [
        sort_rows(zip(*tbl.to_pydict().values())) for tbl in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_tables):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return got == wanted
