"""Schemas of the source feeds and the tables derived from them."""

# Order line columns in feed order, mapped to their data types after cleaning.
ORDER_TYPES = {
    "row_id": "bigint",
    "order_id": "string",
    "order_date": "date",
    "ship_date": "date",
    "ship_mode": "string",
    "customer_id": "string",
    "customer_name": "string",
    "segment": "string",
    "country": "string",
    "city": "string",
    "state": "string",
    "postal_code": "string",
    "region": "string",
    "product_id": "string",
    "category": "string",
    "sub_category": "string",
    "product_name": "string",
    "sales": "double",
    "quantity": "int",
    "discount": "double",
    "profit": "double",
}
ORDER_COLUMNS = tuple(ORDER_TYPES)
# Non-key columns: everything except row_id.
CONTENT_COLUMNS = ORDER_COLUMNS[1:]
RETURN_COLUMNS = ("returned", "order_id")
PEOPLE_COLUMNS = ("person", "region")

# Name of the ingestion timestamp column in the source tables and in the warehouse, respectively.
INGESTED_AT = "ingested_at"
INGESTION_TIMESTAMP = "_ingestion_timestamp"


def _string_columns_ddl(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{name} string" for name in columns)


_INGESTED_AT_DDL = f"{INGESTED_AT} timestamp_ntz"
_RAW_ORDER_SCHEMA = (
    f"row_id bigint, {_string_columns_ddl(CONTENT_COLUMNS)}, {_INGESTED_AT_DDL}"
)
_LINE_ARCHIVE_SCHEMA = (
    "file_name string, line_no bigint, line_text string, landed_at timestamp_ntz"
)

SOURCE_SCHEMAS = {
    "raw_orders": _RAW_ORDER_SCHEMA,
    "raw_returns": f"{_string_columns_ddl(RETURN_COLUMNS)}, {_INGESTED_AT_DDL}",
    "raw_people": f"{_string_columns_ddl(PEOPLE_COLUMNS)}, {_INGESTED_AT_DDL}",
    "people_editions": f"edition_date date, {_string_columns_ddl(PEOPLE_COLUMNS)}",
    "order_changes": f"change_id bigint, changed_at timestamp_ntz, is_delete boolean, {_RAW_ORDER_SCHEMA}",
    "orders_csv": _LINE_ARCHIVE_SCHEMA,
    "returns_csv": _LINE_ARCHIVE_SCHEMA,
    "people_csv": _LINE_ARCHIVE_SCHEMA,
}
