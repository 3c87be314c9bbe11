"""DuckDB reference SQL for the bronze queries."""

from shelflake.queries.shared_sql import (
    MISSING_VALUE_TOKENS,
    TILL_COLUMNS,
    parse_decimal_sql,
    names,
    aggregate_per_column_sql,
    null_if_missing_sql,
    count_if_sql,
    parse_integer_sql,
)

_EXPECTED_HEADER = """['Transaction_ID', 'Customer_ID', 'Age', 'Gender', 'Product_Category', 'Quantity', 'Price_Per_Unit',
    'Total_Purchase_Amount', 'Payment_Method', 'Transaction_Date', 'Loyalty_Member', 'Discount_Applied']"""

BRONZE_TEXT_COLUMNS = ", ".join(
    f"coalesce({name}, '') AS {name}" for name in names(TILL_COLUMNS)
)


def _parsed(table: str) -> str:
    """Build CTEs that parse CSV text into `headers`, data `records` and `loaded` (records without excess fields)."""
    return f"""
split AS (
    SELECT file_path, record_no, is_header,
        [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS cells
    FROM (
        SELECT *, record_no = min(record_no) OVER (PARTITION BY file_path) AS is_header,
            CASE WHEN is_header AND record_text[1] = chr(65279) THEN record_text[2:] ELSE record_text END AS text
        FROM {table} WHERE record_text <> '')),
headers AS (
    SELECT file_path, coalesce(cells, []) AS column_names
    FROM (SELECT DISTINCT file_path FROM {table}) LEFT JOIN (FROM split WHERE is_header) USING (file_path)),
records AS (
    SELECT file_path, record_no, column_names, list_resize(cells, len(column_names), '') AS cells,
        len(split.cells) > len(column_names) AS overlong
    FROM split JOIN headers USING (file_path) WHERE NOT is_header),
loaded AS (SELECT * EXCLUDE (overlong) FROM records WHERE NOT overlong)"""


BRONZE_FILE_INGEST = f"""
WITH {_parsed("transaction_csv_records")}
SELECT *, '2026-05-01 00:00:00' AS bronze_loaded_at, string_split(file_path, '/')[-1] AS bronze_source_file
FROM loaded"""

HEADER_DRIFT_REPORT = f"""
WITH {_parsed("transaction_csv_records")}
SELECT file_path, column_name,
    CASE WHEN column_name NOT IN column_names THEN 'missing' WHEN column_name IN {_EXPECTED_HEADER} THEN 'ok'
        ELSE 'extra' END AS state,
    list_position(column_names, column_name) AS header_position
FROM (SELECT *, unnest(list_distinct(column_names || {_EXPECTED_HEADER})) AS column_name FROM headers)"""

BRONZE_RUN_LOG = f"""
WITH {_parsed("transaction_csv_records")},
counts AS (
    SELECT file_path, count(*) FILTER (NOT overlong) AS kept, count(*) FILTER (overlong) AS set_aside,
        sum(len([cell FOR cell IN cells IF cell = ''])) FILTER (NOT overlong) AS blanks
    FROM records GROUP BY ALL),
drift AS (
    SELECT file_path, count(*) FILTER (state = 'missing') AS missing, count(*) FILTER (state = 'extra') AS extra
    FROM ({HEADER_DRIFT_REPORT}) GROUP BY ALL)
SELECT file_path, len(column_names)::INT AS columns_read, coalesce(kept, 0) AS rows_loaded,
    coalesce(set_aside, 0) AS rows_set_aside, coalesce(blanks, 0)::BIGINT AS empty_cells,
    missing::INT AS missing_columns, extra::INT AS extra_columns,
    CASE WHEN columns_read = 0 OR set_aside > 0 THEN 'error' WHEN missing > 0 THEN 'warning' ELSE 'ok' END AS log_level
FROM headers JOIN drift USING (file_path) LEFT JOIN counts USING (file_path)"""


def _one_file_per_name_sql(order_by: str) -> str:
    return f"""
SELECT file_path FROM transaction_csv_records GROUP BY file_path
QUALIFY row_number() OVER (PARTITION BY string_split(file_path, '/')[-1] ORDER BY {order_by}) = 1"""


EARLIEST_FILES = _one_file_per_name_sql("max(arrived_at), file_path")
LATEST_FILES = _one_file_per_name_sql("max(arrived_at) DESC, file_path DESC")

BRONZE_INCREMENTAL_LOAD = f"""
WITH winners AS ({LATEST_FILES})
SELECT bronze_source_file, record_no, file_path, cells FROM ({BRONZE_FILE_INGEST}) JOIN winners USING (file_path)"""

BRONZE_TRANSACTIONS_LOAD = f"""
SELECT {BRONZE_TEXT_COLUMNS}, '2026-05-01 00:00:00' AS bronze_loaded_at,
    string_split(source_path, '/')[-1] AS bronze_source_file
FROM store_transactions"""


def _cell_profile_sql(table: str, columns: str) -> str:
    column_stats_sql = aggregate_per_column_sql(
        f"SELECT {columns} FROM {table}",
        cells="count(*)",
        nulls=count_if_sql("COLUMNS(*) IS NULL"),
        blanks=count_if_sql("COLUMNS(*) = ''"),
        markers=count_if_sql(f"COLUMNS(*) IN ({MISSING_VALUE_TOKENS})"),
    )
    return f"SELECT '{table}' AS table_name, * FROM ({column_stats_sql})"


BRONZE_CELL_PROFILE = f"""
SELECT table_name, coalesce(column_name, '*') AS column_name, max(cells) AS row_count,
    sum(nulls)::BIGINT AS null_cells, sum(blanks)::BIGINT AS empty_cells, sum(markers)::BIGINT AS marker_cells
FROM ({_cell_profile_sql("store_transactions", TILL_COLUMNS)} UNION ALL {_cell_profile_sql("customer_purchases", "*")})
GROUP BY table_name, ROLLUP (column_name)"""


def _cell_by_header_sql(column_name: str) -> str:
    return f"cells[list_position(lower_names, '{column_name}')]"


INVENTORY_FILE_SCAN = f"""
WITH {_parsed("inventory_csv_records")}
SELECT file_path, record_no,
    {null_if_missing_sql(_cell_by_header_sql("product_id"))} AS product_id,
    {null_if_missing_sql(_cell_by_header_sql("product_name"))} AS product_name,
    {null_if_missing_sql(_cell_by_header_sql("category"))} AS category,
    {null_if_missing_sql(_cell_by_header_sql("supplier_name"))} AS supplier_name,
    {null_if_missing_sql(_cell_by_header_sql("status"))} AS status,
    {parse_integer_sql(_cell_by_header_sql("stock_quantity"))} AS stock_quantity,
    {parse_integer_sql(_cell_by_header_sql("reorder_level"))} AS reorder_level,
    {parse_integer_sql(_cell_by_header_sql("reorder_quantity"))} AS reorder_quantity,
    {null_if_missing_sql(_cell_by_header_sql("unit_price"))} AS unit_price,
    {parse_integer_sql(_cell_by_header_sql("sales_volume"))} AS sales_volume,
    {parse_decimal_sql(_cell_by_header_sql("inventory_turnover_rate"))} AS inventory_turnover_rate,
    {null_if_missing_sql(_cell_by_header_sql("percentage"))} AS percentage,
    {null_if_missing_sql(_cell_by_header_sql("date_received"))} AS date_received,
    {null_if_missing_sql(_cell_by_header_sql("last_order_date"))} AS last_order_date,
    {null_if_missing_sql(_cell_by_header_sql("expiration_date"))} AS expiration_date
FROM (SELECT *, [replace(lower(name), 'catagory', 'category') FOR name IN column_names] AS lower_names FROM loaded)"""

CSV_TYPE_INFERENCE = f"""
WITH {_parsed("inventory_csv_records")},
places AS (
    SELECT file_path, generate_subscripts(column_names, 1)::INT AS header_position, unnest(column_names) AS column_name
    FROM headers),
cells AS (SELECT places.*, loaded.cells[header_position] AS cell FROM places LEFT JOIN loaded USING (file_path))
SELECT file_path, header_position, column_name,
    count(cell) - count({null_if_missing_sql("cell")}) AS missing_cells,
    count({parse_decimal_sql("cell")}) AS numeric_cells,
    count(cell) - missing_cells - numeric_cells AS text_cells,
    CASE WHEN count(cell) = 0 THEN 'string'
        WHEN numeric_cells = count(cell) AND NOT bool_or(cell LIKE '%.%') THEN 'bigint'
        WHEN text_cells = 0 THEN 'double'
        WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string' END AS inferred_type
FROM cells GROUP BY file_path, header_position, column_name"""
