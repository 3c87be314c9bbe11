"""SQL fragments shared by the reference queries."""

MISSING_VALUE_TOKENS = """'#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>',
    'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"""

TILL_COLUMNS = """transaction_id, store_id, cashier_id, product_id, product_category, quantity, unit_price, discount,
    total_amount, payment_method, customer_age, loyalty_member, transaction_time"""

INVENTORY_COLUMNS = """product_id, product_name, catagory, supplier_name, status, stock_quantity, reorder_level,
    reorder_quantity, unit_price, sales_volume, inventory_turnover_rate, percentage, date_received,
    last_order_date, expiration_date"""


def names(columns: str) -> list[str]:
    """Split a comma-separated column list into column names."""
    return columns.replace(",", " ").split()


def aggregate_per_column_sql(rows: str, **aggregates: str) -> str:
    """Build a query with one row per `column_name`, even for empty input. COLUMNS(*) in an aggregate is that column."""
    struct_fields = ", ".join(
        f"'{name}': {aggregate}" for name, aggregate in aggregates.items()
    )
    return f"""
SELECT column_name, findings.*
FROM (SELECT {{{struct_fields}}} FROM ({rows})) UNPIVOT (findings FOR column_name IN (COLUMNS(*)))"""


def count_if_sql(condition: str) -> str:
    """Build a conditional count for `aggregate_per_column_sql`. DuckDB does not expand COLUMNS(*) in FILTER clauses."""
    return f"count(CASE WHEN {condition} THEN 1 END)"


def null_if_missing_sql(expr: str) -> str:
    """Build an expression that replaces empty strings and missing-value tokens with null."""
    return f"CASE WHEN {expr} NOT IN ('', {MISSING_VALUE_TOKENS}) THEN {expr} END"


def missing(column_name: str) -> str:
    """Build a predicate that is true when the given raw inventory column has a missing value."""
    if column_name == "inventory_turnover_rate":
        return f"(isfinite({column_name}) IS NOT TRUE)"
    return f"({null_if_missing_sql(f'{column_name}::VARCHAR')} IS NULL)"


MISSING_CELL_COUNT = " + ".join(
    f"{missing(name)}::INT" for name in names(INVENTORY_COLUMNS)
)


def parse_decimal_sql(expr: str, sql_type: str = "DOUBLE") -> str:
    """Build an expression that parses a plain decimal string as `sql_type`, or null if invalid."""
    return rf"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN TRY_CAST({expr} AS {sql_type}) END"


def parse_integer_sql(expr: str) -> str:
    """Build an expression that parses a string as a 64-bit integer, or null if invalid or out of range."""
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN TRY_CAST({expr} AS BIGINT) END"


def day(expr: str) -> str:
    """Build an expression that parses a date in US or ISO format."""
    return rf"""CASE
        WHEN regexp_full_match({expr}, '\d\d?/\d\d?/\d\d\d\d') THEN try_strptime({expr}, '%m/%d/%Y')
        WHEN regexp_full_match({expr}, '\d\d\d\d-\d\d-\d\d') THEN try_strptime({expr}, '%Y-%m-%d')
    END::DATE"""


def moment(expr: str) -> str:
    """Build an expression that parses a timestamp in US or ISO format."""
    return rf"""CASE
        WHEN regexp_full_match({expr}, '\d\d?/\d\d?/\d\d\d\d \d\d?:\d\d')
            THEN try_strptime({expr}, '%m/%d/%Y %H:%M')
        WHEN regexp_full_match({expr}, '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S')
    END"""


def normalise_category_sql(expr: str) -> str:
    """Build an expression that collapses whitespace in a category name and converts it to title case."""
    words = rf"regexp_extract_all({expr}, '[^ \t\n\v\f\r]+')"
    return f"nullif(array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN {words}], ' '), '')"


def billionths(expr: str) -> str:
    """Build an expression that scales a decimal by 10^9 to an integer, for exact arithmetic."""
    return f"CAST(({expr})::DECIMAL(27, 9) * 1000000000 AS HUGEINT)"


def round_half_even_sql(numerator: str, denominator: str, places: int = 2) -> str:
    """Build an expression that divides two integers and rounds half to even."""
    dividend = f"(abs({numerator})::HUGEINT * {10**places})"
    divisor = f"nullif(({denominator})::HUGEINT, 0)"
    return f"""sign({numerator}) * ({dividend} // {divisor} + CASE
        WHEN 2 * ({dividend} % {divisor}) > {divisor} THEN 1
        WHEN 2 * ({dividend} % {divisor}) = {divisor} THEN ({dividend} // {divisor}) % 2
        ELSE 0 END)::DOUBLE / {10**places}"""
