"""Generators for small landing tables of edge cases. All values are synthetic and deliberately corrupted.

Keys are skewed so that a third of the rows share one key, and one row is duplicated dozens of times.
Cells are randomly replaced with missing values, boundary values, or values only a lenient parser accepts.
"""

import csv
import math
from random import Random

from shelflake import schemas
from tests.rows import (
    at,
    make_inventory_update,
    make_csv_file_records,
    format_csv_records,
    make_transaction,
    stock,
)

NULL_TOKENS = [None, "", "NA", "null", "#N/A N/A", "-1.#IND"]
EDGE_CASE_STRINGS = [
    " ",
    "na",
    " NA",
    'Say "cheese", please',
    "two\nlines",
    "a\r\nb",
    "back\\slash\\",
    "#tag",
    "Æble 🍎",
    "ｚ",
]
EDGE_CASE_INTEGERS = [
    "0",
    "-1",
    "+3",
    " 4 ",
    "007",
    "1.5",
    "2.0",
    "two",
    "٣",
    "\t5",
    "5\n",
    "1e1",
    "9223372036854775808",
]
EDGE_CASE_DECIMALS = [
    "0",
    "-0.00",
    "-2.49",
    "+2.49",
    " 2.49 ",
    "2,49",
    "5.",
    ".5",
    "1e3",
    "2d",
    "Infinity",
    "10%",
]
EDGE_CASE_DATES = [
    "02/29/2024",
    "2/29/2025",
    "10/10/1582",
    "9999-12-31",
    "13/1/2025",
    "1/1/25",
    "2025-2-3",
    " 2025-01-01",
]
EDGE_CASE_TIMESTAMPS = [
    "1066-10-14 09:00:00",
    "2025-03-09 02:30:00",
    "2025-12-31 23:59:59",
    "2025-06-30 23:59:60",
    "2025-01-01 24:00:00",
    "2025-02-30 10:00:00",
    "2025-05-05 10:00",
    "2025-05-05T10:00:00",
    "1/1/2026 0:00",
    "01/02/2026 09:05",
    "1/2/2026 9:5",
]
EDGE_CASE_CATEGORIES = [
    "dairy",
    " DAIRY ",
    "fruits  &\tvegetables",
    "éPICERIE fine",
    "ready-MEALS",
    "\u00a0dairy",
    "\t",
]
EDGE_CASE_BOOLEANS = ["TRUE", "false", "Yes", "1", " True"]

INVENTORY_EDGE_CASES = {
    "product_name": EDGE_CASE_STRINGS,
    "catagory": EDGE_CASE_CATEGORIES,
    "supplier_name": ["supplier 0", "Supplier  1 ", *EDGE_CASE_STRINGS],
    "status": ["active", "On Hold"],
    "stock_quantity": [0, -3, 5_000_000_000],
    "reorder_quantity": [0, -10, 6_000_000_000],
    "unit_price": [
        "$ 4.50 ",
        "4.5$",
        "$$7",
        "$1,249.00",
        "$99999.99",
        "$0.125",
        *EDGE_CASE_DECIMALS,
    ],
    "sales_volume": [0, -5, 9_000_000_000],
    "inventory_turnover_rate": [0.0, 3.0, 6.0, 100.0, 100.5, -1.0, math.nan, math.inf],
    "percentage": ["<1%", " 2.5 %", *EDGE_CASE_DECIMALS],
    "date_received": EDGE_CASE_DATES,
    "last_order_date": EDGE_CASE_DATES,
    "expiration_date": [
        "2/28/2026",
        "3/1/2026",
        "3/31/2026",
        "4/1/2026",
        *EDGE_CASE_DATES,
    ],
}
TRANSACTION_EDGE_CASES = {
    "product_category": EDGE_CASE_CATEGORIES,
    "quantity": EDGE_CASE_INTEGERS,
    "unit_price": EDGE_CASE_DECIMALS,
    "discount": EDGE_CASE_DECIMALS,
    "total_amount": EDGE_CASE_DECIMALS,
    "payment_method": EDGE_CASE_STRINGS,
    "customer_age": ["119", "120", *EDGE_CASE_INTEGERS],
    "loyalty_member": EDGE_CASE_BOOLEANS,
    "transaction_time": EDGE_CASE_TIMESTAMPS,
    "transaction_date": EDGE_CASE_DATES,
    "gender": ["female", "M "],
}
_NON_NULL_COLUMNS = ("update_id", "arrived_at", "source_path")


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of every landing table, keyed by table name."""
    rng = Random(seed)
    return {
        "inventory_raw": _generate_inventory(rng),
        "inventory_updates": _generate_updates(rng),
        "store_transactions": _generate_store_transactions(rng),
        "customer_purchases": _add_duplicates(
            rng, [_generate_web_purchase(rng) for _ in range(300)]
        ),
        "transaction_csv_records": _generate_transaction_files(rng),
        "inventory_csv_records": _generate_inventory_files(rng),
        "recent_transactions": _generate_recent_transactions(rng),
    }


def _key(rng: Random, prefix: str, cardinality: int) -> str:
    return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(cardinality)}"


def _inject_faults(rng: Random, row: dict, edge_cases: dict[str, list]) -> dict:
    for column, value in row.items():
        if column in edge_cases and rng.random() < 0.07:
            row[column] = rng.choice(edge_cases[column])
        elif column not in _NON_NULL_COLUMNS and rng.random() < 0.012:
            row[column] = rng.choice(NULL_TOKENS) if isinstance(value, str) else None
    return row


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    duplicates = [dict(row) for row in (*rng.sample(rows, 40), *[rows[0]] * 60)]
    return rng.sample(rows + duplicates, len(rows) + len(duplicates))


def _generate_product(rng: Random) -> dict:
    row = stock(
        product_id=_key(rng, "P-", 400),
        product_name=_key(rng, "Goods ", 25),
        catagory=rng.choice(["Dairy", "Dairy", "Bakery", "Seafood"]),
        supplier_name=_key(rng, "Supplier ", 50),
        status=rng.choice(["Active", "Active", "Backordered", "Discontinued"]),
        stock_quantity=rng.randint(0, 40),
        reorder_level=rng.randint(10, 25),
        reorder_quantity=rng.randint(1, 9) * 5,
        unit_price=f"${rng.randint(1, 900) / 100:.2f}",
        sales_volume=rng.randint(20, 100),
        inventory_turnover_rate=rng.randint(1, 9_999) / 100,
        last_order_date=f"{rng.choice([1, 2, 3, 5, 12])}/{rng.randint(1, 28)}/{rng.choice([2025, 2026])}",
    )
    return _inject_faults(rng, row, INVENTORY_EDGE_CASES)


def _generate_inventory(rng: Random) -> list[dict]:
    near_duplicates = [
        stock(),
        stock(unit_price="2.5"),
        stock(last_order_date="9/1/2025"),
        stock(stock_quantity=11),
    ]
    out_of_stock = [
        stock(product_id=f"G-{index}", catagory="Gifts", stock_quantity=0)
        for index in range(2)
    ]
    return _add_duplicates(
        rng,
        [
            *near_duplicates,
            *out_of_stock,
            *(_generate_product(rng) for _ in range(500)),
        ],
    )


def _generate_updates(rng: Random) -> list[dict]:
    rows = []
    for index in range(300):
        change_minute = rng.randrange(100) * 360
        delay_minutes = rng.choice([3, 3, 3, 24 * 60, 24 * 60 + 1, 9 * 24 * 60])
        fields = _generate_product(rng) | {
            "arrived_at": at(minutes=change_minute + delay_minutes)
        }
        rows.append(
            make_inventory_update(2**33 + 3 * index, change_minute, **fields)
            | ({} if index % 40 else {"changed_at": None})
        )
    return rows


def _generate_store_transaction(rng: Random) -> dict:
    quantity = rng.randint(1, 6)
    price_cents = rng.randint(1, 90) * 10
    discount = rng.choice([0, 0, 0.1, 0.5])
    error_cents = rng.choice([0] * 12 + [-2, -1, 1, 2])
    sold_at = at(minutes=-rng.randrange(100 * 24 * 60))
    return make_transaction(
        transaction_id=_key(rng, "T-", 2_000),
        store_id=_key(rng, "S-", 5),
        product_id=_key(rng, "P-", 450),
        product_category=rng.choice(["Dairy", "Bakery", "Fruits & Vegetables"]),
        quantity=str(quantity),
        unit_price=f"{price_cents / 100:.2f}",
        discount=str(discount),
        total_amount=f"{(quantity * price_cents * (1 - discount) + error_cents) / 100:.2f}",
        customer_age=str(rng.randint(18, 49)),
        transaction_time=f"{sold_at:%Y-%m-%d %H:%M:%S}",
        source_path=rng.choice(["tills/north side/day.csv", "day.csv", "tills/"]),
        arrived_at=sold_at + (at(hours=rng.choice([9, 9, 9, 168, 168.01, 900])) - at()),
    )


def _generate_store_transactions(rng: Random) -> list[dict]:
    rows = _add_duplicates(
        rng,
        [
            _inject_faults(
                rng, _generate_store_transaction(rng), TRANSACTION_EDGE_CASES
            )
            for _ in range(600)
        ],
    )
    for row in rng.sample(rows, 150):
        row["arrived_at"] += at(days=20) - at()
    return [
        *rows,
        *(make_transaction(cashier_id=null_token) for null_token in NULL_TOKENS),
    ]


def _generate_recent_transactions(rng: Random) -> list[dict]:
    """Generate sales timestamped exactly at inventory update times, or one second before or after."""
    timestamps = (
        at(minutes=rng.randrange(100) * 360, seconds=rng.choice([-1, 0, 1]))
        for _ in range(400)
    )
    sales = [
        _generate_store_transaction(rng)
        | {"transaction_time": f"{timestamp:%Y-%m-%d %H:%M:%S}"}
        for timestamp in timestamps
    ]
    rows = _add_duplicates(
        rng, [_inject_faults(rng, row, TRANSACTION_EDGE_CASES) for row in sales]
    )
    return [row | {"line_id": 2**33 + 7 * index} for index, row in enumerate(rows)]


def _generate_web_purchase(rng: Random) -> dict:
    sale = _generate_store_transaction(rng)
    row = {
        "transaction_id": sale["transaction_id"],
        "customer_id": _key(rng, "C-", 60),
        "age": sale["customer_age"],
        "gender": rng.choice(["Female", "Male"]),
        "product_category": sale["product_category"],
        "quantity": sale["quantity"],
        "price_per_unit": sale["unit_price"],
        "total_purchase_amount": sale["total_amount"],
        "payment_method": "Card",
        "transaction_date": sale["transaction_time"][:10],
        "loyalty_member": "False",
        "discount_applied": sale["discount"],
    }
    return _inject_faults(rng, row, TRANSACTION_EDGE_CASES)


def _generate_transaction_files(rng: Random) -> list[dict]:
    till_columns = schemas.TILL_EXPORT_SCHEMA.names
    web_columns = list(schemas.TRANSACTION_HEADER)
    sales = [
        _inject_faults(rng, _generate_store_transaction(rng), TRANSACTION_EDGE_CASES)
        for _ in range(120)
    ]
    purchases = [_generate_web_purchase(rng) for _ in range(60)]
    quoted_header, *quoted_records = format_csv_records(
        web_columns, purchases[:30], csv.QUOTE_ALL
    )
    return [
        *make_csv_file_records(
            "north/tills.csv",
            *format_csv_records(till_columns, sales[:70] + sales[:5]),
            "",
            "short,record",
            "," * 13,
        ),
        *make_csv_file_records(
            "sent anew/tills.csv",
            *format_csv_records([*reversed(till_columns), "notes"], sales[60:90]),
            arrived_at=at(days=9),
        ),
        *make_csv_file_records(
            "no-ids.csv",
            "",
            *format_csv_records(till_columns[1:], sales[90:] + sales[-3:]),
            arrived_at=at(days=2),
        ),
        *make_csv_file_records(
            "a/web.csv",
            "\ufeff" + quoted_header,
            *quoted_records,
            arrived_at=at(days=8),
        ),
        *make_csv_file_records(
            "b/web.csv",
            *format_csv_records(
                [*web_columns, "Age", "TRANSACTION_ID"], purchases[25:]
            ),
            arrived_at=at(days=8),
        ),
        *make_csv_file_records(
            "old/withdrawn.csv", *format_csv_records(web_columns[:-1], purchases[:4])
        ),
        *make_csv_file_records(
            "new/withdrawn.csv", " Transaction_ID,,Age", arrived_at=at(days=10)
        ),
        *make_csv_file_records("blank.csv", "", ""),
    ]


def _generate_inventory_files(rng: Random) -> list[dict]:
    header = list(schemas.INVENTORY_HEADER)
    corrected_header = [column.replace("Catagory", "Category") for column in header]
    products = [_generate_product(rng) for _ in range(200)]
    quantity_edge_cases = [
        stock(product_id=f"W-{quantity!r}", stock_quantity=quantity)
        for quantity in EDGE_CASE_INTEGERS
    ]
    return [
        *make_csv_file_records(
            "depot 1/stock.csv",
            *format_csv_records(header, products[:120]),
            "P-9,Short",
            "," * 15,
        ),
        *make_csv_file_records(
            "depot 2/stock.csv",
            *format_csv_records(
                ["Notes", *reversed(corrected_header)],
                products[100:] + quantity_edge_cases,
            ),
        ),
        *make_csv_file_records(
            "depot 3/stock.csv",
            *format_csv_records(
                list(map(str.upper, header[:-4])), products[:9], csv.QUOTE_ALL
            ),
        ),
        *make_csv_file_records(
            "flags.csv", "Organic,Shelf,Shelf", "TRUE,1,1", "false,2,"
        ),
        *make_csv_file_records("header-only.csv", *format_csv_records(header, [])),
    ]
