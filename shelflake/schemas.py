"""Explicit schemas for every input and published dataset. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
STRING_ARRAY = ArrayType(STRING)


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from `base`, with `columns` overriding existing types or appending new fields."""
    column_types = {field.name: field.dataType for field in base or ()} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def build_string_schema(*names: str) -> StructType:
    """Build a schema in which every column is a string."""
    return build_schema(**dict.fromkeys(names, STRING))


# Headers that the bronze job expects in transaction and inventory files.
TRANSACTION_HEADER = (
    "Transaction_ID",
    "Customer_ID",
    "Age",
    "Gender",
    "Product_Category",
    "Quantity",
    "Price_Per_Unit",
    "Total_Purchase_Amount",
    "Payment_Method",
    "Transaction_Date",
    "Loyalty_Member",
    "Discount_Applied",
)
INVENTORY_HEADER = (
    "Product_ID",
    "Product_Name",
    "Catagory",
    "Supplier_Name",
    "Status",
    "Stock_Quantity",
    "Reorder_Level",
    "Reorder_Quantity",
    "Unit_Price",
    "Sales_Volume",
    "Inventory_Turnover_Rate",
    "percentage",
    "Date_Received",
    "Last_Order_Date",
    "Expiration_Date",
)

# Landing zone.

CSV_RECORDS_SCHEMA = build_schema(
    file_path=STRING, record_no=BIGINT, arrived_at=TIMESTAMP, record_text=STRING
)

TILL_EXPORT_SCHEMA = build_string_schema(
    "transaction_id",
    "store_id",
    "cashier_id",
    "product_id",
    "product_category",
    "quantity",
    "unit_price",
    "discount",
    "total_amount",
    "payment_method",
    "customer_age",
    "loyalty_member",
    "transaction_time",
)
STORE_TRANSACTIONS_SCHEMA = build_schema(
    TILL_EXPORT_SCHEMA, source_path=STRING, arrived_at=TIMESTAMP
)
RECENT_TRANSACTIONS_SCHEMA = build_schema(
    TILL_EXPORT_SCHEMA, line_id=BIGINT, arrived_at=TIMESTAMP
)
CUSTOMER_PURCHASES_SCHEMA = build_string_schema(
    *(name.lower() for name in TRANSACTION_HEADER)
)

# The source misspells the category column. Silver keeps that spelling and gold corrects it.
INVENTORY_RAW_SCHEMA = build_schema(
    product_id=STRING,
    product_name=STRING,
    catagory=STRING,
    supplier_name=STRING,
    status=STRING,
    stock_quantity=BIGINT,
    reorder_level=BIGINT,
    reorder_quantity=BIGINT,
    unit_price=STRING,
    sales_volume=BIGINT,
    inventory_turnover_rate=DOUBLE,
    percentage=STRING,
    date_received=STRING,
    last_order_date=STRING,
    expiration_date=STRING,
)
INVENTORY_UPDATES_SCHEMA = build_schema(
    INVENTORY_RAW_SCHEMA, update_id=BIGINT, changed_at=TIMESTAMP, arrived_at=TIMESTAMP
)

# Bronze.

BRONZE_RECORDS_SCHEMA = build_schema(
    file_path=STRING,
    record_no=BIGINT,
    column_names=STRING_ARRAY,
    cells=STRING_ARRAY,
    bronze_loaded_at=STRING,
    bronze_source_file=STRING,
)
QUARANTINED_RECORDS = build_schema(
    BRONZE_RECORDS_SCHEMA, outcome=STRING, record_text=STRING
)

# Silver.

SILVER_INVENTORY = build_schema(
    INVENTORY_RAW_SCHEMA, unit_price=DOUBLE, inventory_value=DOUBLE, low_stock=BOOLEAN
)
CURRENT_INVENTORY = build_schema(
    SILVER_INVENTORY, update_id=BIGINT, changed_at=TIMESTAMP
)
SILVER_TRANSACTIONS = build_schema(
    TILL_EXPORT_SCHEMA,
    quantity=BIGINT,
    unit_price=DOUBLE,
    discount=DOUBLE,
    total_amount=DOUBLE,
    customer_age=BIGINT,
    loyalty_member=BOOLEAN,
    transaction_time=TIMESTAMP,
)

# Gold. Published tables append gold_processed_at to these columns.

GOLD_ROWS = build_schema(
    product_id=STRING,
    product_name=STRING,
    category=STRING,
    supplier_name=STRING,
    status=STRING,
    stock_quantity=BIGINT,
    reorder_level=BIGINT,
    reorder_quantity=BIGINT,
    unit_price=DOUBLE,
    sales_volume=BIGINT,
    inventory_turnover_rate=DOUBLE,
    percentage=DOUBLE,
    date_received=DATE,
    last_order_date=DATE,
    expiration_date=DATE,
    inventory_value=DOUBLE,
    low_stock=BOOLEAN,
    month=STRING,
    inventory_risk=STRING,
    turnover_category=STRING,
)
CATEGORY_KPI = build_schema(
    category=STRING,
    total_products=BIGINT,
    total_inventory_value=DOUBLE,
    avg_unit_price=DOUBLE,
    total_stock=BIGINT,
    avg_stock=DOUBLE,
    total_reorder_qty=BIGINT,
    total_sales_volume=BIGINT,
    avg_sales_volume=DOUBLE,
    avg_turnover_rate=DOUBLE,
    low_stock_count=BIGINT,
    active_products=BIGINT,
    backordered_products=BIGINT,
    discontinued_products=BIGINT,
    low_stock_pct=DOUBLE,
    revenue_per_unit_avg=DOUBLE,
    last_order_month=STRING,
)
INVENTORY_STATUS = build_schema(
    category=STRING,
    status=STRING,
    product_count=BIGINT,
    total_inventory_value=DOUBLE,
    total_stock=BIGINT,
    avg_unit_price=DOUBLE,
    low_stock_count=BIGINT,
    avg_reorder_quantity=DOUBLE,
    low_stock_pct=DOUBLE,
    last_order_month=STRING,
)
SUPPLIER_PERFORMANCE = build_schema(
    supplier_name=STRING,
    total_products=BIGINT,
    categories_supplied=BIGINT,
    total_inventory_value=DOUBLE,
    total_stock=BIGINT,
    avg_unit_price=DOUBLE,
    total_sales_volume=BIGINT,
    avg_turnover_rate=DOUBLE,
    low_stock_count=BIGINT,
    active_products=BIGINT,
    low_stock_pct=DOUBLE,
    supply_reliability_score=DOUBLE,
    last_order_month=STRING,
)
PRODUCT_CLUSTERS = build_schema(
    product_id=STRING,
    product_name=STRING,
    category=STRING,
    supplier_name=STRING,
    status=STRING,
    low_stock=INT,
    stock_quantity=DOUBLE,
    unit_price=DOUBLE,
    sales_volume=DOUBLE,
    inventory_turnover_rate=DOUBLE,
    inventory_value=DOUBLE,
    cluster_id=INT,
    cluster_label=STRING,
    month=STRING,
    inventory_risk=STRING,
    turnover_category=STRING,
)
PRODUCT_CLUSTER_SUMMARY = build_schema(
    cluster_label=STRING,
    product_count=BIGINT,
    avg_stock=DOUBLE,
    avg_unit_price=DOUBLE,
    avg_sales_volume=DOUBLE,
    avg_turnover_rate=DOUBLE,
    avg_inventory_value=DOUBLE,
    low_stock_count=BIGINT,
    active_count=BIGINT,
    backordered_count=BIGINT,
    discontinued_count=BIGINT,
    low_stock_pct=DOUBLE,
)
SUPPLIER_CLUSTERS = build_schema(
    supplier_name=STRING,
    categories_supplied=BIGINT,
    active_products=BIGINT,
    total_products=BIGINT,
    avg_turnover_rate=DOUBLE,
    low_stock_count=BIGINT,
    total_sales_volume=BIGINT,
    supply_reliability_score=DOUBLE,
    supplier_cluster_id=INT,
    supplier_tier=STRING,
)
