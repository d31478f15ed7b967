"""Schemas for the raw tables and marts."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
BYTES = BinaryType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(10, 2)
LINE_MONEY = DecimalType(18, 2)
TOTAL_MONEY = DecimalType(38, 2)
FRACTION = DecimalType(6, 4)


def columns(*bases: StructType, **types: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by one nullable field per keyword."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in types.items()]
    )


# Schemas of the three export formats. Columns are read by position, so field order matters.
CATALOG_EXPORT = columns(
    item_id=TEXT,
    export_date=TEXT,
    export_filename=TEXT,
    name=TEXT,
    category_group=TEXT,
    category=TEXT,
    supplier=TEXT,
    price=DOUBLE,
    cost=DOUBLE,
    gross_margin=DOUBLE,
    barcode=TEXT,
)
ORDER_EXPORT = columns(
    order_id=TEXT,
    export_date=TEXT,
    export_filename=TEXT,
    opened=TEXT,
    guest_count=INT,
    discount_amount=DOUBLE,
    total=DOUBLE,
    voided=INT,
)
LINE_EXPORT = columns(
    item_selection_id=TEXT,
    export_date=TEXT,
    export_filename=TEXT,
    order_id=TEXT,
    sent_date=TEXT,
    item_id=TEXT,
    menu_item=TEXT,
    sales_category=TEXT,
    gross_price=DOUBLE,
    discount=DOUBLE,
    net_price=DOUBLE,
    qty=INT,
    void_flag=INT,
)

# Ingestion metadata added to every raw row: the source file and the run's start time.
PROVENANCE = columns(ledger_key=TEXT, loaded_at=TIMESTAMP_NTZ)

LEDGER = columns(
    ledger_key=TEXT,
    source_type=TEXT,
    row_count=INT,
    file_mtime=DOUBLE,
    ingested_at=TIMESTAMP_NTZ,
)
LANDING_ARCHIVE = columns(file_path=TEXT, file_mtime=DOUBLE, content=TEXT)

# Schema of Spark's `binaryFile` data source.
BINARY_FILE = columns(
    path=TEXT, modificationTime=TimestampType(), length=LONG, content=BYTES
)

STAGED_LINES = columns(
    item_selection_id=TEXT,
    order_id=TEXT,
    export_date=DATE,
    sent_at=TIMESTAMP_NTZ,
    item_id=TEXT,
    item_name_at_sale=TEXT,
    sales_category=TEXT,
    gross_price=MONEY,
    discount=MONEY,
    net_price=MONEY,
    qty=INT,
    is_voided=BOOLEAN,
)

ITEM_ATTRIBUTES = columns(
    item_name=TEXT,
    category_group=TEXT,
    category=TEXT,
    supplier=TEXT,
    price=MONEY,
    cost=MONEY,
    gross_margin=FRACTION,
    barcode=TEXT,
)
DIM_ITEM_HISTORY = columns(
    columns(item_history_key=TEXT, item_id=TEXT),
    ITEM_ATTRIBUTES,
    valid_from=DATE,
    valid_to=DATE,
    is_current=BOOLEAN,
)
DIM_ITEM = columns(
    columns(item_key=TEXT, item_id=TEXT), ITEM_ATTRIBUTES, valid_from=DATE
)
DIM_VENDOR = columns(vendor_key=TEXT, vendor_name=TEXT)
DIM_CATEGORY = columns(category_key=TEXT, category_group=TEXT, category=TEXT)
DIM_DATE = columns(
    date_day=TIMESTAMP_NTZ,
    year=LONG,
    month=LONG,
    day_of_month=LONG,
    quarter=LONG,
    day_name=TEXT,
    month_name=TEXT,
    is_weekend=BOOLEAN,
)
FACT_SALES = columns(
    sales_key=TEXT,
    item_selection_id=TEXT,
    order_id=TEXT,
    date_key=DATE,
    sent_at=TIMESTAMP_NTZ,
    item_id=TEXT,
    item_history_key=TEXT,
    vendor_key=TEXT,
    category_key=TEXT,
    qty=INT,
    gross_price=MONEY,
    discount=MONEY,
    net_price=MONEY,
    extended_cost=LINE_MONEY,
    margin_amount=LINE_MONEY,
    margin_pct=DOUBLE,
    is_voided=BOOLEAN,
)
FACT_ORDERS = columns(
    order_id=TEXT,
    store=TEXT,
    date_key=DATE,
    opened_at=TIMESTAMP_NTZ,
    guest_count=INT,
    order_total=MONEY,
    is_voided=BOOLEAN,
    line_count=LONG,
    item_count=LONG,
    units_sold=LONG,
    net_revenue=TOTAL_MONEY,
    total_margin=TOTAL_MONEY,
    blended_margin_pct=DOUBLE,
)
DAILY_SALES_SUMMARY = columns(
    date_key=DATE,
    category_group=TEXT,
    category=TEXT,
    line_item_count=LONG,
    units_sold=LONG,
    gross_revenue=TOTAL_MONEY,
    total_discount=TOTAL_MONEY,
    net_revenue=TOTAL_MONEY,
    total_margin=TOTAL_MONEY,
    blended_margin_pct=DOUBLE,
)
