"""Schemas and column groups for raw exports, till messages and the sales table."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SALES_SCHEMA = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("category", StringType()),
        StructField("item", StringType()),
        StructField("price_per_unit", DoubleType()),
        StructField("quantity", LongType()),
        StructField("total_spent", DoubleType()),
        StructField("payment_method", StringType()),
        StructField("location", StringType()),
        StructField("transaction_date", DateType()),
        StructField("discount_applied", StringType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("year_month", StringType()),
    ]
)
SALES_COLUMNS = tuple(SALES_SCHEMA.names)

# Exports contain every table column except the three derived from the transaction date.
EXPORT_FIELDS = SALES_COLUMNS[:11]
TEXT_FIELDS = (
    "transaction_id",
    "customer_id",
    "category",
    "item",
    "payment_method",
    "location",
)
TITLE_CASE_FIELDS = ("category", "payment_method", "location")
NUMBER_FIELDS = ("price_per_unit", "quantity", "total_spent")
RECOVERABLE_FIELDS = ("item", *NUMBER_FIELDS)

# The same item name can occur in several categories, so products need a composite key.
PRODUCT_KEY = ("item", "category")

# Labels assigned during cleaning: a placeholder for unrecoverable items, and the three discount flag values.
UNKNOWN_ITEM = "Unknown Item"
YES, NO, UNKNOWN = DISCOUNT_LABELS = ("Yes", "No", "Unknown")

# CSV exports landed as a table, with one row per line.
LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

# Raw export fields as strings; row_no increases in source order.
RAW_SCHEMA = StructType(
    [
        StructField("row_no", LongType()),
        *(StructField(name, StringType()) for name in EXPORT_FIELDS),
    ]
)

# Messages uploaded by tills; within a transaction, a higher message_id is newer.
MESSAGE_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("sent_at", TimestampNTZType()),
        *(SALES_SCHEMA[name] for name in EXPORT_FIELDS if name != "discount_applied"),
        StructField("discount_applied", BooleanType()),
    ]
)
REJECTED_MESSAGE_SCHEMA = StructType(
    [*MESSAGE_SCHEMA, StructField("reasons", StringType())]
)

# Sales with their source message_id, which is null for rows loaded from a file.
SALES_WITH_MESSAGE_ID_SCHEMA = StructType([*SALES_SCHEMA, MESSAGE_SCHEMA["message_id"]])

# Sales with the source file_name recorded by an incremental load, and sales with both lineage columns.
SALES_WITH_FILE_NAME_SCHEMA = StructType([*SALES_SCHEMA, LINE_SCHEMA["file_name"]])
SALES_WITH_LINEAGE_SCHEMA = StructType(
    [*SALES_WITH_MESSAGE_ID_SCHEMA, LINE_SCHEMA["file_name"]]
)
