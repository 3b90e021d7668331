"""Column names and fixed schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

INVOICE = "invoice_no"
SOLD_ON = "sold_on"
SOLD_AT = "sold_at"
CLIENT = "client_name"
PRODUCT = "product"
UNIT = "unit"
QUANTITY = "quantity"
AMOUNT = "amount"
REASON = "reason"
YEAR_MONTH = "year_month"

# The seven columns of a raw invoice line, in export order.  Duplicate
# detection compares all of them.
RAW_COLUMNS = [INVOICE, SOLD_ON, CLIENT, PRODUCT, UNIT, QUANTITY, AMOUNT]

# The text columns the cleaning standardises by default.
TEXT_COLUMNS = [PRODUCT, UNIT, CLIENT]

# Exact money type of a cleaned line; sums over it do not depend on row order.
MONEY = T.DecimalType(18, 4)

RAW_SCHEMA = T.StructType(
    [
        T.StructField(INVOICE, T.StringType()),
        T.StructField(SOLD_ON, T.StringType()),
        T.StructField(CLIENT, T.StringType()),
        T.StructField(PRODUCT, T.StringType()),
        T.StructField(UNIT, T.StringType()),
        T.StructField(QUANTITY, T.DoubleType()),
        T.StructField(AMOUNT, T.StringType()),
    ]
)

AUDIT_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField(REASON, T.StringType())])

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField(INVOICE, T.StringType()),
        T.StructField(SOLD_AT, T.TimestampNTZType()),
        T.StructField(CLIENT, T.StringType()),
        T.StructField(PRODUCT, T.StringType()),
        T.StructField(UNIT, T.StringType()),
        T.StructField(QUANTITY, T.DoubleType()),
        T.StructField(AMOUNT, MONEY),
    ]
)

# Clean lines as the analyses read them (amount as a double).
SALES_SCHEMA = T.StructType(
    [
        T.StructField(INVOICE, T.StringType()),
        T.StructField(SOLD_AT, T.TimestampNTZType()),
        T.StructField(CLIENT, T.StringType()),
        T.StructField(PRODUCT, T.StringType()),
        T.StructField(UNIT, T.StringType()),
        T.StructField(QUANTITY, T.DoubleType()),
        T.StructField(AMOUNT, T.DoubleType()),
    ]
)

# Rejection reasons of the cleaning job, in the order they are tested.
DUPLICATE = "Duplicate"
NONPOSITIVE_QUANTITY = "Zero or Negative Quantity"
INVALID_DATE = "Invalid Date"
# Rows with no quantity are dropped; they are only logged on request.
MISSING_QUANTITY = "Missing Quantity"
INVALID_AMOUNT = "Invalid Amount"
