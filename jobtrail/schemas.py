"""Declared schemas of the raw tables and of the ledger."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

REQUEST_RECORDS = StructType(
    [
        StructField("record_id", LongType(), False),
        StructField("received_at", TimestampType(), False),
        StructField("body", StringType(), False),
    ]
)

LAUNCHES = StructType(
    [
        StructField("run_id", LongType(), False),
        StructField("application_id", StringType(), True),
        StructField("launch_error", BooleanType(), False),
        StructField("launched_at", TimestampType(), False),
    ]
)

STATE_CHANGES = StructType(
    [
        StructField("run_id", LongType(), False),
        StructField("seq", LongType(), False),
        StructField("state", StringType(), True),
        StructField("changed_at", TimestampType(), False),
        StructField("received_at", TimestampType(), False),
    ]
)

LOG_FILES = StructType(
    [
        StructField("path", StringType(), False),
        StructField("modification_time", TimestampType(), False),
        StructField("length", LongType(), False),
        StructField("content", BinaryType(), False),
    ]
)

LEDGER_COLUMNS = ["work_order_code", "log_content", "job_status", "application_id"]

LEDGER_STORED = StructType(
    [
        StructField("work_order_code", StringType(), False),
        StructField("log_content", StringType(), True),
        StructField("job_status", IntegerType(), False),
        StructField("application_id", StringType(), True),
        StructField("run_id", LongType(), True),
        StructField("phase", IntegerType(), True),
    ]
)

LEDGER_WRITES = StructType(
    [
        StructField("run_id", LongType(), False),
        StructField("phase", IntegerType(), False),
        StructField("work_order_code", StringType(), False),
        StructField("log_content", StringType(), True),
        StructField("job_status", IntegerType(), False),
        StructField("application_id", StringType(), True),
        StructField("written_at", TimestampType(), True),
    ]
)

# Rows of the database that exports read, all its tables in one.
SOURCE_ROWS = StructType(
    [
        StructField("row_id", LongType(), False),
        StructField("table_name", StringType(), True),
        StructField("dt", DateType(), True),
        StructField("item_code", StringType(), True),
        StructField("amount", DecimalType(14, 2), True),
        StructField("remark", StringType(), True),
    ]
)

# Ledger with the order columns of its winning write.
LEDGER = LEDGER_STORED
