"""Declared schemas of the shop's tables and a reader that applies them.

Every reader states its schema instead of inferring it, so a job fails early on
a type change and Spark reads only the columns a plan needs (the parquet scan
shows them in ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Sales order headers, order lines and the calendar dimension.
ORDERS_SCHEMA = "ordernumber string, locationid string, dateid string"
LINES_SCHEMA = (
    "ordernumber string, rownum int, itemid string, number int, price double, amount double"
)
CALENDAR_SCHEMA = (
    "dateid string, years int, theyear int, month int, day int, weekday int, week int, "
    "quarter int, period int, halfmonth int"
)

# Raw line files: click log, member export, rating and item document files.
CLICK_LINES_SCHEMA = "line string"
MEMBER_LINES_SCHEMA = "line string"
RATING_LINES_SCHEMA = "seq bigint, line string"
ITEM_DOC_LINES_SCHEMA = "seq bigint, line string"

# Text files that are loaded whole, and a click log delivered file by file.
FILE_LINES_SCHEMA = "file_name string, line_no bigint, line string"

# Text feed lines with their arrival time.
TEXT_LINES_SCHEMA = "file_name string, line_no bigint, line string, received_at timestamp"

# A stored message log with the columns a log consumer sees, and the ledger of
# committed consumer positions.
MESSAGE_LOG_SCHEMA = (
    "topic string, partition_id int, log_offset bigint, msg_key binary, msg_value binary, "
    "log_time timestamp"
)
OFFSET_LEDGER_SCHEMA = (
    "consumer_group string, topic string, partition_id int, next_offset bigint, "
    "commit_seq bigint, committed_at timestamp"
)

# Operational roster and the wide-column cell store.
ROSTER_SCHEMA = "id bigint, name string"
CELL_STORE_SCHEMA = (
    "row_key binary, family string, qualifier string, cell_value binary, version bigint"
)

SCHEMAS = {
    "stock_orders": ORDERS_SCHEMA,
    "stock_lines": LINES_SCHEMA,
    "calendar_days": CALENDAR_SCHEMA,
    "ad_click_lines": CLICK_LINES_SCHEMA,
    "member_json": MEMBER_LINES_SCHEMA,
    "rating_lines": RATING_LINES_SCHEMA,
    "item_doc_lines": ITEM_DOC_LINES_SCHEMA,
    "import_files": FILE_LINES_SCHEMA,
    "ad_click_files": FILE_LINES_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "message_log": MESSAGE_LOG_SCHEMA,
    "offset_ledger": OFFSET_LEDGER_SCHEMA,
    "roster": ROSTER_SCHEMA,
    "cell_store": CELL_STORE_SCHEMA,
}


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a parquet table with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def table_path(folder: str, name: str) -> str:
    """The parquet file of a named table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the shop's tables from a folder, with its declared schema."""
    return read_table(spark, table_path(folder, name), SCHEMAS[name])


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Append rejected input rows, unchanged, to a quarantine folder."""
    rejected.write.mode("append").parquet(path)
