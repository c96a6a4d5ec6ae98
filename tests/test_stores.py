from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.sources.tables import SCHEMAS
from shoplens.sources import cells
from shoplens.sources.catalog import create_database, create_tables, list_tables


def _derby(spark, folder, ddl):
    url = f"jdbc:derby:{folder}/db;create=true"
    conn = spark.sparkContext._jvm.java.sql.DriverManager.getConnection(url)
    try:
        conn.createStatement().execute(ddl)
    finally:
        conn.close()
    return url


def test_cells_round_trip_newest_write_wins(spark, scratch):
    store = f"{scratch}/cells"
    roster = spark.createDataFrame([(1001, "ann"), (-1, "neg"), (7, None)], "id bigint, name string")
    cells.put_cells(spark, cells.name_cells(roster, key_width=4), store)
    cells.put_cells(spark, cells.name_cells(spark.createDataFrame([(1001, "anne")], "id bigint, name string"), key_width=4), store)
    extra = spark.createDataFrame([(bytearray(b"\x00\x00\x00\x05"), "info", "city", bytearray(b"Oslo"), 1)], cells.CELL_STORE_SCHEMA)
    extra.write.mode("append").parquet(store)
    got = {r["key_int"]: r["name"] for r in cells.latest_names(cells.read_cells(spark, store)).collect()}
    assert got == {1001: "anne", -1: "neg", 5: None}
    hexed = {r[0] for r in cells.read_cells(spark, store).select(F.hex("row_key")).collect()}
    assert {"000003E9", "FFFFFFFF"} <= hexed


def test_catalog_tables_are_created_once(spark, scratch):
    create_database(spark, "shop_case", f"{scratch}/db")
    schemas = {n: SCHEMAS[n] for n in ("stock_orders", "stock_lines", "calendar_days")}
    create_tables(spark, "shop_case", schemas)
    assert sorted(r[0] for r in list_tables(spark, "shop_case").collect()) == sorted(schemas)
    assert spark.table("shop_case.stock_lines").schema.simpleString().startswith("struct<ordernumber:string,rownum:int")
    with pytest.raises(Exception):
        create_tables(spark, "shop_case", {"stock_orders": schemas["stock_orders"]})
