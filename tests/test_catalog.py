"""Catalog discovery, mapping cleanup and pairing on small catalogs built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from concordia.sources import catalog

CONSTRAINTS = (
    "side string, schema_name string, table_name string, constraint_name string, kind string, "
    "column_name string, position int, ref_schema string, ref_table string, ref_column string, enabled boolean"
)
MAP = (
    "source_schema string, source_table string, target_schema string, target_table string, "
    "key_columns array<string>, chunks int"
)


def constraints(spark):
    rows = [
        ("ORA", "APP", "LINES", "PK_LINES", "P", "LINE_NO", 2, None, None, None, True),
        ("ORA", "APP", "LINES", "PK_LINES", "P", "ORDER_ID", 1, None, None, None, False),
        ("ORA", "APP", "ORDERS", "PK_ORDERS", "P", "ORDER_ID", 1, None, None, None, True),
        ("ORA", "APP", "ORDERS", "UQ_REF", "U", "REF", 1, None, None, None, True),
        ("ORA", "OTHER", "T", "PK_T", "P", "ID", 1, None, None, None, True),
        ("PG", "public", "lines", "fk_lines", "R", "order_id", 1, "public", "orders", "id", False),
        ("PG", "public", "pairs", "fk_pair", "R", "b", 2, "public", "parent", "y", True),
        ("PG", "public", "pairs", "fk_pair", "R", "a", 1, "public", "parent", "x", True),
    ]
    return spark.createDataFrame(rows, CONSTRAINTS)


def test_discover_keys_orders_composite_keys(spark):
    keys = {r["table_name"]: r["key_columns"] for r in catalog.discover_keys(constraints(spark), "ORA", "APP").collect()}
    assert keys == {"LINES": ["ORDER_ID", "LINE_NO"], "ORDERS": ["ORDER_ID"]}


def test_discover_foreign_keys_pairs_by_position(spark):
    fks = {r["fk_name"]: r for r in catalog.discover_foreign_keys(constraints(spark), "PG", "public").collect()}
    assert fks["fk_pair"]["child_columns"] == ["a", "b"]
    assert fks["fk_pair"]["parent_columns"] == ["x", "y"]
    assert fks["fk_lines"]["parent_table"] == "orders"


def test_read_table_map_cleans_and_flags(spark):
    # Made-up mapping rows typed with stray spaces and mistakes.
    rows = [
        (" app", "orders ", "PUBLIC", " Orders", ["ORDER_ID "], None),
        ("APP", "ORDERS", "public", "orders", ["ORDER_ID"], None),
        ("APP", "T", "public", "t", [], 5),
        ("APP", "U", "public", "u", ["A", " "], 5),
        ("APP", "V", "public", "v", None, 5),
        ("APP", "W", "public", "", ["A"], 5),
        ("APP", "X", "public", "x", ["A"], 0),
    ]
    out = catalog.read_table_map(spark.createDataFrame(rows, MAP)).collect()
    by_table = {r["source_table"]: r for r in out}
    assert len(out) == 6
    assert by_table["ORDERS"]["target_table"] == "orders" and by_table["ORDERS"]["chunks"] == 100
    assert by_table["ORDERS"]["valid"] and by_table["ORDERS"]["error"] is None
    assert {t for t, r in by_table.items() if not r["valid"]} == {"T", "U", "V", "W", "X"}


def test_pair_tables_prefers_most_chunks_then_smallest_name(spark):
    keys = catalog.discover_keys(constraints(spark), "ORA", "APP")
    rows = [
        ("APP", "ORDERS", "public", "orders_b", ["ORDER_ID"], 20),
        ("APP", "ORDERS", "public", "orders_a", ["ORDER_ID"], 20),
        ("APP", "ORDERS", "public", "orders_c", ["ORDER_ID"], 10),
        ("APP", "ORDERS", "public", "orders_z", ["ORDER_ID"], 0),
    ]
    pairs = {r["source_table"]: r for r in catalog.pair_tables(keys, spark.createDataFrame(rows, MAP)).collect()}
    assert pairs["ORDERS"]["target_table"] == "orders_a" and pairs["ORDERS"]["chunks"] == 20
    assert pairs["LINES"]["target_table"] == "lines" and pairs["LINES"]["chunks"] == 100
    assert pairs["LINES"]["key_columns"] == ["ORDER_ID", "LINE_NO"]


def test_type_classes(spark):
    names = ["NUMBER(12,2)", "BINARY_DOUBLE", "double precision", "TIMESTAMP(6) WITH TIME ZONE", "DATE",
             "VARCHAR2(30)", "NCLOB", "character varying", "text", "BLOB", "jsonb"]
    df = spark.createDataFrame([(n,) for n in names], "t string")
    got = [r[0] for r in df.select(catalog.data_type_class(F.col("t"))).collect()]
    assert got == ["number", "number", "number", "datetime", "datetime",
                   "text", "text", "text", "text", "other", "other"]


def test_scan_query_binds_parameters_as_values(spark):
    from concordia.sources.tables import scan_query

    orders = spark.createDataFrame([(1, "CHF"), (2, "EUR"), (3, None), (4, "chf")], "id long, currency string")
    sql = "SELECT id FROM {t} WHERE currency = :cur"
    got = scan_query(spark, sql, {"t": orders}, {"cur": "CHF"})
    assert [r["id"] for r in got.collect()] == [1]
    # Made-up hostile value: it must be compared as text, not run as SQL.
    hostile = scan_query(spark, sql, {"t": orders}, {"cur": "CHF' OR '1'='1"})
    assert hostile.count() == 0
