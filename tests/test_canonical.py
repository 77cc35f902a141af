"""Canonical text of values and rows, and the row hash."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from concordia.functions.canonical import (
    NULL_MARKER,
    canonical_row,
    hash32,
    render_field,
    render_value,
)


def rendered(spark, values, ddl, **opts):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    dtype = df.schema["x"].dataType
    return [r[0] for r in df.select(render_value(F.col("x"), dtype, **opts)).collect()]


def field(spark, values, ddl, **opts):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    dtype = df.schema["x"].dataType
    return [r[0] for r in df.select(render_field(F.col("x"), dtype, **opts)).collect()]


def test_equal_numbers_of_different_types_agree(spark):
    assert rendered(spark, [100], "int") == ["100"]
    assert rendered(spark, [100], "smallint") == ["100"]
    assert rendered(spark, [Decimal("100.00")], "decimal(12,2)") == ["100"]
    assert rendered(spark, [Decimal("100.0000")], "decimal(14,4)") == ["100"]
    assert rendered(spark, [100.0], "double") == ["100"]


def test_fractions_and_rounding(spark):
    assert rendered(spark, [Decimal("1.50")], "decimal(12,2)") == ["1.5"]
    assert rendered(spark, [1e7, -0.0, 5e-10, 4e-10, -4e-10], "double") == [
        "10000000", "0", "0.000000001", "0", "0",
    ]
    assert rendered(spark, [0.1], "float") == ["0.1"]
    assert rendered(spark, [Decimal("1.0000000005"), Decimal("-1.0000000005")], "decimal(20,10)") == [
        "1.000000001", "-1.000000001",
    ]
    assert rendered(spark, [-12.5, 0.30000000000000004], "double") == ["-12.5", "0.3"]


def test_special_and_huge_numbers(spark):
    texts = field(spark, [float("nan"), float("inf"), float("-inf"), None], "double")
    assert texts == ["NaN", "Infinity", "-Infinity", NULL_MARKER]
    big = rendered(spark, [1e30], "double")[0]
    assert big and big != NULL_MARKER and "E" not in big
    wide = rendered(spark, [Decimal("12345678901234567890123456789012345678")], "decimal(38,0)")
    assert wide == ["12345678901234567890123456789012345678"]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numbers_do_not_depend_on_ansi_mode(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert rendered(spark, [Decimal("0E-9"), Decimal("1E-9")], "decimal(38,9)") == ["0", "0.000000001"]
        assert rendered(spark, [0.0, 1e-9], "double") == ["0", "0.000000001"]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_dates_and_timestamps(spark):
    assert rendered(spark, [dt.date(2024, 1, 2)], "date") == ["2024-01-02T00:00:00.000"]
    assert rendered(spark, [dt.datetime(2024, 1, 2, 3, 4, 5, 999999)], "timestamp_ntz") == [
        "2024-01-02T03:04:05.999"
    ]
    utc = dt.timezone.utc
    assert rendered(spark, [dt.datetime(2024, 1, 2, 3, 4, 5, 999999, tzinfo=utc)], "timestamp") == [
        "2024-01-02T03:04:05.999"
    ]
    assert rendered(spark, [dt.datetime(1969, 12, 31, 23, 59, 59, 1000)], "timestamp_ntz") == [
        "1969-12-31T23:59:59.001"
    ]


def test_times_do_not_depend_on_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ntz = rendered(spark, [dt.datetime(2024, 3, 10, 2, 30)], "timestamp_ntz")
        assert ntz == ["2024-03-10T02:30:00.000"]
        zoned = rendered(
            spark, [dt.datetime(2024, 7, 1, 0, 0, 0, 250000, tzinfo=dt.timezone.utc)], "timestamp"
        )
        assert zoned == ["2024-07-01T00:00:00.250"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_text_trimming_and_escaping(spark):
    assert rendered(spark, ["ab  ", "ab\t", "ab ", "  ab"], "string") == ["ab", "ab\t", "ab ", "  ab"]
    assert rendered(spark, ["a|b", "a\\b", "∅"], "string") == ["a\\|b", "a\\\\b", "\\∅"]
    assert field(spark, ["", None, "∅"], "string") == ["", NULL_MARKER, "\\∅"]
    assert field(spark, ["", "   ", None], "string", empty_as_null=True) == [NULL_MARKER] * 3
    # Unicode forms are kept apart: precomposed and decomposed e-acute differ.
    assert len(set(rendered(spark, ["é", "é"], "string"))) == 2


def test_other_types(spark):
    assert rendered(spark, [True, False], "boolean") == ["true", "false"]
    assert rendered(spark, [bytearray(b"\x01\xab")], "binary") == ["01AB"]
    assert rendered(spark, [["ORDER_ID", "LINE_NO  "], ["a", None]], "array<string>") == [
        '["ORDER_ID","LINE_NO"]', '["a","\\∅"]',
    ]
    maps = spark.createDataFrame([({"b": 1, "a": 2},), ({"a": 2, "b": 1},)], "m map<string,int>")
    out = maps.select(render_value(F.col("m"), maps.schema["m"].dataType)).collect()
    assert out[0][0] == out[1][0] == '{"a":"2","b":"1"}'
    # Keys that only differ in trailing spaces are both kept.
    alike = spark.createDataFrame([({"a": 1, "a ": 2},), (None,), ({},)], "m map<string,int>")
    out = alike.select(render_value(F.col("m"), alike.schema["m"].dataType)).collect()
    assert [r[0] for r in out] == ['{"a":"1","a":"2"}', None, "{}"]


def test_list_elements_are_escaped_before_the_list(spark):
    lists = [[None], ["∅"], ["a|b\\"], [], ["", " "]]
    assert rendered(spark, lists, "array<string>") == [
        '["\\∅"]', '["\\\\\\\\\\∅"]', '["a' + "\\" * 5 + '|b' + "\\" * 8 + '"]', "[]", '["",""]',
    ]


def test_rows_keep_field_positions(spark):
    df = spark.createDataFrame(
        [("a|", "b"), ("a", "|b"), (None, "x"), ("x", None)], "p string, q string"
    )
    rows = [r[0] for r in df.select(canonical_row(df)).collect()]
    assert len(set(rows)) == 4
    assert rows[2] == "∅|x"


def test_rows_agree_across_physical_types(spark):
    a = spark.createDataFrame([(1, Decimal("2.50"), "X  ")], "k int, v decimal(12,2), s string")
    b = spark.createDataFrame([(1, Decimal("2.5000"), "X")], "k smallint, v decimal(14,4), s string")
    assert a.select(canonical_row(a)).first()[0] == b.select(canonical_row(b)).first()[0]


def test_hash_values(spark):
    df = spark.createDataFrame([("a",), ("b",), ("∅",)], "r string")
    assert [r[0] for r in df.select(hash32(F.col("r"))).collect()] == [214005177, -1830068226, 711929493]


def test_every_type_class_is_covered():
    from concordia.functions.canonical import type_class

    assert type_class(T.LongType()) == "number"
    assert type_class(T.DecimalType(12, 2)) == "number"
    assert type_class(T.TimestampNTZType()) == "datetime"
    assert type_class(T.StringType()) == "text"
    assert type_class(T.BinaryType()) == "other"


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sql_text_form_equals_column_form(spark, ansi):
    from decimal import Decimal as D

    from concordia.functions.canonical import value_sql

    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        utc = dt.timezone.utc
        rows = [
            (1, D("1.50"), D("0.0000000005"), 0.1, 1e30, -0.0, 0.25, "a|b\\\\c∅  ", True,
             dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 3, 4, 5, 999999), dt.datetime(1969, 12, 31, 23, 59, 59, 1000, tzinfo=utc), bytearray(b"\x00\xff")),
            (None, None, None, None, float("nan"), float("-inf"), None, "", None, None, None, None, None),
            (-7, D("-0.00"), D("12.3456789012"), 5e-10, 4e-10, 123456.7, 1.5, "   ", False,
             dt.date(1, 1, 1), dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 7, 1, tzinfo=utc), bytearray(b"")),
        ]
        ddl = ("i int, d decimal(12,2), e decimal(20,10), f double, g double, h double, fl float, s string, "
               "b boolean, dd date, n timestamp_ntz, t timestamp, bin binary")
        df = spark.createDataFrame(rows, ddl)
        for opts in ({}, {"empty_as_null": True}, {"escape": False}):
            for f in df.schema.fields:
                text = value_sql(f.name, f.dataType, ansi=ansi == "true", **opts)
                col = render_value(F.col(f.name), f.dataType, **opts)
                got = df.select(F.expr(text).alias("a"), col.alias("b")).collect()
                assert [r["a"] for r in got] == [r["b"] for r in got], (f.name, opts)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
