"""Canonical text of values and rows, and the 32-bit row hash.

Both sides of a comparison render every value through the same rules, so
equal data stored under different physical types (``decimal(12,2)`` against
``decimal(14,4)``, ``int`` against ``smallint``, padded ``CHAR`` against
unpadded text, zoned against UTC timestamps) gives the same text:

* integers: plain digits;
* decimals, doubles, floats: rounded half-up to 9 fraction digits, written
  without exponent, grouping, trailing fraction zeros or trailing point;
  negative zero is ``0``; NaN and infinities keep their names.  A float is
  taken through its own string form first, so ``0.1f`` is ``0.1``;
* dates and timestamps: ``yyyy-MM-ddTHH:mm:ss.SSS``, truncated to the
  millisecond; zoned timestamps in UTC, timestamps without zone as stored,
  whatever the session time zone; dates at midnight;
* text: trailing U+0020 removed, then backslash, ``|`` and ``∅`` escaped
  with a backslash so the separator and NULL marker cannot be forged;
* booleans ``true``/``false``; binary as upper-case hex; lists, maps and
  structs as JSON of their canonical elements, then escaped as text.

Everything is a native ``Column`` expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Marker written in place of NULL, and the separator between fields of a row.
NULL_MARKER = "∅"
SEPARATOR = "|"
# Fraction digits kept for decimals and floating point values.
FRACTION_DIGITS = 9

_MICROS_PER_DAY = 86_400_000_000
_ESCAPE_PATTERN = r"([\\|∅])"
_ESCAPE_REPLACEMENT = r"\\$1"

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL_TYPES = (T.FloatType, T.DoubleType, T.DecimalType)
DATETIME_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)
TEXT_TYPES = (T.StringType, T.CharType, T.VarcharType)


def type_class(dtype: T.DataType) -> str:
    """number, datetime, text or other, for a Spark type."""
    if isinstance(dtype, INTEGRAL_TYPES + FRACTIONAL_TYPES):
        return "number"
    if isinstance(dtype, DATETIME_TYPES):
        return "datetime"
    if isinstance(dtype, TEXT_TYPES):
        return "text"
    return "other"


def _strip_fraction_zeros(text: Column) -> Column:
    """'100.000' -> '100', '1.500' -> '1.5'.  Only for text that has a '.'."""
    return F.rtrim(F.rtrim(text, F.lit("0")), F.lit("."))


def _plain_decimal(value: Column, scale: int) -> Column:
    """Plain text of a decimal, never in exponent form.

    Under ANSI evaluation (Spark's default) a decimal casts to its plain
    string; otherwise a scale above 6 can come out as '0E-9', so the value
    is printed with format_number and its grouping commas removed.
    """
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    ansi = spark is not None and str(spark.conf.get("spark.sql.ansi.enabled", "true")).lower() == "true"
    if ansi or scale <= 6:
        return value.cast("string")
    return F.regexp_replace(F.format_number(value, scale), ",", "")


def render_number(col: Column, dtype: T.DataType) -> Column:
    """Plain decimal text of a numeric column; NULL stays NULL."""
    if isinstance(dtype, INTEGRAL_TYPES):
        return col.cast("string")
    if isinstance(dtype, T.DecimalType):
        scale = dtype.scale
        value = col
        if scale > FRACTION_DIGITS:
            # round() on decimals is half-up (away from zero) and exact.
            value = F.round(col, FRACTION_DIGITS)
            scale = FRACTION_DIGITS
        # A decimal has no negative zero, so only fraction zeros go.
        text = _plain_decimal(value, scale)
        return _strip_fraction_zeros(text) if scale > 0 else text
    if isinstance(dtype, T.FloatType):
        # A float is first taken as its own shortest text, then as a double.
        col = col.cast("string").cast("double")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        # A double casts to decimal through its decimal digits, rounded
        # half-up to 9 places (so -0.0 and -4e-10 become 0).  Values of 1e29
        # or more do not fit decimal(38,9) and take the slower formatter,
        # which rounds alike.  Each branch renders its value once.
        as_decimal = _plain_decimal(col.cast(f"decimal(38,{FRACTION_DIGITS})"), FRACTION_DIGITS)
        big = F.format_string(f"%.{FRACTION_DIGITS}f", col)
        return (
            F.when(col.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(col) | (F.abs(col) == F.lit(float("inf"))), col.cast("string"))
            .when(F.abs(col) < F.lit(1e29), _strip_fraction_zeros(as_decimal))
            .otherwise(_strip_fraction_zeros(big))
        )
    raise TypeError(f"not a numeric type: {dtype}")


def _clock(date_text: Column, hours: Column, minutes: Column, seconds: Column, millis: Column) -> Column:
    """yyyy-MM-ddTHH:mm:ss.SSS from a date text and clock fields."""

    def pad(c: Column, n: int) -> Column:
        return F.lpad(c.cast("string"), n, "0")

    return F.concat(
        date_text, F.lit("T"), pad(hours, 2), F.lit(":"), pad(minutes, 2), F.lit(":"),
        pad(seconds, 2), F.lit("."), pad(millis, 3),
    )


def _render_instant(ts: Column) -> Column:
    """yyyy-MM-ddTHH:mm:ss.SSS of a zoned timestamp, in UTC, in any session zone."""
    # Epoch seconds and microseconds are absolute; all arithmetic below stays
    # exact (seconds fit a double's 53 bits, time of day is below 2^37).
    days = F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int")
    time_of_day = F.pmod(F.unix_micros(ts), F.lit(_MICROS_PER_DAY))
    return _clock(
        F.date_from_unix_date(days).cast("string"),
        (time_of_day / F.lit(3_600_000_000)).cast("int"),
        F.pmod((time_of_day / F.lit(60_000_000)).cast("long"), F.lit(60)),
        F.pmod((time_of_day / F.lit(1_000_000)).cast("long"), F.lit(60)),
        F.pmod((time_of_day / F.lit(1_000)).cast("long"), F.lit(1000)),
    )


def render_datetime(col: Column, dtype: T.DataType) -> Column:
    """ISO text to the millisecond, truncated; NULL stays NULL."""
    if isinstance(dtype, T.TimestampType):
        return F.when(col.isNotNull(), _render_instant(col))
    if isinstance(dtype, T.TimestampNTZType):
        # The string form of a value without zone is its stored fields
        # ('yyyy-MM-dd HH:mm:ss[.ffffff]'), whatever the session time zone;
        # date_format would pass it through the session zone instead.
        text = col.cast("string")
        millis = F.rpad(F.substring(text, 21, 3), 3, "0")
        return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("."), millis)
    if isinstance(dtype, T.DateType):
        return F.concat(col.cast("string"), F.lit("T00:00:00.000"))
    raise TypeError(f"not a date or timestamp type: {dtype}")


def escape_text(col: Column) -> Column:
    """Prefix each backslash, '|' and '∅' with a backslash."""
    return F.regexp_replace(col, _ESCAPE_PATTERN, _ESCAPE_REPLACEMENT)


def render_text(col: Column, *, empty_as_null: bool = False, escape: bool = True) -> Column:
    """Text without trailing U+0020, escaped; NULL stays NULL.

    With ``empty_as_null`` a value that is empty after trimming becomes
    NULL, as an Oracle source stores empty text.
    """
    trimmed = F.rtrim(col)
    if empty_as_null:
        trimmed = F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)
    return escape_text(trimmed) if escape else trimmed


def _json_string(text: Column) -> Column:
    """One text as a JSON string with its quotes."""
    listed = F.to_json(F.array(text))
    return F.substring(listed, F.lit(2), F.length(listed) - 2)


def render_other(
    col: Column, dtype: T.DataType, *, empty_as_null: bool = False, escape: bool = True
) -> Column:
    """Booleans, binary, nested values and everything else; NULL stays NULL.

    Elements of lists, maps and structs are rendered as fields are, so that a
    NULL differs from a stored marker, and then written as JSON.  Map entries
    are sorted; keys that render alike are all kept.
    """

    def element(value: Column, kind: T.DataType) -> Column:
        return render_field(value, kind, empty_as_null=empty_as_null, escape=escape)

    if isinstance(dtype, T.BooleanType):
        return col.cast("string")
    if isinstance(dtype, T.BinaryType):
        return F.upper(F.hex(col))
    if isinstance(dtype, T.ArrayType):
        text = F.to_json(F.transform(col, lambda e: element(e, dtype.elementType)))
    elif isinstance(dtype, T.MapType):
        entries = F.transform(
            F.map_entries(col),
            lambda e: F.concat(
                _json_string(element(e["key"], dtype.keyType)), F.lit(":"), _json_string(element(e["value"], dtype.valueType))
            ),
        )
        text = F.concat(F.lit("{"), F.array_join(F.array_sort(entries), ","), F.lit("}"))
    elif isinstance(dtype, T.StructType):
        fields = [element(col[f.name], f.dataType).alias(f.name) for f in dtype.fields]
        text = F.when(col.isNull(), F.lit(None)).otherwise(F.to_json(F.struct(*fields)))
    elif isinstance(dtype, T.VariantType):
        text = F.to_json(col)
    else:
        return col.cast("string")
    return escape_text(text) if escape else text


def render_value(
    col: Column, dtype: T.DataType, *, empty_as_null: bool = False, escape: bool = True
) -> Column:
    """Canonical text of one value by its type class; NULL stays NULL."""
    kind = type_class(dtype)
    if kind == "number":
        return render_number(col, dtype)
    if kind == "datetime":
        return render_datetime(col, dtype)
    if kind == "text":
        return render_text(col, empty_as_null=empty_as_null, escape=escape)
    return render_other(col, dtype, empty_as_null=empty_as_null, escape=escape)


def render_field(
    col: Column, dtype: T.DataType, *, empty_as_null: bool = False, escape: bool = True
) -> Column:
    """Canonical text of one field of a row: NULL becomes the marker."""
    return F.coalesce(
        render_value(col, dtype, empty_as_null=empty_as_null, escape=escape),
        F.lit(NULL_MARKER),
    )


def _fields(df: DataFrame, columns: Sequence[str | int] | None) -> list[T.StructField]:
    """Fields of ``df`` by name or 1-based position, in the order given."""
    fields = df.schema.fields
    if columns is None:
        return list(fields)
    by_name = {f.name.lower(): f for f in fields}
    chosen = []
    for c in columns:
        if isinstance(c, int):
            chosen.append(fields[c - 1])
        else:
            chosen.append(by_name[c.lower()])
    return chosen


def rendered_fields(
    df: DataFrame,
    columns: Sequence[str | int] | None = None,
    *,
    empty_as_null: bool = False,
    escape: bool = True,
) -> list[Column]:
    """One canonical field text per column, NULL as the marker, in order."""
    fields = _fields_sql(df, columns, empty_as_null, escape)
    if fields is not None:
        return [F.expr(f) for f in fields]
    return [
        render_field(F.col(f"`{f.name}`"), f.dataType, empty_as_null=empty_as_null, escape=escape)
        for f in _fields(df, columns)
    ]


def _ansi_session() -> bool:
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    return spark is not None and str(spark.conf.get("spark.sql.ansi.enabled", "true")).lower() == "true"


def _strip_sql(text: str) -> str:
    return f"TRIM(TRAILING '.' FROM TRIM(TRAILING '0' FROM {text}))"


def _plain_decimal_sql(value: str, scale: int, ansi: bool) -> str:
    if ansi or scale <= 6:
        return f"CAST({value} AS STRING)"
    return f"regexp_replace(format_number({value}, {scale}), ',', '')"


def value_sql(
    name: str, dtype: T.DataType, *, empty_as_null: bool = False, escape: bool = True, ansi: bool = True
) -> str | None:
    """The canonical text of a flat column as Spark SQL text (NULL stays NULL).

    The same rules as ``render_value``, written as one SQL expression so a
    wide row costs one call to build instead of hundreds; None for nested
    types, which keep the Column form.
    """
    x = "`" + name.replace("`", "``") + "`"
    if isinstance(dtype, INTEGRAL_TYPES) or isinstance(dtype, T.BooleanType):
        return f"CAST({x} AS STRING)"
    if isinstance(dtype, T.DecimalType):
        scale, value = dtype.scale, x
        if scale > FRACTION_DIGITS:
            value, scale = f"ROUND({x}, {FRACTION_DIGITS})", FRACTION_DIGITS
        text = _plain_decimal_sql(value, scale, ansi)
        return _strip_sql(text) if scale > 0 else text
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        d = f"CAST(CAST({x} AS STRING) AS DOUBLE)" if isinstance(dtype, T.FloatType) else x
        as_decimal = _plain_decimal_sql(f"CAST({d} AS DECIMAL(38,{FRACTION_DIGITS}))", FRACTION_DIGITS, ansi)
        return (
            f"CASE WHEN {d} IS NULL THEN NULL "
            f"WHEN isnan({d}) OR abs({d}) = CAST('Infinity' AS DOUBLE) THEN CAST({d} AS STRING) "
            f"WHEN abs({d}) < CAST(1E29 AS DOUBLE) THEN {_strip_sql(as_decimal)} "
            f"ELSE {_strip_sql(f'format_string(' + chr(39) + '%.9f' + chr(39) + f', {d})')} END"
        )
    if isinstance(dtype, T.TimestampType):
        tod = f"pmod(unix_micros({x}), {_MICROS_PER_DAY})"

        def pad(v: str, n: int) -> str:
            return f"lpad(CAST({v} AS STRING), {n}, '0')"

        return (
            f"CASE WHEN {x} IS NOT NULL THEN concat("
            f"CAST(date_from_unix_date(CAST(FLOOR(unix_seconds({x}) / 86400) AS INT)) AS STRING), 'T', "
            f"{pad(f'CAST({tod} / 3600000000 AS INT)', 2)}, ':', "
            f"{pad(f'pmod(CAST({tod} / 60000000 AS BIGINT), 60)', 2)}, ':', "
            f"{pad(f'pmod(CAST({tod} / 1000000 AS BIGINT), 60)', 2)}, '.', "
            f"{pad(f'pmod(CAST({tod} / 1000 AS BIGINT), 1000)', 3)}) END"
        )
    if isinstance(dtype, T.TimestampNTZType):
        t = f"CAST({x} AS STRING)"
        return f"concat(substring({t}, 1, 10), 'T', substring({t}, 12, 8), '.', rpad(substring({t}, 21, 3), 3, '0'))"
    if isinstance(dtype, T.DateType):
        return f"concat(CAST({x} AS STRING), 'T00:00:00.000')"
    if isinstance(dtype, TEXT_TYPES):
        text = f"NULLIF(rtrim({x}), '')" if empty_as_null else f"rtrim({x})"
        return rf"regexp_replace({text}, r'([\\|∅])', r'\\$1')" if escape else text
    if isinstance(dtype, T.BinaryType):
        return f"upper(hex({x}))"
    return None


def _fields_sql(df: DataFrame, columns, empty_as_null: bool, escape: bool) -> list[str] | None:
    ansi = _ansi_session()
    out = []
    for f in _fields(df, columns):
        text = value_sql(f.name, f.dataType, empty_as_null=empty_as_null, escape=escape, ansi=ansi)
        if text is None:
            return None
        out.append(f"coalesce({text}, '{NULL_MARKER}')")
    return out


def canonical_row(
    df: DataFrame,
    columns: Sequence[str | int] | None = None,
    *,
    empty_as_null: bool = False,
    escape: bool = True,
) -> Column:
    """All fields' canonical texts joined by '|', by position.

    ``columns`` (names or 1-based positions) narrows or reorders the fields;
    by default every column is used in stored order.
    """
    fields = _fields_sql(df, columns, empty_as_null, escape)
    if fields is not None:
        return F.expr(f"concat_ws('{SEPARATOR}', {', '.join(fields)})")
    return F.concat_ws(
        SEPARATOR,
        *rendered_fields(df, columns, empty_as_null=empty_as_null, escape=escape),
    )


def hash32(text: Column) -> Column:
    """Signed 32-bit hash: the first 8 hex digits of MD5, as (u XOR 2^31) - 2^31."""
    unsigned = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return (unsigned.bitwiseXOR(F.lit(1 << 31)) - F.lit(1 << 31)).cast("long")


def digest_parts(text: Column) -> tuple[Column, Column]:
    """The 128 bits of the MD5 of ``text`` as two signed 64-bit numbers.

    Tells two rows of one key apart.  As numbers, unlike text, they stay in
    hash aggregation when there is one row per key to keep.
    """
    digest = F.md5(text)
    first, second = (F.conv(F.substring(digest, at, 16), 16, -10).cast("long") for at in (1, 17))
    return first, second


def key_text(df: DataFrame, key_columns: Sequence[str]) -> Column:
    """Canonical texts of the key fields joined by '|', in the order given."""
    return canonical_row(df, list(key_columns))
