"""Where each side's tables live, and how to read them.

A *side* maps catalog names (schema and table, resolved without case) to
DataFrames.  ``FileSide`` reads files laid out by a naming rule;
``JdbcSide`` reads a live database through Spark's JDBC source with a
partitioned scan.  Either way the result is a plain DataFrame with the
stored column names, order and types, so every check runs the same on both.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession


class TableUnavailable(Exception):
    """A table of one side cannot be read (no data, or the read failed)."""


@dataclass(frozen=True)
class FileSide:
    """Tables stored as files, one per table, named by a rule.

    ``schemas`` maps each schema name (compared without case) to a file name
    template with ``{table}`` standing for the lower-cased table name, e.g.
    ``{"APP": "src_{table}.parquet"}``.  Tables of other schemas do not exist.
    """

    spark: SparkSession
    root: str
    schemas: Mapping[str, str]
    label: str = ""
    format: str = "parquet"

    def path(self, schema: str, table: str) -> str:
        templates = {k.lower(): v for k, v in self.schemas.items()}
        template = templates.get(schema.strip().lower())
        if template is None:
            raise TableUnavailable(f"{schema}.{table}: schema {schema!r} is not on this side")
        return f"{self.root.rstrip('/')}/{template.format(table=table.strip().lower())}"

    def read(self, schema: str, table: str) -> DataFrame:
        path = self.path(schema, table)
        try:
            return self.spark.read.format(self.format).load(path)
        except (PySparkException, Py4JJavaError) as exc:  # absent, or no file of this format
            raise TableUnavailable(f"{schema}.{table}: no data at {path}") from exc

    def version(self, schema: str, table: str) -> str | None:
        """Place, size and time of the table's files; None if there are none."""
        try:
            place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(schema, table))
            files = place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            found = files.listStatus(place)
        except (TableUnavailable, Py4JJavaError):
            return None
        return ";".join(sorted(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}" for f in found))


@dataclass(frozen=True)
class JdbcSide:
    """Tables of a database read through Spark's JDBC source.

    ``partitions`` maps a lower-cased ``schema.table`` to a numeric or date
    column that splits the scan into ``num_partitions`` range reads, so a
    large table is fetched by many executors at once.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict)
    partitions: Mapping[str, str] = field(default_factory=dict)
    num_partitions: int = 64
    label: str = ""

    def version(self, schema: str, table: str) -> str:
        """A new value each time: a database doesn't tell whether a table has changed."""
        return uuid.uuid4().hex

    def read(self, schema: str, table: str) -> DataFrame:
        name = f"{schema}.{table}"
        reader = self.spark.read.format("jdbc").option("url", self.url)
        for k, v in self.properties.items():
            reader = reader.option(k, v)
        column = self.partitions.get(name.lower())
        try:
            if column:
                bounds = (
                    self.spark.read.format("jdbc")
                    .option("url", self.url)
                    .options(**dict(self.properties))
                    .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {name}")
                    .load()
                    .first()
                )
                if bounds is not None and bounds["lo"] is not None:
                    reader = (
                        reader.option("partitionColumn", column)
                        .option("lowerBound", str(bounds["lo"]))
                        .option("upperBound", str(bounds["hi"]))
                        .option("numPartitions", str(self.num_partitions))
                    )
            return reader.option("dbtable", name).load()
        except Exception as exc:
            raise TableUnavailable(f"{name}: {exc}") from exc

    def query(self, sql: str) -> DataFrame:
        reader = self.spark.read.format("jdbc").option("url", self.url)
        for k, v in self.properties.items():
            reader = reader.option(k, v)
        return reader.option("query", sql).load()


def scan_table(side, schema: str, table: str) -> DataFrame:
    """Every stored row of one table, with its stored schema; nothing is cast."""
    return side.read(schema, table)


def scan_query(
    spark: SparkSession,
    sql: str,
    tables: Mapping[str, DataFrame],
    params: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a parameterised Spark SQL query over one side's tables.

    Table references are written ``{name}`` and bound to the DataFrames in
    ``tables``; values are written ``:name`` and bound from ``params`` as
    values, never pasted into the query text.
    """
    return spark.sql(sql, args=dict(params or {}), **dict(tables))
