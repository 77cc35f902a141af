"""CSV reports: one folder per report, one CSV file with a header inside.

Reports are small summaries (counts, chunk sums, verdicts), so each is
written as a single part file.  ``overwrite`` replaces the files of an
earlier run; an empty report still gets its header line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Report name -> column list, in the order written.
REPORT_SCHEMAS = {
    "recon_summary": "side string, schema_name string, table_name string, rows_exact bigint",
    "recon_chunks": (
        "side string, schema_name string, table_name string, chunk_id int, "
        "chunk_sum bigint, rows_in_chunk bigint"
    ),
    "mismatched_chunks": (
        "schema_name string, table_name string, chunk_id int, source_sum bigint, "
        "target_sum bigint, source_rows bigint, target_rows bigint"
    ),
    "missing_tables": (
        "source_schema string, source_table string, target_schema string, "
        "target_table string, error string"
    ),
    "differing_keys": "table_name string, key_text string, kind string",
    "invalid_mappings": (
        "source_schema string, source_table string, target_schema string, "
        "target_table string, error string"
    ),
}
FK_REPORT_SCHEMA = "fk_name string, orphan_rows bigint"


def write_csv(df: DataFrame, path: str, *, single_file: bool = True) -> int:
    """Write ``df`` as CSV with a header, replacing what was there; return its rows."""
    written = Observation()
    df = df.observe(written, F.count(F.lit(1)).alias("rows"))
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .csv(path)
    )
    return written.get.get("rows", 0)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a report back with its declared schema."""
    options = {"header": True, "escape": '"', "multiLine": True, "nullValue": "\0"}  # so that quoted empty text is not NULL
    return spark.read.options(**options).schema(schema).csv(path)


def write_reports(reports: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each named report below ``folder``; one row per report: report, rows."""
    spark = next(iter(reports.values())).sparkSession
    rows = []
    for name, df in reports.items():
        n = write_csv(df, f"{folder.rstrip('/')}/{name}")
        rows.append((name, n))
    return spark.createDataFrame(rows, "report string, rows bigint").orderBy(F.col("report"))
