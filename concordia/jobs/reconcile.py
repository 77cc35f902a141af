"""Reconciliation jobs: one pair, all discovered pairs, mapped pairs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concordia.jobs import (
    SOURCE_SCHEMA,
    TARGET_SCHEMA,
    TARGET_SIDE,
    read,
    source_side,
    target_side,
)
from concordia.jobs.catalog import source_pairs, target_catalog
from concordia.jobs.drill import CUTOVER, at_or_after
from concordia.operators.checksums import ORDER_KEY_TEXT, RowOptions
from concordia.operators.diff import key_text_of
from concordia.plans.drilldown import SharedChunks
from concordia.plans.reconcile import (
    DIFF,
    INVALID,
    PairSpec,
    compare_frames,
    foreign_key_report,
    reconcile_frames,
    reconcile_pairs,
    verdict_frame,
)
from concordia.session import scratch_path
from concordia.sinks.reports import REPORT_SCHEMAS, write_csv
from concordia.sources.catalog import discover_foreign_keys, read_table_map
from concordia.sources.tables import scan_query


# Pairs reconciled at the same time by the schema-wide jobs.
PARALLEL_PAIRS = 4


def _orders(spark, data_dir):
    return read(spark, data_dir, "src_orders"), read(spark, data_dir, "tgt_orders")


def reconcile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for APP.ORDERS against public.orders in 100 key-ordered chunks."""
    src, tgt = _orders(spark, data_dir)
    return reconcile_frames(src, tgt, ["ORDER_ID"], target_key=["order_id"], table_name="ORDERS")


def column_subset_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for ORDERS on columns 1, 2, 3, 5 and 7 only (no update times or notes)."""
    src, tgt = _orders(spark, data_dir)
    rows = RowOptions(columns=(1, 2, 3, 5, 7))
    return reconcile_frames(src, tgt, ["ORDER_ID"], target_key=["order_id"], table_name="ORDERS", rows=rows)


def reconcile_empty_as_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for CUSTOMERS with empty text read as NULL on both sides."""
    src, tgt = read(spark, data_dir, "src_customers"), read(spark, data_dir, "tgt_customers")
    rows = RowOptions(empty_as_null=True)
    return reconcile_frames(src, tgt, ["CUSTOMER_ID"], table_name="CUSTOMERS", rows=rows)


def reconcile_text_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for ORDER_LINES with both sides chunked in the text order of the key."""
    src, tgt = read(spark, data_dir, "src_order_lines"), read(spark, data_dir, "tgt_order_lines")
    return reconcile_frames(
        src, tgt, ["ORDER_ID", "LINE_NO"], table_name="ORDER_LINES", order=ORDER_KEY_TEXT
    )


def reconcile_before_cutover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for ORDERS ignoring every key touched on either side at or after the cutover."""
    src, tgt = _orders(spark, data_dir)

    def touched(df: DataFrame, key: str, times: list[str]) -> DataFrame:
        types = {f.name.lower(): f.dataType for f in df.schema.fields}
        late = None
        for t in times:
            c = at_or_after(F.col(t), types[t.lower()], CUTOVER)
            late = c if late is None else (late | c)
        return df.where(late).select(F.col(key).alias("__key"))

    excluded = (
        touched(src, "ORDER_ID", ["UPDATED_AT", "ORDER_DATE"])
        .unionByName(touched(tgt, "order_id", ["updated_at", "order_date"]))
        .distinct()
        .checkpoint(eager=True)
    )
    keep_src = src.join(excluded, src["ORDER_ID"] == excluded["__key"], "left_anti")
    keep_tgt = tgt.join(excluded, tgt["order_id"] == excluded["__key"], "left_anti")
    spec = PairSpec(SOURCE_SCHEMA, "ORDERS", TARGET_SCHEMA, "orders", ("ORDER_ID",), 100, ("order_id",))
    result = compare_frames(spec, keep_src, keep_tgt)
    verdict = verdict_frame(spark, [result])
    return verdict.select(
        "table_name", F.lit(excluded.count()).cast("long").alias("excluded_keys"),
        "source_rows", "target_rows", "mismatched_chunks", "status",
    )


# Order lines of one warehouse; the warehouse is bound as a parameter.
LINES_OF_WAREHOUSE_SQL = (
    "SELECT ORDER_ID, LINE_NO, PRODUCT_CODE, QUANTITY FROM {lines} WHERE rtrim(WAREHOUSE) = :warehouse"
)


def reconcile_query_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for the NORD warehouse's order lines queried on each side."""
    args = {"warehouse": "NORD"}
    src = scan_query(spark, LINES_OF_WAREHOUSE_SQL, {"lines": read(spark, data_dir, "src_order_lines")}, args)
    tgt = scan_query(spark, LINES_OF_WAREHOUSE_SQL, {"lines": read(spark, data_dir, "tgt_order_lines")}, args)
    verdict = reconcile_frames(src, tgt, ["ORDER_ID", "LINE_NO"], chunks=10, table_name="NORD_LINES")
    return verdict.select("source_rows", "target_rows", "mismatched_chunks", "status")


def schema_pairs(spark: SparkSession, data_dir: str) -> list[PairSpec]:
    """Every keyed APP table paired with public.<lower-case name>, 100 chunks."""
    rows = source_pairs(spark, data_dir, with_mapping=False).orderBy("source_table").collect()
    return [
        PairSpec(r["source_schema"], r["source_table"], r["target_schema"], r["target_table"],
                 tuple(r["key_columns"]), r["chunks"])
        for r in rows
    ]


def run_schema(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_rows: int | None = None,
    with_foreign_keys: bool = False,
    on_pair_done=None,
    parallel_pairs: int = PARALLEL_PAIRS,
):
    """Reconcile all discovered pairs and write the reports below ``out_dir``."""
    folder = out_dir or scratch_path(spark, "reconcile")
    extra = {}
    if with_foreign_keys:
        fks = discover_foreign_keys(read(spark, data_dir, "cat_constraints"), TARGET_SIDE, TARGET_SCHEMA)
        extra[f"fk_orphans_{TARGET_SCHEMA}"] = foreign_key_report(spark, fks, target_side(spark, data_dir))
    return reconcile_pairs(
        spark,
        schema_pairs(spark, data_dir),
        source_side(spark, data_dir),
        target_side(spark, data_dir),
        target_catalog=target_catalog(spark, data_dir),
        max_rows=max_rows,
        out_dir=folder,
        extra_reports=extra,
        on_pair_done=on_pair_done,
        max_parallel_pairs=parallel_pairs,
    )


def reconcile_schema(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One verdict per keyed source table of APP; reports written as CSV."""
    return run_schema(spark, data_dir, out_dir).verdicts


def reconcile_schema_gated(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """As reconcile_schema, checksumming only sources of at most 50,000 rows."""
    return run_schema(spark, data_dir, out_dir, max_rows=50_000).verdicts


def write_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the schema reconciliation with foreign keys; one row per report written."""
    return run_schema(spark, data_dir, out_dir, with_foreign_keys=True).written


def reconcile_drilldown(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Differing keys of every discovered pair that does not match.

    Pairs are drilled into concurrently; the key list can be as large as the
    tables, so it is checkpointed once and written as a partitioned report.
    """
    folder = out_dir or scratch_path(spark, "drilldown")
    run = run_schema(spark, data_dir, folder)
    src_side, tgt_side = source_side(spark, data_dir), target_side(spark, data_dir)

    def keys_of(result) -> DataFrame:
        s = result.spec
        src = src_side.read(s.source_schema, s.source_table)
        tgt = tgt_side.read(s.target_schema, s.target_table)
        shared = SharedChunks(src, tgt, list(s.key), list(s.target_key or s.key), s.chunks)
        keys = shared.row_diff()
        return keys.select(
            F.lit(s.source_table).alias("table_name"),
            key_text_of(keys, shared.key).alias("key_text"),
            "kind",
        )

    differing = [r for r in run.results if r.status == DIFF]
    with ThreadPoolExecutor(max_workers=PARALLEL_PAIRS) as pool:
        parts = list(pool.map(keys_of, differing))
    out = spark.createDataFrame([], REPORT_SCHEMAS["differing_keys"])
    for p in parts:
        out = out.unionByName(p)
    out = out.checkpoint(eager=True)
    write_csv(out, f"{folder.rstrip('/')}/differing_keys", single_file=False)
    return out


def reconcile_mapped(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One verdict per distinct cleaned mapping row; invalid rows are INVALID."""
    folder = out_dir or scratch_path(spark, "mapped")
    mapping = read_table_map(read(spark, data_dir, "table_map")).orderBy(
        "source_schema", "source_table", "target_schema", "target_table"
    ).collect()
    valid = [m for m in mapping if m["valid"]]
    invalid = [m for m in mapping if not m["valid"]]
    specs = [
        PairSpec(m["source_schema"], m["source_table"], m["target_schema"], m["target_table"],
                 tuple(m["key_columns"]), m["chunks"])
        for m in valid
    ]
    invalid_report = spark.createDataFrame(
        [(m["source_schema"], m["source_table"], m["target_schema"], m["target_table"], m["error"]) for m in invalid],
        REPORT_SCHEMAS["invalid_mappings"],
    )
    run = reconcile_pairs(
        spark, specs, source_side(spark, data_dir), target_side(spark, data_dir),
        target_catalog=target_catalog(spark, data_dir), out_dir=folder,
        extra_reports={"invalid_mappings": invalid_report}, max_parallel_pairs=PARALLEL_PAIRS,
    )
    rows = [
        (r.spec.source_schema, r.spec.source_table, r.spec.target_schema, r.spec.target_table,
         r.source_rows, r.target_rows, r.mismatched_chunks, r.status)
        for r in run.results
    ] + [
        (m["source_schema"], m["source_table"], m["target_schema"], m["target_table"], None, None, None, INVALID)
        for m in invalid
    ]
    return spark.createDataFrame(
        rows,
        "source_schema string, source_table string, target_schema string, target_table string, "
        "source_rows bigint, target_rows bigint, mismatched_chunks bigint, status string",
    )


