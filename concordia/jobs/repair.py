"""Jobs that lead from differences to a sound copy: daily acceptance, money totals, repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concordia.functions.canonical import canonical_row
from concordia.jobs import read
from concordia.operators.rekeyed import pair_by_content
from concordia.operators.totals import compare_totals, line_totals
from concordia.plans.partition_sums import check_dates, date_report, day_of
from concordia.plans.reconcile import MATCH, reconcile_frames
from concordia.plans.repair import apply_changes, change_set
from concordia.session import scratch_path


def _orders(spark, data_dir):
    return read(spark, data_dir, "src_orders"), read(spark, data_dir, "tgt_orders")


def chunk_sums_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk sums of APP.ORDERS by order date on both sides, and which dates can be accepted.

    All dates are checked once.  The newest one is then checked again, as
    after its daily load: that reads no other date, and its new sums take the
    place of the old ones.
    """
    src, tgt = _orders(spark, data_dir)
    store = scratch_path(spark, "chunk-sums")
    check_dates(src, tgt, ["ORDER_ID"], "ORDER_DATE", store)
    newest = src.agg(F.max(day_of(F.col("ORDER_DATE"), src.schema["ORDER_DATE"].dataType))).first()[0]
    if newest is not None:
        check_dates(src, tgt, ["ORDER_ID"], "ORDER_DATE", store, [newest])
    return date_report(spark, store)


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact order value per month and currency on both sides."""
    value = F.col("QUANTITY") * F.col("UNIT_PRICE")
    groups = {
        "month": F.trunc(F.col("ORDER_DATE").cast("date"), "month"),
        "currency": F.rtrim("CURRENCY"),
    }

    def side(prefix: str) -> DataFrame:
        lines, orders = (read(spark, data_dir, f"{prefix}_{t}") for t in ("order_lines", "orders"))
        return line_totals(lines, orders, "ORDER_ID", value, groups)

    return compare_totals(side("src"), side("tgt"), list(groups))


def repair_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that make public.orders equal to APP.ORDERS, proven on a copy of it.

    The changes are written as a table, carried out on a copy, and that copy
    is reconciled; the target stays as it is.  Changes that don't lead to a
    match are an error.
    """
    src, tgt = _orders(spark, data_dir)
    folder = scratch_path(spark, "repair")
    change_set(src, tgt, ["ORDER_ID"], padded=["STATUS"]).write.parquet(f"{folder}/changes")
    changes = spark.read.parquet(f"{folder}/changes")
    apply_changes(tgt, changes, ["order_id"]).write.parquet(f"{folder}/copy")
    verdict = reconcile_frames(src, spark.read.parquet(f"{folder}/copy"), ["ORDER_ID"], table_name="ORDERS").first()
    if verdict["status"] != MATCH:
        raise RuntimeError(f"the repaired copy still differs from its source: {verdict.asDict()}")
    return changes


def rekeyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments that were stored under a new number, and how many links still use the old one."""
    src, tgt = (read(spark, data_dir, f"{side}_payments") for side in ("src", "tgt"))
    number = F.col("PAYMENT_ID").cast("string")

    def content(df: DataFrame, first: str, last: str) -> DataFrame:
        names = df.columns[df.columns.index(first) : df.columns.index(last) + 1]
        return df.withColumn("content", F.md5(canonical_row(df, names)))

    sent = content(src, "ORDER_ID", "COMMITTED_AT").select("PAYMENT_ID", number.alias("no"), "content")
    stored = content(tgt, "order_id", "committed_at").select("entry_id", "payment_no", F.rtrim("payment_no").alias("no"), "content")
    lost = sent.join(stored.select("no"), "no", "left_anti").select(F.col("PAYMENT_ID").alias("id"), "content")
    stray = stored.join(sent.select("no"), "no", "left_anti").select(F.col("entry_id").alias("id"), "content")
    pairs = pair_by_content(lost, stray).toDF("PAYMENT_ID", "entry_id")
    links = tgt.groupBy(F.rtrim("previous_no").alias("no")).agg(F.count(F.lit(1)).alias("old_links"))
    return (
        pairs.join(tgt.select("entry_id", "payment_no"), "entry_id")
        .join(links, number == F.col("no"), "left")
        .select("PAYMENT_ID", "entry_id", "payment_no", F.coalesce("old_links", F.lit(0)).alias("old_links"))
    )
