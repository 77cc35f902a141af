"""Verdicts, reports, failure isolation and resuming, on small sides built here."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from concordia.plans.reconcile import PairSpec, reconcile_frames, reconcile_pairs
from concordia.sinks.reports import REPORT_SCHEMAS, read_csv
from concordia.sources.tables import FileSide

ROWS = "id long, name string, at timestamp_ntz, rate double"


def base_rows(n=300):
    return [(i, f"name {i}", dt.datetime(2024, 1, 1, 0, 0, i % 60, 123000), i / 7) for i in range(n)]


def verdict(df):
    r = df.first()
    return r["status"], r["source_rows"], r["target_rows"], r["mismatched_chunks"]


def test_reordered_copy_matches(spark):
    src = spark.createDataFrame(base_rows(), ROWS)
    tgt = spark.createDataFrame(list(reversed(base_rows())), ROWS).repartition(5)
    assert verdict(reconcile_frames(src, tgt, ["id"], chunks=10)) == ("MATCH", 300, 300, 0)


def test_invisible_changes_keep_match(spark):
    src = spark.createDataFrame(base_rows(), ROWS)
    shifted = [(i, n + "  ", t + dt.timedelta(microseconds=500), r + 1e-12) for i, n, t, r in base_rows()]
    tgt = spark.createDataFrame(shifted, ROWS)
    assert verdict(reconcile_frames(src, tgt, ["id"], chunks=10))[0] == "MATCH"


def test_visible_change_and_repeat_make_diff(spark):
    src = spark.createDataFrame(base_rows(), ROWS)
    rows = base_rows()
    rows[5] = (5, "changed", rows[5][2], rows[5][3])
    assert verdict(reconcile_frames(src, spark.createDataFrame(rows, ROWS), ["id"], chunks=10))[:2] == ("DIFF", 300)
    twice = spark.createDataFrame(base_rows() + base_rows()[:1], ROWS)
    assert verdict(reconcile_frames(src, twice, ["id"], chunks=10))[2] == 301


def test_column_subset_ignores_other_columns(spark):
    from concordia.operators.checksums import RowOptions

    src = spark.createDataFrame(base_rows(), ROWS)
    tgt = src.withColumn("rate", F.col("rate") + 1)
    out = reconcile_frames(src, tgt, ["id"], chunks=10, rows=RowOptions(columns=(1, 2, 3)))
    assert verdict(out)[0] == "MATCH"


@pytest.fixture()
def sides(spark, scratch):
    base = os.path.join(scratch, "data")
    src = spark.createDataFrame(base_rows(), ROWS)
    src.write.parquet(f"{base}/s_orders.parquet")
    src.limit(100).write.parquet(f"{base}/s_small.parquet")
    src.where("id <> 17").write.parquet(f"{base}/t_orders.parquet")
    src.limit(100).write.parquet(f"{base}/t_small.parquet")
    source = FileSide(spark, base, {"APP": "s_{table}.parquet"})
    target = FileSide(spark, base, {"public": "t_{table}.parquet"})
    pairs = [
        PairSpec("APP", "ORDERS", "public", "orders", ("ID",), 10),
        PairSpec("APP", "SMALL", "public", "small", ("ID",), 10),
        PairSpec("APP", "GHOST", "public", "ghost", ("ID",), 10),
        PairSpec("APP", "NOFILE", "public", "nofile", ("ID",), 10),
        PairSpec("APP", "BADKEY", "public", "small", ("NO_SUCH",), 10),
    ]
    catalog = {("public", "orders"), ("public", "small"), ("public", "nofile")}
    return source, target, pairs, catalog


def test_statuses_and_isolation(spark, sides, scratch):
    source, target, pairs, catalog = sides
    run = reconcile_pairs(spark, pairs, source, target, target_catalog=catalog, out_dir=f"{scratch}/out")
    got = {r["table_name"]: (r["status"], r["source_rows"], r["target_rows"]) for r in run.verdicts.collect()}
    assert got["ORDERS"] == ("DIFF", 300, 299)
    assert got["SMALL"] == ("MATCH", 100, 100)
    assert got["GHOST"][0] == "MISSING"
    assert got["NOFILE"] == ("ERROR", None, None)
    assert got["BADKEY"][0] == "ERROR"
    gated = reconcile_pairs(spark, pairs[:2], source, target, target_catalog=catalog, max_rows=100)
    got = {r["table_name"]: (r["status"], r["mismatched_chunks"]) for r in gated.verdicts.collect()}
    assert got == {"ORDERS": ("DIFF", None), "SMALL": ("MATCH", 0)}


def test_a_readable_side_is_counted_whatever_is_wrong(spark, sides):
    source, target, _, catalog = sides
    pairs = [
        PairSpec("APP", "SMALL", "public", "gone", ("ID",), 10),
        PairSpec("APP", "SMALL", "public", "small", ("NO_SUCH",), 10),
    ]
    run = reconcile_pairs(spark, pairs, source, target, target_catalog=catalog)
    assert [(r.status, r.source_rows, r.target_rows) for r in run.results] == [("MISSING", 100, None), ("ERROR", 100, 100)]


def test_a_stop_leaves_waiting_pairs_to_the_next_run(spark, sides):
    source, target, pairs, _ = sides
    begun = []

    class Watched:
        def read(self, schema, table):
            begun.append(table)
            return source.read(schema, table)

    def stop(index, result):
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        reconcile_pairs(spark, [pairs[1]] * 12, Watched(), target, on_pair_done=stop, max_parallel_pairs=2)
    assert len(begun) < 12


def test_reports_round_trip(spark, sides, scratch):
    source, target, pairs, catalog = sides
    out = f"{scratch}/out"
    run = reconcile_pairs(spark, pairs, source, target, target_catalog=catalog, out_dir=out)
    written = {r["report"]: r["rows"] for r in run.written.collect()}
    for name, df in run.reports.items():
        back = read_csv(spark, f"{out}/{name}", REPORT_SCHEMAS[name])
        assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
        assert written[name] == df.count()
    empty = spark.createDataFrame([], REPORT_SCHEMAS["missing_tables"])
    from concordia.sinks.reports import write_csv

    write_csv(empty, f"{out}/empty")
    text = "".join(open(os.path.join(f"{out}/empty", f)).read() for f in os.listdir(f"{out}/empty") if f.endswith(".csv"))
    assert text.strip() == "source_schema,source_table,target_schema,target_table,error"


def test_resume_after_stop_gives_the_same_reports(spark, sides, scratch):
    source, target, pairs, catalog = sides
    once = reconcile_pairs(spark, pairs, source, target, target_catalog=catalog, out_dir=f"{scratch}/once")
    folder = f"{scratch}/twice"
    seen = []

    class Stop(Exception):
        pass

    def stop_after_two(index, result):
        seen.append(index)
        if index == 1:
            raise Stop()

    with pytest.raises(Stop):
        reconcile_pairs(spark, pairs, source, target, target_catalog=catalog, out_dir=folder,
                        on_pair_done=stop_after_two)
    redone = []
    again = reconcile_pairs(spark, pairs, source, target, target_catalog=catalog, out_dir=folder,
                            on_pair_done=lambda i, r: redone.append(i))
    assert redone == [2, 3, 4]
    assert sorted(map(tuple, again.verdicts.collect()), key=str) == sorted(map(tuple, once.verdicts.collect()), key=str)
    for name in REPORT_SCHEMAS:
        if name in once.reports:
            a = read_csv(spark, f"{scratch}/once/{name}", REPORT_SCHEMAS[name]).collect()
            b = read_csv(spark, f"{folder}/{name}", REPORT_SCHEMAS[name]).collect()
            assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_parallel_pairs_give_the_same_verdicts(spark, sides, scratch):
    source, target, pairs, catalog = sides
    one = reconcile_pairs(spark, pairs, source, target, target_catalog=catalog)
    many = reconcile_pairs(spark, pairs, source, target, target_catalog=catalog, max_parallel_pairs=3)
    assert [tuple(r) for r in one.verdicts.collect()] == [tuple(r) for r in many.verdicts.collect()]


def test_write_reports_job_round_trip(spark, data_root, scratch):
    from concordia.jobs.reconcile import write_reports
    from concordia.sinks.reports import FK_REPORT_SCHEMA

    folder = os.path.join(data_root, "sf0.001")
    written = {r["report"]: r["rows"] for r in write_reports(spark, folder, scratch).collect()}
    assert set(written) == {"recon_summary", "recon_chunks", "mismatched_chunks", "missing_tables", "fk_orphans_public"}
    schemas = dict(REPORT_SCHEMAS, fk_orphans_public=FK_REPORT_SCHEMA)
    for name, rows in written.items():
        assert read_csv(spark, f"{scratch}/{name}", schemas[name]).count() == rows
    # Writing again replaces the files instead of adding to them.
    again = {r["report"]: r["rows"] for r in write_reports(spark, folder, scratch).collect()}
    assert again == written
    assert read_csv(spark, f"{scratch}/recon_summary", schemas["recon_summary"]).count() == written["recon_summary"]


def test_schema_verdicts_on_the_sample_folder(spark, sf001, scratch):
    from concordia.jobs.reconcile import reconcile_schema, reconcile_schema_gated

    got = {r["table_name"]: (r["status"], r["source_rows"], r["target_rows"]) for r in
           reconcile_schema(spark, sf001, f"{scratch}/a").collect()}
    assert got["AUDIT_TRAIL"] == ("MISSING", None, None)
    assert got["ORDERS"] == ("DIFF", 6000, 5984)
    assert got["ORDER_LINES"] == ("DIFF", 19600, 19577)
    assert got["CUSTOMERS"] == ("DIFF", 600, 598)
    gated = {r["table_name"]: r["status"] for r in reconcile_schema_gated(spark, sf001, f"{scratch}/b").collect()}
    assert gated == {k: v[0] for k, v in got.items()}


def test_rerun_into_one_folder_sees_changed_data(spark, scratch):
    def write(name, rows):
        spark.range(rows).selectExpr("id as K", "id * 2 as V").write.mode("overwrite").parquet(f"{scratch}/{name}.parquet")

    def verdict():
        sides = [FileSide(spark, scratch, {schema: f"{name}_{{table}}.parquet"}) for schema, name in (("A", "src"), ("b", "tgt"))]
        run = reconcile_pairs(spark, [PairSpec("A", "T", "b", "t", ("K",), 4, ("K",))], *sides, out_dir=f"{scratch}/out")
        return run.verdicts.select("source_rows", "target_rows", "status").first()

    write("src_t", 300)
    write("tgt_t", 300)
    assert tuple(verdict()) == (300, 300, "MATCH")
    write("tgt_t", 199)
    assert tuple(verdict()) == (300, 199, "DIFF")


def test_unreadable_file_marks_only_its_own_pair(spark, scratch):
    for name in ("src_good", "tgt_good", "src_bad"):
        spark.range(9).selectExpr("id as K").write.parquet(f"{scratch}/{name}.parquet")
    with open(f"{scratch}/tgt_bad.parquet", "w") as file:
        file.write("not a Parquet file, made up for the test")
    sides = [FileSide(spark, scratch, {schema: f"{name}_{{table}}.parquet"}) for schema, name in (("A", "src"), ("b", "tgt"))]
    pairs = [PairSpec("A", t.upper(), "b", t, (k,), 2, (k,)) for t, k in (("bad", "K"), ("good", "K"), ("good", "NO_SUCH_KEY"))]
    run = reconcile_pairs(spark, pairs, *sides)
    assert [(r.status, r.source_rows, r.target_rows) for r in run.results] == [("ERROR", 9, None), ("MATCH", 9, 9), ("ERROR", 9, 9)]
    assert run.reports["missing_tables"].count() == 1
