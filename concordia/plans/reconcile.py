"""Reconcile table pairs: counts, chunk checksums, verdicts and reports.

The heavy work of a pair is two distributed chunkings (one per side) and a
per-chunk aggregate; what comes back to the driver is at most one row per
chunk and side.  Pairs run one after another, each inside its own error
handler, so an unreadable table or a bad key marks that pair only.  With an
output folder, each finished pair's small results are saved first, so a run
that stops part-way resumes without redoing or repeating finished pairs.
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concordia.operators.checksums import (
    ChunkSpec,
    RowOptions,
    ORDER_KEY,
    side_chunk_sums,
)
from concordia.operators.integrity import orphan_count
from concordia.session import checkpoint_root
from concordia.sinks.reports import FK_REPORT_SCHEMA, REPORT_SCHEMAS, write_reports
from concordia.sources.tables import TableUnavailable

VERDICT_SCHEMA = (
    "table_name string, source_rows bigint, target_rows bigint, "
    "mismatched_chunks bigint, status string"
)
MISSING, ERROR, DIFF, SKIPPED, MATCH, INVALID = (
    "MISSING", "ERROR", "DIFF", "SKIPPED", "MATCH", "INVALID",
)


@dataclass(frozen=True)
class PairSpec:
    """One source table, its target copy, the key and the chunk count."""

    source_schema: str
    source_table: str
    target_schema: str
    target_table: str
    key: tuple[str, ...]
    chunks: int = 100
    target_key: tuple[str, ...] | None = None

    @property
    def name(self) -> str:
        return f"{self.source_schema}.{self.source_table}"


@dataclass
class PairResult:
    """Small, driver-side outcome of one pair."""

    spec: PairSpec
    status: str
    source_rows: int | None = None
    target_rows: int | None = None
    mismatched_chunks: int | None = None
    source_chunks: list = field(default_factory=list)
    target_chunks: list = field(default_factory=list)
    mismatches: list = field(default_factory=list)
    error: str | None = None
    counted: bool = False

    def to_json(self) -> str:
        d = asdict(self)
        d["spec"] = asdict(self.spec)
        return json.dumps(d)

    @staticmethod
    def from_json(text: str) -> "PairResult":
        d = json.loads(text)
        spec = d.pop("spec")
        spec["key"] = tuple(spec["key"])
        if spec.get("target_key") is not None:
            spec["target_key"] = tuple(spec["target_key"])
        r = PairResult(spec=PairSpec(**spec), **{k: v for k, v in d.items()})
        r.source_chunks = [tuple(x) for x in r.source_chunks]
        r.target_chunks = [tuple(x) for x in r.target_chunks]
        r.mismatches = [tuple(x) for x in r.mismatches]
        return r


def mismatched(source_chunks: Sequence, target_chunks: Sequence) -> list[tuple]:
    """Chunks whose sum or count differs, or that exist on one side only."""
    s = {c[0]: c for c in source_chunks}
    t = {c[0]: c for c in target_chunks}
    out = []
    for cid in sorted(set(s) | set(t)):
        a, b = s.get(cid), t.get(cid)
        src_sum, src_rows = (a[1], a[2]) if a else (None, None)
        tgt_sum, tgt_rows = (b[1], b[2]) if b else (None, None)
        if (src_sum, src_rows) != (tgt_sum, tgt_rows):
            out.append((cid, src_sum, tgt_sum, src_rows, tgt_rows))
    return out


def compare_frames(
    spec: PairSpec,
    source: DataFrame,
    target: DataFrame,
    *,
    order: str = ORDER_KEY,
    rows: RowOptions = RowOptions(),
    max_rows: int | None = None,
) -> PairResult:
    """Count, checksum and compare two readable sides of a pair."""
    target_key = spec.target_key or spec.key
    if max_rows is not None:
        source_rows = source.count()
        if source_rows > max_rows:
            target_rows = target.count()
            status = DIFF if source_rows != target_rows else SKIPPED
            return PairResult(spec, status, source_rows, target_rows, None, counted=True)
    sums = side_chunk_sums(
        [
            ("source", source, ChunkSpec(tuple(spec.key), spec.chunks, order, rows)),
            ("target", target, ChunkSpec(tuple(target_key), spec.chunks, order, rows)),
        ]
    ).orderBy("side", "chunk_id").collect()
    src = [(r["chunk_id"], r["chunk_sum"], r["rows_in_chunk"]) for r in sums if r["side"] == "source"]
    tgt = [(r["chunk_id"], r["chunk_sum"], r["rows_in_chunk"]) for r in sums if r["side"] == "target"]
    diff = mismatched(src, tgt)
    source_rows = sum(c[2] for c in src)
    target_rows = sum(c[2] for c in tgt)
    status = DIFF if (source_rows != target_rows or diff) else MATCH
    return PairResult(spec, status, source_rows, target_rows, len(diff), src, tgt, diff, counted=True)


def verdict_frame(spark: SparkSession, results: Sequence[PairResult]) -> DataFrame:
    """One verdict row per pair: table_name, counts, mismatched_chunks, status."""
    rows = [
        (r.spec.source_table, r.source_rows, r.target_rows, r.mismatched_chunks, r.status)
        for r in results
    ]
    return spark.createDataFrame(rows, VERDICT_SCHEMA)


def reconcile_frames(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    *,
    target_key: Sequence[str] | None = None,
    chunks: int = 100,
    table_name: str = "",
    order: str = ORDER_KEY,
    rows: RowOptions = RowOptions(),
) -> DataFrame:
    """One verdict row for two DataFrames: MATCH when counts and all chunks agree."""
    spec = PairSpec("", table_name, "", table_name, tuple(key), chunks, tuple(target_key) if target_key else None)
    result = compare_frames(spec, source, target, order=order, rows=rows)
    return verdict_frame(source.sparkSession, [result])


# --- runs over many pairs ------------------------------------------------


class _Progress:
    """Finished pairs of a run that was stopped, so that the next run goes on from there.

    They lie in the shared checkpoint folder, apart from the reports.  A run
    that reaches its end is closed with a mark, and the next one starts anew.
    """

    def __init__(self, spark: SparkSession, fingerprint: str | None):
        self.spark, self.folder = spark, None
        if fingerprint:
            shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
            runs = (f"{shared.rstrip('/')}/concordia-progress/{fingerprint}/run={i}" for i in count())
            self.folder = next(run for run in runs if not self._exists(f"{run}/finished"))

    def close(self) -> None:
        if self.folder:
            self.spark.createDataFrame([("finished",)], "value string").write.text(f"{self.folder}/finished")

    def _path(self, index: int) -> str:
        return f"{self.folder}/pair={index:05d}"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(p))

    def load(self, index: int) -> PairResult | None:
        if not self.folder:
            return None
        path = self._path(index)
        if not self._exists(f"{path}/_SUCCESS"):
            return None
        return PairResult.from_json(self.spark.read.text(path).first()[0])

    def save(self, index: int, result: PairResult) -> None:
        if not self.folder or result.status == ERROR:  # an error may be gone next time
            return
        frame = self.spark.createDataFrame([(result.to_json(),)], "value string")
        frame.coalesce(1).write.mode("overwrite").text(self._path(index))


def _fingerprint(pairs: Sequence[PairSpec], options: dict) -> str:
    text = json.dumps([asdict(p) for p in pairs] + [options], sort_keys=True, default=str)
    return hashlib.sha1(text.encode()).hexdigest()[:16]


@dataclass
class RunResult:
    verdicts: DataFrame
    results: list[PairResult]
    reports: dict[str, DataFrame]
    written: DataFrame | None = None


def reconcile_pairs(
    spark: SparkSession,
    pairs: Sequence[PairSpec],
    source_side,
    target_side,
    *,
    target_catalog: set[tuple[str, str]] | None = None,
    max_rows: int | None = None,
    order: str = ORDER_KEY,
    rows: RowOptions = RowOptions(),
    out_dir: str | None = None,
    extra_reports: dict[str, DataFrame] | None = None,
    on_pair_done: Callable[[int, PairResult], None] | None = None,
    max_parallel_pairs: int = 1,
) -> RunResult:
    """Reconcile each pair in turn and build the reports.

    ``target_catalog`` holds the lower-cased (schema, table) names the target
    declares; a pair whose target is not there is MISSING.  A side that
    cannot be read makes the pair ERROR.  Either way the other side is counted.
    With ``max_rows`` a source above that many rows is only counted
    (SKIPPED when the counts agree).  With ``out_dir`` the reports are written
    there as CSV, and a run that was stopped is resumed as long as pairs,
    options and input files are the same; a finished run never is.  ``max_parallel_pairs`` runs that many pairs at once.
    """
    options = {"max_rows": max_rows, "order": order, "rows": asdict(rows), "out_dir": out_dir}
    if out_dir:
        options["inputs"] = [
            [source_side.version(p.source_schema, p.source_table), target_side.version(p.target_schema, p.target_table)]
            for p in pairs
        ]
    progress = _Progress(spark, _fingerprint(pairs, options) if out_dir else None)
    results: list[PairResult | None] = [progress.load(i) for i in range(len(pairs))]
    pending = [i for i, r in enumerate(results) if r is None]

    def run(index: int) -> PairResult:
        result = _reconcile_one(pairs[index], source_side, target_side, target_catalog, max_rows, order, rows)
        progress.save(index, result)
        return result

    if max_parallel_pairs <= 1:
        for index in pending:
            results[index] = run(index)
            if on_pair_done is not None:
                on_pair_done(index, results[index])
    else:
        # Several pairs in flight at once: each pair's jobs are small next to
        # a large cluster, so running a few together keeps executors busy.
        with ThreadPoolExecutor(max_workers=max_parallel_pairs) as pool:
            futures = {index: pool.submit(run, index) for index in pending}
            try:
                for index in pending:
                    results[index] = futures[index].result()
                    if on_pair_done is not None:
                        on_pair_done(index, results[index])
            except BaseException:
                pool.shutdown(wait=False, cancel_futures=True)  # pairs not begun wait for the next run
                raise
    reports = build_reports(spark, results)
    if extra_reports:
        reports.update(extra_reports)
    written = write_reports(reports, out_dir) if out_dir else None
    progress.close()
    return RunResult(verdict_frame(spark, results), results, reports, written)


def _reconcile_one(spec, source_side, target_side, target_catalog, max_rows, order, rows) -> PairResult:
    if target_catalog is not None and (
        spec.target_schema.strip().lower(),
        spec.target_table.strip().lower(),
    ) not in target_catalog:
        try:
            source_rows = _count(source_side.read(spec.source_schema, spec.source_table))
        except TableUnavailable:
            source_rows = None
        return PairResult(
            spec, MISSING, source_rows,
            error=f"target {spec.target_schema}.{spec.target_table} not found in the target catalog",
        )
    errors = []
    source = target = None
    try:
        source = source_side.read(spec.source_schema, spec.source_table)
    except TableUnavailable as exc:
        errors.append(f"source {exc}")
    try:
        target = target_side.read(spec.target_schema, spec.target_table)
    except TableUnavailable as exc:
        errors.append(f"target {exc}")
    if errors:
        return PairResult(
            spec, ERROR,
            source_rows=_count(source),
            target_rows=_count(target),
            error="; ".join(errors),
        )
    try:
        return compare_frames(spec, source, target, order=order, rows=rows, max_rows=max_rows)
    except Exception as exc:  # a bad key or type marks this pair only
        counts = _count(source), _count(target)
        error = f"{type(exc).__name__}: {exc}".splitlines()[0]
        return PairResult(spec, ERROR, *counts, error=error, counted=None not in counts)


def _count(table: DataFrame | None) -> int | None:
    """Rows of a table, or None if it can't be read."""
    try:
        return None if table is None else table.count()
    except Exception:
        return None


def build_reports(spark: SparkSession, results: Sequence[PairResult]) -> dict[str, DataFrame]:
    """recon_summary, recon_chunks, mismatched_chunks and missing_tables."""
    summary, chunks, mism, missing = [], [], [], []
    for r in results:
        s = r.spec
        if r.counted:
            summary.append(("source", s.source_schema, s.source_table, r.source_rows))
            summary.append(("target", s.target_schema, s.target_table, r.target_rows))
        for c in r.source_chunks:
            chunks.append(("source", s.source_schema, s.source_table, *c))
        for c in r.target_chunks:
            chunks.append(("target", s.source_schema, s.source_table, *c))
        for m in r.mismatches:
            mism.append((s.source_schema, s.source_table, *m))
        if r.status in (MISSING, ERROR) and not r.counted:
            missing.append((s.source_schema, s.source_table, s.target_schema, s.target_table, r.error))
    return {
        "recon_summary": spark.createDataFrame(summary, REPORT_SCHEMAS["recon_summary"]),
        "recon_chunks": spark.createDataFrame(chunks, REPORT_SCHEMAS["recon_chunks"]),
        "mismatched_chunks": spark.createDataFrame(mism, REPORT_SCHEMAS["mismatched_chunks"]),
        "missing_tables": spark.createDataFrame(missing, REPORT_SCHEMAS["missing_tables"]),
    }


def foreign_key_report(spark: SparkSession, foreign_keys: DataFrame, side) -> DataFrame:
    """``fk_name, orphan_rows`` for every listed foreign key, zeros included.

    ``foreign_keys`` is the output of ``discover_foreign_keys`` (one row per
    constraint, a small catalog); each key becomes one anti-join aggregate
    and all of them are unioned into one plan.  A key whose tables cannot be
    read gets a NULL count.
    """
    parts = []
    for fk in foreign_keys.orderBy("fk_name").collect():
        try:
            child = side.read(fk["child_schema"], fk["child_table"])
            parent = side.read(fk["parent_schema"], fk["parent_table"])
            counted = orphan_count(child, fk["child_columns"], parent, fk["parent_columns"])
            parts.append(counted.select(F.lit(fk["fk_name"]).alias("fk_name"), "orphan_rows"))
        except TableUnavailable:
            parts.append(
                spark.createDataFrame([(fk["fk_name"], None)], FK_REPORT_SCHEMA)
            )
    if not parts:
        return spark.createDataFrame([], FK_REPORT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
