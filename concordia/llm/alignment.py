"""Link the tokens that two tokenizers make of the same text.

Each tokenizer's tokens are the rows of a sparse token-byte matrix.  The
product of one with the other's transpose holds a number for each two tokens
that overlap; where neither token of an overlap continues the one before, both
tokenizers start anew, and a group begins.  Products of group-token matrices
then give the links: all pairs of tokens within a group.

How good a link is shows in the whole corpus: the pairs of ids that the most
documents link are the likely translations.  Texts are read once, in chunks.
A chunk keeps its documents' links as a sparse document-pair matrix, and asks
for the corpus-wide counts of its own pairs only, so no task or broadcast ever
holds the counts of all pairs.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concordia.llm.common import LARGE_ROWS, saved, worker_cache
from concordia.llm.encoding import SPLIT, BytePairs

CHUNK_BYTES = 2_000_000  # texts are joined to chunks of about this size; a longer text is a chunk of its own
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


@dataclass
class Sparse:
    """A matrix in compressed rows: row i has ``values[k]`` in column ``columns[k]``, for k from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, height: int, width: int, values: np.ndarray | None = None) -> Sparse:
        """From cells in any order; cells that are given several times are added up."""
        cells = rows.astype(np.int64) * width + columns
        values = np.ones(len(cells), np.int64) if values is None else values
        if len(cells) and not (cells[1:] > cells[:-1]).all():
            if not (cells[1:] >= cells[:-1]).all():
                order = np.argsort(cells, kind="stable")
                cells, values = cells[order], values[order]
            first = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
            cells, values = cells[first], np.add.reduceat(values, first)
        rows, columns = np.divmod(cells, width)
        return cls(np.searchsorted(rows, np.arange(height + 1)), columns, values)

    def rows(self) -> np.ndarray:
        """The row of each cell."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def product(left: Sparse, right: Sparse, width: int) -> Sparse:
    """``left`` times ``right``, row by row: each cell of a left row adds a multiple of the right row it points to."""
    lengths = np.diff(right.starts)[left.columns]
    ends = np.cumsum(lengths)
    cell = np.arange(ends[-1] if len(ends) else 0) + np.repeat(right.starts[left.columns] - (ends - lengths), lengths)
    values = np.repeat(left.values, lengths) * right.values[cell]
    return Sparse.of(np.repeat(left.rows(), lengths), right.columns[cell], len(left.starts) - 1, width, values)


def groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token, from the byte offsets at which two tokenizers' tokens end."""
    size = int(ends_a[-1])
    at = np.arange(size)
    token_bytes = Sparse(np.append(0, ends_a), at, np.ones(size, np.int64))
    other = np.repeat(np.arange(len(ends_b)), np.diff(ends_b, prepend=0))
    overlaps = product(token_bytes, Sparse(np.arange(size + 1), other, np.ones(size, np.int64)), len(ends_b))
    a, b = overlaps.rows(), overlaps.columns
    group = np.cumsum(np.append(False, (a[1:] != a[:-1]) & (b[1:] != b[:-1])))
    return group[np.append(True, a[1:] != a[:-1])], group[np.append(True, b[1:] != b[:-1])]


class Tokenizers:
    """Both tokenizers with the bytes of their tokens."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        pairs = BytePairs.read(byte_level)
        tokens = {i: t for i, t in pairs.tokens.items() if t.decode("utf-8", "replace") not in pairs.special}
        # Merges stand in the order of the ids they make, so ids serve as ranks.
        self.a = Encoding("byte level", pat_str=SPLIT, mergeable_ranks={t: i for i, t in tokens.items()}, special_tokens={})
        self.path, self.long_gap = byte_level, re.compile(r"\s{1000}")
        self.b = SentencePieceProcessor(model_file=pieces)
        self.bytes_a = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.bytes_b = [
            bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.lengths_a, self.lengths_b = (np.fromiter(map(len, t), np.int64, len(t)) for t in (self.bytes_a, self.bytes_b))
        # Each id as text with what may follow it: another of its side, or the end of its side.
        self.written = [f"{i}{mark}" for n, marks in ((len(self.bytes_a), ",|"), (len(self.bytes_b), ",;")) for i in range(n) for mark in marks]

    def encode_a(self, text: str) -> list[int]:
        """Ids by the byte-level tokenizer; its faster library can't split very long white space."""
        if not self.long_gap.search(text):
            return self.a.encode_ordinary(text)
        from tokenizers import Tokenizer

        slow = Tokenizer.from_file(self.path)
        slow.encode_special_tokens = True
        return slow.encode(text, add_special_tokens=False).ids

    def encode(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """Ids by both; none for texts that one of them does not keep byte for byte."""
        spaced = [f" {t}" for t in texts]
        ids_a = map(self.encode_a, spaced)
        out = []
        for text, a, b in zip(spaced, ids_a, self.b.encode(texts, num_threads=1)):
            whole = text.encode()
            kept = len(text) > 1 and b"".join(map(self.bytes_a.__getitem__, a)) == whole == b"".join(map(self.bytes_b.__getitem__, b))
            out.append((a, b) if kept else ([], []))
        return out

    def link(self, texts: list[str | None]) -> tuple[dict[str, np.ndarray | list], np.ndarray, Sparse]:
        """Each text's counts and groups, the chunk's distinct linked pairs, and the text-pair matrix of link numbers."""
        ids = [pair for i in range(0, len(texts), 200) for pair in self.encode([t or "" for t in texts[i : i + 200]])]
        n_a, n_b = (np.fromiter((len(p[side]) for p in ids), np.int64, len(ids)) for side in (0, 1))
        digests, counts = [""] * len(ids), {"n_a": n_a, "n_b": n_b, "n_groups": np.zeros(len(ids), np.int64)}
        if not n_a.sum():
            counts["n_links"] = counts["n_groups"]
            return counts | {"groups": digests}, np.zeros(0, np.int64), Sparse(np.zeros(len(ids) + 1, np.int64), *np.zeros((2, 0), np.int64))
        a, b = (np.concatenate([np.array(p[side], np.int64) for p in ids]) for side in (0, 1))
        group_a, group_b = groups(np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b]))
        total, wide_b = int(group_a[-1]) + 1, len(self.bytes_b)
        text_of = np.zeros(total, np.int64)
        text_of[group_a] = np.repeat(np.arange(len(ids)), n_a)
        counts["n_groups"] = np.bincount(text_of, minlength=len(ids))

        # Every token of a group meets every token of the other side: rows are (group, id of A), columns ids of B.
        in_groups = Sparse.of(group_a, a, total, len(self.bytes_a))
        of_group = Sparse(np.arange(len(in_groups.columns) + 1), in_groups.rows(), in_groups.values)
        links = product(of_group, Sparse.of(group_b, b, total, wide_b), wide_b)
        row = links.rows()
        codes = in_groups.columns[row] << 32 | links.columns
        pairs, place = np.unique(codes, return_inverse=True)
        matrix = Sparse.of(text_of[of_group.columns[row]], place, len(ids), len(pairs), links.values)
        counts["n_links"] = np.bincount(matrix.rows(), matrix.values, len(ids)).astype(np.int64)

        # Write all ids in order: a group's A tokens, then its B tokens.
        last_a, last_b = (np.append(g[1:] != g[:-1], True) for g in (group_a, group_b))
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.append(0, np.flatnonzero(last_b) + 1)[group_a]] = 2 * a + last_a
        order[np.arange(len(b)) + (np.flatnonzero(last_a) + 1)[group_b]] = 2 * (len(self.bytes_a) + b) + last_b
        ends = np.cumsum(n_a + n_b)
        for i, (start, end) in enumerate(zip(ends - n_a - n_b, ends)):
            if end > start:
                written = "".join(map(self.written.__getitem__, order[start:end].tolist()))
                digests[i] = hashlib.sha256(written[:-1].encode()).hexdigest()
        return counts | {"groups": digests}, pairs, matrix


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """Ids and texts of about ``CHUNK_BYTES`` at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            ids.append(doc_id)
            texts.append(text)
            size += len(text or "") + 100
            if size >= CHUNK_BYTES:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


_LINKED = (
    "chunk long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
    "groups array<string>, pairs array<long>, documents array<int>, starts array<int>, places array<int>, links array<long>"
)


def align(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Link the tokens of two tokenizer files for each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, the numbers of tokens (``n_a``, ``n_b``), groups and
    links, ``n_best`` (links whose pair of ids is the one that most documents
    link for its A id, ties included), ``count_sum`` (over links: documents
    that link the pair) and ``groups_sha256`` (digest of the ids in groups).
    NULL and empty texts, and texts that a tokenizer changes, have no tokens:
    zeros and an empty digest.  Repeated rows count as documents of their own;
    an empty table gives an empty one.
    """
    for path in (byte_level, pieces):
        docs.sparkSession.sparkContext.addFile(path)
    files = [os.path.basename(path) for path in (byte_level, pieces)]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = worker_cache(" ".join(files), lambda: Tokenizers(*map(SparkFiles.get, files)))
        for no, (ids, texts) in enumerate(_chunks(batches)):
            counts, pairs, matrix = both.link(texts)
            row = {"chunk": TaskContext.get().partitionId() << 32 | no, "doc_id": ids, **counts, "pairs": pairs}
            row |= {"documents": np.bincount(matrix.columns, minlength=len(pairs)), "starts": matrix.starts}
            row |= {"places": matrix.columns, "links": matrix.values}
            yield pa.RecordBatch.from_pylist([row], schema)

    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    fields = [f.split(" ") for f in _LINKED.split(", ")]
    schema = pa.schema([(n, pa.list_(kinds[t[6:-1]]) if t.startswith("array") else kinds[t]) for n, t in fields])
    linked = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(link, _LINKED), "token-links", LARGE_ROWS)

    asked = linked.select("chunk", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "x"))
    asked = asked.select("chunk", "place", F.col("x.pairs").alias("pair"), F.col("x.documents").alias("documents"))
    counts = saved(asked.groupBy("pair").agg(F.sum("documents").alias("n")), "token-pairs").withColumn("a", F.shiftright("pair", 32))
    highest = counts.groupBy("a").agg(F.max("n").alias("most"))
    counts = counts.join(highest, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    answers = asked.join(counts, "pair").select(F.col("chunk").alias("of_chunk"), "place", "n", "best")

    def add_up(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        """Multiply a chunk's text-pair matrix with its pairs' counts."""
        row = {n: c[0].values for n, c in zip(chunk.column_names[1:], chunk.columns[1:])}
        starts, places, links = (row[c].to_numpy() for c in ("starts", "places", "links"))
        weights = np.zeros((2, len(answers)), np.int64)
        weights[:, answers["place"].to_numpy()] = answers["best"].to_numpy(), answers["n"].to_numpy()
        sums = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(links * weights[:, places], axis=1)], axis=1)[:, starts]
        added = {n: pa.array(np.diff(s)) for n, s in zip(("n_best", "count_sum"), sums)}
        return pa.table({"doc_id": row["doc_id"], **{c: row[c] for c in COUNTS}, **added, "groups_sha256": row["groups"]})

    linked = linked.select("chunk", "doc_id", *COUNTS, "groups", "starts", "places", "links")
    return linked.groupBy("chunk").cogroup(answers.groupBy("of_chunk")).applyInArrow(
        add_up, "doc_id long, " + ", ".join(f"{c} long" for c in [*COUNTS, "n_best", "count_sum"]) + ", groups_sha256 string"
    )
