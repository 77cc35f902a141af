"""Encode texts as byte-pair tokens, and decode them.

A text is split into words, and each word's bytes are merged pair by pair in
the order of the tokenizer's merge list.  The result for a word never changes,
so the corpus's most frequent words are merged once and compiled into a
transducer that all workers map into memory; only words outside it are merged
where they occur.
"""

from __future__ import annotations

import heapq
import json
import math
import re
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count, groupby

import numpy as np
import pyarrow as pa
import pyarrow.fs
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from concordia.llm.common import saved, worker_cache
from concordia.llm.lexicon import Lexicon, compile_lexicon
from concordia.session import scratch_path

# The split of byte-level tokenizers: contractions, words, numbers, other marks, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_RANK = 1 << 40
SHORT = (8, 12, 16, 24, 32)  # words up to these lengths merge together


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes in
    order for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _new_letters() -> str:
    """Letters and digits too new for Python's tables, on which splitters disagree, as ranges of a character class."""
    letters = regex.findall(r"[\p{L}\p{N}]", "".join(chr(c) for c in range(0x80, 0x110000) if not 0xD800 <= c < 0xE000))
    new = [ord(c) for c in letters if unicodedata.category(c) == "Cn"]
    runs = (list(run) for _, run in groupby(new, key=lambda c, place=count(): c - next(place)))
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)


@dataclass
class BytePairs:
    """The tables of a byte-level tokenizer file; a worker gets one copy of them."""

    tokens: dict[int, bytes]
    merges: dict[tuple[int, int], tuple[int, int]]  # (left, right) -> (rank, merged)
    special: dict[str, int]
    new_letters: str = field(default_factory=_new_letters)

    @classmethod
    def read(cls, path: str) -> BytePairs:
        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        letters, ids = _byte_letters(), saved["model"]["vocab"]
        special = {t["content"]: t["id"] for t in saved["added_tokens"]}
        tokens = {i: bytes(letters[c] for c in t) for t, i in ids.items() if t not in special}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in saved["model"]["merges"])
        merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        return cls(tokens | {i: t.encode() for t, i in special.items()}, merges, special)

    def __post_init__(self) -> None:
        self.bytes = np.zeros(256, np.int64)
        for i, token in sorted(self.tokens.items(), reverse=True):
            if len(token) == 1:
                self.bytes[token[0]] = i
        rows = sorted((a << 32 | b, rank, merged) for (a, b), (rank, merged) in self.merges.items())
        self.pairs, self.ranks, self.merged = np.array([*rows, (1 << 62, NO_RANK, 0)], np.int64).T.copy()
        # The place in these lists of each two bytes.
        self.starts = self.places(*np.meshgrid(self.bytes, self.bytes, indexing="ij")).astype(np.int32)

    def places(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Where the merges of two ids stand in the list of pairs; its last place for those that don't merge."""
        key = np.where((a < 0) | (b < 0), -1, a << 32 | b)
        at = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[at] == key, at, len(self.pairs) - 1)

    def merge(self, word: bytes) -> bytes:
        """A word's ids, packed as little-endian 32-bit integers.

        The pair of lowest rank merges first, the leftmost of equals before
        the others; a heap keeps long words from taking quadratic time.
        """
        ids = self.bytes[np.frombuffer(word, np.uint8)].tolist()
        left, right = list(range(-1, len(ids) - 1)), list(range(1, len(ids) + 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(ids) and (found := self.merges.get((ids[i], ids[j]))):
                heapq.heappush(heap, (found[0], i, ids[i], ids[j]))

        for i in range(len(ids) - 1):
            offer(i, i + 1)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = right[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue  # one of the two has merged since
            ids[i], ids[j], right[i] = self.merges[a, b][1], -1, right[j]
            if right[i] < len(ids):
                left[right[i]] = i
            offer(left[i], i)
            offer(i, right[i])
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def merge_all(self, words: list[bytes]) -> list[bytes]:
        """``merge`` for many short words at once: each round merges one pair in every word."""
        width = max(map(len, words), default=0) + 1
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width)
        places = np.arange(width)
        ids = np.where(places < lengths[:, None], self.bytes[letters], -1)

        inside = places[1:] < lengths[:, None]
        found = np.where(inside, self.starts[letters[:, :-1], letters[:, 1:]], len(self.pairs) - 1)
        open_rows = np.arange(len(words))
        done = ids.copy()
        while len(open_rows):
            best = self.ranks[found].argmin(1)
            row = np.arange(len(open_rows))
            pair = found[row, best]
            more = self.ranks[pair] < NO_RANK
            done[open_rows[~more]] = ids[~more]
            open_rows, ids, found, best, pair = open_rows[more], ids[more], found[more], best[more], pair[more]
            row = np.arange(len(open_rows))
            source = np.minimum(places + (places > best[:, None]), width - 1)
            ids = np.take_along_axis(ids, source, 1)
            ids[row, best] = self.merged[pair]
            found = np.take_along_axis(found, np.minimum(source[:, :-1], width - 2), 1)
            found[row, best] = self.places(ids[row, best], ids[row, np.minimum(best + 1, width - 1)])
            before = np.maximum(best - 1, 0)
            found[row, before] = self.places(ids[row, before], ids[row, before + 1])
        packed = done[done >= 0].astype("<u4").tobytes()
        ends = (4 * np.cumsum((done >= 0).sum(1))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]


class Splitter:
    """Splits texts into special tokens, pieces and words.

    A piece starts at each space.  No word reaches from one piece into the
    next, save where three white-space characters meet around a space; so
    pieces can be encoded alone and remembered, which is far faster than to
    split all text into words.
    """

    def __init__(self, pairs: BytePairs) -> None:
        self.special = re.compile("(" + "|".join(map(re.escape, pairs.special)) + ")") if pairs.special else None
        self.new = regex.compile(f"[{pairs.new_letters}]") if pairs.new_letters else None
        self.word, self.wide = regex.compile(SPLIT), re.compile(r"\s (?:\s|\Z)")

    def parts(self, text: str) -> list[str]:
        """Plain text at even places, special tokens at odd ones."""
        return self.special.split(text) if self.special else [text]

    def pieces(self, text: str) -> list[str]:
        """The pieces without the space that each but the first starts with."""
        return [text] if self.wide.search(text) else text.split(" ")

    def words(self, text: str) -> list[str]:
        if text.isascii() or not self.new or not self.new.search(text):
            return self.word.findall(text)
        from tokenizers.pre_tokenizers import ByteLevel

        return [text[a:b] for _, (a, b) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]


class Pieces:
    """Packed ids of pieces, each with the space before it.

    Only pieces of frequent words are remembered from one group of texts to the next.
    """

    def __init__(self, pairs: BytePairs, lexicon: Lexicon | None, most: int = 100_000) -> None:
        self.pairs, self.lexicon, self.most, self.splitter = pairs, lexicon, most, Splitter(pairs)
        self.known: dict[str, bytes] = {}

    def encode(self, words: set[str]) -> tuple[dict[str, bytes], set[str]]:
        """Ids of words, from the lexicon or merged now, and which words the lexicon lacks."""
        spelt = {w: w.encode() for w in words}
        found = dict(zip(spelt, self.lexicon.find_all([*spelt.values()]))) if self.lexicon else dict.fromkeys(spelt)
        unseen = sorted((w for w, ids in found.items() if ids is None), key=lambda w: len(spelt[w]))
        start = 0
        for size in SHORT:
            end = bisect_right(unseen, size, start, key=lambda w: len(spelt[w]))
            found.update(zip(unseen[start:end], self.pairs.merge_all([spelt[w] for w in unseen[start:end]])))
            start = end
        found.update((w, self.pairs.merge(spelt[w])) for w in unseen[start:])
        return found, set(unseen)

    def pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """Ids of pieces: remembered, or put together now."""
        if len(self.known) >= self.most:  # start anew, so that memory stays bounded
            self.known.clear()
        known = self.known
        found = {p: known[p] for p in pieces if p in known}
        new = {p: f" {p}" for p in pieces if p not in known}
        words = {p: self.splitter.words(piece) for p, piece in new.items() if not p.isalpha()}
        ids, rare = self.encode({piece for p, piece in new.items() if p not in words}.union(*words.values()))
        for p, piece in new.items():
            if p in words:
                found[p] = b"".join([ids[w] for w in words[p]])
                if rare.isdisjoint(words[p]):
                    known[p] = found[p]
            else:
                found[p] = ids[piece]
                if piece not in rare:
                    known[p] = found[p]
        return found

    def texts(self, texts: list[str], at_once: int = 500) -> list[bytes]:
        """Packed ids of whole texts, split ``at_once`` to keep few pieces in memory."""
        return [ids for i in range(0, len(texts), at_once) for ids in self._texts(texts[i : i + at_once])]

    def _texts(self, texts: list[str]) -> list[bytes]:
        parts = [self.splitter.parts(t) for t in texts]
        split = [[self.splitter.pieces(x) for x in p[::2]] for p in parts]
        known = self.pieces(set().union(*[part[1:] for text in split for part in text]))
        first = {part[0]: self.splitter.words(part[0]) for text in split for part in text}
        ids, _ = self.encode({w for words in first.values() for w in words})
        out = []
        for text, part in zip(split, parts):
            for i, pieces in enumerate(text):
                if i:
                    out.append(np.array([self.pairs.special[part[2 * i - 1]]], "<u4").tobytes())
                out += map(ids.__getitem__, first[pieces[0]])
                out += map(known.__getitem__, pieces[1:])
            out.append(None)
        return _joined(out)


def _joined(parts: list[bytes | None]) -> list[bytes]:
    """The parts up to each None as one."""
    out, start = [], 0
    while start < len(parts):
        end = parts.index(None, start)
        out.append(b"".join(parts[start:end]))
        start = end + 1
    return out


def word_counts(docs: DataFrame, pairs: BytePairs, text: str = "text", most: int = 150_000) -> DataFrame:
    """How often each word occurs in all texts.

    Tasks count before the shuffle and pass their counts on whenever they
    hold ``most`` pieces.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, first, others = Splitter(pairs), Counter(), Counter()

        def rows() -> pa.RecordBatch:
            words: Counter = Counter({f" {p}": n for p, n in others.items() if p.isalpha()})
            split = [(p, n) for p, n in first.items()] + [(f" {p}", n) for p, n in others.items() if not p.isalpha()]
            for piece, n in split:
                for word in splitter.words(piece):
                    words[word] += n
            first.clear()
            others.clear()
            return pa.RecordBatch.from_pydict(
                {"word": pa.array(words.keys(), pa.string()), "n": pa.array(words.values(), pa.int64())}
            )

        for batch in batches:
            for value in batch.column(0).to_pylist():
                for part in splitter.parts(value or "")[::2]:
                    start, *rest = splitter.pieces(part)
                    first[start] += 1
                    others.update(rest)
                if len(first) + len(others) >= most:
                    yield rows()
        yield rows()

    return docs.select(text).mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, words: int) -> list:
    """The most frequent words, ``words`` of them at most.

    Counts are grouped by size, eight groups to a doubling; a group is taken
    whole or not at all, so only words that are taken reach the caller.
    """
    size = F.floor(8 * F.log2("n"))
    total, least = 0, math.inf
    for row in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        total += row["count"]
        if total > words:
            break
        least = row["size"]
    return [] if least == math.inf else counts.filter(size >= least).collect()


def build_lexicon(docs: DataFrame, pairs: BytePairs, text: str = "text", words: int = 65_536) -> str:
    """Compile the most frequent words, ``words`` at most; returns the file's place in the shared folder.

    Longer words are rare and stay outside.
    """
    counts = saved(word_counts(docs, pairs, text).filter((F.length("word") < 100) & (F.col("n") > 1)), "word-counts")
    top = frequent_words(counts, words)
    path = scratch_path(docs.sparkSession, "lexicon") + ".bin"
    files, place = pyarrow.fs.FileSystem.from_uri(path)
    files.create_dir(place.rpartition("/")[0])
    with files.open_output_stream(place) as out:
        out.write(compile_lexicon((r.word.encode(), pairs.merge(r.word.encode())) for r in top))
    return path


def text_of(packed: bytes | None, tokens: dict[int, bytes]) -> str | None:
    """The text that packed ids stand for."""
    return None if packed is None else b"".join(map(tokens.__getitem__, memoryview(packed).cast("I"))).decode("utf-8", "replace")


def encode(docs: DataFrame, tokenizer: str, text: str = "text", words: int = 65_536, decoded: str | None = None) -> DataFrame:
    """Add column ``ids``: each text's token ids, packed as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a byte-level tokenizer file.  NULL counts as
    empty text and has no ids.  A special token's own string in a text becomes
    that token.  With ``decoded``, a column of that name holds the text decoded
    from the ids.  Columns of the input with these names are replaced.  An
    empty table gives an empty one.
    """
    session = docs.sparkSession
    pairs = BytePairs.read(tokenizer)
    lexicon = build_lexicon(docs, pairs, text, words)
    session.sparkContext.addFile(lexicon)
    tables, file = session.sparkContext.broadcast(pairs), lexicon.rpartition("/")[2]
    added = [StructField("ids", BinaryType()), *([StructField(decoded, StringType())] if decoded else [])]
    source = docs.drop(*[f.name for f in added])
    where = source.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = worker_cache(file, lambda: Pieces(tables.value, Lexicon(SparkFiles.get(file))))
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                ids = known.texts([x or "" for x in batch.column(where).to_pylist()])
                new = [pa.array(ids, pa.binary())]
                if decoded:
                    new.append(pa.array([text_of(x, known.pairs.tokens) for x in ids], pa.string()))
                yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, *[f.name for f in added]])

    return source.mapInArrow(run, StructType([*source.schema.fields, *added]))


def decode(ids: Column, session, tokenizer: str) -> Column:
    """The text that packed ids stand for; NULL stays NULL."""
    tables = session.sparkContext.broadcast(BytePairs.read(tokenizer))

    @F.arrow_udf("string")
    def text(packed: pa.Array) -> pa.Array:
        return pa.array([text_of(x, tables.value.tokens) for x in packed.to_pylist()], pa.string())

    return text(ids)
