"""Tell toxic texts by words that resemble known insults.

Two words are alike as far as they share subsequences of three or four letters; a gap
between the letters lowers the weight but does not break the match, so
``id-iot`` or ``idioot`` still resemble ``idiot``.  A support vector machine
over this kernel scores words.  The kernel is taken against a small set of
landmark words (the Nystrom method), which turns the trained machine into one
weight for each subsequence: a word costs a few table look-ups however many
words it learnt from.

Labels belong to whole texts.  A text is toxic if one word is, so in toxic
texts training looks for the words that speak most for the label, while every
word of a clean text is clean.
"""

from __future__ import annotations

import pickle
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concordia.llm.common import worker_cache

# Places of three letters within a span of five, and of four within six, weighted by DECAY for each gap.
GAPS = [(0, *rest) for n, span in ((3, 5), (4, 6)) for rest in combinations(range(1, span), n - 1)]
DECAY = 0.7
SLOTS = 1 << 18
LONGEST = 24
# Strings of visible characters, without punctuation at either end.
TOKEN = re.compile(r"[^\W_](?:\S*[^\W_])?")


def words_of(text: str | None) -> set[str]:
    """The distinct lower-case words of a text; long ones in overlapping parts."""
    words = set(TOKEN.findall((text or "").lower()))
    for word in [w for w in words if len(w) > LONGEST]:
        words.remove(word)
        words.update(word[i : i + LONGEST] for i in range(0, len(word) - LONGEST // 2, LONGEST // 2))
    return words


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Slots and weights of each word's subsequences, a row per word with squares that sum to 1.

    Words carry a mark at each end, so beginnings and ends count.
    """
    width = max(map(len, words)) + 2
    text = "".join(f"\x02{w}\x03".ljust(width, "\0") for w in words)
    letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), width).astype(np.uint64)
    letters = np.pad(letters, ((0, 0), (0, 6)))
    slots, weights = [], []
    for places in GAPS:
        mixed = np.full((len(words), width), len(places), np.uint64)
        for place in places:
            mixed = (mixed + letters[:, place : place + width]) * np.uint64(0x9E3779B97F4A7C15)
        slots.append((mixed >> np.uint64(46)).astype(np.int64))
        weights.append((letters[:, places[-1] : places[-1] + width] > 0) * DECAY ** (places[-1] + 1 - len(places)))
    weight = np.concatenate(weights, 1).astype(np.float32)
    return np.concatenate(slots, 1), weight / np.maximum(np.sqrt((weight**2).sum(1, keepdims=True)), 1e-9)


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Likeness of each word to each landmark."""
    slots, weights = subsequences(landmarks)
    known, row = np.unique(slots, return_inverse=True)
    table = np.zeros((len(known) + 1, len(landmarks)), np.float32)
    np.add.at(table, (row.reshape(slots.shape), np.arange(len(landmarks))[:, None]), weights)
    out = np.empty((len(words), len(landmarks)), np.float32)
    where = np.full(SLOTS, len(known))
    where[known] = np.arange(len(known))
    for i in range(0, len(words), 50):
        slots, weights = subsequences(words[i : i + 50])
        out[i : i + 50] = np.matmul(weights[:, None], table[where[slots]])[:, 0]
    return out


def support_vectors(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-4) -> np.ndarray:
    """Linear machine with squared hinge loss; Newton steps over the current support vectors."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        near = y * (x @ w) < 1
        scaled = x[near] * weight[near, None]
        new = np.linalg.solve(scaled.T @ x[near] + penalty * np.eye(len(w)), scaled.T @ y[near])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


@dataclass
class ToxicWords:
    """A trained scorer: a weight for each subsequence, and the curve from a text's top word to its score."""

    weights: np.ndarray
    bias: float
    slope: float
    middle: float

    def margins(self, words: list[str]) -> np.ndarray:
        out = np.empty(len(words), np.float32)
        order = np.argsort([len(w) for w in words], kind="stable")
        for i in range(0, len(words), 2000):  # words of one length together, so that rows are short
            some = order[i : i + 2000]
            slots, weights = subsequences([words[j] for j in some])
            out[some] = np.einsum("ws,ws->w", self.weights[slots], weights)
        return out + self.bias

    def score(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (margin - self.middle), -30, 30)))


def telling_words(bags: list[list[str]], toxic: np.ndarray) -> Counter:
    """Words that stand for the label of toxic texts, with the number of texts that name them.

    Evidence is counted for beginnings and for runs of four letters, so forms
    of one insult support each other: how much more often a run occurs in toxic texts than
    its share of all texts would have it.  Each toxic text names its
    strongest word, and every other word at least half as strong as is usual.
    """

    def runs_of(word: str) -> set[str]:
        marked = f"\x02{word}\x03"
        return {marked[i : i + 4] for i in range(max(1, len(marked) - 3))} | {marked[:n] for n in range(5, 10)}

    in_toxic, in_clean = Counter(), Counter()
    for bag in (b for b, side in zip(bags, toxic) if side):
        in_toxic.update(set().union(*map(runs_of, bag)))
    for bag in (b for b, side in zip(bags, toxic) if not side):
        in_clean.update(set().union(*map(runs_of, bag)) & in_toxic.keys())
    share = toxic.mean()
    evidence = {}
    for run, n in in_toxic.items():
        rate = n / (n + in_clean[run])
        evidence[run] = n * rate**2 * np.log(rate / share) if rate > share else 0.0
    clean = set().union(*(bag for bag, side in zip(bags, toxic) if not side))
    own = [{w: max(map(evidence.get, runs_of(w))) for w in bag if w not in clean} for bag, t in zip(bags, toxic) if t]
    tops = [max(x.values()) for x in own if x]
    usual = float(np.median(tops)) if tops else 0.0
    named: Counter = Counter()
    for words in filter(None, own):
        top = max(words.values())
        named.update(w for w, e in words.items() if e >= max(min(usual / 2, top), usual / 8))
    return named


def train(texts: list[str], toxic: list[int], landmarks: int = 400, rounds: int = 3, seed: int = 3) -> ToxicWords:
    """Learn from labelled texts.  With one label only, every text scores near 0."""
    pool: dict[str, str] = {}  # one copy of each word
    bags, toxic = [[pool.setdefault(w, w) for w in sorted(words_of(t))] for t in texts], np.array(toxic, bool)
    never = ToxicWords(np.zeros(SLOTS, np.float32), -1.0, 4.0, 0.0)
    if toxic.all() or not toxic.any():  # also if there are no texts
        return never
    rng = np.random.default_rng(seed)
    telling = telling_words(bags, toxic)
    ranked = sorted(telling.items(), key=lambda x: (-x[1], x[0]))[:4000]
    bad, counts = [w for w, _ in ranked], [n for _, n in ranked]
    clean = sorted({w for bag, t in zip(bags, toxic) if not t for w in bag})
    if not bad or not clean:
        return never

    def some(words: list[str], n: int) -> list[str]:
        return [words[i] for i in np.sort(rng.choice(len(words), min(len(words), n), replace=False))]

    marks = bad[: landmarks // 4]
    marks += some(bad[landmarks // 4 :], landmarks // 4)
    marks += some(clean, landmarks - len(marks))
    values, vectors = np.linalg.eigh(kernel(marks, marks).astype(float))
    root = vectors[:, values > 1e-3] * values[values > 1e-3] ** -0.5
    # The same insults with a character put in, as writers do to pass filters.
    marked = [(w[:c] + rng.choice(list(".-*_")) + w[c:], n / 4) for w, n, c in zip(bad, counts, rng.integers(1, 4, len(bad))) if len(w) > 4]
    bad, counts = bad + [w for w, _ in marked], np.array(counts + [n for _, n in marked])
    good = some(clean, 8_000)
    for _ in range(rounds):
        x = np.pad(kernel(bad + good, marks) @ root, ((0, 0), (0, 1)), constant_values=1.0)
        importance = np.concatenate([counts / counts.sum(), np.full(len(good), 1 / len(good))])
        w = support_vectors(x, np.repeat([1.0, -1.0], [len(bad), len(good)]), importance)
        weights = np.zeros(SLOTS, np.float32)
        slots, shares = subsequences(marks)
        np.add.at(weights, slots, shares * (root @ w[:-1])[:, None].astype(np.float32))
        model = ToxicWords(weights, float(w[-1]), 4.0, 0.0)
        good += [clean[i] for i in np.argsort(-model.margins(clean), kind="stable")[:2000]]  # those most easily mistaken
    best = np.array([model.margins(bag).max() if bag else -1.0 for bag in bags])
    model.slope, model.middle = _curve(best, toxic)
    return model


def _curve(margin: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """The cut between both labels with the fewest errors, and a slope that fits their distance."""
    order = np.argsort(margin, kind="stable")
    m, t = margin[order], toxic[order]
    errors = np.concatenate([[0], np.cumsum(t)]) + np.concatenate([np.cumsum(~t[::-1])[::-1], [0]])
    least = np.flatnonzero(errors == errors.min())
    edges = np.concatenate([[m[0] - 1], m, [m[-1] + 1]])
    cut = least[np.argmax(edges[least + 1] - edges[least])]
    spread = max(0.1, float(np.median(m[t]) - np.median(m[~t])))
    return 8 / spread, float((edges[cut] + edges[cut + 1]) / 2)


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = 4000) -> DataFrame:
    """At most ``most`` labelled texts, half of them toxic where there are as many.

    Rows are chosen by a hash of their id.  The bound keeps what training
    collects small; the chosen ids are few enough to send to every executor.
    """
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic").distinct()
    sides = [known.filter(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2) for t in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(sides[0].union(sides[1])), "doc_id").select("doc_id", "text", "toxic")


def train_on(docs: DataFrame, labels: DataFrame, most: int = 4000) -> ToxicWords:
    """Train on a bounded sample of the labelled documents, in one task."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r["doc_id"], r["text"] or "", r["toxic"]) for batch in batches for r in batch.to_pylist())
        model = train([r[1] for r in rows], [r[2] for r in rows])
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(model)], "rows": [len(rows)]})

    sample = labelled_sample(docs, labels, most).repartition(1)
    models = sample.mapInArrow(learn, "model binary, rows long").orderBy(F.desc("rows")).take(1)
    return pickle.loads(models[0].model) if models else train([], [])


def toxicity(text: Column, model: ToxicWords, session: SparkSession) -> Column:
    """Score of each text from 0 to 1: that of its most suspicious word.  Texts without words, and NULL, score near 0."""
    shared, key = session.sparkContext.broadcast(model), f"margins {uuid.uuid4().hex}"

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        model, known = shared.value, worker_cache(key, dict)  # margins of the words met so far
        best = np.full(len(texts), -np.inf)
        for start in range(0, len(texts), 500):
            bags = [words_of(t) for t in texts[start : start + 500].to_pylist()]
            if len(known) > 600_000:  # start anew, so that memory stays bounded
                known.clear()
            new = list(set().union(*bags) - known.keys())
            known.update(zip(new, model.margins(new).tolist()))
            best[start : start + 500] = [max(map(known.__getitem__, bag), default=-np.inf) for bag in bags]
        return pa.array(model.score(best), pa.float64())

    return score(text)
