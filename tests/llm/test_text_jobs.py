"""Text operations against brute-force answers on small rows that the tests make up."""

from __future__ import annotations

import hashlib
import io
import os
import random
import re
import struct

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from concordia.llm import encoding, fingerprints, mixing, near_copies, neighbours, passages, privacy, shards, toxicity, warc, web_archive
from concordia.llm.common import word_count
from concordia.llm.lexicon import Lexicon, compile_lexicon
from concordia.llm.suffixes import Text, repeated

DOCS = "doc_id long, text string, source string, size string, shard string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, odd and empty rows, NULLs, a repeated row."""
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(1, 7))) for _ in range(300)]
    body = [" ".join(draw.choice(words) for _ in range(draw.randint(1, 200))) for _ in range(60)]
    long = body[3] + " " + " ".join(words)
    edited = [re.sub(r"^\S+", f"new{i}", long) for i in range(6)]
    return [None, "", "   ", "one", "two words", *body, *body[:9], long, long, *edited, "x" * 3000, "ñ é 漢字 " * 40, long + " " + long]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "a", "b") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[10]], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_mix_meets_targets_and_repeats(docs):
    def mixed():
        rows = mixing.mix_sources(docs, word_count(F.col("text")), shard_words=500)
        return rows.select("doc_id", "doc.source", "size", "source_size", "target", "taken").toPandas().sort_values(["doc_id", "taken"])

    rows = mixed()
    assert (rows.taken <= 2 * rows["size"]).all()
    sums = rows.groupby(rows.source.fillna("~")).agg({"taken": "sum", "target": "first", "source_size": "first", "size": "sum"})
    assert (sums["size"] == sums.source_size).all() and (sums.target <= 2 * sums["size"] + 1e-6).all()
    assert abs(sums.target.sum() - 1.5 * sums["size"].sum()) < 1e-3
    assert ((sums.taken - sums.target).abs() <= 64).all()
    assert mixed().equals(rows)


def test_mixed_documents_hold_the_taken_words(docs):
    mix = mixing.mix_sources(docs, word_count(F.col("text")))
    out = mixing.mixed_documents(mix)
    assert out.columns == docs.columns
    assert out.agg(F.sum(word_count(F.col("text")))).first()[0] == mix.agg(F.sum("taken")).first()[0]


def test_pipeline_mix_keeps_documents_whole(spark, docs, texts):
    mixed = [r.text for r in corpus_pipeline.mix(spark, docs, "").select("text").collect()]
    assert mixed and set(mixed) <= set(texts)


def test_highest_quotients_equals_one_by_one_dealing(spark):
    draw = random.Random(1)
    groups = {g: ([draw.randint(0, 900) for _ in range(draw.randint(1, 8))], draw.randint(0, 40)) for g in range(25)}
    rows = [(g, p, w, seats) for g, (weights, seats) in groups.items() for p, w in enumerate(weights)]
    got = mixing.highest_quotients(spark.createDataFrame(rows, "g int, p int, w long, seats long"), ["g"], "p", "w", "seats")
    got = {(r.g, r.p): r.quota for r in got.collect()}
    for g, (weights, seats) in groups.items():
        held = [0] * len(weights)
        for _ in range(seats if any(weights) else 0):
            best = max(range(len(weights)), key=lambda p: (weights[p] / (2 * held[p] + 1), -p))
            held[best] += 1
        assert [got[g, p] for p in range(len(weights))] == held


def _grams(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_equal_all_pairs(docs, texts):
    sets = [_grams(t) for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    least[i] = min(least[i], least[j])
    rows = near_copies.near_copies(docs).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in rows} == {(i, len(s), least[i]) for i, s in enumerate(sets)}
    assert len(rows) == docs.count()
    kept = sorted(r.doc_id for r in near_copies.one_of_each(docs).collect())
    assert kept == [i for i, s in enumerate(sets) if not s or least[i] == i]


def meet(a, b):
    """Whether two sets share a signature that not both have as guests."""
    hosts_a, hosts_b = (set((s[s & 1 == 0] >> 1).tolist()) for s in (a, b))
    return bool(hosts_a & set((b >> 1).tolist()) or hosts_b & set((a >> 1).tolist()))


@pytest.mark.parametrize("size", [1, 3, 4, 7, 15, 16, 40, 127, 128, 600])
def test_similar_sets_share_a_signature(size):
    draw = np.random.default_rng(size)
    for common in (np.zeros(near_copies.SLOTS, bool), np.ones(near_copies.SLOTS, bool), draw.random(near_copies.SLOTS) < 0.7):
        for _ in range(40):
            a = np.unique(draw.integers(0, 1 << 63, size).astype(np.uint64))
            gone = draw.integers(0, size // 5 + 1)
            b = np.union1d(a[gone:], draw.integers(0, 1 << 63, draw.integers(0, size // 4 + 1)).astype(np.uint64))
            if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)):
                assert meet(near_copies.signatures(a, common), near_copies.signatures(b, common))


def test_word_hashes_tell_words_apart_wherever_they_stand():
    words = [b"x" * n for n in range(1, 150)] + [b"x" * n + b"\0" for n in range(1, 150)] + ["\u00e9t\u00e9".encode(), b"ete"]
    hashes = near_copies.word_hashes(b" ".join(words))
    assert len(set(hashes.tolist())) == len(words)
    assert near_copies.word_hashes(b"\n " + b" \t".join(words[::-1]) + b"\r").tolist() == hashes[::-1].tolist()
    assert not len(near_copies.word_hashes(b" \x0b\n"))


@pytest.mark.parametrize("size", [1, 3, 100])
def test_shared_signatures_are_found_across_batches(size):
    rows = [(2 * sign, (7 * i + sign) % (1 + sign % 5)) for sign in range(12) for i in range(9)]
    batches = [pa.RecordBatch.from_pydict({"sign": [r[0] for r in part], "node": [r[1] for r in part]}) for part in (rows[i : i + size] for i in range(0, len(rows), size))]
    found = {(r["sign"], r["node"]) for b in near_copies._met(iter(batches)) for r in b.to_pylist()}
    assert found == {r for r in rows if r[0] // 2 % 5}


def test_guests_meet_only_hosts():
    rows = {"sign": [2, 3, 5, 5, 6, 7, 7], "node": [1, 2, 3, 4, 5, 5, 6]}
    found = [tuple(r.values()) for b in near_copies._met(iter([pa.RecordBatch.from_pydict(rows)])) for r in b.to_pylist()]
    assert found == [(2, 1, 1), (3, 2, 1), (6, 5, 5), (7, 5, 5), (7, 6, 5)]


def test_texts_around_one_passage_are_not_all_compared():
    draw = np.random.default_rng(1)
    passage = draw.integers(0, 1 << 63, 100).astype(np.uint64)
    common = np.zeros(near_copies.SLOTS, bool)
    common[(passage & np.uint64(near_copies.SLOTS - 1)).astype(np.int64)] = True
    signs = [near_copies.signatures(np.union1d(passage, draw.integers(0, 1 << 63, 28).astype(np.uint64)), common) for _ in range(200)]
    assert not any(meet(a, b) for i, a in enumerate(signs) for b in signs[:i])


def test_family_of_unlike_copies_is_not_all_compared(spark, monkeypatch):
    draw = np.random.default_rng(2)
    words = np.array([f"w{i}" for i in range(300)], object)
    texts = []
    for i in range(160):  # made-up copies of one text, each with words of its own; two of them are alike
        copy = words.copy()
        copy[draw.choice(300, 14, replace=False)] = [f"x{i}y{j}" for j in range(14)]
        texts.append(" ".join(copy))
    texts.append(texts[7] + " end")
    compared, similar = [], near_copies._similar

    def counted(docs, nodes, pairs):
        compared.append(pairs.count())
        return similar(docs, nodes, pairs)

    monkeypatch.setattr(near_copies, "COMMON", 1)  # as in a corpus so large that the family is a small part
    monkeypatch.setattr(near_copies, "_similar", counted)
    rows = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i for i in range(160)} | {160: 7}
    assert compared[-1] < 160


def test_repeated_passages_equal_a_scan(docs, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - 99):
            if data[s : s + 100] in seen:
                gone[s : s + 100] = True
            seen.add(data[s : s + 100])
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        want[i] = (len(data), int(gone.sum()), runs, np.frombuffer(data, np.uint8)[~gone].tobytes())
    rows = passages.drop_repeats(docs).collect()
    assert len(rows) == len(texts) + 1
    assert all(tuple(r)[1:4] + (bytes(r.kept),) == want[r.doc_id] for r in rows)


def test_suffix_sort_finds_repeats():
    data = np.random.default_rng(2).integers(97, 99, 600).astype(np.uint8)
    starts, part = np.arange(590), np.zeros(590, int)
    seen, want = set(), []
    for s in starts:
        want.append(data[s : s + 10].tobytes() in seen)
        seen.add(data[s : s + 10].tobytes())
    assert repeated(Text(data, 10), starts, part).tolist() == want


def test_private_spans(spark):
    # Made-up addresses and numbers.
    text = "é a.b@c.example.org_d@e.example 10.0.0.1 1.2.3.999 4111 1111 1111 1111 22 +1 (555) 010-9999 or 4111111111111111"
    row = spark.createDataFrame([(text,)], "text string").select(privacy.listed(privacy.personal_spans(F.col("text")))).first()[0]
    found = [(k, text[int(a) : int(b)]) for k, a, b in (x.split(":") for x in row.split(","))]
    assert ("email", "a.b@c.example.org") in found and ("email", "_d@e.example") in found
    assert ("ip", "10.0.0.1") in found and ("phone", "+1 (555) 010-9999") in found
    assert not any("999" in v and k == "ip" for k, v in found)


def test_terms_that_give_a_value_away_are_masked(spark):
    # Made-up user name and address; every context differs.
    rows = [(i, f"note {i} by zorblatt at z{i} write me@site.example soon {i * 7}") for i in range(9)]
    rows += [(100 + i, f"note {i} write soon") for i in range(60)] + [(500, "zorblatt was here"), (501, None)]
    out = privacy.mask_private(spark.createDataFrame(rows, "doc_id long, text string"))
    out = {r.doc_id: r.text for r in out.collect()}
    assert out[500] == "[term] was here" and out[501] is None and out[100] == "note 0 write soon"
    assert out[3] == "note 3 by [term] at z3 write [email] soon 21"


def test_terms_of_values_seen_in_few_texts_are_masked(spark):
    # Made-up names and addresses.
    rows = [(i, f"plain{i} talk about the weather") for i in range(60)]
    rows += [(100, "yesterday zorblatt wrote q7@site.example from Lisbon"), (101, "invoices go to q7@site.example care of zorblatt")]
    rows += [(102 + i, f"grumfeld keeps seven quiet green lamps near k5@site.example every winter{i}") for i in range(2)]
    rows += [(110, "Quillon Vantry can be reached under quillon.vantry@site.example all day"), (111, "lamps"), (112, "the day")]
    out = {r.doc_id: r.text for r in privacy.mask_private(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[100] == "yesterday [term] wrote [email] from Lisbon" and out[101] == "invoices go to [email] care of [term]"
    assert out[102] == "grumfeld keeps seven quiet green lamps near [email] every winter0"  # one passage, edited
    assert out[110] == "[term] [term] can be reached under [email] all day"


def test_copies_do_not_hide_a_revealing_term(spark):
    # Made-up user name and address; each passage stands in many texts.
    rows = [(f"c{c}x{i}", "me@site.example", f"note{c} zorblatt") for c in range(5) for i in range(10)]
    contexts = spark.createDataFrame(rows, "text_key string, value string, context string")
    texts = [(f"note{r[0][1]} zorblatt {r[1]} and then {r[0]}",) for r in rows] + [(f"other text {i}",) for i in range(2000)]
    found = privacy.revealing_terms(spark.createDataFrame(texts, "text string"), contexts).collect()
    assert {r.term: round(r.disclosed, 6) for r in found} == {"zorblatt": 1.0}


def test_shards_are_even_and_gapless(docs):
    rows = shards.assign_shards(docs, shards=4, slot_rows=9).toPandas()
    assert len(rows) == docs.count()
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    sums = rows.groupby("shard")["size"].sum()
    assert sums.max() - sums.min() < 0.1 * sums.mean()


def test_fingerprints_compare_neighbours(docs, texts):
    rows = fingerprints.compare_with_edits(docs.dropDuplicates(["doc_id"])).collect()
    order = [t or "" for t in texts][::-1]
    for r in rows:
        at = len(texts) - 1 - r.doc_id
        text, following = order[at], order[(at + 1) % len(order)]
        half = len(text) // 2
        assert r.edited == text[: len(text) - half] + following[:half]
        assert r.fingerprint == fingerprints.fingerprint(text)
        assert r.near_next == fingerprints.likeness(r.fingerprint, fingerprints.fingerprint(following))


def test_archive_round_trip(spark):
    rows = [(1, "http://a.example/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "z" * 300_000)]
    records = web_archive.archive(spark.createDataFrame(rows, "page_id long, url string, html string"))
    found = {r.record_id: (r.record_type, r.refers_to, r.payload_bytes) for r in records.collect()}
    assert found["<urn:page:2>"] == ("revisit", "<urn:page:1>", 9) and found["<urn:page:4>"] == ("revisit", "<urn:page:3>", 0)
    assert records.filter("record_type = 'response'").count() == 3


def test_archive_payloads_and_filters():
    fields = dict.fromkeys(warc.FIELDS) | {"WARC-Type": "response", "WARC-Record-ID": "<urn:page:1>"}
    data = warc.record(fields, b"abc" * 50_000) + warc.record(fields | {"WARC-Record-ID": "<urn:page:2>"}, b"x")
    rows = list(warc.read_records(io.BytesIO(data), len(data), [], True))
    assert [r[-1] for r in rows] == [b"abc" * 50_000, b"x"]
    assert [r[1] for r in warc.read_records(io.BytesIO(data), len(data), [("record_id", frozenset(["<urn:page:2>"]))], False)] == ["<urn:page:2>"]


def test_toxicity_on_held_out_texts():
    # Made-up insults; forms with a character put in never occur in training.
    draw = random.Random(3)
    words = ["".join(draw.choice("aeioulmnrst") for _ in range(draw.randint(2, 8))) for _ in range(500)]

    def text(insult=""):
        return " ".join(draw.sample(words, 20) + [insult])

    bad = ["zwkkerf", "gromphead", "blarghy"]
    model = toxicity.train([text(bad[i % 3]) if i % 2 else text() for i in range(200)], [i % 2 for i in range(200)])

    def score(x):
        return model.score(model.margins(sorted(toxicity.words_of(x))).max())

    assert np.mean([score(text(b)) >= 0.5 for b in bad * 10]) > 0.9
    assert np.mean([score(text()) < 0.5 for _ in range(50)]) > 0.9
    assert score(text("gromp-head")) > score(text())


def test_tokens_equal_the_library(spark, docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = encoding.encode(docs, path, words=100, decoded="again")
    rows = rows.withColumn("back", encoding.decode(F.col("ids"), spark, path)).collect()
    for r in rows:
        want = library.encode(r.text or "", add_special_tokens=False).ids
        assert bytes(r.ids) == struct.pack(f"<{len(want)}I", *want) and r.back == r.again == (r.text or "")


def test_frequent_words_are_chosen_by_count(spark):
    counts = spark.createDataFrame([(f"w{i}", 1 << i // 10) for i in range(50)], "word string, n long")
    assert sorted(r.word for r in encoding.frequent_words(counts, 25)) == [f"w{i}" for i in range(30, 50)]
    assert encoding.frequent_words(counts, 5) == []


def test_lexicon_finds_exactly_its_words(scratch):
    words = {hashlib.md5(bytes([i])).hexdigest()[: 1 + i % 5].encode(): bytes([i, 0, 0, 0]) for i in range(200)}
    path = os.path.join(scratch, "words.bin")
    with open(path, "wb") as file:
        file.write(compile_lexicon(words.items()))
    lexicon = Lexicon(path)
    assert all(lexicon.find(w) == ids for w, ids in words.items())
    assert lexicon.find(b"zz") is None and lexicon.find(b"") is None
    assert lexicon.find_all([b"", *words, b"zz"]) == [None, *words.values(), None] and lexicon.find_all([]) == []


def test_only_pieces_of_frequent_words_are_remembered(scratch):
    pairs = encoding.BytePairs.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    path = os.path.join(scratch, "words.bin")
    with open(path, "wb") as file:
        file.write(compile_lexicon((w, pairs.merge(w)) for w in (b" often", b",")))
    pieces = encoding.Pieces(pairs, Lexicon(path))
    texts = [f"Once often, often x{i} " + "long" * i for i in range(100)]
    ids = pieces.texts(texts)
    assert set(pieces.known) == {"often", "often,"}
    assert pieces.texts(texts) == ids and [encoding.text_of(x, pairs.tokens) for x in ids] == texts


def test_nearest_vectors_recall(spark):
    vectors = np.random.default_rng(4).normal(size=(900, 16)).round(3)
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2020, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    out = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).toPandas()
    assert out.query_id.nunique() == 45 and (out.groupby("query_id").size() == 20).all()
    hits = 0
    for query, found in out.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & set(found.vec_id))
        assert np.allclose(found.sort_values("rank").score, np.sort(scores[found.vec_id])[::-1])
    assert hits >= 0.9 * 900


def test_equal_vectors_score_the_same(spark):
    vectors = np.random.default_rng(8).normal(size=(60, 64)).astype(np.float32)
    rows = [(60 * copy + i, v.tolist()) for copy in range(6) for i, v in enumerate(vectors)]
    out = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0).toPandas()
    for _, found in out.sort_values("rank").groupby("query_id"):
        assert found.groupby(found.vec_id % 60).score.nunique().max() == 1
        assert list(found.vec_id) == [i for _, i in sorted(zip(-found.score, found.vec_id))]


def test_long_vectors_are_found_at_wide_angles(spark):
    draw = np.random.default_rng(7)
    vectors = draw.normal(size=(6000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[::100] *= 5
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    hits = 0
    for query, found in neighbours.nearest(rows, F.col("vec_id") % 200 == 1).toPandas().groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & set(found.vec_id))
    assert hits >= 0.95 * 20 * 30, hits


def test_probed_lists_grow_with_the_pivots():
    draw, settings = np.random.default_rng(6), neighbours.Settings()
    pivots = draw.normal(size=(1500, 64))
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
    queries = draw.normal(size=(1000, 64))
    near = queries + 1.7 * draw.normal(size=queries.shape)  # as far off as the nearest of a million without clusters
    posted = neighbours.orders(near, pivots, settings.posted)
    probed = neighbours.orders(queries, pivots, settings.lists_for_query(len(pivots)))
    assert np.mean([bool(set(a) & set(b)) for a, b in zip(posted, probed)]) >= 0.9


def test_empty_tables_give_empty_results(empty, spark):
    assert near_copies.near_copies(empty).count() == 0
    assert mixing.mix_sources(empty, word_count(F.col("text"))).count() == 0
    assert privacy.mask_private(empty).count() == 0
    assert shards.assign_shards(empty).count() == 0
    assert fingerprints.compare_with_edits(empty).count() == 0
    assert passages.drop_repeats(empty).count() == 0
    assert encoding.encode(empty, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0
    assert neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


def test_large_rows_are_saved_in_small_groups(spark):
    import pyarrow.parquet as pq

    from concordia.llm.common import LARGE_ROWS, saved

    numbers = F.transform(F.sequence(F.lit(1), F.lit(500_000)), lambda x: F.xxhash64(x, "id"))
    rows = saved(spark.range(0, 20, numPartitions=1).select("id", numbers.alias("numbers")), "large-rows", LARGE_ROWS)
    groups = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in rows.inputFiles()]
    assert rows.count() == 20
    assert max(m.row_group(i).num_rows for m in groups for i in range(m.num_row_groups)) <= 8
