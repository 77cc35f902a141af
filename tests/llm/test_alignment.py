"""Token links against a plain pair-by-pair count on made-up texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from concordia.llm import alignment

TEXTS = [
    None, "", " ", "plain words, plain words", "two  spaces\n\nand\ttabs", "<s> <|endoftext|> </s>", "already ▁ marked", "naïve café 漢字 かな 🙂🙂",
    "=" * 300, "plain words again", "plain words again", "unbelievable tokenisation 12345678 " * 400, "é   \x00 ​",
    "a" + " " * 100_000 + "b",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def expected(texts, files):
    """The same answers from lists of byte ranges."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    letters = {c: i for i, c in enumerate([*map(chr, range(256))])}
    odd = [i for i in range(256) if not (33 <= i <= 126 or 161 <= i <= 172 or 174 <= i <= 255)]
    for n, i in enumerate(odd):
        letters.pop(chr(i))
        letters[chr(256 + n)] = i
    rows, per_doc = [], []
    for text in texts:
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids
        ids_b = b.encode(text or "")
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            rows.append((0, 0, 0, ""))
            per_doc.append(Counter())
            continue
        groups, links, i, j = [], Counter(), 0, 0
        while i < len(ids_a):
            left, right, size_a, size_b = [], [], 0, 0
            while not left or size_a != size_b:
                if size_a <= size_b:
                    left.append(ids_a[i])
                    size_a, i = size_a + len(bytes_a[i]), i + 1
                else:
                    right.append(ids_b[j])
                    size_b, j = size_b + len(bytes_b[j]), j + 1
            links.update((x, y) for x in left for y in right)
            groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
        rows.append((len(ids_a), len(ids_b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()))
        per_doc.append(links)
    counts = Counter(pair for links in per_doc for pair in links)
    most = Counter()
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    return {
        i: (*row[:3], links.total(), sum(n for p, n in links.items() if counts[p] == most[p[0]]), sum(n * counts[p] for p, n in links.items()), row[3])
        for i, (row, links) in enumerate(zip(rows, per_doc))
    }


@pytest.mark.parametrize("chunk_bytes", [10, 2_000_000])
def test_links_equal_a_pairwise_count(spark, files, monkeypatch, chunk_bytes):
    monkeypatch.setattr(alignment, "CHUNK_BYTES", chunk_bytes)
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, chunk int").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align(docs, *files).collect()}
    assert got == expected(TEXTS, files)


def test_no_documents_and_no_texts(spark, files):
    docs = spark.createDataFrame([(None, None), (1, "")], "doc_id long, text string")
    assert sorted(tuple(r)[1:] for r in alignment.align(docs, *files).collect()) == [(0,) * 6 + ("",)] * 2
    assert alignment.align(docs.limit(0), *files).count() == 0
