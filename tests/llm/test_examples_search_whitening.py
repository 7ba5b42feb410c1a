"""Example packing, ranked search and whitening against plain versions, over small rows that include odd ones."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tierlake.llm import ranked_search
from tierlake.llm.contour_eigen import largest_eigenpairs
from tierlake.llm.example_packing import pack_examples
from tierlake.llm.ranked_search import search
from tierlake.llm.whitening import whiten

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Made-up texts: copies, ties, odd characters, one far longer than the rest.
TEXTS = {
    1: "red fox", 2: "Red FOX!", 3: "red  fox", 4: "fox red red", 5: None, 6: "", 7: " .,;\x00 ", 8: "É é ÉTÉ été x y",
    9: "red_fox{2}", 10: "blue " * 20_000 + "fox", 11: "漢字 fox 漢字", 12: "nothing shared", 13: "été",
}
DOCS = "doc_id long, text string, bag string, score int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(n, t, "x", n) for n, t in TEXTS.items()], DOCS)


def terms_of(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERMS.findall(text or "")]


def ranked_plainly(docs, items, top):
    bags = [(n, Counter(terms_of(t))) for n, t in docs if terms_of(t)]
    length = sum(b.total() for _, b in bags)
    held = Counter(term for _, b in bags for term in b)
    found = []
    for item, text in items:
        scores = []
        for n, bag in bags:
            m = 75 + 25 * bag.total() * len(bags) // length
            score = sum(
                math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m))
                for t in terms_of(text)
            )
            scores += [(-score, n)] * (score > 0)
        found += [(item, rank, n, -score) for rank, (score, n) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found)


ITEMS = [(1, "fox"), (2, "RED red blue"), (3, "été 漢字"), (4, None), (5, "--"), (6, "absent"), (7, "y x 2")]


@pytest.mark.parametrize("block", [1000, 2])
def test_search_ranks_like_a_plain_version(spark, docs, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "_BLOCK_ITEMS", block)
    out = search(docs, spark.createDataFrame([*ITEMS, ITEMS[0]], "item_id long, text string"), top=3)
    assert out.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, out.collect())) == ranked_plainly(TEXTS.items(), ITEMS, 3)


def test_search_lists_repeated_documents_one_by_one(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "a"), (2, "a")] + [(n, "a b c") for n in range(10, 60)]
    out = search(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, "a c")], "item_id long, text string"), top=52)
    assert [r.doc_id for r in out.orderBy("rank").collect()] == [*range(10, 60), 2, 1]


def test_search_in_empty_tables(spark, docs):
    items = spark.createDataFrame([], "item_id long, text string")
    assert search(docs, items).count() == 0
    assert search(docs.limit(0), spark.createDataFrame(ITEMS, items.schema)).count() == 0


def check_sequences(rows, tokens, segments, loss):
    rows = rows.sort_values(["sequence_id", "offset"])
    placed = rows.groupby("sequence_id")
    assert (rows.offset == placed.length.cumsum() - rows.length).all()
    assert placed.length.sum().max() <= tokens and placed.size().max() <= segments and placed.loss_tokens.sum().max() <= loss
    return placed.length.sum()


def test_example_packing_is_a_round_trip(docs):
    rows = pack_examples(docs, VOCABULARY, max_tokens=64).toPandas()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    for n, own in rows.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.tokens), "<u4").tolist()
        assert ids == [*tokenizer.encode(TEXTS[n] or "", add_special_tokens=False).ids, 1]
        assert (own.start == own.length.cumsum() - own.length).all() and (own.doc_tokens == len(ids)).all()
    filled = check_sequences(rows, 64, 256, 64)
    assert set(rows.doc_id) == set(TEXTS) and (filled & (filled - 1) == 0).all()  # nothing to pad


def test_instructions_keep_all_three_limits(spark):
    # Made-up instructions; only the answers bear loss.
    rows = [(n, "ask " * (n % 50), "answer " * (n * 7 % 90)) for n in range(400)] + [(400, None, None)]
    data = spark.createDataFrame(rows, "doc_id long, prompt string, text string").coalesce(2)
    out = pack_examples(data, VOCABULARY, prompt_col="prompt", max_tokens=128, max_segments=5, max_loss_tokens=90).toPandas()
    filled = check_sequences(out, 128, 5, 90)
    by_doc = out.groupby("doc_id")
    assert (by_doc.length.sum() == by_doc.doc_tokens.first()).all()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    asked = {n: len(tokenizer.encode(p or "", add_special_tokens=False).ids) for n, p, _ in rows}
    assert all(own.loss_tokens.sum() == own.doc_tokens.iloc[0] - asked[n] for n, own in by_doc)
    assert len(filled) <= 1.05 * max(out.length.sum() / 128, out.loss_tokens.sum() / 90) + 14


def test_example_packing_of_odd_tables(spark, docs):
    assert pack_examples(docs.limit(0), VOCABULARY).count() == 0
    twice = pack_examples(docs.where("doc_id = 1").unionAll(docs.where("doc_id = 1")), VOCABULARY)
    assert twice.groupBy("doc_id").sum("length").first()[1] == 2 * twice.first().doc_tokens


@pytest.mark.parametrize("values", [[9, 5, 5, 5, 1, 0, 0], [1] * 7, [1e6, 1e3, 1, 1e-3, 0, 0, 0], [3, 2, 1, 0, 0, 0, 0], [0] * 7])
def test_contour_integration_finds_all_large_eigenpairs(values):
    turn, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((7, 7)))
    matrix = turn * values @ turn.T
    found, vectors = largest_eigenpairs((matrix + matrix.T) / 2, 4)
    expected = [v for v in values[:4] if v]
    assert np.allclose(found, expected, rtol=1e-9, atol=1e-12 * max(values))
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * max(values)) and np.allclose(vectors.T @ vectors, np.eye(len(found)))


VECTORS = "vec_id long, embedding array<float>, n int"


def test_whitening_matches_a_plain_version(spark):
    random = np.random.default_rng(7)
    # Entries far from zero, and a third of all rows equal.
    vectors = [(n, (random.standard_normal(5) * [5, 3, 1, 0.5, 0] + 3000).tolist() if n % 3 else [3000.0] * 5, n) for n in range(300)]
    odd = [(900, None, 0), (901, [], 0), (902, [1.0, None, 1.0, 1.0, 1.0], 0), (903, [float("nan")] * 5, 0), (904, [float("inf")] * 5, 0), (905, [1.0], 0)]
    out = whiten(spark.createDataFrame([*vectors, *odd], VECTORS)).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(1024 * np.array([v for _, v, _ in vectors], np.float32).astype(float)).astype(int) + 100_000
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 300)
    values, directions = values[:0:-1], directions[:, :0:-1]  # the last dimension doesn't vary
    assert len(out) == 300 * 4 and out.n.eq(300).all() and out.identity_error.max() < 1e-9
    assert out.deviation.tolist() == np.repeat(((300 * x - x.sum(axis=0)) ** 2).sum(axis=1), 4).tolist()
    expected = centred @ directions / np.sqrt(values)
    assert np.allclose(np.abs(out.whitened.to_numpy().reshape(300, 4)), np.abs(expected), atol=1e-8)
    assert np.allclose(out.explained.iloc[:4], values / values.sum())


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], 0)], [(1, None, 0)], [(1, [1.0], 0), (1, [1.0], 0)]])
def test_vectors_without_variance_have_no_components(spark, rows):
    assert whiten(spark.createDataFrame(rows, VECTORS)).count() == 0
