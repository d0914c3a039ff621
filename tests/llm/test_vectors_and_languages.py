"""Whitening, hard negatives and languages against plain computations; all rows are made up for the tests."""

from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pytest

from workweb.llm import hard_negatives as H
from workweb.llm import whitening as W
from workweb.llm.hard_negatives import hard_negatives
from workweb.llm.languages import codewords, ngrams, predict_languages
from workweb.llm.vectors import products
from workweb.llm.whitening import bit_planes, shared_bits, whiten, whitened_components

ODD = [None, [], [1.0, None, 0.0, 0.0], [math.nan] * 4, [0.0, math.inf, 0.0, 0.0]]


def test_shared_bits_add_up_to_products():
    x = np.random.default_rng(1).integers(0, 1000, (131, 5)).astype(np.uint64)
    counts = shared_bits(bit_planes(x))
    assert (sum(c << p for p, c in enumerate(counts)) == (x.T @ x).astype(np.int64)).all()


def test_whitened_vectors_have_the_identity_as_covariance(spark):
    random = np.random.default_rng(2)
    data = (random.normal(size=(400, 4)) @ random.normal(size=(4, 4))).tolist()
    rows = [(i, v, "x") for i, v in enumerate(data + data[:50] + ODD)] + [(None, data[0], "x"), (7, [1.0, 2.0], "x"), (8, [2.0, 2.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string").repartition(3)
    found = whiten(table).collect()
    four = {r.vec_id: r for r in found if r.n > 2}
    assert len(found) == 453 and set(four) == {*range(450), None}
    x = np.unique(np.floor(64 * np.array(data)).astype(int) + 1_000_000, axis=0)
    n, sums = len(x), x.sum(axis=0)
    values = np.linalg.eigvalsh((x - sums / n).T @ (x - sums / n) / n)[::-1]
    for i in (0, 3, 449):
        mine = np.floor(64 * np.array((data + data)[i if i < 400 else i - 400])).astype(int) + 1_000_000
        assert four[i].n == n and four[i].deviation == sum(int(d) ** 2 for d in n * mine - sums)
        # Lengths along the components don't depend on the axes' signs.
        assert np.allclose(four[i].explained, values / values.sum())
    distinct = {tuple(np.floor(64 * np.array(data[i])).astype(int)): four[i].whitened for i in range(400)}
    white = np.array(list(distinct.values()))
    assert np.allclose(white.T @ white / n, np.eye(4), atol=1e-9) and four[0].identity_error < 1e-9
    two = [r for r in found if r.n == 2]
    assert [len(r.whitened) for r in two] == [1, 1] and {round(r.whitened[0], 9) for r in two} == {-1.0, 1.0}
    long = whitened_components(table, 2)
    assert long.where("component = 2 AND n > 2").count() == 451 and long.where("component > 2").count() == 0
    assert whiten(table.limit(0)).count() == 0 and whiten(table.where("vec_id = 3")).select("whitened").first()[0] == []


def test_whitening_of_huge_components_stays_exact(spark):
    data = [[1e12, 3.0], [-1e12, 5.0], [2e11, 7.5]]
    rows = whiten(spark.createDataFrame(list(enumerate(data)), "vec_id long, embedding array<double>")).collect()
    assert all(r.deviation is None and r.identity_error < 1e-6 and len(r.whitened) in (1, 2) for r in rows)


def mined(rows, every=100, window=(30, 90)):
    """Every anchor against every row."""
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if v and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    result = []
    for anchor, x, label in whole:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(x, y)), i, other) for i, y, other in whole if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(s, i) for s, i, other in scored if other != label and window[0] * -score <= -100 * s <= window[1] * -score][:10]
            result += [(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(near, 1)]
    return sorted(result)


@pytest.mark.parametrize("sizes", [{}, {"FANOUT": 4, "SAMPLE": 32, "VECTOR_BLOCK": 100, "ANCHOR_BLOCK": 3}])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(H, name, value)
    choose = random.Random(6)
    centres = [[choose.gauss(0, 1) for _ in range(4)] for _ in range(6)]
    rows = [(i, [c + choose.gauss(0, 0.3) for c in choose.choice(centres)], choose.choice([0, 1, 1, 2])) for i in range(900)]
    rows += [(900 + i, [0.5, -0.25, 0.5, 0.5], i % 2) for i in range(150)] + [(1100 + 100 * i, v, 1) for i, v in enumerate(ODD)] + [(1700, [1.0] * 4, None), (1800, [0.1] * 4, 77)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, score string")
    expected = mined(rows)
    assert len(expected) > 300 and sorted(map(tuple, hard_negatives(table).collect())) == expected
    assert hard_negatives(table.limit(0)).count() == 0 and hard_negatives(table.where("vec_id = 100")).count() == 0


def test_the_tree_skips_vectors_outside_the_ring_and_no_others(monkeypatch):
    monkeypatch.setattr(H, "LEAF", 16)
    random = np.random.default_rng(3)
    centres = random.normal(0, 500, (30, 3))
    x = (centres[random.integers(0, 30, 4000)] + random.normal(0, 20, (4000, 3))).astype(int)
    ids, labels = np.arange(4000), random.integers(0, 3, 4000)
    asked = ids[:40]
    scores = x[asked] @ x.T
    low, high = np.sort(scores[asked][:, [100, 200]], axis=1).T
    windows = np.stack([low, low - 1000], axis=1), np.stack([high, low - 900], axis=1)
    finder = H.Finder(H.Anchors(asked, labels[asked], x[asked], *(w.copy() for w in windows)), False, 7, float((x**2).sum(axis=1).max()))
    compared = []
    compare = finder.compare
    monkeypatch.setattr(finder, "compare", lambda a, i, *rest: (compared.append(len(a) * len(i)), compare(a, i, *rest)))
    finder.search(ids, labels, x)
    for window, (owner, found, score) in enumerate(finder.found):
        expected = []
        for a in range(40):
            inside = [(-s, i) for i, s in enumerate(scores[a]) if labels[i] != labels[a] and windows[0][a, window] <= s <= windows[1][a, window]]
            expected += [(a, i, -s) for s, i in sorted(inside)[:7]]
        assert list(zip(owner, found, score)) == expected
    assert sum(compared) < 0.5 * 40 * 4000


def test_products_beyond_floats_are_exact():
    a = np.array([[2**31 + 1, 3], [2**62, 2**62]])
    assert products(a, a).tolist() == [[(2**31 + 1) ** 2 + 9, 2**63 - 1], [2**63 - 1, 2**63 - 1]]


def test_codewords_lie_apart():
    for n in (2, 4, 7, 8, 30, 120):
        code = codewords(n)
        apart = [(code[i] != code[j]).sum() for i in range(n) for j in range(i)]
        assert len(code) == n and min(apart) >= (1 if n == 2 else 2 ** (n - 2) if n <= 7 else code.shape[1] // 5)


def test_ngrams_stay_within_words_and_texts():
    counts = np.array([np.diff(starts) for _, starts in ngrams(["12", "ab", "", "a b", "--x"])])
    assert counts.tolist() == [[0, 2, 0, 2, 1], [0, 3, 0, 4, 2], [0, 2, 0, 2, 1], [0, 1, 0, 0, 0]]
    alone, among = ([g[s[-2] : s[-1]].tolist() for g, s in ngrams(texts)] for texts in (["ab cd"], ["x", "ab cd"]))
    assert alone == among


def test_languages_of_held_out_documents(spark):
    """Nine invented languages, each with syllables of its own beside some that all share."""
    choose = random.Random(9)
    common = ["ta", "ri", "no", "se"]
    syllables = {f"l{i}": ["".join(choose.choices("abcdefghijklmnopqrstuvwxyzäéñø", k=2)) for _ in range(12)] + common for i in range(9)}

    def text(lang, words):
        return " ".join("".join(choose.choices(syllables[lang], k=choose.randint(1, 3))) for _ in range(words))

    langs = [choose.choice(sorted(syllables)) for _ in range(1500)]
    held = [zlib.crc32(str(i).encode()) % 5 == 0 for i in range(1500)]
    # Held-out rows carry a wrong language, which must not be learnt.
    rows = [(i, text(lang, choose.choice([8, 40, 300])), "l0" if held[i] else lang, 0.5) for i, lang in enumerate(langs)]
    rows += [(2000, None, "l1", 0.5), (2001, "", "l1", 0.5), (2002, " 12 -- !", "l1", 0.5), (2003, "ABC", None, 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    found = {r.doc_id: r for r in predict_languages(docs).collect()}
    assert len(found) == len(rows) and [found[i].held_out for i in range(1500)] == held
    right = [found[i].lang_pred == langs[i] for i in range(1500) if held[i]]
    assert sum(right) >= 0.97 * len(right) and all(0 <= r.score <= 1 for r in found.values())
    assert [(found[i].lang_pred, found[i].score) for i in (2000, 2001, 2002)] == [("und", 0.0)] * 3 and found[2003].lang_pred in syllables
    none = predict_languages(docs.selectExpr("doc_id", "text", "CAST(NULL AS STRING) lang")).select("lang_pred").distinct().collect()
    assert [r[0] for r in none] == ["und"] and predict_languages(docs.limit(0)).count() == 0


def test_a_text_in_two_languages_is_ambiguous(spark):
    rows = [(i, "bara wiko lamu " * 9 if i % 2 else "teno sify gude " * 9, "ab"[i % 2]) for i in range(100)] + [(200, "bara wiko lamu teno sify gude", None)]
    found = {r.doc_id: r for r in predict_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not found[1].ambiguous and {found[200].lang_pred, found[200].second} == {"a", "b"}
