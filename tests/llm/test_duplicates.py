"""Similar documents, repeated lines and benchmark items against brute force."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from workweb.llm.decontamination import contaminated, tile, without_benchmark
from workweb.llm.lines import kept_lines, within_edits, without_repeated_lines
from workweb.llm.shingle_join import one_per_group, similar_documents


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(links, n):
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def varied(words, changes, choose):
    words = list(words)
    for _ in range(changes):
        words[choose.randrange(len(words))] = f"new{choose.randrange(10**6)}"
    return " ".join(words)


def test_similar_documents_equal_brute_force(make_docs, prose):
    choose = random.Random(3)
    passage = prose(30, 900)
    texts = [None, "", " \n", "a b", "A  B", "a b c", "x", "É a b c d", "é a b c d"]
    for family in range(12):
        base = prose(choose.choice([8, 40, 120, 300]), family).split()
        texts += [varied(base, choose.randrange(0, 1 + len(base) // 25), choose) for _ in range(choose.choice([1, 2, 5, 25]))]
    texts += [f"{prose(40, 500 + i)} {passage}" for i in range(30)] + [texts[12]] * 5 + ["w " * 3000, "w " * 2000]
    sets = [shingles(t) for t in texts]
    links = [
        (i, j) for i in range(len(texts)) for j in range(i)
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
    ]
    expected = components(links, len(texts))
    docs = make_docs(texts)
    rows = {r.doc_id: r for r in similar_documents(docs).collect()}
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [rows[i].component_id for i in range(len(texts))] == expected
    kept = one_per_group(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected)) and kept.columns == docs.columns


def test_similar_documents_of_an_empty_table(make_docs):
    assert similar_documents(make_docs([])).count() == 0


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_banded_distance_equals_the_full_one(spark):
    choose = random.Random(5)
    words = ["".join(choose.choices("abé", k=choose.randint(1, 9))) for _ in range(400)]
    pairs = spark.createDataFrame(list(zip(words[::2], words[1::2])), "a string, b string")
    chars = lambda c: F.split(c, "")
    for edits in (1, 2, 3):
        for r in pairs.select("a", "b", within_edits(chars("a"), chars("b"), edits).alias("near")).collect():
            assert r.near == (edit_distance(r.a, r.b) <= edits), (r, edits)


def test_repeated_lines_equal_brute_force(make_docs, prose):
    choose = random.Random(8)
    pool = [prose(choose.randint(1, 9), i) for i in range(40)]

    def line():
        text = choose.choice(pool)
        at = choose.randrange(len(text))
        return choose.choice([text, text, text[:at] + text[at + 1 :], text[:at] + "q" + text[at:], text[:at] + "q" + text[at + 1 :], ""])

    texts = [None, "", "\n\n"] + ["\n".join(line() for _ in range(choose.randint(1, 8))) for _ in range(60)]
    seen, expected = [], {}
    for i, text in enumerate(texts):
        for place, one in enumerate((text or "").split("\n")):
            if one.strip():
                near = [s for s in seen if s == one or (min(len(s), len(one)) >= 20 and edit_distance(s, one) <= 1)]
                if not near:
                    expected.setdefault(i, []).append(place)
                seen.append(one)
    docs = make_docs(texts)
    assert {r.doc_id: r.kept for r in kept_lines(docs).collect()} == expected
    clean = {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}
    assert clean[0] is None and clean[1] == "" and clean[2] == "\n\n" and set(clean) == {*expected, *(i for i, t in enumerate(texts) if not (t or "").strip())}
    for i, places in expected.items():
        split = texts[i].split("\n")
        assert [s for s in clean[i].split("\n") if s.strip()] == [split[p] for p in places]
    assert kept_lines(make_docs([])).count() == 0


def test_repeats_among_many_lines_of_one_form(make_docs):
    """Lines that differ in a number or a name alone all share a segment; none of them may be missed or taken for a repeat."""
    choose = random.Random(3)
    word = lambda: "".join(choose.choices("abcdefgh", k=choose.randint(3, 12)))
    lines = [f"Parcel {choose.randrange(10**5)} has left for the shop" for _ in range(150)]
    lines += [f"The shop at the corner now sells {word()}" for _ in range(150)] + [f"{word()} is sold at the corner shop {word()}" for _ in range(100)]
    choose.shuffle(lines)

    def apart(a, b):
        start = len(os.path.commonprefix([a, b]))
        a, b = a[start:], b[start:]
        end = len(os.path.commonprefix([a[::-1], b[::-1]]))
        return edit_distance(a[: len(a) - end], b[: len(b) - end])

    docs = make_docs(lines)
    for edits in (1, 2):
        expected = {i for i, x in enumerate(lines) if all(abs(len(x) - len(y)) > edits or apart(x, y) > edits for y in lines[:i])}
        assert 20 < len(expected) < len(lines) and {r.doc_id for r in kept_lines(docs, edits).collect()} == expected


def test_longer_lines_repeat_with_more_words_changed(make_docs, prose):
    """Against brute force over words; families of one line with words put in, left out and changed, one of them large."""
    choose = random.Random(11)
    lines = []
    for family, size in enumerate([8, 9, 10, 12, 19, 20, 25, 39, 41, 60, 79, 81, 120] * 2 + [30]):
        base = prose(size, 70 + family).split()
        for _ in range(100 if family == 26 else 6):
            words = list(base)
            for _ in range(choose.randint(0, 4)):
                at = choose.randrange(len(words))
                words[at : at + choose.randint(0, 1)] = choose.choice([[], [f"neu{choose.randrange(999)}xyz"]])
            lines.append(" ".join(words))
    choose.shuffle(lines)

    def repeats(a, b):
        words = min(len(a.split()), len(b.split()))
        allowed = sum(words >= least for least in (10, 20, 40, 80))
        return a == b or edit_distance(a.split(), b.split()) <= allowed or (abs(len(a) - len(b)) < 2 and edit_distance(a, b) < 2)

    expected = {i for i, x in enumerate(lines) if not any(repeats(x, y) for y in lines[:i])}
    assert 30 < len(expected) < len(lines) - 100 and {r.doc_id for r in kept_lines(make_docs(lines)).collect()} == expected


def test_benchmark_items_are_found_whole_moved_and_recased(spark, make_docs, prose):
    items = [prose(30, 1), prose(12, 2), "one two three", None, "", prose(40, 3)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    words = items[0].split()
    moved = " ".join(words[15:] + ["between"] + words[:15])
    texts = [
        None, "", f"{prose(50, 9)} {moved} {prose(50, 10)}", f"{prose(9, 11)} {items[1].upper()}!", "so one, two three four",
        f"{prose(100, 12)} {' '.join(items[5].split()[:12])}", prose(3000, 13), items[0] + " " + items[0],
    ]
    docs = make_docs(texts)
    found = {(r.doc_id, r.item_id): r.coverage for r in contaminated(docs, benchmark).collect()}
    assert found == {(2, 0): 1.0, (3, 1): 1.0, (4, 2): 1.0, (7, 0): 1.0}
    assert sorted(r.doc_id for r in without_benchmark(docs, benchmark).collect()) == [0, 1, 5, 6]
    assert contaminated(docs, benchmark.limit(0)).count() == 0 and contaminated(make_docs([]), benchmark).count() == 0


def tiled(text, item, shortest):
    """Words of ``item`` under tiles, each found by comparing every pair of places."""
    text, item, covered = list(text), list(item), 0

    def common(a, b):
        n = 0
        while a + n < len(text) and b + n < len(item) and text[a + n] is not None and text[a + n] == item[b + n]:
            n += 1
        return n

    while True:
        length, a, b = max(((common(a, b), -a, -b) for a in range(len(text)) for b in range(len(item))), default=(0, 0, 0))
        if length < shortest:
            return covered
        text[-a : length - a] = item[-b : length - b] = [None] * length
        covered += length


def test_tiles_equal_brute_force():
    choose = random.Random(5)
    for _ in range(300):
        kinds = choose.choice([2, 4, 30])
        text, item = ([choose.randrange(kinds) for _ in range(choose.randrange(40))] for _ in range(2))
        for _ in range(choose.randrange(4)):
            start = choose.randrange(len(item) + 1)
            text += item[start : start + choose.randrange(15)]
        expected, words = tiled(text, item, 3), [np.array(x, np.uint64) + np.uint64(1) for x in (text, item)]
        assert tile(*words, 3) == expected
        assert tile(*words, 3, 0.5) == expected or expected < 0.5 * len(item)


def test_documents_with_benchmark_items_equal_brute_force(spark, make_docs, prose):
    choose = random.Random(8)
    phrase = prose(6, 99)
    items = [f"{phrase} {prose(choose.choice([3, 10, 40]), 200 + i)}" for i in range(12)] + [prose(3, 300), phrase]
    texts = [None, "", phrase]
    for item in items * 2:
        words = item.split()
        cuts = sorted(choose.sample(range(len(words) + 1), 2))
        parts = [words[: cuts[0]], words[cuts[0] : cuts[1]], words[cuts[1] :]]
        choose.shuffle(parts)
        texts.append(" ".join(prose(4, choose.randrange(999)) + " " + " ".join(p) for p in parts[: choose.randint(1, 3)]))
    split = lambda t: re.findall(r"[^\W_]+", (t or "").lower())
    shares = {
        (i, k): tiled(split(text), split(item), min(5, len(split(item)))) / len(split(item))
        for i, text in enumerate(texts) for k, item in enumerate(items)
    }
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.coverage for r in contaminated(make_docs(texts), benchmark).collect()}
    assert len(found) > 10 and found == {pair: share for pair, share in shares.items() if share >= 0.6}


def test_a_long_item_is_tiled_quickly():
    words = np.random.default_rng(1).integers(1, 1 << 62, 100_000).astype(np.uint64)
    started = time.monotonic()
    assert tile(np.concatenate([words[50_000:], words[:50_000]]), words, 5) == len(words)
    assert time.monotonic() - started < 20
