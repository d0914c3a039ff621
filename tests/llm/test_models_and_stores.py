"""Tokens, toxicity, vector search and web archives; texts and pages are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import zlib

from tokenizers import Tokenizer

from workweb.llm.bpe import encode_documents, encoding_report
from workweb.llm import toxicity
from workweb.llm.queries import tokenizer_file
from workweb.llm.toxicity import score_toxicity, without_toxic
from workweb.llm.vector_search import nearest_vectors
from workweb.llm.warc import archive_and_read, read_records, write_archive, write_index
from workweb.session import scratch_path

ODD_TEXTS = [
    None, "", "  ", "a<|endoftext|>b İΣ ΑΣ é", "<|startoftext|><|startoftext|>", "it's I'LL x̀ 😀 ''s 'T", "\x1cabc\x1d d\x85e\xa0f\xadg\x00",
    "a" * 3000, "½²³ 12345 ªº µß ÀÉ", "ＡＢＣ ﬁ ǅ ŉ 日本語", "<|endoftext", "\x0b\x0cx\ty\r\nz",
]


def test_tokens_equal_the_library(make_docs, prose):
    choose = random.Random(2)
    texts = ODD_TEXTS + [prose(300, i) for i in range(5)]
    texts += ["".join(chr(choose.choice([choose.randrange(1, 256), choose.randrange(1, 0x3000)])) for _ in range(80)) for _ in range(100)]
    library = Tokenizer.from_file(tokenizer_file())
    docs = make_docs(texts)
    rows = {r.doc_id: r for r in encode_documents(docs, tokenizer_file()).collect()}
    digests = {r.doc_id: r for r in encoding_report(docs, tokenizer_file()).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (rows[i].ids, rows[i].decoded) == (ids, decoded), text
        assert digests[i].n_tokens == len(ids)
        assert digests[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    assert encode_documents(make_docs([]), tokenizer_file()).count() == 0


def test_toxicity_is_learnt_and_held_out_rows_are_not_used(spark, make_docs, prose):
    choose = random.Random(4)
    bad = ["grumzak", "volpit", "hurnisch"]
    toxic = [i % 5 == 0 for i in range(900)]
    texts = [prose(choose.choice([10, 60, 200]), i) + (" " + " ".join(choose.choices(bad, k=2)) if t else "") for i, t in enumerate(toxic)]
    docs = make_docs([*texts, None, ""])
    held = [zlib.crc32(str(i).encode()) % 3 == 1 for i in range(900)]
    labels = [(i, 1, (not t if held[i] else t) + 0) for i, t in enumerate(toxic)] + [(5000, None, None), (5001, 1, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    rows = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    assert len(rows) == 902 and [rows[i].held_out for i in range(900)] == held
    right = sum(rows[i].predicted == toxic[i] for i in range(900) if held[i])
    assert right >= 0.98 * sum(held)
    assert all(0 <= r.score <= 1 for r in rows.values()) and rows[900].score == rows[901].score
    kept = {r.doc_id for r in without_toxic(docs, labels).collect()}
    assert kept == {i for i, r in rows.items() if not r.predicted}
    assert score_toxicity(docs, labels.limit(0)).count() == 902


def test_nearest_vectors_equal_brute_force(spark):
    choose = random.Random(6)
    vectors = [(i, [choose.gauss(0, 1) for _ in range(8)], "x") for i in range(300)]
    vectors += [(300 + i, [0.5] * 8, "x") for i in range(60)] + [(400, None, "x"), (420, [1.0, None] + [0.0] * 6, "x"), (440, [math.nan] * 8, "x"), (460, [math.inf] * 8, "x"), (480, [], "x")]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>, score string")
    whole = {r.vec_id: [math.floor(64 * x) for x in r.embedding] for r in table.where("vec_id < 400").collect()}
    expected = []
    for q in range(0, 360, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], x)), i) for i, x in whole.items() if i != q)[:20]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, nearest_vectors(table).collect())) == expected
    few = nearest_vectors(table.where("vec_id < 3"))
    assert sorted((r.query_id, r.rank) for r in few.collect()) == [(0, 1), (0, 2)]
    assert nearest_vectors(table.limit(0)).count() == 0


def test_rows_with_one_id_are_queries_of_their_own(spark):
    choose = random.Random(4)
    vectors = [(i, [float(choose.randint(-9, 9)) for _ in range(4)]) for i in [*range(1, 60), 60, 60]]
    expected = []
    for q, x in vectors[-3:]:
        if q % 20 == 0:
            scores = sorted((-sum(int(64 * a) * int(64 * b) for a, b in zip(x, y)), i) for i, y in vectors if i != q)[:20]
            expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    found = nearest_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>")).where("query_id = 60")
    assert len(expected) == 40 and sorted(map(tuple, found.collect())) == sorted(expected)


def test_the_toxicity_sample_holds_12000_rows(make_docs, spark, monkeypatch):
    learnt = []
    monkeypatch.setattr(toxicity, "fit", lambda texts, labels: learnt.append(len(texts)))
    labels = spark.range(20_000).selectExpr("id AS doc_id", "CAST(id % 2 AS INT) AS toxic")
    toxicity.fit_on_sample(make_docs(["word"] * 20_000), labels)
    assert learnt == [12_000]


def test_archived_pages_come_back(spark):
    pages = [(i, f"https://www{i % 3}.Example.org:80/p?q={i % 7}", f"<p>page {i % 40} é</p>" * (i % 5)) for i in range(90)]
    pages += [(90, None, None), (91, "", ""), (92, "no scheme", "<p>\r\n\r\n</p>"), (93, "http://a/\n b", "x" * 300_000)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, file string").repartition(3)
    last = {}
    for i, _, html in pages:
        last[html or ""] = max(i, last.get(html or "", -1))
    rows = {r.page_id: r for r in archive_and_read(table).collect()}
    for i, _, html in pages:
        payload, original = (html or "").encode(), last[html or ""]
        assert rows[i].payload_bytes == len(payload)
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (rows[i].record_type, rows[i].refers_to) == (("response", None) if i == original else ("revisit", original))
        assert rows[i].html == ((html or "") if i == original else None)
    assert len(rows) == len(pages) and archive_and_read(table.limit(0)).count() == 0


def test_index_finds_single_pages_and_misses_unknown_ones(spark):
    table = spark.range(3000).selectExpr("id page_id", "concat('http://h', id % 50, '.org/', id) url", "concat('body ', id) html")
    folder = scratch_path(spark, "archive-test")
    index = write_index(write_archive(table, folder), folder)
    wanted = spark.createDataFrame([(1234, "http://h34.org/1234"), (7, "http://h8.org/7"), (5000, "http://h0.org/5000")], "page_id long, url string")
    assert [(r.page_id, r.html) for r in read_records(wanted, folder, index).collect()] == [(1234, "body 1234")]
