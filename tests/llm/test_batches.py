"""How texts reach the functions that run over them; all texts are made up for the tests."""

from __future__ import annotations

from workweb.llm.batches import GROUP_BYTES, map_texts


def test_long_texts_come_in_groups_of_bounded_size(make_docs):
    sizes = [0, 300_000, None, 10, GROUP_BYTES + 5, 7, *[300_000] * 40]
    docs = make_docs([None if n is None else "x" * n for n in sizes]).coalesce(1)

    def describe(texts):
        return {"own": [len(t) for t in texts], "together": [sum(map(len, texts))] * len(texts)}

    rows = {r.doc_id: r for r in map_texts(docs, describe, {"own": "long", "together": "long"}).collect()}
    assert [rows[i].own for i in range(len(sizes))] == [n or 0 for n in sizes]
    assert all(r.together <= max(GROUP_BYTES, r.own) for r in rows.values())
    assert rows[10].together > 300_000
