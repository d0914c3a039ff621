"""Personal data, secrets and licences against plain searches; every value is made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import time
import textwrap
from pathlib import Path

from pyspark.sql import functions as F

from workweb.llm.license_texts import LICENSE_TEXTS
from workweb.llm.licenses import canonical, find_licenses
from workweb.llm.pii import find_personal_data, personal_data_report, sanitise
from workweb.llm.secret_scan import find_secrets, key_spans

PERSONAL = [
    None, "", "   \n", "é" * 50,
    "write to a.b@mail.example.com, or a@b@c.de; x@y.z_q@r.st 😀 e@f.gh-",
    "hosts 10.0.0.1 256.1.1.1 1.2.3.4.5.6.7.8 00010.000.1.0255 1.2.3 1.1.1.999",
    "cards 4111 1111 1111 1111, 4111-1111-1111-1112 and 41111111111111111111 12 3456",
    "call +34 (600) 123-456 or +1 2 3, +49.30.1234567. +12345678901234567890",
    "ñ +34 600 123 456 4111111111111111 a@b.co 8.8.8.8 " * 40,
    "a" * 200_000 + "@x.yz", "1" * 100_000, "a.b" * 30_000,
]


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def personal_spans(text: str) -> list[str]:
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 13 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    return [f"{k}:{m.start()}:{m.end()}" for k, (p, ok) in patterns.items() for m in re.finditer(p, text) if ok(m[0])]


def test_personal_data_equals_a_plain_search(make_docs):
    texts = [t if t is None or len(t) < 5000 else t[:3000] for t in PERSONAL]
    rows = {r.doc_id: r for r in personal_data_report(make_docs(texts)).collect()}
    for i, text in enumerate(texts):
        expected = personal_spans(text or "")
        assert rows[i].base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest(), text
        assert rows[i].n_email == sum(s.startswith("email") for s in expected)
        assert rows[i].n_card == sum(s.startswith("card") for s in expected)


def test_personal_data_of_long_texts_and_empty_tables(make_docs):
    rows = personal_data_report(make_docs(PERSONAL)).orderBy("doc_id").collect()
    assert [r.n_email for r in rows[-3:]] == [1, 0, 0] and len(rows) == len(PERSONAL)
    assert personal_data_report(make_docs([])).count() == 0


def test_terms_beside_one_value_only_are_removed(make_docs):
    common = ["the", "usual", "words", "wrote", "from", "here"]
    some = lambda i: " ".join(common[(i * k) % 6] for k in range(1, 6))
    texts = [f"{some(i)} zorblat {some(i + 1)} kim@mail.example.org {some(i + 2)}" for i in range(6)]
    texts += [" ".join(common)] * 40 + ["Zorblat alone"]
    docs = make_docs(texts)
    found = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert [s.value for s in found[46].terms] == ["Zorblat"]
    assert {s.value for s in found[0].terms} == {"zorblat"} and found[10].terms == []
    clean = {r.doc_id: r.text for r in sanitise(docs).collect()}
    assert clean[0] == texts[0].replace("kim@mail.example.org", "[email]").replace("zorblat", "[word]")
    assert clean[46] == "[name] alone" and clean[20] == texts[20]


def test_terms_count_by_document_wherever_they_stand(make_docs, prose):
    """A name in the head of letters whose address stands in one and the same footer."""
    footer = "The office at the corner is open from nine to five every day and all are welcome there: kim@mail.example.org"
    texts = [f"Zorblat {prose(60, i)} {footer}" for i in range(6)] + [f"{prose(60, i)} The office at the corner is open from nine to five every day and all are welcome there" for i in range(20, 40)]
    found = {r.doc_id: r for r in find_personal_data(make_docs(texts)).collect()}
    assert all("Zorblat" in {s.value for s in found[i].terms} for i in range(6)) and "office" not in {s.value for s in found[0].terms}
    copies = {r.doc_id: r for r in find_personal_data(make_docs(texts[:1] * 6)).collect()}
    assert copies[0].terms == []


def der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    length = bytes([len(body)]) if len(body) < 128 else bytes([0x82]) + len(body).to_bytes(2, "big")
    return bytes([tag]) + length + body


def test_secrets_and_confirmed_keys(make_docs):
    number = der(2, b"\x01" * 60)
    key = base64.b64encode(der(0x30, *[number] * 9)).decode()
    part = lambda value: base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256', 'typ': 'JWT'})}.{part({'sub': 'made up'})}.c2ln"
    ssh = base64.b64encode(b"\0\0\0\x0bssh-ed25519\0\0\0\x20" + b"k" * 32).decode()
    texts = [
        None, "", 'API_Key = "abcdefgh1" passwd:short ſecret=abcdefghij', "AKIA AKIA234567890123 AKIA2345",
        "x" + "0123456789abcdef" * 2 + " é " + "a" * 31,
        f"key {key[:64]}\n{key[64:]}", f"see {token}.", f"{ssh} and {'QUJD' * 20}", "e" * 100_000,
    ]
    rows = {r.doc_id: r for r in find_secrets(make_docs(texts)).collect()}
    assert [rows[i].spans for i in range(5)] == ["", "", "assign:0:20", "access:5:21", "hex:1:33"]
    assert rows[2].base_sha256 == hashlib.sha256(b"assign:0:20").hexdigest()
    assert rows[5].spans == f"der_key:4:{5 + len(key)}" and rows[5].n_keys == 1
    assert rows[6].spans == f"signed_token:4:{4 + len(token)}"
    assert rows[7].spans == f"ssh_key:0:{len(ssh)}"
    assert rows[8].n_hex == 1 and find_secrets(make_docs([])).count() == 0


def test_keys_in_settings_and_before_other_lines(make_docs):
    """The keys are made up: DER numbers of one repeated byte."""
    key = base64.b64encode(der(0x30, *[der(2, b"\x01" * 61)] * 9)).decode().rstrip("=")
    wrapped = "\n".join(key[i : i + 64] for i in range(0, len(key), 64))
    texts = [f"PRIVATE_KEY={key}", f"{key}\nNext line", f"{wrapped}\nNext\nlines", f"{key}\n{key}\nend", f"{'QUJD' * 12}\n{key}"]
    rows = {r.doc_id: r.spans for r in find_secrets(make_docs(texts)).collect()}
    n = len(key)
    assert rows == {
        0: f"der_key:12:{12 + n}", 1: f"der_key:0:{n}", 2: f"der_key:0:{len(wrapped)}",
        3: f"der_key:0:{n},der_key:{n + 1}:{2 * n + 1}", 4: f"der_key:49:{49 + n}",
    }


def test_licences_in_other_spellings_and_as_whole_texts(make_docs):
    mit = next(t for name, t in LICENSE_TEXTS if t.startswith("MIT License"))
    texts = [
        None, "", "Copyright (c) 2020 Somebody\n" + mit.replace("license", "licence").upper(),
        "some text\nlicensed under the APACHE Licence version 2.0\nmore\nAll rights reserved", "This says all rights reserved.", "...\n!!",
    ]
    rows = {r.doc_id: r for r in find_licenses(make_docs(texts)).collect()}
    assert [rows[i].licenses for i in range(6)] == [[], [], ["MIT"], ["Apache-2.0", "proprietary"], [], []]
    assert rows[2].is_license_text and not rows[3].is_license_text and rows[3].n_notices == 2
    assert find_licenses(make_docs([])).count() == 0


def test_full_licences_with_other_line_breaks(make_docs):
    """Each known text as it is and with its paragraphs wrapped anew, and the long ones from the system's folder."""
    folder = Path("/usr/share/common-licenses")
    names = {"Apache-2.0": "Apache-2.0", "GPL-3": "GPL-3.0", "GPL-2": "GPL-2.0", "LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}
    known = [(name, text) for name, text in LICENSE_TEXTS if "\n" in text]
    known += [(name, (folder / file).read_text()) for file, name in names.items() if (folder / file).exists()]
    # A copyright statement keeps its line, as it does where texts are wrapped.
    statement = re.compile(r"^.*\bcopyright (?:\(c\)|[0-9\[]).*$", re.IGNORECASE | re.MULTILINE)
    wrap = lambda text, width: "\n\n".join(p if statement.match(p) else textwrap.fill(p, width, break_long_words=False, break_on_hyphens=False) for p in re.split(r"\n\s*\n", statement.sub(r"\n\n\g<0>\n\n", text)))
    texts = [t for _, text in known for t in (text, wrap(text, 50), wrap(text, 71), wrap(text, 100))]
    rows = {r.doc_id: r for r in find_licenses(make_docs(texts)).collect()}
    for i in range(len(texts)):
        assert rows[i].is_license_text and known[i // 4][0] in rows[i].licenses, (known[i // 4][0], i % 4)


def test_common_titles_and_copyright_statements_without_a_year(make_docs):
    mit, isc = (next(text.strip() for name, text in LICENSE_TEXTS if name == license) for license in ("MIT", "ISC"))
    texts = [
        f"The MIT License (MIT)\n\nCopyright (c) 2015 Somebody\n\n{mit}", f"MIT License\n\nCopyright Some Foundation and other contributors\n\n{mit}",
        f"The ISC License\n\nCopyright (c) Somebody and Contributors\n\n{isc}",
    ]
    rows = {r.doc_id: r for r in find_licenses(make_docs(texts)).collect()}
    assert [(rows[i].licenses, rows[i].is_license_text) for i in range(3)] == [(["MIT"], True), (["MIT"], True), (["ISC"], True)]


def test_comparing_a_text_costs_little_more_than_cutting_it_into_words(spark, prose):
    text = "\n".join(prose(12, i) for i in range(300))
    texts = spark.range(400, numPartitions=4).select(F.concat(F.lit(text), F.col("id").cast("string")).alias("text")).localCheckpoint()

    def seconds(made):
        taken = []
        for _ in range(4):
            began = time.monotonic()
            texts.select(F.max(F.length(made))).collect()
            taken.append(time.monotonic() - began)
        return min(taken)

    words = F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", "  ")
    assert seconds(canonical(F.col("text"))) < 2.8 * seconds(words)


def test_statements_are_left_out_wherever_they_stand(spark):
    """Made-up statements: with a year or sign on any line, without one only as a paragraph of their own."""
    texts = ["a\n\ncopyright some body\n\nb", "a\ncopyright some body\nb", "a\n(c) 2020 some body\nb", "a\n \t\r\nCopyright some body\r\n\r\nb", "© some body\nb", "a  non-commercial v 2"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").select("i", canonical(F.col("text")).alias("c")).collect()
    assert [r.c for r in sorted(rows)] == ["a b", "a copyright some body b", "a b", "a b", "b", "a non commercial version 2"]


def test_wrapped_keys_in_settings_files_and_long_runs():
    """A made-up DER key and OpenSSH key, and lines that only look like the start of one."""
    number = bytes([2, 17]) + bytes(range(1, 18))
    der = base64.b64encode(bytes([0x30, 19 * 6]) + number * 6).decode()
    lines = [der[i : i + 64] for i in range(0, len(der), 64)]
    texts = ['{"key": "-----BEGIN KEY-----\\n' + "\\n".join(lines) + '\\n-----END KEY-----"}', "key: |\n  " + "\n  ".join(lines) + "\nnext: 1", "\n".join(lines)]
    for text in texts:
        start, end, kind = key_spans(text)[0]
        assert kind == "der_key" and text[start:end].startswith(lines[0]) and text[start:end].endswith(lines[-1].rstrip("=")[-4:] + "=" * lines[-1].count("="))
    fields = [b"ssh-ed25519", bytes(range(32))]
    ssh = base64.b64encode(b"".join(len(f).to_bytes(4, "big") + f for f in fields)).decode()
    assert [s[2] for s in key_spans(f"x {ssh} me@host")] == ["ssh_key"] and [s[2] for s in key_spans(f"{ssh}\n" * 3)] == ["ssh_key"] * 3
    began = time.monotonic()
    assert key_spans("\n".join(["A" * 76] * 13_000)) == [] and key_spans("\n".join([ssh[:64]] * 13_000)) == []
    assert time.monotonic() - began < 20
