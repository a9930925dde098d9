"""Operators on single texts, against plain Python versions and exact round trips.

All texts, identifiers and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest

from logsentry.llm import bpe, licenses, pii, secrets, toxicity
from logsentry.llm.jobs import WORD_BPE, tokenizer_file

ODD = [None, "", " ", "\n\t", "a", "ß ſ İ Σ", "x" * 5000, "token=" + "a" * 30, "é" * 300 + " end", "<|endoftext|> a"]


def rows(spark, texts):
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, spans string")


def test_chunked_encoding_equals_the_library():
    from tokenizers import Tokenizer

    path = tokenizer_file(WORD_BPE)
    plain = Tokenizer.from_file(path)
    rng = random.Random(5)
    words = ["token", "Überall", "don't", "a.b", "12", "naïve", "\n", "", "日本語", "x" * 40, "###", "́e", "\x1c"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 400))) for _ in range(40)] + [t or "" for t in ODD]
    encoder = bpe.ChunkEncoder(path, mean_chunk=16)  # cuts in nearly every word
    ids = encoder.encode(texts)
    expected = [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert [list(memoryview(x).cast("I")) for x in ids] == expected
    assert encoder.decode(ids) == [plain.decode(x, skip_special_tokens=False) for x in expected]


def test_encoding_job_columns(spark):
    got = bpe.encode_texts(rows(spark, ODD), "text", tokenizer_file(WORD_BPE)).select("doc_id", *bpe.digests()).collect()
    assert len(got) == len(ODD)
    assert got[0].n_tokens == 0 and got[0].ids_sha256 == hashlib.sha256(b"").hexdigest() == got[0].decoded_sha256


def brute_secrets(text):
    found = []
    for m in re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A):
        if len(m[2]) >= 6:
            found.append((m.start(), 0, m.end(), "assign"))
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(k, a, b) for a, _, b, k in sorted(found)]


def test_secret_spans_and_ledger(spark):
    rng = random.Random(3)
    parts = ["token", "=", ":", " ", "'", "password", "api_key", "API-KEY", "abc", "é", "😀", "AKIA", "ABCDEFGH12345678", "0123456789abcdef" * 2, "Secret"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(300)] + [t for t in ODD]
    docs = rows(spark, texts + texts[:5])
    ledger = secrets.BlobLedger(spark)
    got = {r.path: [tuple(s) for s in r.spans or []] for r in ledger.scan(docs, "text", "doc_id").collect()}
    assert got == {i: brute_secrets(t or "") for i, t in enumerate(texts + texts[:5])}
    before = ledger.findings().count()
    again = ledger.scan(docs, "text", "doc_id")  # nothing new to scan, findings still joined
    assert again.where("size(spans) > 0").count() == sum(bool(x) for x in got.values())
    assert ledger.findings().count() == before
    assert ledger.scan(docs, "text", "doc_id", rules_version="next").count() == len(got)
    assert ledger.findings().count() == 2 * before


def brute_plain(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(x) <= 255 for x in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1]))
        if 12 <= len(digits) <= 19 and total % 10 == 0:
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_plain_identifiers_equal_their_patterns():
    rng = random.Random(1)
    parts = ["a", "b.c", "@", "@@", "x@y.z", ".", "-", " ", "+", "1", "255", "256", "4111 1111 1111 1111", "(", ")", "0", "é", "+49 30 1234567", "%"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 16)))
        assert pii.plain_spans(text) == brute_plain(text), text


@pytest.mark.parametrize("text, kind, source", [
    ("write to jane.doe (at) mail [dot] example.com today", "email", "jane.doe (at) mail [dot] example.com"),
    ("mail jane at example dot com now", "email", "jane at example dot com"),
    ("call plus four nine three zero one two three four five six seven", "phone", None),
    ("host １０.1.2.3 up", "ip", "１０.1.2.3"),
    ("mail jаne@example.com", "email", "jаne@example.com"),
])
def test_disguised_identifiers_map_back(text, kind, source):
    base, every = pii._scan(text)
    found = [s.split(":") for s in every if s.startswith(kind)]
    assert set(base) <= set(every)
    if source:
        assert [text[int(a):int(b)] for _, a, b in found] == [source] or kind == "email" and len(found) == 1
    else:
        assert not every or found


@pytest.mark.parametrize("source, kind", [
    # Made-up addresses and numbers.
    ("plus four 9 three 0 one 2 three 4 five 6 seven", "phone"),
    ("jane at example dot ca", "email"),
    ("jane at example dot co dot jp", "email"),
    ("jane at example dot pl", "email"),
    ("jane at example dot museum", "email"),
])
def test_each_written_out_identifier_is_found_whole(source, kind):
    text = f"contact: {source}, thanks"
    assert pii._scan(text) == ([], [f"{kind}:9:{9 + len(source)}"])


def test_clean_prose_has_no_hidden_identifiers():
    for text in ("meet me at home", "one two three", "look at the dot on the map", "he was at work. dot", "日本語 текст"):
        assert pii._scan(text) == ([], [])


def test_licenses():
    scanner = licenses.LicenseScanner(licenses.TEMPLATES)
    text = "The end of the file.\nReleased under the MIT License. More of the text. Licensed under CC BY-NC 4.0."
    found = scanner.scan(text)
    assert [(n, text[a:b]) for n, _, a, b in found] == [
        ("MIT-notice", "Released under the MIT License"), ("CC-BY-NC-4.0-notice", "Licensed under CC BY-NC 4.0")]
    edited = licenses.TEMPLATES["MIT"].replace("free of charge", "at no cost").replace("merge, ", "")
    assert [n for n, *_ in scanner.scan("Intro. " + edited + " Outro.")] == ["MIT"]
    assert scanner.scan("") == scanner.scan("the license of the driver") == []
    assert licenses.increasing([3, 1, 2, 5, 4]) in ([1, 2, 4], [1, 2, 3])


@pytest.mark.parametrize("text, name", [
    ("Released under the BSD License.", "MIT-notice"),
    ("Licensed under CC BY-SA 4.0.", "CC-BY-NC-4.0-notice"),
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-3.0-notice"),
    ("Licensed under the Apache License, Version 1.1.", "Apache-2.0-notice"),
])
def test_one_license_is_not_taken_for_another(text, name):
    assert name not in [n for n, *_ in licenses.LicenseScanner(licenses.TEMPLATES).scan(text)]


GNU_HEADER = """This program is free software; you can redistribute it and/or
# modify it under the terms of the GNU {}General Public License
# as published by the Free Software Foundation; either version {}
# of the License, or (at your option) any later version."""


@pytest.mark.parametrize("text, name", [
    (GNU_HEADER.format("", "2"), "GPL-2.0-header"),
    (GNU_HEADER.format("", "3"), "GPL-3.0-header"),
    (GNU_HEADER.format("Lesser ", "2.1"), "LGPL-2.1-header"),
    (GNU_HEADER.format("Affero ", "3"), "AGPL-3.0-header"),
    ("Released under the BSD License.", "BSD-notice"),
    ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0-notice"),
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0-notice"),
    *[(licenses.TEMPLATES[name].replace("[[", "").replace("]]", ""), name) for name in licenses.TEMPLATES],
])
def test_common_licenses_are_named(text, name):
    found = licenses.LicenseScanner(licenses.TEMPLATES).scan("Some words before. " + text + " And some after it.")
    assert [n for n, *_ in found] == [name]


def test_lexicon_generalises_to_new_endings_and_disguises():
    rng = random.Random(2)
    plain = ["gentle", "river", "stone", "window", "paper", "garden", "snarl"]
    texts, labels = [], []
    for i in range(600):
        words = rng.choices(plain, k=60)
        if i % 6 == 0:
            words[10], words[40] = "blorg" + rng.choice("abcd") + "en", "blorg"
        texts.append(" ".join(words))
        labels.append(int(i % 6 == 0))
    lexicon = toxicity.fit_lexicon(texts, labels)
    automaton = lexicon.matcher()
    score = lambda t: lexicon.score(lexicon.density(t, automaton))
    assert score("river stone BL0RGish paper blorg window") > 0.5 > score(" ".join(plain))
    assert score("") == score("river") < 0.5
    assert toxicity.Lexicon({"stu": 3.0}, ["stud"]).density("a stud", toxicity.Lexicon({"stu": 3.0}, ["stud"]).matcher()) == 0


def test_toxicity_held_out_accuracy(spark, root_mid):
    docs, labels = (spark.read.parquet(f"{root_mid}/{t}.parquet") for t in ("documents", "labels"))
    lexicon = toxicity.learn(docs, "doc_id", "text", labels, "toxic")
    scored = toxicity.score_texts(docs, "text", lexicon).join(labels, "doc_id").where(toxicity.held_out("doc_id"))
    pairs = [(r.toxicity >= 0.5, r.toxic == 1) for r in scored.collect()]
    assert sum(a == b for a, b in pairs) / len(pairs) > 0.9
