"""Very long texts, typographic signs, harmless phrases and short license names; all texts are made up for the tests."""

import time

from logsentry.llm import licenses, pii, toxicity


def test_long_white_space_is_read_once():
    start = time.process_time()
    text = "a" + " " * 1_000_000 + "jane (at) mail dot com"
    assert pii._scan(text)[1] == [f"email:1000001:{len(text)}"]
    assert time.process_time() - start < 20


def test_hosts_with_many_dots():
    text = "jane at a dot b dot c dot d dot e dot f dot g dot com"
    assert pii._scan(text)[1] == [f"email:0:{len(text)}"]


def test_short_license_names():
    scanner = licenses.LicenseScanner(licenses.TEMPLATES)
    for text in ("// SPDX-License-Identifier: MIT", "License: MIT", "Licensed under the GPL-3.0 license"):
        assert len(scanner.scan(text)) == 1
    assert scanner.scan("the license is fine") == []


def test_insults_in_typographic_quotes_and_harmless_phrases():
    lexicon = toxicity.Lexicon({"dolt": 2.0}, ["no dolt here"])
    matcher = lexicon.matcher()
    assert lexicon.density("you “dolt”…", matcher) > 0
    assert lexicon.density("there is no dolt here", matcher) == 0
    assert lexicon.density("no dolt here, dolt", matcher) > 0


def test_phrases_are_learnt():
    clean = [f"the dolt museum opens {i}" for i in range(40)] + [f"plain words number {i}" for i in range(400)]
    toxic = [f"you dolt number {i}" for i in range(60)]
    lexicon = toxicity.fit_lexicon(clean + toxic, [0] * len(clean) + [1] * len(toxic))
    matcher = lexicon.matcher()
    score = lambda text: lexicon.score(lexicon.density(text, matcher))
    assert score("such a dolt you are, you dolt") > 0.5 > score("the dolt museum opens today")


def test_nothing_is_toxic_without_labels_of_both_kinds():
    for labels in ([], [1, 1], [0, 0]):
        lexicon = toxicity.fit_lexicon(["some words", "more words"][:len(labels)], labels)
        assert lexicon.score(lexicon.density("some words", lexicon.matcher())) < 0.5
