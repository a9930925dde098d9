"""Sequences packed from made-up texts and lengths."""

import os
import zlib

import numpy as np
import pytest

from logsentry.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sequences(rows):
    """Checks that the pieces of each sequence lie side by side, and returns the sequences' lengths."""
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
    return [sum(length for _, length in places) for places in by_sequence.values()]


def test_pieces_hold_the_library_s_tokens(spark):
    from tokenizers import Tokenizer

    texts = ["", None, "one two  three\n\n\tfour ", "é" * 50, "it's <|endoftext|> here", "word " * 300, " " * 500, "word " * 300]
    docs = spark.createDataFrame(list(zip([1, 2, None, 3, 3, 4, 5, 4], texts)), "doc_id int, text string")
    rows = packing.pack_documents(docs.withColumnRenamed("text", "offset"), "doc_id", "offset", TOKENIZER, 2, 64).collect()
    assert max(sequences(rows)) <= 64
    library = Tokenizer.from_file(TOKENIZER)
    expected = []
    for doc, text in zip([1, 2, None, 3, 3, 4, 5, 4], texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        first = (len(ids) - 1) % 64 + 1
        cut = [0, *range(first, len(ids) + 1, 64)]
        expected += [(doc, i, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4"))) for i, (a, b) in enumerate(zip(cut, cut[1:]))]
    order = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted([tuple(r)[:5] for r in rows], key=order) == sorted(expected, key=order)


def best_fit(lengths, capacity):
    """One piece after the other, the largest first, each into the smallest gap that fits."""
    gaps, opened = [], 0
    for length in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= length]
        gap = min(fitting, default=capacity)
        if fitting:
            gaps.remove(gap)
        else:
            opened += 1
        gaps.append(gap - length)
    return opened


@pytest.mark.parametrize("lengths", [[7] * 500, list(range(1, 65)) * 5, [64, 64, 1], [1], [33, 31, 32, 32, 20, 20, 24]])
def test_as_few_sequences_as_best_fit(spark, lengths):
    pieces = spark.createDataFrame([(x,) for x in lengths], "length long")
    found = sequences(packing.pack(pieces, "length", 64).collect())
    assert sum(found) == sum(lengths) and max(found) <= 64
    assert len(found) <= best_fit(lengths, 64)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    packed = packing.pack_documents(docs, "doc_id", "text", TOKENIZER, 2)
    assert packed.count() == 0
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
