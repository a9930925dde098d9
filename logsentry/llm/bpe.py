"""BPE encoding and decoding with reuse of content-defined chunks.

A rolling hash over the characters cuts texts where their content says so, hence equal
passages give equal chunks wherever they stand.  A task encodes a chunk once and keeps its tokens for
all later documents that contain it, as far as a fixed amount of memory allows.  A cut may run through a word; there the join
of two chunks is repaired: the word around it is encoded anew, out to the spaces on both
sides, where the tokens of both chunks agree with those of the whole text.

That agreement holds for tokenizers whose tokens never span a space, which is checked when
one is loaded.  A null text counts as empty and has no tokens.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsentry.llm.work import text_of
from logsentry.session import ship_package

#: Mean characters between two cuts, and the characters that the rolling hash looks at.
MEAN_CHUNK = 1024
WINDOW = 8
#: Memory for the chunks and words that a task keeps; beyond it they are encoded afresh.
KEPT_BYTES = 96 << 20
#: What an entry takes besides its text and its tokens.
ENTRY_BYTES = 200
#: Characters handled at once.
SLICE = 1 << 20


def cuts(text: str, mean: int = MEAN_CHUNK) -> list[int]:
    """Positions at which the text is cut, each decided by the characters just before it."""
    if len(text) <= WINDOW:
        return []
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    n = len(codes) - WINDOW + 1
    rolled = np.zeros(n, np.uint32)
    for k in range(WINDOW):
        rolled = rolled * np.uint32(0x01000193) + codes[k:k + n]
    rolled = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    at = np.flatnonzero(rolled < np.uint32((1 << 32) // mean)) + WINDOW
    return at[at < len(text)].tolist()


class ChunkEncoder:
    """Encodes texts with a ``tokenizers`` file, each chunk and each word once."""

    def __init__(self, path: str, mean_chunk: int = MEAN_CHUNK):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.mean_chunk = mean_chunk
        self.forget()
        # Without a decoder step, decoding is the vocabulary's entries with spaces between them.
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        plain = self.tokenizer.decoder is None
        self.entries = np.array([self.tokenizer.id_to_token(i) for i in range(size)], object) if plain else None
        one, two, both = (self._ids(x) for x in ("ab", "cd", "ab cd"))
        if one + two != both:
            raise ValueError(f"{path}: this tokenizer's tokens span spaces")

    def forget(self) -> None:
        """Free what was kept of earlier texts."""
        self.words: dict[str, bytes] = {"": b""}
        self.chunks: dict[str, tuple[str, bytes, str] | None] = {}
        self.kept = 0

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.words]
        for word, coded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.words[word] = struct.pack(f"<{len(coded.ids)}I", *coded.ids)
            self.kept += ENTRY_BYTES + len(word) + len(self.words[word])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text, packed as little-endian unsigned 32-bit integers."""
        if self.kept > KEPT_BYTES:
            self.forget()
        cut = []
        for text in texts:
            edges = [0, *cuts(text, self.mean_chunk), len(text)]
            cut.append([text[a:b] for a, b in zip(edges, edges[1:])])
        fresh = {chunk: chunk.split(" ") for chunks in cut for chunk in chunks if chunk not in self.chunks}
        self._learn(set().union(*[words[1:-1] for words in fresh.values()]))
        for chunk, words in fresh.items():
            inner = b"".join(map(self.words.__getitem__, words[1:-1]))
            self.chunks[chunk] = (words[0], inner, words[-1]) if len(words) > 1 else None
            self.kept += 2 * ENTRY_BYTES + len(chunk) + len(inner)
        return self._join(cut)

    def _join(self, cut: list[list[str]]) -> list[bytes]:
        """Put the chunks' tokens together, with the words at their joins encoded whole."""
        parts: list[list[str | bytes]] = []
        for chunks in cut:
            own: list[str | bytes] = []
            around = []
            for chunk in chunks:
                known = self.chunks[chunk]
                if known is None:  # no space in it: the word goes on
                    around.append(chunk)
                    continue
                head, inner, tail = known
                own += ["".join([*around, head]), inner]
                around = [tail]
            parts.append([*own, "".join(around)])
        self._learn({p for own in parts for p in own if isinstance(p, str)})
        return [b"".join([self.words[p] if isinstance(p, str) else p for p in own]) for own in parts]

    def decode(self, ids: list[bytes]) -> list[str]:
        """The text of each packed row of ids, special tokens included."""
        rows = [np.frombuffer(x, "<u4") for x in ids]
        if self.entries is not None:
            return [" ".join(self.entries[row].tolist()) for row in rows]
        return self.tokenizer.decode_batch([row.tolist() for row in rows], skip_special_tokens=False)


_encoders: dict[str, ChunkEncoder] = {}


def encoder_for(path: str) -> ChunkEncoder:
    """The process's encoder for a tokenizer file; Spark's Python workers serve many tasks in turn."""
    if path not in _encoders:
        _encoders[path] = ChunkEncoder(path)
    return _encoders[path]


def text_slices(texts: list[str], most: int = SLICE) -> Iterator[list[str]]:
    """The texts in groups of about ``most`` characters."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > most:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def round_trip(text: Column, path: str) -> Column:
    """``struct<ids: binary, decoded: string>``: the packed token ids of a text and what they decode to."""

    @F.pandas_udf("ids binary, decoded string")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = encoder_for(path)
        for texts in batches:
            ids, decoded = [], []
            for group in text_slices(texts.tolist()):
                own = encoder.encode(group)
                ids += own
                decoded += encoder.decode(own)
            yield pd.DataFrame({"ids": ids, "decoded": decoded})
        # The process goes on to serve other tasks.
        encoder.forget()

    return coded(text)


def encode_texts(docs: DataFrame, text: str, path: str, into: str = "bpe") -> DataFrame:
    """Add ``into``, a struct of the text's packed token ids and of the text they decode to."""
    ship_package(docs.sparkSession)
    return docs.withColumn(into, round_trip(text_of(text), path))


def digests(coded: str = "bpe") -> list[Column]:
    """``n_tokens, ids_sha256, decoded_sha256`` of a coded column."""
    ids, decoded = F.col(f"{coded}.ids"), F.col(f"{coded}.decoded")
    return [(F.octet_length(ids) / 4).cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
            F.sha2(decoded, 256).alias("decoded_sha256")]
