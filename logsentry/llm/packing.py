"""Token sequences of fixed length, packed from documents by bulk-synchronous best fit.

Documents are cut into pieces of at most ``capacity`` tokens.  Then, from the largest size down:

1. Pieces are range-sorted by size, so that each has a rank among those of its size, however
   many share it.  Gaps, the free ends of sequences, are sorted by size as well.
2. A sweep finds the size's successor: the smallest gaps that fit.
3. All pieces of the size compete for them, and ranks decide: the first ones fill the first
   gap, the next ones the next gap, and those left over go on to the next larger gaps.  New
   sequences are opened only if no gap fits.
4. The used gaps shrink, and the next size follows.

Pieces of one size are alike, and so are gaps of one size.  Sweeps therefore work on runs of
them, and only the range sort and the final placement touch rows.  A size adds two runs at
most, and a used gap keeps less than half of its size, so there are at most about
``3 * capacity * log2(capacity)`` runs for any number of documents.

Null and empty texts have the end token only.  Rows with null or repeated ids are packed like
any others.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from logsentry.llm.token_counts import SPLIT
from logsentry.llm.work import stored, text_of
from logsentry.operators.ranking import with_global_ordinal
from logsentry.session import ship_package


def load_vocabulary(path: str):
    """A byte-level BPE ``tokenizers`` file as an encoding that keeps little memory however long a text is.

    Tokens are merged in the order of their ids, as in all files of this kind.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    # Bytes are written as characters: themselves if printable, otherwise numbered from 256 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    to_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(map(to_byte.get, token)): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def _pieces(batches: Iterator[pa.RecordBatch], path: str, end: int, capacity: int) -> Iterator[pa.RecordBatch]:
    encoding = load_vocabulary(path)
    for batch in batches:
        rows = []
        for i, text in enumerate(batch.column(1)):
            ids = np.append(encoding.encode_to_numpy(text.as_py(), allowed_special="all"), end).astype("<u4")
            stop = (len(ids) - 1) % capacity + 1
            for piece, start in enumerate([0, *range(stop, len(ids), capacity)]):
                part = ids[start:start + capacity if piece else stop]
                rows.append((i, piece, start, len(part), zlib.crc32(part)))
        own, *columns = np.array(rows, np.int64).reshape(-1, 5).T
        arrays = [batch.column(0).take(pa.array(own)), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])]
        yield pa.RecordBatch.from_arrays(arrays, names=["id", "piece", "start", "length", "ids_crc32"])


def token_pieces(docs: DataFrame, id_column: str, text: str, path: str, end: int, capacity: int) -> DataFrame:
    """``id, piece, start, length, ids_crc32``: each document's tokens and an end token, in pieces.

    All pieces of a document but its first have the full length.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), text_of(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _pieces(batches, path, end, capacity),
                           f"id {kind}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("id", id_column)


def match(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for the pieces of each size: rows of ``size, first rank, pieces, sequence, offset, pieces in a sequence``.

    Ranks that follow each other fill a sequence as far as they fit, then go to the next one.
    """
    runs: dict[int, list[tuple[int, int]]] = {}  # gaps by size: first sequence and number of sequences
    sizes: list[int] = []  # of the gaps, ascending
    places, opened = [], 0

    def leave(free: int, sequence: int, number: int) -> None:
        if number and free:
            if free not in runs:
                insort(sizes, free)
            runs.setdefault(free, []).append((sequence, number))

    for size in sorted(counts, reverse=True):
        first, left = 0, counts[size]
        while left:
            at = bisect_left(sizes, size)
            if at == len(sizes):
                new = -(-left // (capacity // size))
                leave(capacity, opened, new)
                opened += new
            free = sizes[at]
            sequence, number = runs[free].pop()
            if not runs[free]:
                del runs[free], sizes[at]
            each = free // size
            full, rest = min(number, left // each), 0
            if full < number:
                rest = left - full * each
                leave(free, sequence + full + (rest > 0), number - full - (rest > 0))
                leave(free - rest * size, sequence + full, int(rest > 0))
            leave(free - each * size, sequence, full)
            places.append((size, first, full * each + rest, sequence, capacity - free, each))
            first, left = first + full * each + rest, left - full * each - rest
    return np.array(places, np.int64).reshape(-1, 6)


def _placed(batches: Iterator[pa.RecordBatch], places: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Replace the last two columns, size and rank, by the sequence and the offset."""
    order = np.lexsort((places[:, 1], places[:, 0]))
    size, first, _, sequence, offset, each = places[order].T
    begins = np.searchsorted(size, np.arange(size[-1] + 2)) if len(size) else None
    for batch in batches:
        own, rank = (batch.column(i).to_numpy() for i in (-2, -1))
        # The last place of the row's size that begins at its rank or before.
        low, high = begins[own], begins[own + 1] - 1
        while (low < high).any():
            middle = (low + high + 1) // 2
            before = first[middle] <= rank
            low, high = np.where(before, middle, low), np.where(before, high, middle - 1)
        nth = rank - first[low]
        found = [pa.array(sequence[low] + nth // each[low]), pa.array(offset[low] + nth % each[low] * own)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *found], names=[*batch.schema.names[:-2], "sequence_id", "offset"])


def pack(pieces: DataFrame, length: str, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: a place for each row in sequences of at most ``capacity`` tokens.

    Lengths must lie between 1 and ``capacity``.
    """
    tied = pieces.withColumn("_tie", F.monotonically_increasing_id())
    ordered = with_global_ordinal(tied, [F.col(length), F.col("_tie")], "_at").drop("_tie")
    sizes = ordered.groupBy(length).agg(F.min("_at"), F.count(F.lit(1))).collect()  # a row for each length at most
    if not sizes:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    starts = F.create_map(*[F.lit(x) for size, at, _ in sizes for x in (size, at)])
    ranked = ordered.select(*pieces.columns, F.col(length).cast("long").alias("_size"), (F.col("_at") - starts[F.col(length)]).alias("_rank"))
    places = match({int(size): n for size, _, n in sizes}, capacity)
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    ship_package(pieces.sparkSession)
    return ranked.mapInArrow(lambda batches: _placed(batches, places), schema)


def pack_documents(docs: DataFrame, id_column: str, text: str, path: str, end: int, capacity: int = 1024) -> DataFrame:
    """``id, piece, start, length, ids_crc32, sequence_id, offset`` for each piece of each document."""
    return pack(stored(token_pieces(docs, id_column, text, path, end, capacity), "token-pieces"), "length", capacity)
