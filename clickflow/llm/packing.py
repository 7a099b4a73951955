"""Packing tokenized documents into fixed-length training sequences.

Hierarchical residual packing: every partition packs its pieces best-fit first, nearly
full sequences are final, and the underfull ones travel up a tree of merges as single
items for further best-fit rounds.  A merge node takes a bounded number of items.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.common import materialize, read_columns
from clickflow.llm.tokens import default_vocabulary, encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = PIECES + ", sequence_id long, offset long, filled long"
NODE_ITEMS = 100_000


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token pieces of at most ``capacity`` ids for every row of ``docs(doc_id, text)``.

    Each text is followed by ``end_id``.  Longer documents are cut into full pieces behind
    a possibly shorter first one.  A null text counts as empty; repeated rows stay apart.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(vocabulary).encode, end_id.to_bytes(4, "little")
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                n = len(ids) // 4
                bounds = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                         for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each item, longest first, each into the fullest bin that takes it."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = n_bins = 0  # bit r of rooms: some bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b, n_bins = capacity, n_bins, n_bins + 1
        bins[i], offsets[i] = b, capacity - room
        by_room[room - size].append(b)
        rooms |= 1 << (room - size)
    return bins, offsets


def pack_sequences(pieces: DataFrame, capacity: int = 2048, slack: int = 8, fan_in: int = 8) -> DataFrame:
    """Place every row of ``pieces`` (columns of :func:`token_pieces`) in a sequence.

    Adds ``sequence_id`` (any number, shared by the sequence), ``offset`` (gapless from 0)
    and ``filled`` (the sequence's length).  Sequences with at most ``slack`` free places
    are final at once.  Merging ends when one node holds all that is left, or when nodes are
    at their bound of ``NODE_ITEMS`` sequences: among so many, one more merge saves less than
    a sequence per node.
    """

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(frames) or [pd.DataFrame()])
        if len(rows):
            ids, at, which = np.unique(rows["sequence_id"].to_numpy(), return_index=True, return_inverse=True)
            filled = rows["filled"].to_numpy()[at]
            bins, shifts = best_fit(filled, capacity)
            totals = np.bincount(bins, weights=filled).astype(np.int64)
            names = np.full(len(totals), np.iinfo(np.int64).max)
            np.minimum.at(names, bins, ids)
            yield rows.assign(sequence_id=names[bins][which], offset=rows["offset"].to_numpy() + shifts[which],
                              filled=totals[bins][which])

    placed = materialize(pieces.withColumns({"sequence_id": F.monotonically_increasing_id(),
                                             "offset": F.lit(0).cast("long"), "filled": F.col("length")}), "pieces")
    final = F.col("filled") >= capacity - slack
    done, open_rows = placed.where(final), placed.where(~final)
    items = open_rows.count()
    nodes = max(1, -(-items // (NODE_ITEMS // fan_in)))
    while items:
        merged = materialize(open_rows.repartition(nodes, "sequence_id").mapInPandas(merge, PLACED), "packed")
        items = merged.where(~final & (F.col("offset") == 0)).count()
        fewer = max(-(-nodes // fan_in), -(-items // NODE_ITEMS))
        if fewer >= nodes:
            return done.unionByName(merged)
        done, open_rows, nodes = done.unionByName(merged.where(final)), merged.where(~final), fewer
    return done


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = 2048) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` and pack the pieces into sequences of ``capacity`` ids."""
    return pack_sequences(token_pieces(docs, vocabulary or default_vocabulary(), capacity), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packing plan of the whole corpus: one row per piece with its sequence and offset."""
    return pack_documents(read_columns(spark, data_dir, "documents", "doc_id", "text"))
