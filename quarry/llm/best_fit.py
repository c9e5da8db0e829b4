"""Packing whole documents into sequences by best fit, so that few documents are cut.

Documents longer than a sequence are split, without loss, into full sequences and a rest. Rests
and shorter documents are placed in order of decreasing length, each into the open sequence whose
free space it fills best. Every task packs its own rows, in groups of a fixed number of tokens:
nothing is shuffled, and more data only means more groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from quarry.llm.token_stream import encoded_documents
from quarry.llm.tokenizer import default_tokenizer, share_tokenizer
from quarry.runtime import read_table

#: Tokens that are packed together. Larger groups leave fewer sequences part-filled.
GROUP_TOKENS = 8_000_000


class OpenSequences:
    """Sequences with free space, found by a segment tree over the amounts of free space: a node
    counts the open sequences whose free space lies in its range."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.by_space: list[list[int]] = [[] for _ in range(length + 1)]

    def _count(self, space: int, by: int) -> None:
        node = self.leaves + space
        while node:
            self.counts[node] += by
            node >>= 1

    def add(self, sequence: int, space: int) -> None:
        self.by_space[space].append(sequence)
        self._count(space, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least free space of at least ``need``, and that space."""
        node = self.leaves + need
        if not self.counts[node]:
            # Up to the first ancestor with something to the right, then down on its left side.
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        space = node - self.leaves
        self._count(space, -1)
        return self.by_space[space].pop(), space


def best_fit(lengths: list[int], length: int) -> list[list[int]]:
    """Indexes of ``lengths`` (1 to ``length``) by sequence, by best fit in decreasing order."""
    found: list[list[int]] = []
    free = OpenSequences(length)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        place = free.take(lengths[i])
        if place is None:
            place = len(found), length
            found.append([])
        found[place[0]].append(i)
        if place[1] > lengths[i]:
            free.add(place[0], place[1] - lengths[i])
    return found


def pack_best_fit(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int | None = 1, pad_id: int = 0,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each training sequence, ready to be read as arrays.

    ``input_ids`` and ``position_ids`` are rows of a matrix: ``length`` little-endian unsigned
    32-bit numbers, padded with ``pad_id`` and 0. ``cu_seqlens`` holds the cumulative lengths of
    the segments from 0 on; positions start again at 0 in each. ``documents`` names each segment's
    document and its tokens before the segment. Null and empty texts are a single ``end_id``, or
    left out when that is None; repeated rows and rows without an id are packed like any other.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer_path)
    segment = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("start", T.LongType())])
    schema = T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("input_ids", T.BinaryType()), T.StructField("position_ids", T.BinaryType()),
                           T.StructField("cu_seqlens", T.ArrayType(T.IntegerType())), T.StructField("documents", T.ArrayType(segment))])
    rows = docs.select(F.col(id_col), F.col(text_col))
    id_type = to_arrow_type(docs.schema[id_col].dataType)
    return rows.mapInArrow(lambda batches: _pack(batches, shared, length, end_id, pad_id, id_col, id_type), schema)


def _pack(batches: Iterator[pa.RecordBatch], shared, length: int, end_id: int | None, pad_id: int, id_col: str, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 33
    held, segments = 0, []
    for doc, ids in encoded_documents(batches, shared, end_id):
        segments += [(doc, a, ids[a : a + length]) for a in range(0, len(ids), length)]
        held += len(ids)
        if held >= GROUP_TOKENS:
            yield from _matrix(segments, number, length, pad_id, id_col, id_type)
            number += len(segments)
            held, segments = 0, []
    yield from _matrix(segments, number, length, pad_id, id_col, id_type)


def _matrix(segments: list, number: int, length: int, pad_id: int, id_col: str, id_type: pa.DataType, most: int = 1024) -> Iterator[pa.RecordBatch]:
    packed = best_fit([len(ids) for _, _, ids in segments], length)
    record = pa.struct([(id_col, id_type), ("start", pa.int64())])
    for first in range(0, len(packed), most):
        own = packed[first : first + most]
        ids, positions = np.full((len(own), length), pad_id, "<u4"), np.zeros((len(own), length), "<u4")
        bounds = [np.cumsum([0, *(len(segments[i][2]) for i in row)]) for row in own]
        for k, row in enumerate(own):
            for i, a, b in zip(row, bounds[k], bounds[k][1:]):
                ids[k, a:b], positions[k, a:b] = segments[i][2], np.arange(b - a)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.arange(number + first, number + first + len(own))),
            pa.array([x.tobytes() for x in ids], pa.binary()), pa.array([x.tobytes() for x in positions], pa.binary()),
            pa.array([b.tolist() for b in bounds], pa.list_(pa.int32())),
            pa.array([[{id_col: segments[i][0], "start": segments[i][1]} for i in row] for row in own], pa.list_(record)),
        ], names=["sequence_id", "input_ids", "position_ids", "cu_seqlens", "documents"])


def run_packed_matrices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as training sequences of 2,048 tokens."""
    return pack_best_fit(read_table(spark, sf_dir, "documents"), default_tokenizer())
