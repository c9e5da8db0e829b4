"""Packing by concatenation: all documents form one stream of tokens, cut into equal sequences.

No token of padding is needed before the very last sequence. To know where a document starts in
the stream, a first pass writes each document's ids with its start inside its partition; prefix
sums over the partitions' totals then turn these into global positions, and a second pass cuts
each document wherever its tokens cross from one sequence into the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from quarry.llm.tokenizer import default_tokenizer, encoder, share_tokenizer
from quarry.runtime import materialize, read_table

#: Ids are held for about this many characters or tokens at a time.
GROUP = 4_000_000


def encoded_documents(batches: Iterator[pa.RecordBatch], shared, end_id: int | None) -> Iterator[tuple[object, np.ndarray]]:
    """Each row's first column and the token ids of its second one, with ``end_id`` after them
    (None: nothing). Null texts are empty."""
    encode = encoder(shared)
    end = np.array([] if end_id is None else [end_id], np.uint32)
    for batch in batches:
        i = 0
        while i < len(batch):
            texts, chars, first = [], 0, i
            while i < len(batch) and chars < GROUP:
                texts.append(batch.column(1)[i].as_py() or "")
                chars += len(texts[-1])
                i += 1
            for k, ids in enumerate(encode(texts)):
                yield batch.column(0)[first + k].as_py(), np.concatenate([ids, end])


def pack_stream(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents, each within one sequence of ``length`` tokens.

    Every document ends with ``end_id``. Columns: the id column, ``start`` (the document's tokens
    before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` (from 0) and ``offset`` in that sequence. Pieces fill every sequence without a
    gap; only the last one may be shorter. Null and empty texts are a single ``end_id``; repeated
    rows and rows without an id are packed like any other; an empty table has no sequences.
    """
    spark = docs.sparkSession
    shared = share_tokenizer(spark, tokenizer_path)
    id_type = docs.schema[id_col].dataType
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    id_arrow = to_arrow_type(id_type)
    written = T.StructType([T.StructField("id", id_type), T.StructField("part", T.LongType()), T.StructField("before", T.LongType()),
                            T.StructField("tokens", T.LongType()), T.StructField("ids", T.BinaryType())])
    stream = materialize(rows.mapInArrow(lambda batches: _encode(batches, shared, end_id, id_arrow), written), spark, "token-stream")
    # One row for each task of the first pass, of two numbers: small enough to broadcast at any scale.
    totals = stream.groupBy("part").agg(F.sum("tokens").alias("total"))
    offsets = totals.select("part", F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    placed = stream.join(F.broadcast(offsets), "part").select("id", (F.col("base") + F.col("before")).alias("position"), "ids")

    pieces = T.StructType([T.StructField(id_col, id_type), *(T.StructField(c, T.LongType()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")),
                           T.StructField("ids", T.BinaryType())])
    return placed.mapInArrow(lambda batches: _cut(batches, length, id_col, id_arrow), pieces)


def _encode(batches: Iterator[pa.RecordBatch], shared, end_id: int, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    part, before = TaskContext.get().partitionId(), 0
    rows, held = [], 0

    def batch() -> pa.RecordBatch:
        ids, starts, arrays = zip(*rows)
        return pa.RecordBatch.from_arrays([
            pa.array(ids, id_type), pa.array(np.full(len(rows), part, np.int64)), pa.array(np.array(starts, np.int64)),
            pa.array(np.array([len(a) for a in arrays], np.int64)), pa.array([_narrow(a) for a in arrays], pa.binary()),
        ], names=["id", "part", "before", "tokens", "ids"])

    for doc, ids in encoded_documents(batches, shared, end_id):
        rows.append((doc, before, ids))
        before += len(ids)
        held += len(ids)
        if held >= GROUP:
            yield batch()
            rows, held = [], 0
    if rows:
        yield batch()


def _narrow(ids: np.ndarray) -> bytes:
    """Two bytes for each id if all fit, else four; the first byte says which."""
    wide = ids.max(initial=0) > 0xFFFF
    return (b"\4" if wide else b"\2") + ids.astype("<u4" if wide else "<u2").tobytes()


def _cut(batches: Iterator[pa.RecordBatch], length: int, id_col: str, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(id_col, id_type), *((c, pa.int64()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")), ("ids", pa.binary())])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    for batch in batches:
        rows, held = [], 0
        for doc, position, packed in zip(*batch.columns):
            position, packed = position.as_py(), packed.as_py()
            ids = np.frombuffer(packed, "<u4" if packed[0] == 4 else "<u2", offset=1).astype("<u4")
            cuts = [0, *range(length - position % length, len(ids), length), len(ids)]
            for a, b in zip(cuts, cuts[1:]):
                rows.append((doc.as_py(), a, b - a, len(ids), (position + a) // length, (position + a) % length, ids[a:b].tobytes()))
            held += len(ids)
            if held >= GROUP:
                yield batch_of(rows)
                rows, held = [], 0
        if rows:
            yield batch_of(rows)


def sequences(pieces: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Whole sequences from the pieces of :func:`pack_stream`: ``sequence_id``, ``ids`` and the
    boundary records ``pieces`` (offset, document, start). A sequence has at most as many pieces as tokens."""
    record = F.struct("offset", F.col(id_col).alias("doc"), "start", "ids")
    gathered = pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(record)).alias("own"))
    return gathered.select(
        "sequence_id",
        F.aggregate("own", F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"])).alias("ids"),
        F.transform("own", lambda piece: F.struct(piece["offset"].alias("offset"), piece["doc"].alias(id_col), piece["start"].alias("start"))).alias("pieces"),
    )


def run_packed_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens: where each piece lies, with a checksum of its ids."""
    pieces = pack_stream(read_table(spark, sf_dir, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
