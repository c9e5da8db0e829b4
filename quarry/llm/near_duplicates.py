"""Near duplicates by MinHash signatures and an exact check.

Documents are near duplicates if their sets of word shingles overlap enough. The work is split so
that no step compares all documents and no step holds a whole group of copies:

1. Documents with equal sets are one node; copies cost nothing after this point.
2. A node's signature is a row of MinHash values of 16 bits. Two sets of similarity ``s`` differ
   in each value with probability ``1 - s``.
3. The signature is split into chunks. If two signatures differ in at most ``CHUNKS * (ERRORS + 1) - 1``
   values, some chunk has at most ``ERRORS`` errors; writing each chunk once for every place an
   error may take, as a join key, finds all these pairs.
4. Nodes with a common key are tied to one of them if their signatures are close. Where that leaves
   a key's nodes apart, the signatures of all of them are compared in blocks. Within the resulting
   candidate families, all sets are compared in blocks, and only proven links make components.

All tables here grow with the corpus, so joins shuffle both sides whatever their size today: broadcasting one would
gather it in Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.components import connected_components
from quarry.llm.words import SPACED, Words, hashed_words, mixed, word_runs
from quarry.runtime import materialize, read_table

#: Signature: chunks, MinHash values in each, and values of a chunk that may differ. Two sets of
#: similarity 0.8 share a key with probability 0.9999, and more similar ones almost surely.
CHUNKS, CHUNK_VALUES, ERRORS = 9, 6, 1
VALUES = CHUNKS * CHUNK_VALUES
#: Nodes with a common key stay candidates up to this many differing values: at similarity 0.8,
#: that is more than five standard deviations above the mean.
MOST_DIFFERENT = VALUES // 2
#: A family, or a key's nodes, are compared in blocks of at most about so many documents and shingles.
BLOCK_DOCS, BLOCK_SHINGLES = 512, 1_000_000

_ODD = np.random.default_rng(0).integers(0, 1 << 62, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For blocks of texts: the first one's index, the distinct shingles of all, and the texts'
    starts among them. A text of fewer than ``k`` words, but not none, is one shingle."""
    for words in hashed_words(texts, SPACED):
        runs, starts = word_runs(words, k)
        counts = np.diff(words.starts)
        sets = []
        for i, n in enumerate(counts.tolist()):
            if n >= k:
                sets.append(np.unique(runs[starts[i] : starts[i + 1]]))
            elif n:
                one = words.hashes[words.starts[i] : words.starts[i + 1]]
                sets.append(word_runs(Words(0, np.array([0, n]), one), n)[0] ^ np.uint64(n))
            else:
                sets.append(np.zeros(0, np.uint64))
        yield words.first, np.concatenate([np.zeros(0, np.uint64), *sets]), np.cumsum([0, *map(len, sets)])


def _digests(shingles: np.ndarray, starts: np.ndarray) -> list[bytes | None]:
    """128 bits for each set that depend on all its shingles; None for empty sets."""
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64)]) for x in (mixed(shingles), mixed(~shingles))]
    both = np.stack([mixed(s[starts[1:]] - s[starts[:-1]]) for s in sums], axis=1)
    return [x.tobytes() if n else None for x, n in zip(both, np.diff(starts))]


def _sketch(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, shingles, starts in shingle_sets(batch.column(1), k):
            n = np.diff(starts)
            signatures = np.zeros((len(n), VALUES), np.int32)
            used = np.flatnonzero(n)
            if len(used):
                for i, odd in enumerate(_ODD):
                    least = np.minimum.reduceat(shingles * odd, starts[used])
                    signatures[used, i] = (mixed(least) >> np.uint64(48)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, len(n)), pa.array(n.astype(np.int64)), pa.array(_digests(shingles, starts), pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(0, signatures.size + 1, VALUES, dtype=np.int32)), pa.array(signatures.ravel())),
            ], names=["id", "n_shingles", "content", "signature"])


def _chunk_keys() -> Column:
    """All chunks of a signature with every choice of ERRORS = 1 values left out. A key's last four
    bits are its chunk's number."""
    value = [F.get("signature", F.lit(i)) for i in range(VALUES)]
    keys = []
    for chunk in range(CHUNKS):
        own = range(chunk * CHUNK_VALUES, (chunk + 1) * CHUNK_VALUES)
        keys += [F.xxhash64(F.lit(out), *(value[i] for i in own if i != out)).bitwiseAND(~15).bitwiseOR(chunk) for out in own]
    return F.array(*keys)


def _partner_edges(keyed: DataFrame, signed: DataFrame) -> DataFrame:
    """Close pairs of nodes with a common key, each node with one other of the key's nodes."""
    pairs = keyed.where("node <> partner").select(F.least("node", "partner").alias("a"), F.greatest("node", "partner").alias("b")).distinct()
    both = pairs.join(signed.toDF("a", "left").hint("merge"), "a").join(signed.toDF("b", "right").hint("merge"), "b")
    different = F.size(F.filter(F.zip_with("left", "right", lambda x, y: x != y), lambda x: x))
    return both.where(different <= MOST_DIFFERENT).select("a", "b")


def _close(table: pa.Table) -> pa.Table:
    """Connections by close signatures within one block of a key's nodes, or between two."""
    node, block = table["node"].to_numpy(), table["block"].to_numpy()
    signatures = np.concatenate([c.flatten().to_numpy() for c in table["signature"].chunks]).reshape(-1, VALUES).astype(np.uint16)
    low, high = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
    left, right = signatures[low].T.copy(), signatures[high].T.copy()
    different = np.zeros((len(low), len(high)), np.uint8)
    for x, y in zip(left, right):
        different += x[:, None] != y[None, :]
    link = np.zeros((len(node), len(node)), bool)
    link[np.ix_(low, high)] = different <= MOST_DIFFERENT
    label = least_connected(link | link.T)
    moved = label != np.arange(len(label))
    return pa.table({"a": node[moved], "b": node[label[moved]]})


def _other_edges(keyed: DataFrame, signed: DataFrame, families: DataFrame) -> DataFrame:
    """Close pairs of nodes with a common key that are in different families so far."""
    # Two nodes alone with a key are each other's partners.
    rows = keyed.where("n > 2").join(families.hint("merge"), "node", "left").select("key", "node", F.coalesce("component", "node").alias("family"))
    sizes = rows.groupBy("key", "family").agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(node))").alias("members"))
    keys = sizes.groupBy("key").agg(F.max(F.struct("n", "family")).alias("largest"), F.sum("n").alias("n"), F.expr("bit_xor(members)").alias("members"))
    # Near copies have many keys in common; the same nodes are compared once.
    keys = keys.where("n > largest.n").groupBy("members", "n").agg(F.min(F.struct("key", "largest")).alias("one")).select("one.*", "n")
    # The largest family's nodes are connected already and only meet the others, which come in the first blocks.
    blocks = [F.ceil(n / BLOCK_DOCS).cast("int") for n in (F.col("n") - F.col("largest.n"), F.col("largest.n"))]
    keys = keys.select("key", F.col("largest.family").alias("largest"), blocks[0].alias("first"), blocks[1].alias("last"))
    dealt, inside = rows.join(keys.hint("merge"), "key").join(signed.hint("merge"), "node"), F.col("family") == F.col("largest")
    block = F.when(inside, F.col("first") + F.pmod(F.xxhash64("node"), "last")).otherwise(F.pmod(F.xxhash64("node"), "first")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("first") - 1 + F.when(inside, 0).otherwise(F.col("last")))).alias("other")
    dealt = dealt.select("key", "node", "signature", block.alias("block"), other)
    dealt = dealt.select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "signature", "block")
    return dealt.groupBy("key", "low", "high").applyInArrow(_close, "a long, b long")


def _candidate_edges(nodes: DataFrame) -> DataFrame:
    """Edges that connect all nodes with a common key and close signatures."""
    spark, signed = nodes.sparkSession, nodes.select("node", "signature")
    keyed = nodes.select("node", F.explode(_chunk_keys()).alias("key"))
    # The partner is the least node in an order that differs from chunk to chunk, so a large family has few partners.
    order = F.xxhash64(F.col("key").bitwiseAND(15))
    chosen = keyed.groupBy("key").agg(F.min(F.col("node").bitwiseXOR(order)).alias("least"), F.count("*").alias("n")).where("n > 1")
    keyed = materialize(keyed.join(chosen.hint("merge"), "key").select("key", "node", "n", F.col("least").bitwiseXOR(order).alias("partner")), spark, "shared-keys")
    edges = materialize(_partner_edges(keyed, signed), spark, "partner-edges")
    return edges.unionByName(_other_edges(keyed, signed, connected_components(edges, "partner-families")))


def least_connected(link: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the least row it is connected to."""
    np.fill_diagonal(link, True)
    label = np.arange(len(link))
    while True:
        least = np.where(link, label[None, :], len(link)).min(axis=1)
        least = np.minimum(least, least[least])
        if (least == label).all():
            return label
        label = least


def linked_rows(sets: list[np.ndarray], side: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the least index of the sets it is connected to by links. A link needs 100 *
    intersection >= percent * union. If ``side`` has two values, only sets of different sides are compared."""
    n = np.array([len(s) for s in sets])
    shingles, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), n)
    _, column, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = counts > 1  # others are in no intersection
    column, row = (np.cumsum(shared) - 1)[column[shared[column]]], row[shared[column]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(256, 8_000_000 // len(sets))
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    for a in range(0, int(shared.sum()), width):
        lo, hi = np.searchsorted(column, [a, a + width])
        table = np.zeros((len(sets), min(width, int(shared.sum()) - a)), np.float32)
        table[row[lo:hi], column[lo:hi] - a] = 1
        common += table @ table.T
    link = 100 * common.astype(np.int64) >= percent * (n[:, None] + n[None, :] - common.astype(np.int64))
    if len(np.unique(side)) > 1:
        link &= side[:, None] != side[None, :]
    return least_connected(link)


def _link(table: pa.Table, k: int, percent: int) -> pa.Table:
    """Proven connections within a group of rows: node, content, block and text."""
    nodes, blocks, contents, sets = [], [], table["content"].to_pylist(), []
    for part in table["text"].chunks:
        for _, shingles, starts in shingle_sets(part, k):
            sets += [shingles[a:b] for a, b in zip(starts, starts[1:])]
            digests = _digests(shingles, starts)
            nodes += digests
    # Rows that share an id may have other texts than the node's.
    own = [i for i, digest in enumerate(nodes) if digest == contents[i]]
    node, block = table["node"].to_numpy()[own], table["block"].to_numpy()[own]
    node, once = np.unique(node, return_index=True)
    if len(node) < 2:
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    label = linked_rows([sets[own[i]] for i in once], block[once], percent)
    moved = label != np.arange(len(label))
    return pa.table({"a": node[moved], "b": node[label[moved]]})


def find_near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Two documents are linked if their sets of distinct ``k``-word shingles have 100 * intersection
    >= percent * union; words end at ASCII white space, and A-Z count as a-z. ``component_id`` is
    the least id that links lead to. ``kept`` is true for that document. Null and blank texts have
    no shingles and are linked with nothing. Rows without an id are kept and have no component;
    repeated rows have the same component and are all kept or all dropped.
    """
    spark = docs.sparkSession
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), *T.StructType.fromDDL("n_shingles long, content binary, signature array<int>")])
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketched = materialize(rows.mapInArrow(lambda b: _sketch(b, k), schema), spark, "shingle-sketches")
    distinct = sketched.where("content is not null and id is not null").groupBy("content").agg(
        F.min("id").alias("id"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles"))
    nodes = materialize(distinct.withColumn("node", F.monotonically_increasing_id()), spark, "shingle-nodes")

    families = connected_components(_candidate_edges(nodes), "candidate-families")
    sizes = families.join(nodes.select("node", "n_shingles").hint("merge"), "node").groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    members = families.join(sizes.hint("merge"), "component").join(nodes.select("node", "id", "content").hint("merge"), "node")
    members = materialize(members.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")), spark, "family-members")

    # Every pair of blocks meets in one group, so a large family is spread over many tasks.
    texts = members.hint("merge").join(rows.where("text is not null"), "id")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = texts.select("component", "node", "content", "block", "text", other)
    dealt = dealt.select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "content", "block", "text")
    links = dealt.groupBy("component", "low", "high").applyInArrow(lambda table: _link(table, k, percent), "a long, b long")

    linked = connected_components(links, "near-duplicate-components").join(nodes.select("node", "id").hint("merge"), "node")
    least = linked.groupBy("component").agg(F.min("id").alias("least"))
    found = nodes.select("node", "content", "id").join(linked.select("node", "component").join(least.hint("merge"), "component").hint("merge"), "node", "left")
    found = found.select("content", F.coalesce("least", "id").alias("component_id"))
    result = sketched.drop("signature").join(found.hint("merge"), "content", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return result.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near duplicates among all documents by pairs of words, at a similarity of 0.8."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents"), k=2)
