"""How the words of a corpus differ between its sources.

For each language, every source is compared with every other one and with the whole language, by
how far the shares of its terms are apart. That shows sources that hold something else than their
label says, and the terms that give them away.

Counting is factorised: texts are split at white space only, which is fast, and these chunks are
counted. A chunk such as ``"word,"`` stands in many documents but is split into terms only once,
when all its counts have come together; its terms are then joined to these counts. Between tasks,
counts travel as compressed Arrow tables, one for each group of chunks or terms.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.words import SPACED, blocks, hashed_words, text_bytes
from quarry.runtime import materialize, read_table

#: What parts terms, once A-Z are lower-cased: ASCII characters other than letters.
NO_TERM = r"[\x00-\x60\x7B-\x7F]+"
#: Bytes of text that are split at once, which bounds the temporary arrays.
BLOCK_BYTES = 2_000_000
#: Rows of counts that a task adds up before it passes them on.
HELD_ROWS = 500_000
#: The shuffle has a group of chunks, and one of terms, for each so many bytes of text.
GROUP_BYTES = 12_000_000


def _keys(counts: pa.Table, columns: tuple[str, ...]) -> np.ndarray:
    """One number for each combination of values in dictionary-encoded columns."""
    key = np.zeros(len(counts), np.int64)
    for codes in (counts[name].chunk(0) for name in columns if len(counts)):
        key = key * len(codes.dictionary) + codes.indices.to_numpy()
    return key


def _added_up(counts: pa.Table, least_docs: int) -> pa.Table:
    """Sums ``n`` by ``text, lang, source``, in a row for each of the first ``least_docs`` documents.

    Which documents hold a term matters only until there are enough of them. Occurrences in all
    further ones are added to the last row.
    """
    key, doc = _keys(counts, ("text", "lang", "source")), counts["doc"].to_numpy()
    order = np.lexsort((doc, key))
    key, doc = key[order], doc[order]
    new_key = np.diff(key, prepend=-1) != 0
    new_doc = new_key | (np.diff(doc, prepend=-1) != 0)
    number = np.cumsum(new_doc)
    rank = number - np.maximum.accumulate(np.where(new_key, number, 0))
    first = np.flatnonzero(new_doc & (rank < least_docs))
    n = np.add.reduceat(counts["n"].to_numpy()[order], first) if len(first) else np.zeros(0, np.int64)
    return counts.take(order[first]).set_column(counts.column_names.index("n"), "n", pa.array(n)).combine_chunks()


def _dealt(counts: pa.Table, groups: int) -> pa.RecordBatch:
    """The table in at most ``groups`` parts, by the hash of the text."""
    used, parts = np.zeros(0, np.int64), []
    if len(counts):
        codes = counts["text"].chunk(0)
        hashes = np.concatenate([words.hashes for words in hashed_words(codes.dictionary, SPACED)])
        group = (hashes % np.uint64(groups)).astype(np.int64)[codes.indices.to_numpy()]
        order = np.argsort(group, kind="stable")
        used, starts = np.unique(group[order], return_index=True)
        for rows in np.split(order, starts[1:]):
            # Encoded again, so that a part has the texts of its own rows only.
            part = counts.take(rows).set_column(0, "text", codes.take(pa.array(rows)).dictionary_decode().dictionary_encode()).combine_chunks()
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_table(part)
            parts.append(sink.getvalue().to_pybytes())
    return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(parts, pa.binary())], names=["part", "counts"])


def _joined(tables: Iterable[pa.Table]) -> pa.Table:
    return pa.concat_tables(tables).unify_dictionaries().combine_chunks()


def _gathered(parts: pa.Table) -> pa.Table:
    return _joined(pa.ipc.open_stream(p.as_buffer()).read_all() for p in parts["counts"])


def _words_of(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All strings in ``lists`` that aren't empty, and the index of the list that each is from."""
    strings, of = lists.flatten(), pc.list_parent_indices(lists)
    filled = pc.greater(pc.binary_length(strings), 0)
    return strings.filter(filled).dictionary_encode(), of.filter(filled).to_numpy()


def _count_chunks(batches: Iterator[pa.RecordBatch], least_docs: int, groups: int) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []
    for batch in batches:
        for i, j in blocks(text_bytes(batch.column(3))[1], BLOCK_BYTES):
            doc, lang, source, text = batch.slice(i, j - i).columns
            chunks, of = _words_of(pc.ascii_split_whitespace(text))
            counts = pa.table({"text": chunks, "lang": lang.dictionary_encode().take(pa.array(of)), "source": source.dictionary_encode().take(pa.array(of)),
                               "doc": doc.take(pa.array(of)), "n": np.ones(len(of), np.int64)})
            held.append(_added_up(counts, least_docs))
            if sum(map(len, held)) > HELD_ROWS:
                yield _dealt(_added_up(_joined(held), least_docs), groups)
                held = []
    if held:
        yield _dealt(_added_up(_joined(held), least_docs), groups)


def _count_terms(parts: pa.Table, least_docs: int, groups: int) -> pa.Table:
    """Splits each chunk of a group once and joins its terms to its counts."""
    counts = _gathered(parts)
    chunks = counts["text"].chunk(0)
    terms, of = _words_of(pc.split_pattern_regex(pc.ascii_lower(chunks.dictionary), NO_TERM))
    starts = np.searchsorted(of, np.arange(len(chunks.dictionary) + 1))
    chunk = chunks.indices.to_numpy()
    times = np.diff(starts)[chunk]
    row = np.repeat(np.arange(len(chunk)), times)
    term = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times) + starts[chunk][row]
    joined = counts.take(row).set_column(0, "text", terms.take(pa.array(term))).combine_chunks()
    return pa.Table.from_batches([_dealt(_added_up(joined, least_docs), groups)])


def _keep_common(parts: pa.Table, least_docs: int) -> pa.Table:
    """The terms of a group that enough documents of a language hold, with their counts by source."""
    counts = _gathered(parts)
    anywhere = pa.array([""]).dictionary_encode().take(pa.array(np.zeros(len(counts), np.int64)))
    term, docs = np.unique(_keys(_added_up(counts.set_column(2, "source", anywhere), least_docs), ("text", "lang")), return_counts=True)
    by_source = _added_up(counts, 1)
    key = _keys(by_source, ("text", "lang"))
    kept = np.isin(key, term[docs >= least_docs])
    by_source, key = by_source.filter(pa.array(kept)), key[kept]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    groups = pa.StructArray.from_arrays([by_source["source"].combine_chunks().dictionary_decode(), by_source["n"].combine_chunks()], names=["source", "n"])
    own = by_source.select(["lang", "text"]).take(first)
    return pa.table({"lang": own["lang"].combine_chunks().dictionary_decode(), "term": own["text"].combine_chunks().dictionary_decode(),
                     "groups": pa.ListArray.from_arrays(pa.array(np.append(first, len(key)).astype(np.int32)), groups)})


def count_terms(docs: DataFrame, least_docs: int = 3) -> DataFrame:
    """The terms that at least ``least_docs`` documents of a language hold, with their occurrences
    in each source: ``lang, term, groups array<struct<source, n>>``.

    ``docs`` has the columns ``text``, ``lang`` and ``source``, none of them null. Each row is a document.
    """
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    groups, dealt = 1 + size // GROUP_BYTES, "part int, counts binary"
    rows = docs.select(F.monotonically_increasing_id(), "lang", "source", "text")
    chunks = rows.mapInArrow(lambda b: _count_chunks(b, least_docs, groups), dealt)
    # A stated number of partitions: groups are small in bytes but not in work, and must not be merged.
    terms = chunks.repartition(groups, "part").groupBy("part").applyInArrow(lambda t: _count_terms(t, least_docs, groups), dealt)
    common = terms.repartition(groups, "part").groupBy("part").applyInArrow(
        lambda t: _keep_common(t, least_docs), "lang string, term string, groups array<struct<source: string, n: bigint>>")
    return common


def _share(n: str, total: str) -> str:
    """A smoothed share in billionths, plus 1. Decimals hold the product for corpora of any size."""
    return f"1 + (1000000000BD * ({n} + 1)) div ({total} + vocabulary)"


def _distance(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q})) div {q}"


def audit_sources(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    ``docs`` needs ``text``, ``lang`` and ``source``; nulls count as empty strings, repeated rows as
    documents of their own, and other columns are ignored. Rows returned, as ``lang, source, part, item,
    value, rank``, by descending value and then by item:

    - ``part = 'pair'``: for every other source (``item``), the distance summed over all kept terms.
      It is 0 in a language that keeps no term.
    - ``part = 'term'``: the ``top`` terms that the source uses more than its language does.

    The share of a term is ``p = 1 + floor(10^9 * (n + 1) / (total + vocabulary))`` and the distance of two
    shares ``floor((p - q)^2 / q)``, in whole numbers, so results don't depend on the order of the sums.
    """
    spark = docs.sparkSession
    named = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    terms = materialize(count_terms(named, least_docs), spark, "source-terms")
    counts = terms.select("lang", "term", F.inline("groups"))

    sources = named.select("lang", "source").distinct().join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    sources = sources.join(terms.groupBy("lang").agg(F.count("*").alias("vocabulary")), "lang", "left").fillna(0, ["total", "vocabulary"])
    # ``none`` is the share of the terms that a source doesn't have; a language without terms needs none.
    sources = sources.withColumn("none", F.when(F.col("vocabulary") > 0, F.expr(_share("0", "total"))))
    sources = materialize(sources, spark, "source-totals")
    shares = counts.join(sources, ["lang", "source"]).selectExpr("lang", "term", "source", f"{_share('n', 'total')} AS p", "none")

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _pair_distances(shares, sources).select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(ranked).alias("rank"))
    marking = _marking_terms(terms, shares, sources).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)
    return pairs.unionByName(marking.select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank"))


def _pair_distances(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """Distances of all pairs of sources of a language, summed over its vocabulary.

    Most terms stand in few sources. The sum starts as if no source had any term; then come the
    terms of one side, which need only be known by how many have each share; and then the terms
    that both sides have.
    """
    a = sources.selectExpr("lang", "source", "none", "vocabulary")
    b = sources.selectExpr("lang", "source AS item", "none AS other_none")
    start = a.join(b, "lang").where("source <> item").selectExpr("lang", "source", "item", f"coalesce(vocabulary * ({_distance('none', 'other_none')}), 0) AS value")

    levels = shares.groupBy("lang", "source", "p", "none").agg(F.count("*").alias("terms")).join(b, "lang").where("source <> item")
    neither, reverse_neither = _distance("none", "other_none"), _distance("other_none", "none")
    one_side = levels.select("lang", F.inline(F.expr(f"""array(
        struct(source, item, terms * ({_distance('p', 'other_none')} - {neither}) AS value),
        struct(item AS source, source AS item, terms * ({_distance('other_none', 'p')} - {reverse_neither}) AS value))""")))

    other = shares.selectExpr("lang", "term", "source AS item", "p AS q", "none AS other_none")
    both = shares.join(other, ["lang", "term"]).where("source <> item").selectExpr(
        "lang", "source", "item", f"{_distance('p', 'q')} - {_distance('p', 'other_none')} - {_distance('none', 'q')} + {neither} AS value")
    # Each part is summed by itself first: the last one has by far the most rows.
    parts = [part.toDF("lang", "source", "item", "value").groupBy("lang", "source", "item").agg(F.sum("value").alias("value")) for part in (start, one_side, both)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _marking_terms(terms: DataFrame, shares: DataFrame, sources: DataFrame) -> DataFrame:
    """Terms with a larger share in a source than in its language, and the distance of the two."""
    languages = sources.groupBy("lang").agg(F.sum("total").alias("total"), F.max("vocabulary").alias("vocabulary"))
    in_language = terms.withColumn("n", F.expr("aggregate(groups, 0L, (sum, g) -> sum + g.n)")).join(languages, "lang")
    whole = in_language.selectExpr("lang", "term", f"{_share('n', 'total')} AS q")
    return shares.join(whole, ["lang", "term"]).where("p > q").selectExpr("lang", "source", "term AS item", f"{_distance('p', 'q')} AS value")


def run_source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audit_sources(read_table(spark, sf_dir, "documents"))
