"""Text-corpus operators against brute-force versions, on small rows with nulls, blanks, very long
texts, repeated rows, clashing columns and empty tables. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import (
    benchmark_overlap, best_fit, components, language_id, language_model, line_quality, near_duplicates, page_text, token_counts,
    token_stream,
)
from quarry.llm.tokenizer import default_tokenizer
from quarry.runtime import materialize, scratch_path

SCHEMA = "doc_id long, text string, lang string, n_words string, n_tokens string"


def prose(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    r = random.Random(seed)
    return [f"w{int(r.random() ** 2 * vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    base = prose(1, 120)
    near = [*base[:60], "changed", *base[61:]]
    rows = [(5, " ".join(base)), (3, " ".join(near)), (9, " ".join(base).upper()), (9, " ".join(base).upper()), (2, None), (4, ""), (6, " \t\n"), (7, "One"), (8, "one"),
            (10, "a <|endoftext|> b"), (11, " ".join(prose(2, 30_000))), (None, " ".join(prose(3, 40))), (12, "Ünï cödé   x" * 5), (13, "same line\nsame line\nother")]
    return rows + [(20 + i, " ".join(prose(50 + i, 80))) for i in range(20)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "xx", "own", None) for i, t in texts], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def test_token_counts_and_cache(spark, docs, empty, texts, encode):
    cache = scratch_path(spark, "test-token-counts")
    want = Counter((i, len((t or "").encode()), len(encode(t))) for i, t in texts)
    for _ in range(2):  # the second run finds every count in the cache
        got = token_counts.count_tokens(docs, default_tokenizer(), cache)
        assert Counter((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in got.collect()) == want
    assert spark.read.parquet(cache).count() == len({t or "" for _, t in texts})
    assert token_counts.count_tokens(empty, default_tokenizer(), scratch_path(spark, "test-token-counts")).count() == 0


def test_stream_packing_round_trip(docs, empty, texts, encode):
    pieces = token_stream.pack_stream(docs, default_tokenizer(), length=256).cache()
    rows = sorted(pieces.collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    stream = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in rows])
    assert [r["sequence_id"] * 256 + r["offset"] for r in rows] == np.cumsum([0, *(r["length"] for r in rows)])[:-1].tolist()
    ends = np.flatnonzero([r["start"] + r["length"] == r["doc_tokens"] for r in rows])
    assert len(ends) == len(texts)
    found, at = Counter(), 0
    for i in ends:
        n = rows[i]["doc_tokens"]
        found[(rows[i]["doc_id"], tuple(stream[at : at + n]))] += 1
        at += n
    assert found == Counter((i, (*encode(t), 1)) for i, t in texts)
    whole = token_stream.sequences(pieces).orderBy("sequence_id").collect()
    assert b"".join(r["ids"] for r in whole) == stream.astype("<u4").tobytes()
    assert token_stream.pack_stream(empty, default_tokenizer()).count() == 0


def test_best_fit_round_trip(docs, empty, texts, encode):
    found: dict = {}
    for r in best_fit.pack_best_fit(docs.dropDuplicates(["doc_id"]), default_tokenizer(), length=256).collect():
        ids, positions = np.frombuffer(r["input_ids"], "<u4"), np.frombuffer(r["position_ids"], "<u4")
        assert len(ids) == len(positions) == 256
        for segment, a, b in zip(r["documents"], r["cu_seqlens"], r["cu_seqlens"][1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            found.setdefault(segment["doc_id"], {})[segment["start"]] = ids[a:b].tolist()
    assert {d: sum((own[s] for s in sorted(own)), []) for d, own in found.items()} == {i: [*encode(t), 1] for i, t in texts}
    assert best_fit.pack_best_fit(empty, default_tokenizer()).count() == 0


def test_best_fit_takes_the_tightest_sequence():
    assert best_fit.best_fit([6, 5, 4, 5, 3, 7], 10) == [[5, 4], [0, 2], [1, 3]]


def test_quality_measures(docs, empty, texts):
    def brute(text):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(own[i : i + 5]) for i in range(len(own) - 4)]
        twice = {r for r, n in Counter(runs).items() if n > 1}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len({i + k for i, r in enumerate(runs) if r in twice for k in range(5)})

    got = line_quality.assess_lines(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter(map(tuple, got.collect())) == Counter((i, *brute(t)) for i, t in texts)
    assert line_quality.assess_lines(empty).count() == 0


def test_quality_verdicts(spark):
    line = "The river rose after the rain and the lower fields were under water for days."
    cases = {"prose": f"{line}\nAll rights reserved.", "menu": "Home | News | Sport | Weather | About | Contact | Jobs | Help | Login | More | Map",
             "shouting": " ".join(f"BUY{i}!!!" for i in range(20)), "short": "Two words.", "null": None}
    rows = {r["doc_id"]: r for r in line_quality.assess_lines(spark.createDataFrame(list(cases.items()), "doc_id string, text string")).collect()}
    assert [k for k, r in rows.items() if r["kept"]] == ["prose"]
    assert rows["prose"]["clean_text"] == line


@pytest.mark.parametrize("line, stays", [
    ("He had to sign up for the course before the end of the week.", True), ("She asked him to read more of the old letters aloud.”", True),
    ("Sign up for our newsletter today!", False), ("Copyright 2020 by the authors. All rights reserved.", False), ("Home News Sport Weather subscribe to our paper and get it every day of the week", False),
    ("The town had a new bridge", True),
])
def test_lines_that_mention_a_notice(spark, line, stays):
    assert spark.range(1).select(~line_quality.line_fails(F.lit(line))).first()[0] == stays


def test_near_duplicates(docs, empty, texts):
    sets = []
    for i, t in texts:
        w = words(t)
        sets.append((i, {tuple(w[k : k + 2]) for k in range(len(w) - 1)} or ({tuple(w)} if w else set())))
    component = {i: i for i, _ in sets}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if None not in (i, j) and a and b and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    got = near_duplicates.find_near_duplicates(docs, k=2)
    assert Counter(map(tuple, got.collect())) == Counter((i, len(s), component[i], i is None or component[i] == i) for i, s in sets)
    assert component[5] == component[9] == 3 and component[8] == 7
    assert near_duplicates.find_near_duplicates(empty).count() == 0


def test_edges_are_not_broadcast(spark):
    edges = materialize(spark.range(100).selectExpr("id AS u", "id + 1 AS v"), spark, "few-edges")
    for step in (components._large_star(edges), components._small_star(edges)):
        step.collect()
        assert "Broadcast" not in step._jdf.queryExecution().executedPlan().toString()


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 8)
    base = prose(4, 100, 5000)
    rows = [(100 - i, " ".join([*base[:i], f"x{i}", *base[i + 1 :]])) for i in range(40)]
    got = near_duplicates.find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), k=2).collect()
    assert {r["component_id"] for r in got} == {61}


@pytest.mark.parametrize("block", [512, 8])
def test_close_signatures_meet_among_many_others(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", block)
    r = np.random.default_rng(0)
    signatures = r.integers(0, 1 << 16, (60, near_duplicates.VALUES))
    signatures[:, : near_duplicates.CHUNK_VALUES] = 7  # all have the first chunk in common
    signatures[41] = signatures[40]
    signatures[41, near_duplicates.CHUNK_VALUES :: 3] += 1  # and these two have no other
    nodes = spark.createDataFrame([(i, s.tolist()) for i, s in enumerate(signatures)], "node long, signature array<int>")
    assert {tuple(sorted(e)) for e in near_duplicates._candidate_edges(nodes).collect()} == {(40, 41)}


def test_benchmark_overlaps(spark, docs, empty, texts):
    own = dict(texts)
    items = [(1, " ".join(own[5].split()[20:50])), (2, "ONE"), (3, None), (4, "!?"), (5, "words that stand nowhere else at all"), (None, " ".join(own[20].split()[:12])),
             (6, " ".join([*own[21].split()[:9], "other"])), (6, " ".join(own[11].split()[-10:]))]

    def split(text):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = [(i, tuple(w[k : k + min(10, len(w))])) for i, t in items for w in [split(t)] if w for k in range(max(1, len(w) - 9))]
    want = Counter()
    for i, t in texts:
        w, hit, ids = split(t), set(), set()
        places: dict = {}
        for n in {len(x) for _, x in windows}:
            for k in range(len(w) - n + 1):
                places.setdefault(tuple(w[k : k + n]), []).append(k)
        for item, window in windows:
            for k in places.get(window, ()):
                hit |= set(range(k, k + len(window)))
                ids |= {str(item)} - {"None"}
        want[(i, len(w), len(hit), tuple(sorted(ids)))] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_overlap.mark_overlaps(docs, benchmark).collect()
    assert Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in got) == want
    assert benchmark_overlap.mark_overlaps(empty, benchmark).count() == 0
    assert benchmark_overlap.mark_overlaps(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_language_of_held_out_documents(spark, sf_dir):
    got = language_id.run_language_id(spark, sf_dir).join(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id").where("held_out")
    right, n = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.98


def test_language_of_odd_texts(spark, docs, empty):
    model = language_id.train(docs)
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.predict(docs, model).collect()}
    assert got[2] == got[4] == got[6] == ("und", 0.0) and got[5] == ("xx", 1.0)
    assert {r["lang_pred"] for r in language_id.predict(docs, language_id.train(empty)).collect()} == {"und"}
    assert language_id.predict(empty, model).count() == 0


@pytest.mark.parametrize("small", [False, True])
def test_language_model_scores(docs, empty, texts, monkeypatch, small):
    """Against exact counts of words and of pairs; with small blocks, the filter has several segments."""
    if small:
        monkeypatch.setattr(language_model, "GROUP_TOKENS", 5_000)
        monkeypatch.setattr(language_model, "BLOCK_BYTES", 40_000)
    # The filter takes about one unseen pair in a hundred for a seen one; with more bits, hardly any.
    monkeypatch.setattr(language_model, "BITS_PER_ENTRY", 80)
    streams = {i: [*words(t), None] for i, t in texts}
    training = [[*words(t), None] for i, t in texts if i and i > 5]
    counts = Counter(w for stream in training for w in stream)
    pairs = Counter(p for stream in training for p in zip([None, *stream], stream))
    total = sum(counts.values())
    smooth = total + 0.5 * (len(counts) + 1)
    model = language_model.fit(docs.where("doc_id > 5"))
    assert model.tokens == total and model.segments.agg({"distinct_pairs": "sum"}).first()[0] == len(pairs)
    assert (model.segments.count() > 2) == small and 0 < model.followers < 1

    def probability(before, word) -> float:
        own, first, n = (counts[word] + 0.5) / smooth, counts[before], pairs[before, word]
        quantised = min(n if n < 2 else 1.4 * 2 ** int(math.log2(n)), first, counts[word])
        weight = first / (first + max(first, 1) ** model.followers)
        return (1 - weight) * own + weight * quantised / max(first, 1)

    rows = language_model.score(docs, model).collect()
    assert len(rows) == len(texts)
    for r in rows:
        stream = streams[r["doc_id"]]
        assert r["n_tokens"] == len(stream) and r["n_known"] == sum(counts[w] > 0 for w in stream)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.5) / smooth) for w in stream))
        assert r["score"] == pytest.approx(sum(math.log10(probability(b, w)) for b, w in zip([None, *stream], stream)))
    assert language_model.score(docs, language_model.fit(empty)).count() == len(texts)
    assert language_model.score(empty, model).count() == 0


def test_language_model_keeps_all_pairs_of_a_doubled_corpus(docs):
    once, twice = (language_model.fit(rows).segments.agg({"distinct_pairs": "sum"}).first()[0] for rows in (docs, docs.unionAll(docs)))
    assert once == twice


def test_page_text(spark):
    menu = "<div>one two three four five six seven eight nine</div>"
    pages = [(1, "http://h.example/1", "<nav>Menu</nav><article><h1>A &amp; B</h1><p><b>x <5\n y<br>z<p>next<div class='comments'>Me too</div></article><footer>f</footer>", "old"),
             *((10 + i, f"http://h.example/{i}", f"{menu}<div>page {i} tells of its own subject</div>", None) for i in range(3)), (2, None, None, None), (3, "x", "", None)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, text string")
    got = {r["page_id"]: r["text"] for r in page_text.extract_main_text(frame).collect()}
    assert got == {1: "A & B\nx <5 y z\nnext", 2: "", 3: "", **{10 + i: f"page {i} tells of its own subject" for i in range(3)}}
    assert page_text.extract_main_text(frame.limit(0)).count() == 0


def test_page_around_which_a_form_stands():
    assert page_text.page_blocks("<form><nav>Menu</nav><div>Story</div><footer>f</footer></form>") == (["Story"], False)


def test_runs_of_words_that_other_texts_share(spark):
    """Made-up pages of one host with a menu; some articles stand at two addresses, one of them slightly changed."""
    menu = " ".join(f"menu{i}" for i in range(40))
    articles = {i: prose(900 + i, 60 + 20 * i, 10_000) for i in range(6)}
    changed = [*articles[2][:50], "changed", *articles[2][51:]]
    bodies = [*articles.values(), articles[1], changed, articles[0]]
    notes = [f"Printed on day {i}" for i in range(len(bodies))]
    pages = [(i, "http://h.example/", f"<div>{menu}</div><div>{' '.join(body)}</div><div>{note}</div>") for i, (body, note) in enumerate(zip(bodies, notes))]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in page_text.extract_main_text(frame.unionAll(frame.where("page_id = 3"))).collect()}
    assert got == {i: f"{' '.join(body)}\n{note}" for i, (body, note) in enumerate(zip(bodies, notes))}


@pytest.mark.parametrize("html", [
    "<div class='content-sidebar-wrap'><main>Story</main><div class='sidebar'>More</div></div>",
    "<div class='site has-sidebar'><article>Story<div id='comments'><article>Me too</article></div></article></div>",
    "<div class='site comments-open'><article>Story</article><div class='comments'><article>Me too</article></div></div>",
    "<main>Story<div class='related'><article>Other</article></div></main>",
    "<nav><div class='menu'><article>Teaser</article></div></nav><div class='no-sidebar'><article>Story</article></div>",
    "<form><nav>Menu</nav><article>Story<form>Search</form></article></form>",
    "<nav><ul><li>Menu<div><article>Story</article></div>",
    "<div><nav>Menu</div><main>Story</main>",
])
def test_layout_names_around_an_article(html):
    assert page_text.page_blocks(html) == (["Story"], True)
