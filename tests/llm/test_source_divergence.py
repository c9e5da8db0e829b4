"""The audit of sources against a dense version in plain Python. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from quarry.llm.source_divergence import audit_sources

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long"


def dense(rows: list[tuple], least_docs: int = 3, top: int = 200) -> set[tuple]:
    holders, counts = defaultdict(set), defaultdict(Counter)
    groups = {(lang or "", source or "") for _, lang, source in rows}
    for i, (text, lang, source) in enumerate(rows):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered):
            holders[lang or "", term].add(i)
            counts[lang or "", source or ""][term] += 1

    def shares(count: Counter, kept: list[str]) -> dict[str, int]:
        total = sum(count[t] for t in kept)
        return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

    found = set()
    for lang in {g[0] for g in groups}:
        kept = [t for (l, t), docs in holders.items() if l == lang and len(docs) >= least_docs]
        sources = [g[1] for g in groups if g[0] == lang]
        own = {s: shares(counts[lang, s], kept) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()), kept)
        for s in sources:
            pairs = [(-sum((own[s][t] - own[o][t]) ** 2 // own[o][t] for t in kept), o.encode()) for o in sources if o != s]
            marks = [(-((own[s][t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(marks)[:top])):
                found |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return found


def rows_for_test() -> list[tuple]:
    r = random.Random(5)
    odd = ["", None, " \t\n", "12 34 -- ...", "Word word, WORD! word-word's", "naïve Ünï cödé 漢字 😀x", "x\x1cy b\xa0c \x00 d", "long " * 30_000]
    texts = odd + [" ".join(r.choice(["alpha", "Beta,", "beta", "gamma.", "(delta)", "a/b", f"t{r.randrange(30)}"]) for _ in range(r.randrange(60))) for _ in range(120)]
    rows = [(text, r.choice(["en", "fr", None]), r.choice(["one", "one", "one", "two", "Zwei", None])) for text in texts]
    return rows + rows[:20] + [("only here", "xx", "one"), (None, "xx", "two"), ("", "yy", "one")]


def test_audit_equals_dense_version(spark):
    rows = rows_for_test()
    docs = spark.createDataFrame([(None, *row, "clash", 1) for row in rows], SCHEMA).repartition(5)
    for options in ({}, {"least_docs": 1, "top": 4}):
        got = audit_sources(docs, **options).collect()
        assert len(got) == len(set(got))
        assert set(map(tuple, got)) == dense(rows, **options)


def test_large_shares_are_exact(spark):
    rows = [("a " * 50_000, "en", "one"), ("a b", "en", "two"), ("a b", "en", "two"), ("b", "en", "two")]
    docs = spark.createDataFrame([(i, *row, None, None) for i, row in enumerate(rows)], SCHEMA)
    assert set(map(tuple, audit_sources(docs).collect())) == dense(rows)


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
