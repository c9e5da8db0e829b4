"""The pipeline's stages on small made-up documents, with columns named like the operators' own."""

from __future__ import annotations

import corpus_pipeline
from quarry.runtime import materialize


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    def story(topic: str) -> str:
        return " ".join(f"The {topic}{i} came{i * 7 % 31} near {topic}town{i}." for i in range(40))

    passage = "a benchmark passage with enough words to be found in any of the documents"
    rows = [(1, story("boat")), (2, story("boat") + " Again."), (3, story("train") + f" {passage}."), (4, "1234 5678"), (5, None), (6, "Home | News | " * 10),
            (7, story("horse")), (7, story("horse")), (None, story("cloud"))]
    docs = spark.createDataFrame([(i, t, "en", "x", "y", 1.0) for i, t in rows], "doc_id long, text string, lang string, row string, kept string, score double")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    columns, left = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)), spark, "test-stage")
        left.append(sorted((r["doc_id"] or 0) for r in docs.select("doc_id").collect()))
        assert docs.columns == columns or name == "packing"
    assert left[:4] == [[0, 1, 2, 3, 6, 7, 7], [0, 1, 2, 3, 7, 7], [0, 1, 3, 7], [0, 1, 7]]
    assert sorted(set(left[4])) == [0, 1, 7]
