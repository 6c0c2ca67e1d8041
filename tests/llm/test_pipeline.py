"""The whole corpus pipeline on a few made-up documents, with nulls, repeats and an extra column."""

from __future__ import annotations

import tempfile

import corpus_pipeline


def test_documents_pass_all_stages(spark, prose):
    item = prose(70, 40)
    texts = {i: prose(i, 60) if i % 4 else "!! ".join(prose(i, 60).split()) for i in range(400)}
    texts[401], texts[402] = f"{prose(801, 50)} {item}", texts[1]
    texts[403] = f"{prose(803, 50)} mail jo.doe@example.org today"
    rows = [(i, t, "en", "ab"[i % 2], len(t), "x") for i, t in texts.items()] + [(404, None, None, None, None, None), (405, "", "en", "a", 0, "x")]
    root = tempfile.mkdtemp(prefix="vaultline-test-", dir="/tmp")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, label string").write.parquet(
        f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(
        f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    out = {r["doc_id"]: r for r in corpus_pipeline.run(spark, root).collect()}
    good = {i for i in range(400) if i % 4}
    assert len(good & set(out)) > 0.95 * len(good) and len(set(range(0, 400, 4)) & set(out)) < 5
    assert 401 not in out and 402 not in out        # a benchmark item, and a copy of document 1
    assert "jo.doe" not in out[403]["text"] and out[403]["label"] == "x"
