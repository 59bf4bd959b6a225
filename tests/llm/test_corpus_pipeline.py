import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    """Made-up documents: good ones, a short one, an exact copy, a near copy, null rows."""
    rng = random.Random(13)
    good = [[f"w{rng.randrange(5000)}" for _ in range(1500)] for _ in range(30)]
    near = [*good[0][:700], "changed", *good[0][701:]]
    rows = [(i, " ".join(words), "en", "ab"[i % 2], 1) for i, words in enumerate(good)]
    rows += [(100, "too short", "en", "a", 1), (101, rows[1][1], "en", "b", 1), (102, " ".join(near), "en", "a", 1), (None, None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    all_good = set(range(30))
    assert kept == [all_good | {101, 102}, all_good - {1} | {101, 102}, all_good - {1} | {101}]
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in result} <= kept[-1] and all(r["ids"] for r in result)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
