"""The pipeline's filtering stages on rows with nulls, repeated ids and columns named like the stages' own."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, component_id string, similarity double"


def test_filtering_stages_keep_clean_rows(spark, tmp_path):
    """Texts and the address are made up for the test."""
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(n))
    clean, copied, item, other = prose(80), prose(80), prose(30), prose(60)
    texts = [(1, clean), (1, other), (None, copied), (2, copied), (3, f"{prose(40)} {item} {prose(40)}"),
             (4, None), (5, "write to jo.doe@example.org now")]
    rows = [(i, text, None, "site" if i else None, len(text or ""), 7, "x", 0.5) for i, text in texts]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(9, item), (9, None), (None, "")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = lambda stage: stage(spark, docs, str(tmp_path))

    single = kept(corpus_pipeline.drop_near_duplicates)
    assert single.columns == docs.columns
    assert sorted(r.text or "" for r in single.collect()) == sorted({text or "" for _, text in texts})

    unleaked = kept(corpus_pipeline.drop_benchmark_leaks)
    assert unleaked.columns == docs.columns
    assert sorted(r.text or "" for r in unleaked.collect()) == sorted(text or "" for i, text in texts if i != 3)

    redacted = kept(corpus_pipeline.redact_personal_data)
    assert redacted.columns == docs.columns
    expected = [(text or "").replace("jo.doe@example.org", "[EMAIL]") for _, text in texts]
    assert sorted((r.text, r.n_chars) for r in redacted.collect()) == sorted((t, len(t)) for t in expected)
