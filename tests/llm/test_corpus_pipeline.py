"""The corpus pipeline on a folder of documents built here."""

from __future__ import annotations

import random

import corpus_pipeline

from tests.llm.test_text_operators import DOCS, made_up_key, sentence


def test_rows_without_an_id_or_with_a_shared_one_are_judged_by_themselves(spark, tmp_path):
    rng = random.Random(14)
    item, twice, clean = sentence(rng, 30), sentence(rng, 50), sentence(rng, 50)
    keys = [made_up_key(rng) for _ in range(30)]
    rows = [(None, f"{sentence(rng, 20)} {item}"), (7, item), (7, clean), (8, twice), (8, twice), (None, twice)]
    rows += [(None, f'{sentence(rng, 20)} password: "{key}"') for key in keys]
    rows += [(None, f"{sentence(rng, 20)} commit {made_up_key(rng)}") for _ in range(30)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], DOCS)
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated, corpus_pipeline.hide_secrets):
        docs = stage(spark, docs, str(tmp_path))
    left = docs.collect()
    assert docs.columns == [field.split()[0] for field in DOCS.split(", ")]
    assert sorted((r.doc_id, r.text) for r in left if r.doc_id) == [(7, clean), (8, twice)]
    assert len(left) == 62 and not any(key in r.text for r in left for key in keys)


def test_few_labels_drop_no_documents(spark, tmp_path):
    rng = random.Random(18)
    docs = spark.createDataFrame([(i, sentence(rng, 20), "en", "s", 1) for i in range(12)], DOCS)
    for labels in ([], [(0, 1)], [(0, 1), (1, 0)], [(i, 1) for i in range(12)], [(i, i % 2) for i in range(6)]):
        folder = f"{tmp_path}/{len(labels)}"
        spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
        assert corpus_pipeline.drop_toxic(spark, docs, folder).count() == 12


def test_columns_with_names_used_inside_and_tables_without_rows(spark, tmp_path):
    rng = random.Random(19)
    texts = [sentence(rng, 30) for _ in range(20)]
    docs = spark.createDataFrame([(i % 19, t, "en", "s", 1) for i, t in enumerate(texts)], DOCS)
    for name in ("given_id", "given_id_", "given", "secrets", "first", "component_id"):
        docs = docs.selectExpr("*", f"'clash' AS {name}")
    spark.createDataFrame([(i, i % 2) for i in range(19)], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, sentence(rng, 30))], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for given, n in ((docs, 20), (docs.limit(0), 0)):
        for _, stage in corpus_pipeline.STAGES[1:4]:
            out = stage(spark, given, str(tmp_path))
            assert out.columns == docs.columns and out.count() == n
        assert corpus_pipeline.encode(spark, given, str(tmp_path)).count() == 2 * n
