"""Every stage of the corpus pipeline on odd rows and clashing column names, and a whole run on made-up documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ["copies", "score", "predicted", "n_removed", "n_lines", "kept", "component_id", "taken", "target"]


def prose(seed, n=60):
    r = random.Random(seed)
    return " ".join(r.choice(["river", "stone", "walks", "under", "the", "green"]) + r.choice("abcdefghij") for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    """Tables of made-up documents: prose, copies of it, junk, and labels for most of them."""
    path = str(tmp_path_factory.mktemp("tables"))
    texts = [prose(i % 80) if i % 5 else prose(i).upper().replace(" ", " ### ") for i in range(200)]
    rows = [(i, text, "ab"[i % 3 == 0]) for i, text in enumerate(texts)]
    documents(rows).write.parquet(f"{path}/documents.parquet")
    known = [(i, int(i % 5 > 0), 0) for i in range(0, 200, 2)]
    spark.createDataFrame(known, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_of_any_name(spark, documents, odd_rows, folder, name, stage):
    docs = documents(odd_rows).drop(*CLASHING).withColumns({x: F.concat(F.lit(f"{x} "), "doc_id") for x in CLASHING})
    got = stage(spark, docs, folder)
    assert got.columns == docs.columns
    for row in got.collect():
        assert all(row[x] == (None if row.doc_id is None else f"{x} {row.doc_id}") for x in CLASHING)
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_run_packs_one_of_each_good_text(spark, folder):
    packed = {x.doc_id for x in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    texts = {x.doc_id: x.text for x in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert packed and not any("###" in texts[i] for i in packed)
    assert len({texts[i] for i in packed}) == len(packed)
