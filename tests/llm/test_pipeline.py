"""The stages from documents to tokens, on small made-up rows."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.test_operators import SCHEMA, made_up_texts


def test_one_row_stays_of_a_document_loaded_twice(spark):
    first, second = "one two three four five six", "seven eight nine ten eleven twelve"
    rows = [(1, first, "a"), (1, first, "b"), (1, second, "a"), (2, None, "a"), (2, None, "a"), (None, first, "a"), (None, first, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copy string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([rows[0], *rows[2:4], *rows[5:]], key=repr)


def test_other_columns_keep_their_values(spark, tmp_path):
    names = "score", "size", "source_size", "target", "passes"
    rows = [(i, f"a few words {i}", "s", *(f"{c} {i}" for c in names)) for i in range(20)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    # No label belongs to a document, so all texts count as good.
    spark.createDataFrame([(1000, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for stage in (corpus_pipeline.keep_good_texts, corpus_pipeline.mix_by_source):
        assert sorted(map(tuple, stage(spark, docs, str(tmp_path)).collect())) == rows


@pytest.mark.parametrize("rows", [made_up_texts(), []], ids=["odd", "empty"])
def test_stages_take_odd_and_empty_tables(spark, tmp_path, rows):
    spark.createDataFrame([(1000, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    good, single, cut, mixed = (stage for _, stage in corpus_pipeline.STAGES[:-1])
    taken = {stage: stage(spark, docs, str(tmp_path)) for stage in (good, single, cut, mixed)}
    assert all(kept.columns == docs.columns for kept in taken.values())
    got = {stage: [tuple(r) for r in kept.collect()] for stage, kept in taken.items()}
    assert sorted(got[good], key=repr) == sorted(rows, key=repr)
    assert set(got[single]) <= set(rows) and len(got[single]) == len(set(got[single]))
    given = {(r[0], *r[2:]): len(r[1] or "") for r in rows}
    assert all(len(r[1] or "") <= given[r[0], *r[2:]] for r in got[cut])
    assert set(got[mixed]) <= set(rows)
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(tokens) == bool(rows) and all(r.lossless and r.n_tokens == len(r.ids) for r in tokens)


def test_cuts_leave_older_replacement_characters(spark):
    # The second text begins and ends the shared passage within a character of its own.
    shared = "ä" + "0123456789" * 6 + "ö"
    rows = [(1, "x" + shared, None), (2, "a�b ã" + shared[1:-1] + "õ c�", None), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, note string")
    kept = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert kept == {1: rows[0][1], 2: "a�b ã c�", 3: ""}
