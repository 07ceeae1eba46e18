"""The stages that keep whole documents, on tables with awkward columns and labels."""

import pytest
from pyspark.sql import functions as F

from bailwatch.llm import exact_dedup, language_id, mixing, ngram_join

STAGES = [language_id.keep_identified, exact_dedup.drop_duplicates, ngram_join.keep_first_of_each, mixing.mix_documents]
NAMES = ["_row", "_dropped", "a.b", "row", "key", "dropped", "size", "copies", "doc_id.x", "lang_pred", "gone_id"]


@pytest.mark.parametrize("stage", STAGES)
def test_columns_of_any_name_stay(spark, stage):
    rows = [(i, f"plain words number {i} of a text that is no copy", "en", "web", *range(len(NAMES))) for i in range(12)]
    table = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *NAMES])
    kept = stage(table)
    assert kept.columns == table.columns
    assert set(map(tuple, kept.collect())) == set(rows)
    assert stage(table.where(F.lit(False))).count() == 0


@pytest.mark.parametrize("labelled", ["none", "held out"])
def test_missing_labels_cost_no_text(documents, labelled):
    rows = documents([(i, f"some words {i}", None, "en") for i in range(30)] + [(99, "123 ...", None, None)])
    known = language_id.held_out() if labelled == "held out" else F.lit(False)
    kept = language_id.keep_identified(rows.withColumn("lang", F.when(known, F.col("lang"))))
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(30))
