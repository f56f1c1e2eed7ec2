"""The corpus pipeline on tables that leave some stages nothing to do."""

from __future__ import annotations

import pytest


@pytest.mark.parametrize("texts", [[], ["too short", None, ""]])
def test_nothing_left(spark, tmp_path, texts):
    pipeline = pytest.importorskip("corpus_pipeline")
    rows = [(i, text, "en", "a", 1) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
