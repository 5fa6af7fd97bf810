"""Stages of the corpus pipeline on small made-up tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.conftest import write_tables


@pytest.mark.parametrize("labels", [[], [(99, 1)]])
def test_documents_stay_when_no_label_fits(spark, tmp_path, labels):
    folder = write_tables(spark, tmp_path, {"labels": (labels, "doc_id long, quality int")})
    docs = spark.createDataFrame([(1, "one text"), (2, "another text")], "doc_id long, text string")
    with pytest.warns(UserWarning, match="No label"):
        assert corpus_pipeline.good_documents(spark, docs, folder).count() == 2
