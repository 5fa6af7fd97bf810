"""Turn raw documents into training tokens: filter, de-duplicate, cut repeated passages, mix sources, encode.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written and read again before the next one.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.llm import bpe, fm_index, mixing, ngrams, quality
from stratiform.llm.queries import GOOD_SCORE
from stratiform.llm.text import unused
from stratiform.session import new_workspace_path
from stratiform.sources.tables import source_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from ``labels`` in ``folder``.

    When no label belongs to a document, nothing can be judged and all documents stay.
    """
    model = quality.train(docs, source_table(spark, folder, "labels"))
    if not model.learned:
        warnings.warn("No label belongs to a document: the quality filter keeps all documents.", stacklevel=2)
        return docs
    name = unused(docs.columns, "_quality")
    return quality.score(docs, model, name=name).where(F.col(name) >= GOOD_SCORE).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, repeated rows included; NULL and empty texts are near to nothing and stay."""
    return ngrams.without_similar(docs)


def fresh_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that stand in several places.

    Documents that repeat nothing keep their text as it is.  Those of which
    nothing is left are dropped.
    """
    left = fm_index.remove_repeated_words(docs, keep=docs.columns)
    text = F.when(F.size("removed") == 0, F.col("row.text")).otherwise(F.col("kept").cast("string"))
    columns = {c: F.col(f"row.`{c}`") for c in docs.columns} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.size("removed") == 0, columns["n_chars"]).otherwise(F.length(text)).cast("long")
    whole = (F.size("removed") == 0) | (F.length("kept") > 0)
    return left.where(whole).select(*[v.alias(c) for c, v in columns.items()])


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; those with a better quality score are taken earlier.

    NULL and empty texts have no words to count, and rows that repeat key and text are taken together.
    """
    name = unused(docs.columns, "_quality")
    scored = quality.score(docs, quality.train(docs, source_table(spark, folder, "labels")), name=name)
    return mixing.mixed_documents(scored, weight=name).select(*docs.columns)


def training_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, repeated rows included; NULL and empty texts have none."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = bpe.encode(docs.select("doc_id", "source", "text"), path)
    return coded.select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("repeated_passages", fresh_text),
    ("source_mix", mixed_sources),
    ("tokens", training_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    docs, work = source_table(spark, folder, "documents"), new_workspace_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
