"""Corpus jobs over a folder of tables: each applies one operator to a whole table and returns a digest of its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.llm import bpe, embeddings, fm_index, language, mixing, ngrams, quality, repeats, search, suffixes, token_files, warc
from stratiform.session import new_workspace_path
from stratiform.sources.tables import source_table

GOOD_SCORE = 0.7


def _remainder(key: str, divisor: int):
    """A fixed split of rows by key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % divisor, F.lit(-1))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from labelled ones outside the held-out quarter."""
    docs, labels = source_table(spark, folder, "documents"), source_table(spark, folder, "labels")
    model = quality.train(docs, labels.where(_remainder("doc_id", 4) != 2))
    scored = quality.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (_remainder("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = bpe.decode(bpe.encode(source_table(spark, folder, "documents").select("doc_id", "text"), path)
                       .select("doc_id", "ids"), path)
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to sequence files and report what is read back for each document."""
    path, place = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), new_workspace_path(spark, "sequences")
    files = token_files.write_sequences(source_table(spark, folder, "documents"), place, path)
    back = token_files.read_documents(files, place)
    return back.select(F.col("key").alias("doc_id"), "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                       F.crc32("tokens").alias("ids_crc32"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and report what is read back."""
    back = warc.archive_round_trip(source_table(spark, folder, "pages"))
    return back.select(F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes; better documents, by the quality classifier, join earlier."""
    docs = source_table(spark, folder, "documents").select("doc_id", "source", "text")
    scored = quality.score(docs, quality.train(docs, source_table(spark, folder, "labels")), name="quality")
    mixed = mixing.mix_sources(mixing.measured_table(scored, weight="quality"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from labelled ones outside the held-out fifth."""
    docs = source_table(spark, folder, "documents")
    filters = language.learn_filters(docs.where(_remainder("doc_id", 5) != 0))
    found = language.identify(docs.select("doc_id", "text"), filters)
    return found.select("doc_id", (_remainder("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words that stand elsewhere too."""
    left = fm_index.remove_repeated_words(source_table(spark, folder, "documents"))
    return left.select("row.doc_id", F.col("size").alias("n_words"), repeats.removed_count().alias("n_removed"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that stand elsewhere too."""
    left = suffixes.remove_repeated_bytes(source_table(spark, folder, "documents"))
    return left.select("row.doc_id", F.col("size").alias("n_bytes"), repeats.removed_count().alias("n_removed"),
                       (F.size("removed") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors: links at cosine 0.95 or more, and the vector that stands for each component."""
    return embeddings.near_duplicates(source_table(spark, folder, "embeddings"))


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate documents: links at a similarity of 0.8 or more on five-word n-grams, and who stands for each component."""
    return ngrams.similar_documents(source_table(spark, folder, "documents")).drop("digest")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    vectors = source_table(spark, folder, "embeddings")
    return search.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))
