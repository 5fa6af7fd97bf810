"""Group words with their spelling variants: find all words at one edit, and the form that each of them leads to.

The distinct words form a trie, kept as a table of edges.  A frontier of states
goes down the trie level by level in joins with that table.  A state is a word and
how it reads after its edits so far (none or one); it lives on only while some
word begins like that.  States that reach the end of a word with one edit are
neighbours.  Each pair is found from one side only: the longer word by a deletion,
the smaller of two equally long ones by a replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratiform.llm.text import mix, run_hashes, utf8
from stratiform.session import new_workspace_path

END = "\0"
# Words of this length or more meet by hashes of what surrounds an edit, so that the number of levels stays bounded.
LONG = 64
LETTERS = "A-Za-zÀ-ÿ"
STATE = "word string, spelt string, depth int, kind string"


def letter_runs(text: str, letters: str = LETTERS) -> Column:
    """The maximal runs of ``letters`` in a text as an array (NULL: none)."""
    return F.regexp_extract_all(F.col(text), F.lit(f"[{letters}]+"), F.lit(0))


def _bit(letter: Column) -> Column:
    """A set of one letter as bits; different letters may share a bit."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(letter) % 64)


def _edges(words: DataFrame) -> DataFrame:
    """``depth, node, letter, below, follow``: the trie's edges, with the number of words below and the letters that follow."""
    places = words.select("spelt", F.explode(F.sequence(F.lit(0), F.length("spelt") - 1)).alias("depth"))
    return (places.groupBy("depth", F.expr("left(spelt, depth)").alias("node"), F.expr("substring(spelt, depth + 1, 1)").alias("letter"))
            .agg(F.count(F.lit(1)).alias("below"), F.bit_or(_bit(F.expr("substring(spelt, depth + 2, 1)"))).alias("follow")))


def _descend(states: DataFrame, edges: DataFrame, depth: int) -> DataFrame:
    """The states one level further down; those that have read their last letter are ``found``."""
    node, own, after = F.left("spelt", F.lit(depth)), F.substring("spelt", depth + 1, 1), F.substring("spelt", depth + 2, 1)
    rest = F.substring("spelt", depth + 2, LONG + 1)
    exact, edited = (states.where(F.col("kind") == k).select("word", "spelt") for k in ("exact", "edited"))
    exact = exact.where(own != END)
    leads_on = F.col("follow").bitwiseAND(_bit(after)) != 0
    # Deleting either of two equal neighbours gives the same word, so only the last of them goes.
    edited = edited.unionByName(exact.where(own != after).select("word", F.concat(node, rest).alias("spelt")))
    last = F.length("spelt") == depth + 1
    read = (edited.withColumns({"node": node, "letter": own}).join(edges, ["node", "letter"]).where(last | leads_on)
            .select("word", "spelt", F.when(last, "found").otherwise("edited").alias("kind")))
    same = F.col("letter") == own
    branched = (exact.withColumn("node", node).join(edges, "node")
                .where((same & (F.col("below") > 1)) | ((F.col("letter") > own) & leads_on))
                .select("word", F.concat("node", "letter", rest).alias("spelt"), F.when(same, "exact").otherwise("edited").alias("kind")))
    return read.unionByName(branched)


def _near_long_words(words: DataFrame) -> DataFrame:
    """``word, other`` among long words: equal hashes of all that stands before and after one letter, or a gap."""
    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word in batch.column("word"):
                data, _ = utf8(pa.array([word.as_py()]))
                cuts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
                before = run_hashes(data, np.zeros(len(cuts), np.int64), cuts)
                behind = run_hashes(data, cuts, np.full(len(cuts), len(data)))
                around = mix(np.concatenate([before[:-1] * np.uint64(3) + behind[1:], before * np.uint64(3) + behind])).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(around), before[-1]).view(np.int64)), pa.array(around),
                                                  pa.array(np.arange(len(around)) >= len(cuts) - 1)], ["id", "around", "gap"])

    places = words.select("word").mapInArrow(surroundings, "id long, around long, gap boolean")
    names = words.select("word").mapInArrow(_named, "id long, word string")
    a, b = places.where("not gap").alias("a"), places.alias("b")
    pairs = a.join(b, F.expr("a.around = b.around and a.id <> b.id and (b.gap or a.id < b.id)")).selectExpr("a.id", "b.id as other_id").distinct()
    return (pairs.join(names, "id").join(names.selectExpr("id as other_id", "word as other"), "other_id").select("word", "other"))


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch.column("word"))
        yield pa.RecordBatch.from_arrays([pa.array(run_hashes(data, offsets[:-1], offsets[1:]).view(np.int64)), batch.column("word")], ["id", "word"])


def near_words(words: DataFrame) -> DataFrame:
    """``word, other``: all pairs of distinct words that differ by one inserted, deleted or replaced code point, both ways round.

    ``words`` has a column ``word`` without NULLs and repeats.  Every level of the search is
    written to the shared folder, and the search ends with the longest beginning that two words share.
    """
    spark, folder = words.sparkSession, new_workspace_path(words.sparkSession, "variants")
    short = words.where(F.length("word") <= LONG).select("word", F.concat("word", F.lit(END)).alias("spelt"))
    _edges(short).write.partitionBy("depth").parquet(f"{folder}/edges")
    edges = spark.read.schema("node string, letter string, below long, follow long, depth int").parquet(f"{folder}/edges")
    states = short.withColumn("kind", F.lit("exact"))
    for depth in range(LONG + 1):
        (_descend(states, edges.where(F.col("depth") == depth).drop("depth"), depth)
         .write.partitionBy("kind").parquet(f"{folder}/levels/depth={depth}"))
        levels = spark.read.schema(STATE).parquet(f"{folder}/levels")
        states = levels.where((F.col("depth") == depth) & (F.col("kind") != "found"))
        if states.isEmpty():
            break
    pairs = levels.where("kind = 'found'").select("word", F.expr("left(spelt, length(spelt) - 1)").alias("other"))
    pairs = pairs.unionByName(_near_long_words(words.where(F.length("word") >= LONG)))
    return pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("word").alias("other"))).distinct()


def spelling_variants(words: DataFrame, least_length: int = 5, least_count: int = 3, dominance: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for the distinct values of ``word`` that are long and frequent enough.

    ``words`` has one row per occurrence; NULLs don't count, and no word may hold the character U+0000.
    A word's ``form`` is its near word with the most occurrences (equal counts: the first in
    code-point order), if that has at least ``dominance`` (2 or more) times its own.  ``root`` is where forms lead
    in the end.  Words without a form are their own root.
    """
    spark, folder = words.sparkSession, new_workspace_path(words.sparkSession, "spelling")
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted.where(F.col("n") >= least_count).write.parquet(f"{folder}/words")
    known = spark.read.schema("word string, n long").parquet(f"{folder}/words")
    others = near_words(known.select("word")).join(known.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    top = others.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("other_n"), "other")).alias("top"))
    leads = -F.col("top.col1") >= dominance * F.col("n")
    (known.join(top, "word", "left").select("word", F.when(leads, F.col("top.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                            F.when(leads, -F.col("top.col1")).alias("form_n")).write.parquet(f"{folder}/forms"))
    forms = spark.read.parquet(f"{folder}/forms")
    roots, turn = forms.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        # Every round doubles the number of forms that a root looks ahead.
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).write.parquet(f"{folder}/roots={turn}")
        moved = spark.read.schema("word string, root string, moved boolean").parquet(f"{folder}/roots={turn}")
        roots, turn = moved.drop("moved"), turn + 1
        if moved.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
