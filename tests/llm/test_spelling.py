"""Spelling variants of made-up words, against a plain comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

from stratiform.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def expected(words: list) -> set[tuple]:
    known = {w: n for w, n in Counter(w for w in words if w).items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in known if one_edit(w, v)] for w in known}
    form = {w: min(v, key=lambda x: (-known[x], x)) for w, v in near.items() if v}
    form = {w: f for w, f in form.items() if known[f] >= 2 * known[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}


def test_variants_match_all_pairs(spark):
    draw = random.Random(3)
    words = ["".join(draw.choices("abé", k=draw.randint(4, 8))) for _ in range(3000)]
    words += ["colour"] * 50 + ["color"] * 20 + ["colr"] * 9 + ["colou"] * 6 + ["coluor"] * 3 + ["aaaaaa"] * 3 + ["aaaaaaa"] * 6
    long = "".join(draw.choices("ACGTé", k=3000))
    for text, n in ((long, 9), (long[:1500] + long[1501:], 4), (long[:70] + "N" + long[71:], 3), (long[:63], 12), (long[:64], 6), (long[:65], 3), (long[1:65], 3)):
        words += [text] * n
    words += [None, "", "a", "𝄞lef𝄞", "𝄞lef𝄞", "𝄞lef𝄞", "𝄞lef", "𝄞lef", "𝄞lef", "clef𝄞", "clef𝄞", "clef𝄞"]
    got = spelling.spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int"))
    want = expected(words)
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)
    assert sum(r[1] is not None for r in want) > 20
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_runs_of_letters(spark):
    rows = spark.createDataFrame([("Été, don't x2y",), ("",), (None,)], "text string")
    assert [r[0] for r in rows.select(spelling.letter_runs("text")).collect()] == [["Été", "don", "t", "x", "y"], [], None]
