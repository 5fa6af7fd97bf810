"""Hard negatives on small made-up vectors, against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from stratiform.llm import negatives

ROWS = "vec_id long, embedding array<double>, label int, score string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (200, 65, 131), (5, 300, 900)])
def test_product_equals_plain_multiplication(shape):
    draw = np.random.default_rng(1)
    a, b = draw.integers(-2**20, 2**20, shape[:2]), draw.integers(-2**20, 2**20, shape[1:])
    assert (negatives.product(a, b) == a @ b).all()


def expected(rows: list[tuple], step: int) -> list[tuple]:
    rows = sorted({(i, tuple(np.floor(256 * np.array(v)).astype(int).tolist()), label) for i, v, label, _ in rows
                   if i is not None and v and label is not None and None not in v and np.isfinite(v).all()})
    out = []
    for a, v, label in rows:
        if a % step:
            continue
        scored = sorted((-int(np.dot(v, w)), i, other) for i, w, other in rows if len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != a][:5]:
            window = [(n, i) for n, i, other in scored if other != label and 80 * -p <= 100 * -n <= 100 * -p]
            out += [(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(window[:5], 1)]
    return sorted(out)


def test_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_NUMBERS", 1)
    monkeypatch.setattr(negatives, "CANDIDATE_TILE", 64)
    draw = np.random.default_rng(2)
    centre = draw.normal(size=(12, 8))
    rows = [(i, [float(x) for x in np.round(centre[i % 12] + draw.normal(size=8) * 0.3, 1)], int(draw.integers(0, 4)), "x") for i in range(300)]
    rows += [(400 + i, rows[0][1], i % 4, None) for i in range(40)]  # many equal scores
    odd = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0], [0.0] * 8]
    rows += [(500 + 10 * i, v, 1, None) for i, v in enumerate(odd)] + [(10_000, rows[3][1], None, "x"), (None, rows[3][1], 1, "x"), rows[0], rows[10]]
    df = spark.createDataFrame(rows, ROWS)
    got = negatives.hard_negatives(df, df.where("vec_id % 10 = 0"))
    want = expected(rows, 10)
    assert len(want) > 100 and sorted(tuple(r) for r in got.collect()) == want
    assert negatives.hard_negatives(df.limit(0), df.limit(0)).count() == 0
