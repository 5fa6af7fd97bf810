"""Random small targets and sources: the merge equals a plain-Python model of the upsert rule."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stratiform import schemas
from stratiform.operators.merge import AmbiguousMergeError, ambiguity_as_error, merge_all
from tests.conftest import bag

# Made-up customer rows: a few keys (NULL included) so matches, repeats and NULL keys all occur.
keys = st.sampled_from([None, 1, 2, 3, 4])
rows = st.lists(st.tuples(keys, st.sampled_from(["a", "b", None]), st.sampled_from(["X", "Y"])), max_size=6)


def model(target, source):
    """The upsert rule on Python lists; None when some target row matches several source rows."""
    by_key = {}
    for r in source:
        if r[0] is not None:
            by_key.setdefault(r[0], []).append(r)
    out = []
    for r in target:
        hits = by_key.get(r[0], []) if r[0] is not None else []
        if len(hits) > 1:
            return None
        out.append(hits[0] if hits else r)
    target_keys = {r[0] for r in target if r[0] is not None}
    out.extend(r for r in source if r[0] is None or r[0] not in target_keys)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=rows, source=rows)
def test_merge_matches_the_model(spark, target, source):
    t = spark.createDataFrame(target, schemas.CUSTOMERS)
    s = spark.createDataFrame(source, schemas.CUSTOMERS)
    expected = model(target, source)
    if expected is None:
        with pytest.raises(AmbiguousMergeError):
            with ambiguity_as_error():
                merge_all(t, s, ["customer_id"]).collect()
    else:
        assert bag(merge_all(t, s, ["customer_id"]).collect()) == bag(expected)
