"""Random sequences of appends, truncations and compactions: every version reads back as a Python model says."""

from __future__ import annotations

import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stratiform import schemas
from stratiform.sinks.workspace import LOADS, Workspace
from tests.conftest import bag, d

ops = st.lists(st.one_of(st.tuples(st.just("append"), st.integers(min_value=0, max_value=3)),
                         st.tuples(st.just("truncate"), st.just(0)),
                         st.tuples(st.just("compact"), st.just(0))), min_size=1, max_size=5)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(steps=ops)
def test_versions_follow_the_model(spark, tmp_path_factory, steps):
    ws = Workspace(spark, str(tmp_path_factory.mktemp("ws") / uuid.uuid4().hex))
    ws.create("t", schemas.SALARIES, LOADS)
    versions, current, next_key = [[]], [], 0
    for op, n in steps:
        if op == "append":
            rows = [(next_key + i, 100, d(2000), d(9999)) for i in range(n)]
            next_key += n
            ws.commit([ws.stage_append("t", spark.createDataFrame(rows, schemas.SALARIES), key="emp_no")])
            current = current + rows
        elif op == "truncate":
            ws.commit([ws.stage_truncate("t")])
            current = []
        else:
            ws.commit([ws.stage_compact("t")])
        versions.append(list(current))
    fresh = Workspace(spark, ws.root)
    assert fresh.table("t").version == len(versions) - 1
    for v, rows in enumerate(versions):
        assert bag(fresh.read("t", v).collect()) == bag(rows)
