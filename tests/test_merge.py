"""Generic keyed upsert and change capture: properties over small generated tables (made up for the test)."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from clinicframe.operators.merge import change_capture, duplicate_keys, upsert

rows = st.dictionaries(st.integers(0, 30), st.one_of(st.none(), st.text("ab", max_size=2)), max_size=12)


@settings(max_examples=8, deadline=None)
@given(target=rows, source=rows)
def test_upsert_properties(spark, target, source):
    schema = "k int, v string"
    t = spark.createDataFrame(list(target.items()), schema)
    s = spark.createDataFrame(list(source.items()), schema)
    merged = {r.k: r.v for r in upsert(t, s, ["k"]).collect()}
    assert merged == {**target, **source}
    again = {r.k: r.v for r in upsert(upsert(t, s, ["k"]), s, ["k"]).collect()}
    assert again == merged
    actions = {r.k: r.action for r in change_capture(t, s, ["k"]).collect()}
    assert sum(a == "INSERT" for a in actions.values()) + sum(a == "UPDATE" for a in actions.values()) == len(source)
    assert all((a == "UPDATE") == (k in target) for k, a in actions.items())


def test_duplicate_keys(spark):
    s = spark.createDataFrame([(1, "a"), (1, "b"), (2, None)], "k int, v string")
    assert [(r.k, r.n_rows) for r in duplicate_keys(s, ["k"]).collect()] == [(1, 2)]
