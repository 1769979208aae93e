"""Properties of the keyed upsert, checked on generated small tables."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dockwatch.operators.merge import merge_by_key

keys = st.integers(min_value=0, max_value=5)
rows_of = st.lists(st.tuples(keys, st.integers(min_value=0, max_value=9)), max_size=8)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=rows_of, updates=rows_of)
def test_upsert_keeps_every_key_and_replaces_matched_rows(spark, target, updates):
    schema = "k int, v int"
    merged = merge_by_key(spark.createDataFrame(target, schema), spark.createDataFrame(updates, schema), ["k"])
    got = sorted(tuple(r) for r in merged.collect())
    update_keys = {k for k, _ in updates}
    expected = sorted([r for r in target if r[0] not in update_keys] + list(updates))
    assert got == expected
    assert {k for k, _ in got} == {k for k, _ in target} | update_keys
