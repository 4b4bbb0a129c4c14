"""Insert-if-absent and dense ids on small generated inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfwise.operators.merge import assign_surrogate_keys, insert_if_absent

rows = st.lists(st.tuples(st.integers(0, 40), st.sampled_from(["a", "b", "c", None])), max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, start=st.integers(0, 1000), buckets=st.integers(1, 6), parts=st.integers(1, 5))
def test_ids_are_dense_and_follow_the_order(spark, data, start, buckets, parts):
    df = spark.createDataFrame([(i, pos, tag) for i, (pos, tag) in enumerate(data)], "seq int, pos int, tag string").repartition(parts)
    got = sorted((r.pos, r.seq, r.id) for r in assign_surrogate_keys(df, "id", ["pos", "seq"], start, buckets=buckets).collect())
    assert [r[2] for r in got] == list(range(start + 1, start + 1 + len(data)))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored=st.lists(st.sampled_from("abcdef"), max_size=6), batch=st.lists(st.tuples(st.sampled_from("abcdefgh"), st.integers(0, 9)), max_size=12))
def test_stored_rows_win_then_earliest_batch_row(spark, stored, batch):
    s = spark.createDataFrame([(k, "stored") for k in stored], "k string, v string")
    b = spark.createDataFrame([(k, f"b{i}", i) for i, (k, _) in enumerate(batch)], "k string, v string, pos int")
    added, merged = insert_if_absent(s, b, ["k"], ["pos"])
    want = {}
    for i, (k, _) in enumerate(batch):
        if k not in stored and k not in want:
            want[k] = f"b{i}"
    assert {r.k: r.v for r in added.collect()} == want
    assert merged.count() == len(stored) + len(want)
    again, _ = insert_if_absent(merged, b, ["k"], ["pos"])
    assert again.count() == 0
