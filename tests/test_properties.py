"""Property tests: results do not depend on row order or partitioning."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from spindle.operators.relational import keep_max_with_ties, number_rows

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

small_text = st.sampled_from(["a", "b", "c", None])


@SETTINGS
@given(rows=st.lists(st.tuples(small_text, st.integers(0, 3)), min_size=0, max_size=40),
       parts=st.integers(1, 5))
def test_number_rows_is_dense_and_keeps_rows(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, v int").repartition(parts)
    out = number_rows(df, "id").collect()
    assert sorted(r.id for r in out) == list(range(1, len(rows) + 1))
    assert Counter((r.k, r.v) for r in out) == Counter(rows)


def test_number_rows_shuffles_no_rows(spark):
    numbered = number_rows(spark.range(1000, numPartitions=4), "n")
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning(id" not in plan and "hashpartitioning(id" not in plan


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["g1", "g2"]),
                               st.one_of(st.none(), st.integers(-3, 3))), max_size=30),
       parts=st.integers(1, 4))
def test_max_with_ties_matches_definition(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, v int").repartition(parts)
    got = Counter(tuple(r) for r in keep_max_with_ties(df, "v", ["g"]).collect())
    expected = Counter()
    for g in {g for g, _ in rows}:
        vals = [v for gg, v in rows if gg == g]
        known = [v for v in vals if v is not None]
        for v in vals:
            if not known or (v is not None and v >= max(known)):
                expected[(g, v)] += 1
    assert got == expected


durations = st.sampled_from(["1:00", "2:30", None, "0:45"])


@SETTINGS
@given(left=st.lists(st.tuples(st.sampled_from(["hot", "cold", None]), st.integers(0, 5)),
                     max_size=40),
       right=st.lists(st.tuples(st.sampled_from(["hot", "cold", "none", None]), st.integers(0, 3)),
                      max_size=12),
       pairs=st.integers(1, 30))
def test_product_join_equals_plain_join(spark, left, right, pairs):
    from spindle.operators.relational import product_join
    big = spark.createDataFrame(left, "k string, a int")
    small = spark.createDataFrame(right, "k string, b int")
    got = Counter(tuple(r) for r in product_join(big, small, ["k"], pairs)
                  .select("k", "a", "b").collect())
    expected = Counter((k, a, b) for k, a in left for k2, b in right if k is not None and k == k2)
    assert got == expected
