"""Distributed ranking against a brute-force rank, with ties and NULLs."""

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from helpers import assert_same_rows, rows_of
from paddock.operators.ranking import rank_rows, running_totals, top_k_with_ties


def brute_rank(rows, group_idx, order):
    """rank = 1 + rows of the same group sorting strictly ahead."""
    def ahead(a, b):
        for idx, desc in order:
            x, y = a[idx], b[idx]
            if x == y:
                continue
            if x is None:
                return not desc
            if y is None:
                return desc
            return x > y if desc else x < y
        return False
    out = []
    for r in rows:
        same = [o for o in rows if group_idx is None or o[group_idx] == r[group_idx]]
        out.append(r + (1 + sum(1 for o in same if ahead(o, r)),))
    return out


values = st.one_of(st.none(), st.integers(min_value=0, max_value=5))
row = st.tuples(st.sampled_from(["a", "b", None]), values, values)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=0, max_size=40))
def test_rank_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g STRING, x INT, y INT")
    got = rank_rows(df, [("x", True), ("y", True)], "rank", partition_by=["g"], slices=3)
    assert_same_rows(rows_of(got), brute_rank(rows, 0, [(1, True), (2, True)]))
    glob = rank_rows(df, [("x", False)], "r", slices=4)
    assert_same_rows(rows_of(glob), brute_rank(rows, None, [(1, False)]))


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([("a", 9), ("b", 9), ("c", 7), ("d", 5)], "n STRING, v INT")
    ranked = rank_rows(df, [("v", True)], "r")
    assert sorted(r["n"] for r in top_k_with_ties(ranked, "r", 1).collect()) == ["a", "b"]
    assert sorted(r["r"] for r in ranked.collect()) == [1, 1, 3, 4]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["a", None]), st.one_of(st.none(), st.integers(0, 9))), max_size=60))
@example([("a", 1)] * 10 + [("a", None)] * 30)
@example([("a", None)] * 30 + [("a", 1)] * 10)
def test_running_totals_match_brute_force(spark, values):
    rows = [(g, i, v) for i, (g, v) in enumerate(values)]
    expected = []
    for g, o, v in rows:
        before = [r[2] for r in rows if r[0] == g and r[1] <= o]
        known = [b for b in before if b is not None]
        expected.append((g, o, v, sum(known) if known else None, len(before)))
    df = spark.createDataFrame(rows, "g STRING, o INT, v INT")
    assert_same_rows(rows_of(running_totals(df, ["g"], ["o"], "v", "total", "n", slices=5)), expected)
