"""Ranking operators against a brute-force ordering of random tables."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crashlens.operators.ranking import number_rows, rank_order, top_n, top_per_group

KEYS = st.one_of(st.none(), st.text(alphabet="abcAB é", min_size=0, max_size=3))
METRICS = st.one_of(st.none(), st.integers(min_value=0, max_value=4))
TABLES = st.dictionaries(KEYS, METRICS, max_size=25)


def _brute_order(rows):
    # Metric descending with NULL last, then key ascending by code point,
    # NULL last.
    return sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0),
                                       r[0] is None, r[0] or ""))


@settings(max_examples=12, deadline=None, derandomize=True,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(table=TABLES, n=st.integers(min_value=1, max_value=8))
def test_top_n_and_number_rows_match_brute_force(spark, table, n):
    rows = list(table.items())
    df = spark.createDataFrame(rows, "k string, m long").repartition(3)
    want = [(k, m, i + 1) for i, (k, m) in enumerate(_brute_order(rows))]
    got_top = [tuple(r) for r in top_n(df, "m", "k", n).collect()]
    assert got_top == want[:n]
    got_all = sorted((tuple(r) for r in number_rows(df, rank_order("m", "k"))
                      .select("k", "m", "rank").collect()), key=lambda r: r[2])
    assert got_all == want


@settings(max_examples=8, deadline=None, derandomize=True,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(groups=st.dictionaries(st.sampled_from(["g1", "g2", None]), TABLES,
                              max_size=3),
       n=st.integers(min_value=1, max_value=3))
def test_top_per_group_matches_brute_force(spark, groups, n):
    rows = [(g, k, m) for g, table in groups.items() for k, m in table.items()]
    df = spark.createDataFrame(rows, "g string, k string, m long")
    want = set()
    for g, table in groups.items():
        for i, (k, m) in enumerate(_brute_order(list(table.items()))[:n]):
            want.add((g, k, m, i + 1))
    got = {tuple(r) for r in top_per_group(df, "g", "m", "k", n)
           .select("g", "k", "m", "rank").collect()}
    assert got == want
