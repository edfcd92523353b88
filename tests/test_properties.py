"""Laws that hold for any input, checked on generated tables."""

from collections import Counter
from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forgelens.operators import contributors as C
from forgelens.operators import pulls as P
from forgelens.sources.tables import SCHEMAS

BASE = datetime(2026, 6, 1, tzinfo=timezone.utc)
AS_OF = "2026-12-01"

commit_rows = st.lists(st.tuples(
    st.integers(1, 3), st.sampled_from(["a", "b", "c", "d", "e", "f"]),
    st.sampled_from(["ann", "bob", "cy", "", None]), st.integers(0, 240 * 24)), min_size=1, max_size=40)

pr_rows = st.lists(st.tuples(
    st.integers(1, 3), st.integers(1, 30), st.sampled_from(["open", "closed", "Closed"]), st.booleans(),
    st.integers(0, 200 * 24), st.integers(-5, 500)), min_size=1, max_size=40)


def commits_df(spark, rows):
    data = [(r, sha, who, "", "", BASE + timedelta(hours=h), 1, 1, 2) for r, sha, who, h in rows]
    # rows equal in (repo_id, sha) are copies
    first = {}
    for row in data:
        first.setdefault((row[0], row[1]), row)
    data = [first[(row[0], row[1])] for row in data]
    return spark.createDataFrame(data, SCHEMAS["commits"])


def prs_df(spark, rows):
    uniq = {}
    for r, n, state, merged, h, dh in rows:
        created = BASE + timedelta(hours=h)
        uniq[(r, n)] = (r, n, "t", "ann", state, merged and state != "open", created,
                        created + timedelta(hours=dh) if merged else None, None, 1, 1, 0, 0, [])
    return spark.createDataFrame(list(uniq.values()), SCHEMAS["pull_requests"])


def repos_df(spark, ids):
    return spark.createDataFrame([(i, "o", f"r{i}", f"o/r{i}", None, None, 0, 0, 0, BASE, BASE) for i in ids],
                                 SCHEMAS["repositories"])


@settings(max_examples=8, deadline=None)
@given(rows=pr_rows)
def test_merged_plus_rejected_is_total(spark, rows):
    out = P.pr_merge_rate(repos_df(spark, [1, 2, 3]), prs_df(spark, rows), AS_OF).collect()
    assert all(r.merged + r.rejected == r.total for r in out)


@settings(max_examples=8, deadline=None)
@given(rows=pr_rows)
def test_histogram_counts_sum_to_merged(spark, rows):
    prs = prs_df(spark, rows)
    hist = Counter()
    for r in P.pr_merge_time_histogram(prs, AS_OF).collect():
        hist[r.repo_id] += r.pr_count
    times = Counter(r.repo_id for r in P.pr_merge_times(prs, AS_OF).collect())
    assert hist == times


@settings(max_examples=8, deadline=None)
@given(rows=commit_rows)
def test_cohorts_start_at_100_and_never_exceed(spark, rows):
    out = C.contributor_retention(commits_df(spark, rows)).collect()
    for r in out:
        assert r.active_count <= r.cohort_size
        if r.active_month == r.cohort_month:
            assert r.retention_pct == 100.0


@settings(max_examples=6, deadline=None)
@given(rows=commit_rows)
def test_repartitioning_and_other_repositories_change_nothing(spark, rows):
    commits = commits_df(spark, rows)
    base = sorted(map(tuple, C.top_contributors(commits, AS_OF).collect()))
    assert sorted(map(tuple, C.top_contributors(commits.repartition(5), AS_OF).collect())) == base
    extra = spark.createDataFrame([(9, "z", "zed", "", "", BASE, 1, 1, 2)], SCHEMAS["commits"])
    with_other = C.top_contributors(commits.unionByName(extra), AS_OF).where(F.col("repo_id") != 9)
    assert sorted(map(tuple, with_other.collect())) == base
    bus = C.bus_factor(repos_df(spark, [1, 2, 3]), commits, AS_OF).collect()
    bus_more = C.bus_factor(repos_df(spark, [1, 2, 3, 9]), commits.unionByName(extra), AS_OF) \
        .where(F.col("repo_id") != 9).collect()
    assert sorted(map(tuple, bus)) == sorted(map(tuple, bus_more))
