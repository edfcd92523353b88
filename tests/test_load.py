"""Loading: upserts, idempotent appends, stable keys, commit spans and the full ingest."""

from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from forgelens.operators import load as L
from forgelens.operators import normalize as N
from forgelens.operators import sync as SY
from forgelens.sources.tables import SCHEMAS, STORED_TABLES, read_table
from tests.conftest import data_dir


def _hashable(v):
    return tuple(v) if isinstance(v, list) else v


def rows(df):
    return Counter(tuple(_hashable(x) for x in r) for r in df.collect())


@pytest.fixture(scope="module")
def store(spark):
    root = data_dir("odd")
    return {name: read_table(spark, root, name) for name in STORED_TABLES + ("api_pages", "sync_requests")}


def test_upsert_rules(spark):
    stored = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k long, v string, n long")
    batch = spark.createDataFrame([(2, None, 21), (3, "c", None)], "k long, v string, n long")
    out = {r.k: (r.v, r.n) for r in L.upsert(stored, batch, ["k"]).collect()}
    assert out == {1: ("a", 10), 2: (None, 21), 3: ("c", None)}
    empty = spark.createDataFrame([], "k long, v string, n long")
    assert rows(L.upsert(stored, empty, ["k"])) == rows(stored)
    twice = L.upsert(L.upsert(stored, batch, ["k"]), batch, ["k"])
    assert rows(twice) == rows(L.upsert(stored, batch, ["k"]))


def test_last_per_key_takes_last_in_order(spark):
    batch = spark.createDataFrame([(1, "x", 1, 0), (1, "y", 2, 0), (1, "z", 1, 5)], "k long, v string, page int, position int")
    out = L.last_per_key(batch, ["k"], ["page", "position"]).collect()
    assert [(r.k, r.v) for r in out] == [(1, "y")]


def test_append_distinct_is_idempotent_and_null_safe(spark):
    cols = "a long, b string"
    stored = spark.createDataFrame([(1, None), (1, None), (2, "x")], cols)
    batch = spark.createDataFrame([(1, None), (3, None), (3, None)], cols)
    once = L.append_distinct(stored, batch, ["a", "b"])
    assert rows(once) == Counter({(1, None): 2, (2, "x"): 1, (3, None): 1})
    assert rows(L.append_distinct(once, batch, ["a", "b"])) == rows(once)


def test_resolve_keys(store):
    landed = N.normalize_repositories(store["api_pages"])
    keys = L.resolve_keys(store["repositories"], landed)
    got = {r.full_name: (r.repo_id, r.is_new) for r in keys.collect()}
    stored = {r.full_name: r.repo_id for r in store["repositories"].collect()}
    for name, rid in stored.items():
        assert got[name] == (rid, False)
    new_ids = [rid for name, (rid, new) in got.items() if new]
    assert len(new_ids) == len(set(new_ids)) and not set(new_ids) & set(stored.values())
    again = {r.full_name: r.repo_id for r in L.resolve_keys(store["repositories"], landed).collect()}
    assert again == {k: v[0] for k, v in got.items()}


def test_commit_span_brute_force(store):
    out = {(r.repo_id, r.username): (r.first_commit_at, r.last_commit_at)
           for r in L.contributor_commit_span(store["contributors"], store["commits"]).collect()}
    spans = {}
    for c in store["commits"].collect():
        if c.committed_at is None:
            continue
        k = (c.repo_id, c.author_username)
        lo, hi = spans.get(k, (c.committed_at, c.committed_at))
        spans[k] = (min(lo, c.committed_at), max(hi, c.committed_at))
    assert len(out) == store["contributors"].count()
    for k, v in out.items():
        assert v == spans.get(k, (None, None))


def test_ingest_twice_changes_nothing(spark, store):
    stored = {n: store[n] for n in STORED_TABLES}
    first, report1 = L.ingest(stored, store["api_pages"], synced_at="2027-01-01T00:00:00")
    materialized = {n: spark.createDataFrame(df.collect(), SCHEMAS[n]) for n, df in first.items()}
    second, report2 = L.ingest(materialized, store["api_pages"], synced_at="2027-01-01T00:00:00")
    for n in STORED_TABLES:
        assert rows(second[n]) == rows(materialized[n]), n
    assert rows(report1) == rows(report2)
    # stored rows of repositories that were not loaded are unchanged
    loaded = {r.repo_id for r in materialized["repositories"].where(
        F.col("synced_at") == datetime(2027, 1, 1)).collect()}
    untouched = store["commits"].where(~F.col("repo_id").isin(list(loaded) or [-1]))
    assert rows(untouched) - rows(materialized["commits"]) == Counter()


def test_reviews_append_without_duplicates(spark, store):
    stored = {n: store[n] for n in STORED_TABLES}
    tables, _ = L.ingest(stored, store["api_pages"])
    before = rows(store["reviews"])
    after = rows(tables["reviews"])
    assert all(after[k] >= v for k, v in before.items())
    added = after - before
    assert all(v == 1 for v in added.values())


def test_repos_to_sync(spark):
    # made-up requests for the test, typed with padding, case changes and missing parts
    reqs = spark.createDataFrame([
        (1, datetime(2026, 12, 1, tzinfo=timezone.utc), "acme/widget"),
        (2, datetime(2026, 12, 1, tzinfo=timezone.utc), "  acme /\twidget \n"),
        (3, datetime(2026, 12, 1, tzinfo=timezone.utc), "Acme/Widget"),
        (4, datetime(2026, 12, 1, tzinfo=timezone.utc), "no-slash"),
        (5, datetime(2026, 12, 1, tzinfo=timezone.utc), None),
        (6, datetime(2026, 12, 1, tzinfo=timezone.utc), "a/b/c"),
        (7, datetime(2026, 12, 1, tzinfo=timezone.utc), "/"),
    ], SCHEMAS["sync_requests"])
    repos = spark.createDataFrame([(7, "acme", "widget", "acme/widget", None, None, 0, 0, 0,
                                    datetime(2020, 1, 1, tzinfo=timezone.utc), datetime(2020, 1, 1, tzinfo=timezone.utc))],
                                  SCHEMAS["repositories"])
    out = {r.request_id: (r.owner, r.name, r.status, r.repo_id) for r in SY.repos_to_sync(reqs, repos).collect()}
    assert out == {1: ("acme", "widget", "cached", 7), 2: ("acme", "widget", "cached", 7),
                   3: ("Acme", "Widget", "new", None), 4: (None, None, "invalid", None),
                   5: (None, None, "invalid", None), 6: ("a", "b/c", "new", None), 7: ("", "", "new", None)}
