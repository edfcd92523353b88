"""Landed-page scanning and normalisation against a plain-Python statement of the rules."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from forgelens.operators import normalize as N
from forgelens.sources import api_pages as A
from forgelens.sources.tables import API_PAGES, read_table
from tests import pages_rules as ref
from tests.conftest import data_dir


def ts(*a):
    return datetime(*a, tzinfo=timezone.utc)


def tricky_pages(spark):
    """Made-up pages for the test: nulls, wrong shapes, repeats and odd fields."""
    commits_p1 = json.dumps([
        {"sha": "s1", "author": None, "commit": {"message": "m", "author": {"name": " Ann B ", "email": None,
                                                                             "date": "2024-01-02T03:04:05Z"}}},
        None, "text element", 7,
        {"sha": "s2", "author": {"login": ""}, "commit": {"author": {"name": "git name", "date": "bad date"}},
         "stats": {"additions": 3, "deletions": None, "total": 3}},
        {"sha": "s1", "author": {"login": "ann"}, "commit": {"author": {"date": "2024-01-03T00:00:00+02:00"}}},
    ])
    commits_p2 = json.dumps([{"sha": "s2", "author": {"login": "bob"}, "commit": {}}])
    pulls = json.dumps([
        {"number": 1, "title": None, "user": None, "state": "closed", "merged_at": "not a time",
         "created_at": "2024-01-01T00:00:00Z", "labels": [{"name": "Bug"}, {"color": "x"}, None]},
        {"number": 0, "title": "zero"}, {"number": "2", "title": "text number"}, {"number": 2.5},
        {"number": 3, "title": "t", "user": {"login": "cy"}, "merged_at": "", "comments": 4,
         "additions": 10, "deletions": 1},
    ])
    reviews1 = json.dumps([{"user": {"login": "rev"}, "state": "APPROVED", "submitted_at": "2024-01-02T00:00:00Z"},
                           None, {"user": None, "state": "COMMENTED"}, {"state": "x"},
                           {"user": {"login": "rev"}, "state": "APPROVED", "submitted_at": "2024-01-02T00:00:00Z"}])
    reviews9 = json.dumps([{"user": {"login": "x"}, "state": "APPROVED"}])
    issues = json.dumps([
        {"number": 5, "title": "five ", "user": {"login": "dan"}, "state": "open", "comments": 2,
         "created_at": "2024-02-01T00:00:00Z", "labels": [{"name": "Good First Issue"}]},
        {"number": 6, "pull_request": None, "title": "pr"},
        {"number": 7, "pull_request": {"url": "u"}},
        {"number": 8, "PULL_REQUEST": 1, "title": "kept", "body": {"pull_request": 1}},
    ])
    comments5a = json.dumps([None, {"created_at": "2024-02-03T00:00:00Z"}])
    comments5b = json.dumps([{"created_at": "2024-02-02T00:00:00Z"}])
    meta = json.dumps({"owner": {"login": "o"}, "name": "r", "full_name": "o/r", "language": None,
                       "stargazers_count": 5, "created_at": "2020-01-01T00:00:00Z"})
    contributors = json.dumps([{"login": "ann", "contributions": 3}, {"login": "Ann"}, {"login": "ann", "contributions": 9}])
    rows = [
        ("o", "r", "meta", None, 1, ts(2024, 3, 1), meta),
        ("o", "r", "commits", None, 1, ts(2024, 3, 1), commits_p1),
        ("o", "r", "commits", None, 2, ts(2024, 3, 1), commits_p2),
        ("o", "r", "commits", None, 3, ts(2024, 3, 1), '[{"sha": "cut'),
        ("o", "r", "pulls", None, 1, ts(2024, 3, 1), pulls),
        ("o", "r", "pulls", None, 2, ts(2024, 3, 1), '{"message": "rate limited"}'),
        ("o", "r", "pulls", None, 2, ts(2024, 3, 2), "[]"),
        ("o", "r", "reviews", 1, 1, ts(2024, 3, 1), reviews1),
        ("o", "r", "reviews", 9, 1, ts(2024, 3, 1), reviews9),
        ("o", "r", "issues", None, 1, ts(2024, 3, 1), issues),
        ("o", "r", "comments", 5, 1, ts(2024, 3, 1), comments5a),
        ("o", "r", "comments", 5, 1, ts(2024, 3, 5), comments5b),
        ("o", "r", "comments", 5, 2, ts(2024, 3, 1), comments5a),
        ("o", "r", "contributors", None, 1, ts(2024, 3, 1), contributors),
        ("o", "r", "meta", None, 2, ts(2024, 3, 1), "[1, 2]"),
        ("x", "y", "meta", None, 1, ts(2024, 3, 1), "null"),
    ]
    return spark.createDataFrame(rows, API_PAGES)


SOURCES = ["tricky", "sf0.01", "odd"]


def load_pages(spark, source):
    if source == "tricky":
        return tricky_pages(spark)
    return read_table(spark, data_dir(source), "api_pages")


def py_pages(df):
    out = []
    for r in df.collect():
        d = r.asDict()
        out.append(d)
    return out


def _norm(v):
    if isinstance(v, datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def as_set(rows, cols):
    from collections import Counter
    return Counter(tuple(_norm(r[c]) for c in cols) for r in rows)


def spark_rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module", params=SOURCES)
def pages(request, spark):
    df = load_pages(spark, request.param)
    return df, ref.records(py_pages(df))


def test_scan_matches(pages):
    df, recs = pages
    got = spark_rows(A.scan_api_pages(df))
    want = [{**{c: r[c] for c in ref.KEY}, "position": r["position"], "record": r["elem"]} for r in recs]
    cols = list(ref.KEY) + ["position"]
    got_parsed = [{**g, "record": json.loads(g["record"]) if g["record"] is not None else None} for g in got]
    def key(r):
        return tuple(str(r[c]) for c in cols)
    assert sorted(map(key, got_parsed)) == sorted(map(key, want))
    want_by = {key(w): w["record"] for w in want}
    for g in got_parsed:
        assert g["record"] == want_by[key(g)]


def test_invalid_pages_match(pages, spark):
    df, _ = pages
    got = {tuple(r[c] for c in ref.KEY): r["reason"] for r in spark_rows(A.invalid_page_report(df))}
    assert got == ref.invalid(py_pages(df))


NORMALIZERS = [
    ("commits", N.normalize_commits, ref.norm_commits),
    ("pulls", N.normalize_pull_requests, ref.norm_pulls),
    ("issues", N.normalize_issues, ref.norm_issues),
    ("reviews", N.normalize_reviews, ref.norm_reviews),
    ("contributors", N.normalize_contributors, ref.norm_contributors),
]


@pytest.mark.parametrize("name,spark_fn,ref_fn", NORMALIZERS)
def test_normalizers_match(pages, name, spark_fn, ref_fn):
    df, recs = pages
    got = spark_rows(spark_fn(df))
    want = ref_fn(recs)
    cols = [c for c in got[0].keys()] if got else []
    assert as_set(got, cols) == as_set(want, cols)


def test_repositories_match(pages):
    df, recs = pages
    stamp = datetime(2026, 12, 20)
    got = spark_rows(N.normalize_repositories(df, synced_at="2026-12-20T00:00:00"))
    want = ref.norm_repositories(recs, stamp)
    cols = list(got[0].keys()) if got else []
    assert as_set(got, cols) == as_set(want, cols)


def test_tricky_details(spark):
    df = tricky_pages(spark)
    commits = {r.sha: r for r in N.normalize_commits(df).collect()}
    assert commits["s1"].author_username == "ann" and commits["s1"].committed_at == datetime(2024, 1, 2, 22, 0)
    assert commits["s2"].author_username == "bob" and commits["s2"].additions == 0
    prs = {r.pr_number: r for r in N.normalize_pull_requests(df).collect()}
    assert set(prs) == {1, 3}
    assert prs[1].is_merged and prs[1].merged_at is None and prs[1].labels == ["Bug"] and prs[1].review_count == 5
    assert prs[1].title == "" and prs[1].author_username == ""
    assert not prs[3].is_merged and prs[3].comment_count == 4
    issues = {r.issue_number: r for r in N.normalize_issues(df).collect()}
    assert set(issues) == {5, 8}
    assert issues[5].response_at == datetime(2024, 2, 2)
    reviews = N.normalize_reviews(df).collect()
    assert len(reviews) == 2 and {r.pr_number for r in reviews} == {1}
    assert {r.username: r.total_commits for r in N.normalize_contributors(df).collect()} == {"ann": 9, "Ann": 0}
    filtered = A.scan_filtered(df, since="2024-01-02T12:00:00", state="closed")
    ents = [(r.entity, r.position) for r in filtered.collect() if r.entity in ("commits", "pulls")]
    assert sorted(ents) == [("commits", 5), ("pulls", 0)]


@pytest.mark.parametrize("since,state", [(None, "all"), ("2026-11-01T00:00:00", "open"), ("2026-12-10T00:00:00", "closed")])
def test_scan_filtered_matches(pages, since, state):
    df, recs = pages
    since_ts = ref.parse_time(since + "Z") if since else None
    want = []
    for r in recs:
        ent, e = r["entity"], r["elem"]
        if ent in ("commits", "pulls", "issues"):
            if not isinstance(e, dict):
                continue
            if ent == "commits" and since_ts is not None:
                t = ref.parse_time(ref.get(e, "commit", "author", "date"))
                if t is None or t < since_ts:
                    continue
            if ent in ("pulls", "issues") and state != "all" and ref.get(e, "state") != state:
                continue
        want.append(tuple(str(r[c]) for c in ref.KEY) + (r["position"],))
    got = [tuple(str(g[c]) for c in ref.KEY) + (g["position"],) for g in spark_rows(A.scan_filtered(df, since, state))]
    assert sorted(got) == sorted(want)


def test_pages_are_read_strictly(spark):
    # made-up pages for the test
    bodies = ['[{"number":1}] garbage', '[{"number":1,"number":2}]', "", '[{"number":3}],[{"number":4}]', ' [ ] ', "{}"]
    df = spark.createDataFrame([("o", "r", "pulls", None, i, ts(2024, 3, 1), b) for i, b in enumerate(bodies)], API_PAGES)
    reasons = {r.page: r.reason for r in A.invalid_page_report(df).collect()}
    assert reasons == {0: "unparseable", 2: "unparseable", 3: "unparseable", 5: "not_array"}
    assert [r.page for r in A.scan_api_pages(df).collect()] == [1]


def test_times_need_a_full_date(spark):
    texts = ["12:30", "2024", "2024-05", "2024-05-06", "2024-05-06T07:08:09Z", "2024-05-06T07:08:09+02:00", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(A.parsed_time(F.col("t")).cast("string"))
    assert [r[0] for r in df.collect()] == [None, None, None, "2024-05-06 00:00:00", "2024-05-06 07:08:09",
                                            "2024-05-06 05:08:09", None, None]


def test_landing_files_round_trip(spark, tmp_path):
    from forgelens.sources.landing import read_landing, write_landing
    df = tricky_pages(spark).where(F.col("fetched_at") == ts(2024, 3, 1))
    # an owner made of digits with a leading zero must stay text
    df = df.unionByName(spark.createDataFrame([("007", "x.y_z-1", "meta", None, 1, ts(2024, 3, 1), '{"name": "x"}')],
                                              API_PAGES))
    root = str(tmp_path / "landing")
    write_landing(df, root)
    back = read_landing(spark, root)
    cols = ["repo_owner", "repo_name", "entity", "parent_number", "page"]
    want = sorted((tuple(r[c] for c in cols), json.loads(r.body)) for r in df.collect() if _json_ok(r.body))
    got = sorted((tuple(r[c] for c in cols), json.loads(r.body)) for r in back.collect() if _json_ok(r.body))
    assert got == want
    assert back.where(F.col("repo_owner") == "007").count() == 1
    assert sorted(r.body for r in back.collect()) == sorted(r.body for r in df.collect())
    assert back.where(F.col("fetched_at").isNull()).count() == 0


def _json_ok(text):
    try:
        json.loads(text)
        return True
    except ValueError:
        return False


def test_record_level_queries_match(pages):
    df, recs = pages
    issues = ref.true_issues(recs)
    want = sorted((r["repo_owner"], r["repo_name"], r["page"], r["position"], ref.integer(r["elem"], "number"))
                  for r in issues)
    got = sorted(tuple(r) for r in A.exclude_prs_from_issues(df).collect())
    assert got == want
    counts = ref.review_counts(recs)
    pulls = {(r["repo_owner"], r["repo_name"], ref.integer(r["elem"], "number")) for r in ref.objects(recs, "pulls")
             if ref.integer(r["elem"], "number") is not None}
    assert {tuple(r[:3]): r[3] for r in A.attach_reviews(df).collect()} == {k: counts.get(k, 0) for k in pulls}
    firsts = ref.first_responses(recs)
    numbers = {(r["repo_owner"], r["repo_name"], ref.integer(r["elem"], "number")) for r in issues
               if ref.integer(r["elem"], "number") is not None}
    assert {tuple(r[:3]): r[3] for r in A.first_issue_response(df).collect()} == {k: firsts.get(k) for k in numbers}
