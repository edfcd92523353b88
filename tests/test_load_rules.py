"""Loading queries against plain-Python statements of their rules, on the odd tables."""

from collections import Counter

import pytest

from forgelens import jobs
from forgelens.operators import load as L
from forgelens.operators import normalize as N
from forgelens.operators import sync as SY
from forgelens.sources.tables import STORED_TABLES, read_table
from tests import pages_rules as ref
from tests.conftest import data_dir


def hashable(v):
    return tuple(v) if isinstance(v, list) else v


def bag(rows, cols):
    return Counter(tuple(hashable(r[c]) for c in cols) for r in rows)


@pytest.fixture(scope="module")
def odd(spark):
    root = data_dir("odd")
    t = {n: read_table(spark, root, n) for n in STORED_TABLES + ("api_pages", "sync_requests")}
    pages = [r.asDict() for r in t["api_pages"].collect()]
    recs = ref.records(pages)
    repo_rows = ref.norm_repositories(recs, None)
    path_name = {(r["repo_owner"], r["repo_name"]): r["full_name"] for r in repo_rows}
    return t, recs, path_name


def test_upsert_by_key(spark, odd):
    t, recs, path_name = odd
    names = {r.repo_id: r.full_name for r in t["repositories"].collect()}
    cols = ["full_name", "pr_number", "title", "author_username", "state", "is_merged", "created_at", "merged_at",
            "closed_at", "additions", "deletions", "review_count", "comment_count", "labels"]
    table = {}
    for r in t["pull_requests"].collect():
        d = r.asDict()
        d["full_name"] = names.get(d["repo_id"])
        table[(d["full_name"], d["pr_number"])] = d
    batch = [p for p in ref.norm_pulls(recs) if (p["repo_owner"], p["repo_name"]) in path_name]
    batch.sort(key=lambda p: (p["repo_owner"], p["repo_name"], p["page"], p["position"]))
    for p in batch:
        p = dict(p, full_name=path_name[(p["repo_owner"], p["repo_name"])])
        table[(p["full_name"], p["pr_number"])] = p
    got = L.upsert_pull_requests(t["pull_requests"], t["repositories"], t["api_pages"]).collect()
    assert bag([g.asDict() for g in got], cols) == bag(list(table.values()), cols)


def test_append_reviews(spark, odd):
    t, recs, path_name = odd
    names = {r.repo_id: r.full_name for r in t["repositories"].collect()}
    cols = ["full_name", "pr_number", "reviewer_username", "state", "submitted_at"]
    stored = [dict(r.asDict(), full_name=names.get(r.repo_id)) for r in t["reviews"].collect()]
    want = bag(stored, cols)
    seen = set(want)
    for r in ref.norm_reviews(recs):
        if (r["repo_owner"], r["repo_name"]) not in path_name:
            continue
        row = tuple(hashable(v) for v in [path_name[(r["repo_owner"], r["repo_name"])], r["pr_number"],
                                          r["reviewer_username"], r["state"], r["submitted_at"]])
        if row not in seen:
            seen.add(row)
            want[row] += 1
    got = L.append_reviews(t["reviews"], t["repositories"], t["api_pages"]).collect()
    assert bag([g.asDict() for g in got], cols) == want


def test_ingest_report_counts_normalized_batches(spark, odd, tmp_path):
    t, recs, path_name = odd
    report = jobs.ingest_repositories(spark, data_dir("odd"), out_dir=str(tmp_path / "store"))
    want = Counter()
    for table, rows in (("commits", ref.norm_commits(recs)), ("contributors", ref.norm_contributors(recs)),
                        ("pull_requests", ref.norm_pulls(recs)), ("reviews", ref.norm_reviews(recs)),
                        ("issues", ref.norm_issues(recs))):
        for r in rows:
            key = (r["repo_owner"], r["repo_name"])
            if key in path_name:
                want[(path_name[key], table)] += 1
    got = {(r.full_name, r.table_name): r.rows_loaded for r in report.collect()}
    assert got == dict(want)


def test_sync_statuses(spark, odd):
    t, recs, path_name = odd
    result, _, _ = SY.sync_requested(t["sync_requests"], {n: t[n] for n in STORED_TABLES}, t["api_pages"])
    stored = {r.full_name: r.repo_id for r in t["repositories"].collect()}
    keys = {r.full_name: r.repo_id for r in L.resolve_keys(t["repositories"], N.normalize_repositories(
        t["api_pages"])).collect()}
    ws = " \t\n\r\f\x0b"
    for req in t["sync_requests"].collect():
        got = [r for r in result.collect() if r.request_id == req.request_id][0]
        text = req.request_text
        if text is None or "/" not in text:
            assert (got.status, got.full_name, got.repo_id) == ("invalid", None, None)
            continue
        owner, name = text.split("/", 1)
        full = owner.strip(ws) + "/" + name.strip(ws)
        assert got.full_name == full
        if full in stored:
            assert (got.status, got.repo_id) == ("cached", stored[full])
        elif (owner.strip(ws), name.strip(ws)) in path_name:
            assert (got.status, got.repo_id) == ("loaded", keys[path_name[(owner.strip(ws), name.strip(ws))]])
        else:
            assert (got.status, got.repo_id) == ("missing", None)
