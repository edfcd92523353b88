"""Pages still to be fetched, against a plain version."""

import json
from datetime import datetime, timezone

import pytest

from forgelens.operators.fetching import fetch_plan
from forgelens.operators.sync import repos_to_sync
from forgelens.sources.api_pages import invalid_page_report
from forgelens.sources.tables import API_PAGES, REPOSITORIES, SYNC_REQUESTS, read_table
from tests.conftest import data_dir


def plain_plan(pages, new, invalid):
    """``pages`` are rows of landed pages, ``new`` pairs that were asked for, ``invalid`` reasons by page."""
    latest = {}
    for p in pages:
        key = (p.repo_owner, p.repo_name, p.entity, p.parent_number, p.page)
        latest[key] = max(latest.get(key, (p.fetched_at, p.body)), (p.fetched_at, p.body))
    needed = {(*path, entity, None, 1) for path in new | {k[:2] for k in latest}
              for entity in ("meta", "commits", "pulls", "issues", "contributors")}
    for (owner, name, entity, parent, page), (_, body) in latest.items():
        needed |= {(owner, name, entity, parent, i) for i in range(1, page)}
        if (owner, name, entity, parent, page) in invalid or entity == "meta":
            continue
        items = json.loads(body)
        if entity not in ("reviews", "comments") and len(items) >= 100:
            needed.add((owner, name, entity, parent, page + 1))
        for item in items:
            if isinstance(item, dict) and type(item.get("number")) is int:
                if entity == "pulls":
                    needed.add((owner, name, "reviews", item["number"], 1))
                if entity == "issues" and "pull_request" not in item:
                    needed.add((owner, name, "comments", item["number"], 1))
    return sorted([(*k, "missing") for k in needed - set(latest)] + [(*k, r) for k, r in invalid.items()], key=str)


def compare(spark, pages, requests, repositories):
    new = {(r.owner, r.name) for r in repos_to_sync(requests, repositories).where("status = 'new'").collect()}
    invalid = {tuple(r)[:5]: r.reason for r in invalid_page_report(pages).collect()}
    found = sorted(map(tuple, fetch_plan(pages, requests, repositories).collect()), key=str)
    assert found == plain_plan(pages.collect(), new, invalid)
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_plan_equals_a_plain_one(spark, folder):
    assert compare(spark, *(read_table(spark, data_dir(folder), t) for t in ("api_pages", "sync_requests", "repositories")))


def test_full_pages_gaps_and_repeats(spark):
    """Made-up pages: a full one, one behind a gap, an older copy, and records without a usable number."""
    early, late = (datetime(2024, 1, d, tzinfo=timezone.utc) for d in (1, 2))
    pulls = json.dumps([{"number": 7}, {"number": "8"}, {"number": 2.5}, 9, None] + [None] * 95)
    rows = [("o", "r", "pulls", None, 1, late, pulls), ("o", "r", "pulls", None, 1, early, '[{"number": 1}]'),
            ("o", "r", "commits", None, 4, late, "[]"), ("o", "r", "comments", 3, 2, late, json.dumps([None] * 100)),
            ("o", "r", "issues", None, 1, late, '[{"number": 3}, {"number": 4, "pull_request": null}]'),
            ("o", "r", "contributors", None, 1, late, '{"message": "slow down"}')]
    pages = spark.createDataFrame(rows * 2, API_PAGES)
    requests = spark.createDataFrame([(1, early, "new/one"), (2, late, " new / one "), (3, late, "none")], SYNC_REQUESTS)
    found = compare(spark, pages, requests, spark.createDataFrame([], REPOSITORIES))
    assert [f[2:] for f in found if f[:2] == ("o", "r")] == sorted([
        ("comments", 3, 1, "missing"), ("commits", None, 1, "missing"), ("commits", None, 2, "missing"),
        ("commits", None, 3, "missing"), ("contributors", None, 1, "not_array"),
        ("meta", None, 1, "missing"), ("pulls", None, 2, "missing"), ("reviews", 7, 1, "missing")], key=str)
    assert len([f for f in found if f[:2] == ("new", "one")]) == 5
