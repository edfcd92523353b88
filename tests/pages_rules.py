"""Plain-Python statements of the landed-page rules, for checking the Spark jobs.

These walk every page in one process and are only meant for small test
tables; the library does the same work as distributed Spark jobs.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

KEY = ("repo_owner", "repo_name", "entity", "parent_number", "page")


def parse_time(value):
    if not isinstance(value, str):
        return None
    try:
        t = datetime.fromisoformat(value.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    return t.astimezone(timezone.utc).replace(tzinfo=None)


def latest(pages: list[dict]) -> list[dict]:
    best = {}
    for p in pages:
        k = tuple(p[c] for c in KEY)
        if k not in best or (p["fetched_at"], p["body"]) > (best[k]["fetched_at"], best[k]["body"]):
            best[k] = p
    return list(best.values())


def classify(page: dict):
    try:
        value = json.loads(page["body"])
    except ValueError:
        return "unparseable", None
    if page["entity"] == "meta":
        return (None, value) if isinstance(value, dict) else ("not_object", None)
    return (None, value) if isinstance(value, list) else ("not_array", None)


def records(pages: list[dict]) -> list[dict]:
    out = []
    for p in latest(pages):
        reason, value = classify(p)
        if reason:
            continue
        items = [value] if p["entity"] == "meta" else value
        for pos, item in enumerate(items):
            out.append({**{c: p[c] for c in KEY}, "position": pos, "elem": item, "fetched_at": p["fetched_at"]})
    return out


def invalid(pages):
    return {tuple(p[c] for c in KEY): classify(p)[0] for p in latest(pages) if classify(p)[0]}


def get(obj, *path):
    for k in path:
        if not isinstance(obj, dict) or k not in obj:
            return None
        obj = obj[k]
    return obj


def text(obj, *path):
    v = get(obj, *path)
    if v is None:
        return ""
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def count(obj, *path):
    v = get(obj, *path)
    return v if isinstance(v, int) and not isinstance(v, bool) else 0


def integer(obj, *path):
    v = get(obj, *path)
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def labels(obj):
    v = get(obj, "labels")
    if not isinstance(v, list):
        return []
    names = []
    for lab in v:
        n = get(lab, "name")
        if n is not None:
            names.append(n if isinstance(n, str) else json.dumps(n))
    return names


def last_by_key(rows, key):
    out = {}
    for r in sorted(rows, key=lambda r: (r["page"], r["position"])):
        out[tuple(r[k] for k in key)] = r
    return list(out.values())


def objects(recs, entity):
    return [r for r in recs if r["entity"] == entity and isinstance(r["elem"], dict)]


def norm_commits(recs):
    rows = []
    for r in objects(recs, "commits"):
        e = r["elem"]
        login = get(e, "author", "login")
        name = get(e, "commit", "author", "name")
        author = login if isinstance(login, str) and login != "" else (text(e, "commit", "author", "name")
                                                                        if name is not None else "")
        rows.append({"repo_owner": r["repo_owner"], "repo_name": r["repo_name"], "page": r["page"],
                     "position": r["position"], "sha": text(e, "sha"), "author_username": author,
                     "author_email": text(e, "commit", "author", "email"), "message": text(e, "commit", "message"),
                     "committed_at": parse_time(get(e, "commit", "author", "date")),
                     "additions": count(e, "stats", "additions"), "deletions": count(e, "stats", "deletions"),
                     "files_changed": count(e, "stats", "total")})
    return last_by_key(rows, ("repo_owner", "repo_name", "sha"))


def review_counts(recs):
    counts = {}
    for r in recs:
        if r["entity"] == "reviews":
            k = (r["repo_owner"], r["repo_name"], r["parent_number"])
            counts[k] = counts.get(k, 0) + 1
    return counts


def norm_pulls(recs):
    rows = []
    rc = review_counts(recs)
    for r in objects(recs, "pulls"):
        e = r["elem"]
        n = integer(e, "number")
        if not n:
            continue
        merged = get(e, "merged_at")
        rows.append({"repo_owner": r["repo_owner"], "repo_name": r["repo_name"], "page": r["page"],
                     "position": r["position"], "pr_number": n, "title": text(e, "title"),
                     "author_username": text(e, "user", "login"), "state": text(e, "state"),
                     "is_merged": isinstance(merged, str) and merged != "",
                     "created_at": parse_time(get(e, "created_at")), "merged_at": parse_time(merged),
                     "closed_at": parse_time(get(e, "closed_at")), "additions": count(e, "additions"),
                     "deletions": count(e, "deletions"),
                     "review_count": rc.get((r["repo_owner"], r["repo_name"], n), 0),
                     "comment_count": count(e, "comments"), "labels": labels(e)})
    return last_by_key(rows, ("repo_owner", "repo_name", "pr_number"))


def true_issues(recs):
    return [r for r in objects(recs, "issues") if "pull_request" not in r["elem"]]


def first_responses(recs):
    first = {}
    for r in sorted(objects(recs, "comments"), key=lambda r: (r["page"], r["position"])):
        k = (r["repo_owner"], r["repo_name"], r["parent_number"])
        if k not in first:
            first[k] = parse_time(get(r["elem"], "created_at"))
    return first


def norm_issues(recs):
    rows = []
    resp = first_responses(recs)
    for r in true_issues(recs):
        e = r["elem"]
        n = integer(e, "number")
        if not n:
            continue
        rows.append({"repo_owner": r["repo_owner"], "repo_name": r["repo_name"], "page": r["page"],
                     "position": r["position"], "issue_number": n, "title": text(e, "title"),
                     "author_username": text(e, "user", "login"), "state": text(e, "state"),
                     "created_at": parse_time(get(e, "created_at")), "closed_at": parse_time(get(e, "closed_at")),
                     "response_at": resp.get((r["repo_owner"], r["repo_name"], n)),
                     "labels": labels(e), "comment_count": count(e, "comments")})
    return last_by_key(rows, ("repo_owner", "repo_name", "issue_number"))


def norm_reviews(recs):
    known = {(p["repo_owner"], p["repo_name"], p["pr_number"]) for p in norm_pulls(recs)}
    rows = []
    for r in objects(recs, "reviews"):
        e = r["elem"]
        if get(e, "user") is None or not r["parent_number"]:
            continue
        if (r["repo_owner"], r["repo_name"], r["parent_number"]) not in known:
            continue
        rows.append({"repo_owner": r["repo_owner"], "repo_name": r["repo_name"], "pr_number": r["parent_number"],
                     "reviewer_username": text(e, "user", "login"), "state": text(e, "state"),
                     "submitted_at": parse_time(get(e, "submitted_at"))})
    return rows


def norm_contributors(recs):
    rows = []
    for r in objects(recs, "contributors"):
        e = r["elem"]
        rows.append({"repo_owner": r["repo_owner"], "repo_name": r["repo_name"], "page": r["page"],
                     "position": r["position"], "username": text(e, "login"),
                     "avatar_url": text(e, "avatar_url"), "total_commits": count(e, "contributions")})
    return last_by_key(rows, ("repo_owner", "repo_name", "username"))


def norm_repositories(recs, synced_at):
    rows = []
    for r in objects(recs, "meta"):
        e = r["elem"]
        rows.append({"repo_owner": r["repo_owner"], "repo_name": r["repo_name"], "owner": text(e, "owner", "login"),
                     "name": text(e, "name"), "full_name": text(e, "full_name"),
                     "description": text(e, "description"), "primary_language": text(e, "language"),
                     "stars": count(e, "stargazers_count"), "forks": count(e, "forks_count"),
                     "open_issues": count(e, "open_issues_count"), "created_at": parse_time(get(e, "created_at")),
                     "synced_at": synced_at})
    return rows
