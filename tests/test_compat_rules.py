"""Compatibility texts and structures for every pair, against plain-Python rules."""

import pytest

from forgelens.operators import compatibility as K
from forgelens.sources.tables import read_table
from tests.conftest import data_dir, every_pair

ACTIONS = {"AB": K.ACTIONS_AB, "C": K.ACTIONS_C, "DF": K.ACTIONS_DF}


def title(text):
    out, prev_letter = [], False
    for ch in text:
        out.append(ch.lower() if prev_letter else ch.upper())
        prev_letter = ch.isalpha()
    return "".join(out)


def band(score, bands):
    for threshold, label, detail in bands:
        if threshold is None or score >= threshold:
            return label, detail


def score_pair(p, f):
    stack = p.tech_stack or []
    lang = (f.primary_language or "").lower()
    if not stack:
        tech = (0, *K.TECH_EMPTY)
    else:
        bonus = min(len(stack), 2) * 5
        shown = title(lang)
        if any(t is not None and t.lower() in lang for t in stack):
            tech = (15 + bonus, "Strong Match", f"Your {shown} skills match the repo's primary language.")
        else:
            tech = (bonus, "Weak Match", f"Repo uses {shown}, which isn't in your tech stack.")
    c = 0
    if p.prefers_active_community:
        fr = f.commit_frequency_per_week
        c += 10 if fr > 50 else 7 if fr > 20 else 4 if fr > 5 else 2
    if p.comfortable_with_reviews:
        ca = f.pr_comment_avg
        c += 8 if ca > 3 else 5 if ca > 1 else 3
    exp = p.experience_level or "beginner"
    if exp == "advanced":
        c += 7 if f.bus_factor <= 2 else 0
    elif exp == "intermediate":
        c += 7 if f.merge_rate > 60 else 0
    elif f.merge_rate > 70 and f.good_first_issues_count > 0:
        c += 7
    c = min(c, 25)
    community = (c, *band(c, K.COMMUNITY_BANDS))
    rows, rate, hours = f.beginner_issue_rows, f.first_time_merge_rate, f.small_pr_hours
    e = (10 if rows >= 10 else 7 if rows >= 5 else 4 if rows >= 1 else 0)
    e += 10 if rate >= 70 else 7 if rate >= 50 else 4 if rate >= 30 else 2
    e += 0 if f.small_buckets == 0 else 1 if hours is None else 5 if hours <= 48 else 3 if hours <= 168 else 1
    e = min(e, 25)
    entry = (e, *band(e, K.ENTRY_BANDS))
    h = 5 if p.weekly_hours_available is None else p.weekly_hours_available
    if f.closed_prs == 0:
        time_ = K.TIME_UNKNOWN
    else:
        cx = "high" if f.large_pr_pct > 50 else "medium" if f.large_pr_pct > 25 else "low"
        if h <= 5:
            time_ = K.TIME_UP_TO_5[cx]
        elif h <= 15:
            time_ = K.TIME_UP_TO_15["medium" if cx == "medium" else "other"]
        else:
            time_ = K.TIME_AMPLE
    dims = [tech, community, entry, time_]
    total = sum(d[0] for d in dims)
    grade, rec = next((g, r) for t, g, r in K.GRADES if t is None or total >= t)
    strengths = [f"✓ {d[1]}: {d[2]}" for d in dims if d[0] >= 15]
    concerns = [f"⚠ {d[1]}: {d[2]}" for d in dims if d[0] < 15]
    actions = ACTIONS["AB" if grade in "AB" else "C" if grade == "C" else "DF"]
    return dims, total, grade, rec, strengths, concerns, actions


def tier(s):
    pct = 100 * s / 25
    return "✓✓✓" if pct >= 80 else "✓✓" if pct >= 60 else "✓" if pct >= 40 else "✗"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def setup(request, spark):
    root = data_dir(request.param)
    t = {n: read_table(spark, root, n) for n in ("repositories", "commits", "pull_requests", "issues", "reviews",
                                                 "profiles")}
    feats = K.repository_features(t["repositories"], t["commits"], t["pull_requests"], t["issues"],
                                  t["reviews"]).cache()
    pairs = every_pair(t["profiles"], feats)
    profiles = {p.profile_id: p for p in t["profiles"].collect()}
    features = {f.repo_id: f for f in feats.collect()}
    return pairs, profiles, features


def test_report_matches_rules(setup):
    pairs, profiles, features = setup
    n = 0
    for r in K.compatibility_report(pairs).collect():
        dims, total, grade, rec, strengths, concerns, actions = score_pair(profiles[r.profile_id], features[r.repo_id])
        got = [(d.score, d.label, d.detail) for d in (r.tech_alignment, r.community_fit, r.entry_barrier,
                                                     r.time_commitment)]
        assert got == [tuple(d) for d in dims]
        assert all(d.max == 25 for d in (r.tech_alignment, r.community_fit, r.entry_barrier, r.time_commitment))
        assert (r.total_score, r.grade, r.recommendation) == (total, grade, rec)
        assert (r.strengths, r.concerns, r.action_items) == (strengths, concerns, actions)
        n += 1
    assert n == len(profiles) * len(features)


def test_comparison_rows_match_rules(setup):
    pairs, profiles, features = setup
    got = {}
    for r in K.profile_repo_comparison(pairs).collect():
        got[(r.profile_id, r.repo_id, r.dimension)] = (r.profile_value, r.repo_value, r.match)
    for (pid, rid, dim), value in got.items():
        p, f = profiles[pid], features[rid]
        dims = score_pair(p, f)[0]
        if dim == "Tech Stack":
            want = (", ".join(x for x in (p.tech_stack or [])[:3] if x is not None), f.primary_language or "",
                    tier(dims[0][0]))
        elif dim == "Experience Level":
            want = (title(p.experience_level or "beginner"), dims[1][1], tier(dims[1][0]))
        elif dim == "Weekly Availability":
            hours = 5 if p.weekly_hours_available is None else p.weekly_hours_available
            want = (f"{hours} hours/week", dims[3][1], tier(dims[3][0]))
        else:
            want = (", ".join(x for x in (p.contribution_type or []) if x is not None), "Code contributions", "✓")
        assert value == want, (pid, rid, dim)
    assert len(got) == 4 * len(profiles) * len(features)
