"""The hand-worked example: every operator against values computed by hand."""

import pytest
from pyspark.sql import functions as F

from forgelens.operators import compatibility as K
from forgelens.operators import contributors as C
from forgelens.operators import health as H
from forgelens.operators import maintainers as M
from forgelens.operators import pulls as P
from forgelens.plans import report as R
from tests.conftest import every_pair
from tests.golden import AS_OF, golden_tables


@pytest.fixture(scope="module")
def g(spark):
    return golden_tables(spark)


def by_repo(df, repo_id=1):
    return [r.asDict() for r in df.where(F.col("repo_id") == repo_id).collect()]


def one(df, repo_id):
    rows = by_repo(df, repo_id)
    assert len(rows) == 1
    return rows[0]


def test_top_contributors(g):
    rows = by_repo(C.top_contributors(g["commits"], AS_OF))
    got = [(r["rank"], r["author_username"], r["commit_count"], r["additions"], r["deletions"],
            r["active_days"]) for r in sorted(rows, key=lambda r: r["rank"])]
    assert got == [(1, "ann", 2, 30, 5, 1), (2, "bob", 1, 7, 0, 1), (3, "cy", 1, 1, 1, 1)]
    assert by_repo(C.top_contributors(g["commits"], AS_OF), 2) == []


def test_weekly_activity(g):
    rows = {(r["week"], r["author_username"]): r["commit_count"]
            for r in by_repo(C.contributor_weekly_activity(g["commits"], AS_OF))}
    assert rows == {("2024-01", "ann"): 2, ("2024-06", "bob"): 1, ("2024-06", "cy"): 1}


def test_retention(g):
    rows = {(r["cohort_month"], r["active_month"]): (r["cohort_size"], r["retention_pct"])
            for r in by_repo(C.contributor_retention(g["commits"]))}
    assert rows == {("2023-12", "2023-12"): (2, 100.0), ("2023-12", "2024-01"): (2, 50.0),
                    ("2023-12", "2024-02"): (2, 50.0), ("2024-02", "2024-02"): (1, 100.0)}
    active = {r["retention_pct"] for r in by_repo(C.contributor_retention(g["commits"], denominator="active"))}
    assert active == {100.0}
    assert by_repo(C.retention_matrix(C.contributor_retention(g["commits"]))) == []


def test_bus_factor(g):
    bf = C.bus_factor(g["repositories"], g["commits"], AS_OF)
    assert one(bf, 1) == {"repo_id": 1, "bus_factor": 2, "top_contributor_share": 50.0, "risk": "high risk"}
    assert one(bf, 2) == {"repo_id": 2, "bus_factor": 0, "top_contributor_share": 0.0, "risk": "high risk"}


def test_pull_requests(g):
    rate = P.pr_merge_rate(g["repositories"], g["pull_requests"], AS_OF)
    r1 = one(rate, 1)
    assert (r1["total"], r1["merged"], r1["rejected"]) == (3, 2, 1)
    assert r1["merge_rate"] == pytest.approx(200 / 3)
    assert one(rate, 2) == {"repo_id": 2, "total": 0, "merged": 0, "rejected": 0, "merge_rate": 0.0}
    times = sorted(r["merge_time_hours"] for r in by_repo(P.pr_merge_times(g["pull_requests"], AS_OF)))
    assert times == [12.0, 84.0]
    q = one(P.pr_merge_time_percentiles(g["pull_requests"], AS_OF), 1)
    assert q["median_merge_hours"] == pytest.approx(48.0) and q["p90_merge_hours"] == pytest.approx(76.8)
    weekly = {r["week"]: (r["prs_opened"], r["prs_merged"], r["prs_rejected"])
              for r in by_repo(P.pr_weekly_activity(g["pull_requests"], AS_OF))}
    assert weekly == {"2024-02": (1, 1, 0), "2024-06": (2, 1, 1), "2024-10": (1, 0, 0)}
    sizes = {r["size_bucket"]: (r["total_prs"], r["merged_prs"], r["merge_rate_pct"], r["avg_merge_hours"])
             for r in by_repo(P.pr_size_analysis(g["pull_requests"]))}
    assert sizes == {"XS (< 50 lines)": (1, 1, 100.0, 12.0), "S (50-200)": (1, 1, 100.0, 84.0),
                     "XL (1000+)": (1, 0, 0.0, None)}
    first = P.first_time_contributor_prs(g["repositories"], g["pull_requests"])
    assert one(first, 1)["first_time_pr_count"] == 3 and one(first, 1)["first_time_merge_rate"] == 66.7
    assert one(first, 2)["first_time_merge_rate"] == 0.0 and one(first, 2)["welcome"] == "challenging"


def test_maintainers(g):
    act = {r["reviewer_username"]: (r["review_count"], r["avg_days_to_review"])
           for r in by_repo(M.maintainer_activity(g["reviews"], g["pull_requests"], AS_OF))}
    assert act == {"bob": (2, 0.4), "ann": (1, 1.8)}
    resp = sorted(r["response_time_hours"] for r in by_repo(M.issue_response_times(g["issues"], AS_OF)))
    assert resp == [6.0, 18.0]
    assert one(M.issue_response_median(g["issues"], AS_OF), 1)["median_response_hours"] == 12.0
    close = one(M.issue_close_rate(g["repositories"], g["issues"], AS_OF), 1)
    assert (close["total"], close["closed"], close["open"], close["avg_close_time_days"]) == (3, 1, 2, 3.0)
    assert one(M.pr_review_coverage(g["repositories"], g["pull_requests"], AS_OF), 1)["coverage_pct"] == 50.0
    ttfr = M.time_to_first_review(g["repositories"], g["pull_requests"], g["reviews"], AS_OF)
    assert one(ttfr, 1)["avg_hours_to_first_review"] == 24.0
    assert one(ttfr, 2)["avg_hours_to_first_review"] is None
    mr = M.maintainer_responsiveness(g["repositories"], g["issues"], g["pull_requests"], g["reviews"], AS_OF)
    assert one(mr, 1) == {"repo_id": 1, "issue_points": 40, "coverage_points": 15.0, "review_points": 20,
                          "responsiveness": 75.0}
    assert one(mr, 2)["responsiveness"] == 15.0


def _summary(g):
    return H.community_health_summary(g["repositories"], g["commits"], g["pull_requests"], g["issues"],
                                      g["reviews"], AS_OF)


def test_health(g):
    s = one(_summary(g), 1)
    assert (s["merge_rate"], s["avg_merge_time_days"], s["maintainer_responsiveness"], s["bus_factor"],
            s["commit_frequency_per_week"], s["good_first_issues_count"], s["open_issue_count"],
            s["pr_comment_avg"]) == (66.7, 2.0, 75.0, 2, 0.4, 1, 2, 1.5)
    e = one(_summary(g), 2)
    assert (e["merge_rate"], e["maintainer_responsiveness"], e["bus_factor"], e["pr_comment_avg"]) == (0.0, 15.0, 0, 0.0)
    gfi = [r["issue_number"] for r in sorted(by_repo(H.good_first_issues(g["issues"])), key=lambda r: r["rank"])]
    assert gfi == [6, 5]
    trend = {r["week"]: (r["commit_count"], r["pr_count"], r["issue_count"])
             for r in by_repo(H.weekly_activity_trend(g["commits"], g["pull_requests"], g["issues"], AS_OF))}
    assert trend == {"2024-06": (2, 2, 1), "2024-10": (1, 1, 1)}
    radar = H.health_radar(_summary(g))
    r1 = one(radar, 1)
    assert [r1[a] for a in H.AXES] == pytest.approx([0.8, 40.85, 75.0, 10.0, 96.0])
    assert [one(radar, 2)[a] for a in H.AXES] == [0.0, 0.0, 15.0, 0.0, 50.0]
    verdict = H.health_verdict(radar)
    assert one(verdict, 1)["overall"] == pytest.approx(44.53) and one(verdict, 1)["verdict"] == "Challenging"
    assert one(verdict, 2)["overall"] == pytest.approx(13.0)


def test_report_matches_parts(g):
    rep = R.repository_health_report(g["repositories"], g["commits"], g["pull_requests"], g["issues"],
                                     g["reviews"], AS_OF)
    r1 = one(rep, 1)
    assert r1["full_name"] == "acme/widget" and r1["closed_prs"] == 3 and r1["welcome"] == "moderately welcoming"
    assert r1["close_rate"] == pytest.approx(100 / 3) and r1["overall"] == pytest.approx(44.53)


def test_compatibility(g):
    feats = K.repository_features(g["repositories"], g["commits"], g["pull_requests"], g["issues"],
                                  g["reviews"], AS_OF)
    pairs = every_pair(g["profiles"], feats)
    score = {r["repo_id"]: r for r in K.compatibility_score(pairs).collect()}
    s1, s2 = score[1], score[2]
    assert (s1["tech_score"], s1["community_score"], s1["entry_score"], s1["time_score"]) == (20, 14, 16, 15)
    assert (s1["total_score"], s1["grade"]) == (65, "B")
    assert (s2["tech_score"], s2["community_score"], s2["entry_score"], s2["time_score"]) == (5, 5, 2, 15)
    assert (s2["total_score"], s2["grade"]) == (27, "F")
    ins = {r["repo_id"]: r for r in K.compatibility_insights(pairs).collect()}
    assert [x.split(":")[0] for x in ins[1]["strengths"]] == ["✓ Strong Match", "✓ Moderate Barrier",
                                                               "✓ Tight Fit"]
    assert ins[1]["concerns"] == ["⚠ Good Fit: Community is reasonably aligned with your preferences."]
    assert ins[2]["strengths"] == ["✓ Unknown: Not enough data to assess time commitment."]
    tech = {r["repo_id"]: r for r in K.score_tech_alignment(pairs).collect()}
    assert tech[1]["detail"] == "Your Javascript skills match the repo's primary language."
    cmp_rows = {(r["repo_id"], r["dimension"]): r for r in K.profile_repo_comparison(pairs).collect()}
    assert cmp_rows[(1, "Tech Stack")]["match"] == "✓✓✓"
    assert cmp_rows[(1, "Experience Level")]["profile_value"] == "Intermediate"
    assert cmp_rows[(1, "Weekly Availability")]["profile_value"] == "5 hours/week"
    assert cmp_rows[(2, "Tech Stack")]["repo_value"] == ""
