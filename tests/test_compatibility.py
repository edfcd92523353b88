"""Compatibility: top-k by candidates equals top-k over every pair; profile checks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from forgelens.operators import compatibility as K
from forgelens.operators import profiles as PR
from forgelens.sources.tables import read_table
from tests.conftest import data_dir, every_pair


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark):
    root = data_dir(request.param)
    t = {n: read_table(spark, root, n) for n in ("repositories", "commits", "pull_requests", "issues",
                                                 "reviews", "profiles")}
    t["features"] = K.repository_features(t["repositories"], t["commits"], t["pull_requests"], t["issues"],
                                          t["reviews"]).cache()
    return t


@pytest.mark.parametrize("k", [1, 5])
def test_best_repositories_equals_all_pairs_ranking(tables, k):
    fast = K.best_repositories_per_profile(tables["profiles"], tables["features"], tables["repositories"], k)
    pairs = every_pair(tables["profiles"], tables["features"])
    scored = K.compatibility_score(pairs).join(tables["repositories"].select("repo_id", "full_name"), "repo_id")
    w = Window.partitionBy("profile_id").orderBy(F.desc("total_score"), "full_name", "repo_id")
    brute = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "profile_id", F.col("rank").cast("int"), "repo_id", "full_name", "total_score", "grade")
    assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, brute.collect()))


def test_every_pair_is_scored_once(tables):
    pairs = every_pair(tables["profiles"], tables["features"])
    out = K.compatibility_score(pairs)
    n = tables["profiles"].count() * tables["repositories"].count()
    assert out.count() == n == out.select("profile_id", "repo_id").distinct().count()
    bad = out.where((F.col("total_score") != F.col("tech_score") + F.col("community_score")
                     + F.col("entry_score") + F.col("time_score")) | (F.col("total_score") > 100))
    assert bad.count() == 0


def test_candidate_pairs_give_the_same_scores(tables):
    all_pairs = K.compatibility_score(every_pair(tables["profiles"], tables["features"]))
    some = all_pairs.select("profile_id", "repo_id").where(F.pmod(F.col("profile_id") + F.col("repo_id"), F.lit(3)) == 0)
    chosen = K.compatibility_score(K.profile_repository_pairs(tables["profiles"], tables["features"], pairs=some))
    assert sorted(map(tuple, chosen.collect())) == sorted(
        map(tuple, all_pairs.join(some, ["profile_id", "repo_id"], "left_semi").collect()))


def _problems(p):
    out = []
    stack = p.tech_stack
    if not stack:
        out.append("empty_stack")
    if stack and any(t not in PR.TECHNOLOGIES for t in stack):
        out.append("unknown_technology")
    if p.experience_level not in PR.EXPERIENCE_LEVELS:
        out.append("unknown_experience")
    if p.weekly_hours_available is None or not 1 <= p.weekly_hours_available <= 40:
        out.append("hours_out_of_range")
    if p.contribution_type is None or any(c not in PR.CONTRIBUTION_TYPES for c in p.contribution_type):
        out.append("unknown_contribution_type")
    if p.interests is None or any(i not in PR.INTERESTS for i in p.interests):
        out.append("unknown_interest")
    return out


def test_validate_profiles_brute_force(tables):
    got = {r.profile_id: (r.valid, r.problems) for r in PR.validate_profiles(tables["profiles"]).collect()}
    for p in tables["profiles"].collect():
        want = _problems(p)
        assert got[p.profile_id] == (not want, want), p
