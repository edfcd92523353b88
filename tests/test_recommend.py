"""Recommendations against a plain version, and their use against a ranking by number of people."""

from collections import Counter
from datetime import datetime, timedelta, timezone

from forgelens import jobs
from forgelens.operators import recommend as R
from forgelens.sources.tables import read_table, table_path
from tests.conftest import data_dir


def plain_ranking(known, repositories, k):
    """``known`` maps people to their repositories in the order of joining, fewer than 30 each."""
    people = Counter(r for own in known.values() for r in own)
    pairs = Counter((a, b) for own in known.values() for a in own for b in own if a != b)
    top, rows = max(people.values()), []
    for person, own in known.items():
        scores = {b: sum(pairs[a, b] * R.UNIT // people[a] for a in own if pairs[a, b]) + people[b] / (top + 1)
                  for b in repositories if b not in own}
        best = sorted(scores, key=lambda b: (-scores[b], b))[:k]
        rows += [(person, i, b) for i, b in enumerate(best, 1)]
    return sorted(rows)


def made_up_people(spark):
    start, known = datetime(2024, 1, 1, tzinfo=timezone.utc), {}
    for i in range(60):
        known[f"p{i}"] = [r for r in dict.fromkeys([i % 7, (i * i) % 11, (i % 3) * 4 + 1])]
    rows = [(p, r, start + timedelta(days=n)) for p, own in known.items() for n, r in enumerate(own)]
    repositories = spark.createDataFrame([(r,) for r in range(15)], "repo_id long")
    return known, spark.createDataFrame(rows, "person string, repo_id long, joined_at timestamp"), repositories


def test_ranking_equals_a_plain_one(spark):
    known, rows, repositories = made_up_people(spark)
    for k in (3, 40):
        found = R.recommend(rows, repositories, k).collect()
        assert sorted((r["person"], r["rank"], r["repo_id"]) for r in found) == plain_ranking(known, range(15), k)


def test_people_who_know_everything_or_thousands(spark):
    rows = spark.range(3_000).selectExpr("'all' as person", "id as repo_id", "timestamp'2024-01-01' as joined_at").unionByName(
        spark.sql("select 'one' as person, 5L as repo_id, cast(null as timestamp) as joined_at"))
    popular = R.popularity(rows, spark.range(3_001).toDF("repo_id"))
    assert R.near_repositories(rows, popular, neighbours=10_000).count() < 2 * 30 * 3_000
    found = {(r["person"], r["rank"]): r["repo_id"] for r in R.recommend(rows, spark.range(3_001).toDF("repo_id"), 2).collect()}
    assert found[("all", 1)] == 3_000 and len(found) == 3


def test_it_beats_popularity_and_skips_known_repositories(spark, tmp_path):
    root = data_dir("sf0.01")
    found = jobs.recommend_next_repositories(spark, root, out_dir=str(tmp_path))
    shares = {r["ranking"]: r for r in spark.read.parquet(table_path(str(tmp_path), "held_out_shares")).collect()}
    assert shares["learned"]["pairs"] >= 100 and shares["learned"]["share"] > shares["popularity"]["share"]
    known = R.known_repositories(*(read_table(spark, root, t) for t in ("repositories", "commits", "pull_requests")))
    assert found.join(known, ["person", "repo_id"], "left_semi").count() == 0
    assert found.select("person").distinct().count() == known.select("person").distinct().count()
    assert not known.where("person = '' or person like '%[bot]'").count()
