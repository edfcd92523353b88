"""Steps of newcomers, and beginner issues found by their titles, on small made-up tables."""

from datetime import datetime, timezone

from forgelens import jobs
from forgelens.operators.newcomers import newcomer_journey
from forgelens.sources.tables import ISSUES, PULL_REQUESTS, REVIEWS, table_path


def day(n):
    return datetime(2024, 1, n, tzinfo=timezone.utc)


def pull(number, author, state="open", merged=False, created=day(10), repo=1):
    return (repo, number, "t", author, state, merged, created, None, None, 0, 0, 0, 0, [])


def journey(spark, prs, reviews):
    rows = newcomer_journey(spark.createDataFrame(prs, PULL_REQUESTS), spark.createDataFrame(reviews, REVIEWS)).collect()
    return {(r.repo_id, r.year, r.outcome): (r.newcomers, r.reviewed, r.returned, r.became_reviewers) for r in rows}


def test_steps_of_newcomers(spark):
    prs = [pull(1, "ann", "closed", True), pull(5, "ann"), pull(2, "bob", "closed"), pull(3, None), pull(4, "cy"),
           pull(6, "dee"), pull(7, "Ann", "Closed", created=datetime(2023, 12, 31, 23, tzinfo=timezone.utc))]
    reviews = [
        (1, 1, "ann", "APPROVED", day(11)),       # of her own: no step
        (1, 5, "bob", "APPROVED", day(11)),       # ann's second one; bob becomes a reviewer
        (1, 2, "ann", "COMMENTED", day(10)),      # bob's first one; not after ann's first, so no step for her
        (1, 3, "cy", "APPROVED", day(12)),        # nobody's pull request counts as someone else's
        (1, 99, "dee", "APPROVED", day(12)),      # not stored
        (1, 6, None, "APPROVED", day(12)),        # unknown reviewer
    ]
    expected = {(1, 2024, "merged"): (1, 0, 1, 0), (1, 2024, "rejected"): (1, 1, 0, 1),
                (1, 2024, "open"): (2, 0, 0, 1), (1, 2023, "open"): (1, 0, 0, 0)}
    assert journey(spark, prs, reviews) == expected
    assert journey(spark, prs, reviews * 3) == expected
    assert journey(spark, [], reviews) == {}


def test_hidden_beginner_issues(spark, tmp_path):
    easy = ["fix spelling in the {} page", "correct a broken link in {}", "small spelling error near {}"]
    hard = ["deadlock while {} replicates", "data loss when {} restarts", "redesign the {} protocol"]
    parts = [f"part{i}" for i in range(60)]
    rows = []
    for i, part in enumerate(parts):
        for kind, label in ((easy, "Good First Issue"), (hard, "bug")):
            rows.append((1, len(rows), kind[i % 3].format(part), "a", "closed", day(1), None, None, [label], 0))
    rows += [(2, 1, "spelling error in the manual page", "a", "open", day(1), None, None, [], 0),
             (2, 2, "deadlock and data loss", "a", "open", day(1), None, None, None, 0),
             (2, 3, "fix spelling", "a", "open", day(1), None, None, ["easy"], 0),
             (2, 4, "fix spelling", "a", "closed", day(1), None, None, [], 0)]
    spark.createDataFrame(rows, ISSUES).write.parquet(table_path(f"{tmp_path}/some", "issues"))
    found = jobs.hidden_beginner_issues(spark, f"{tmp_path}/some").collect()
    assert [(r.repo_id, r.issue_number) for r in found] == [(2, 1)]
    assert found[0].held_out_area > 0.9
    spark.createDataFrame(rows[-4:], ISSUES).write.parquet(table_path(f"{tmp_path}/few", "issues"))
    assert jobs.hidden_beginner_issues(spark, f"{tmp_path}/few").collect() == []
