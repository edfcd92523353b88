"""Boundary behaviour of the expression helpers and the scoring ladders."""

import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from forgelens.functions.exprs import (exact_quantiles, histogram, ratio_round, secs_between, title_case,
                                       week_label)
from forgelens.operators import compatibility as K
from forgelens.operators.pulls import size_bucket


def utc(*a):
    return datetime(*a, tzinfo=timezone.utc)


def test_week_labels_follow_monday_numbering(spark):
    days = [(utc(2023, 1, 1), "2023-00"), (utc(2024, 12, 31), "2024-53"), (utc(2025, 1, 1), "2025-00"),
            (utc(2024, 1, 1), "2024-01"), (utc(2024, 1, 7, 23, 59), "2024-01"), (utc(2024, 1, 8), "2024-02")]
    df = spark.createDataFrame([(d,) for d, _ in days], "t timestamp")
    got = [r[0] for r in df.select(week_label(F.col("t"))).collect()]
    assert got == [w for _, w in days]


def test_week_labels_match_strftime_over_years(spark):
    df = spark.sql("select explode(sequence(timestamp'1995-12-25 12:00:00', timestamp'2031-01-08 12:00:00', "
                   "interval 1 day)) as t")
    rows = df.select("t", week_label(F.col("t")).alias("w")).collect()
    assert len(rows) > 12000
    bad = [r for r in rows if r.w != r.t.strftime("%Y-%W")]
    assert not bad


def test_ratio_round_is_exact_half_away_from_zero(spark):
    cases = [(18, 3600, 2, 0.01), (-18, 3600, 2, -0.01), (17, 3600, 2, 0.0), (1, 8, 1, 0.1),
             (3, 8, 2, 0.38), (-3, 8, 2, -0.38), (5, 10, 0, 1.0), (0, 7, 1, 0.0), (200, 3, 1, 66.7)]
    for a, b, digits, want in cases:
        got = spark.createDataFrame([(a, b)], "n long, d long").select(
            ratio_round(F.col("n"), F.col("d"), digits)).first()[0]
        assert got == want, (a, b, digits)
    assert spark.createDataFrame([(1, 0)], "n long, d long").select(
        ratio_round(F.col("n"), F.col("d"), 1)).first()[0] is None


def test_seconds_truncate_toward_zero(spark):
    df = spark.createDataFrame([(utc(2024, 1, 1, 0, 0, 1), utc(2024, 1, 1, 0, 0, 0))], "a timestamp, b timestamp")
    df = df.withColumn("a", F.col("a") + F.expr("interval 500 milliseconds"))
    assert df.select(secs_between(F.col("a"), F.col("b"))).first()[0] == -1
    assert df.select(secs_between(F.col("b"), F.col("a"))).first()[0] == 1


def test_title_case(spark):
    words = ["objective-c", "c#", "javascript", "jupyter notebook", "", "c++", "vim script", "F#"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r[0] for r in df.select(title_case(F.col("w"))).collect()]
    assert got == [w.title() for w in words]


def test_size_bucket_boundaries(spark):
    sizes = [49, 50, 199, 200, 499, 500, 999, 1000, None]
    df = spark.createDataFrame([(s, 0) for s in sizes], "a long, d long")
    got = [r[0] for r in df.select(size_bucket(F.col("a"), F.col("d"))).collect()]
    assert got == ["XS (< 50 lines)", "S (50-200)", "S (50-200)", "M (200-500)", "M (200-500)",
                   "L (500-1000)", "L (500-1000)", "XL (1000+)", "XL (1000+)"]


def test_grades_at_thresholds(spark):
    totals = [34, 35, 49, 50, 64, 65, 79, 80]
    df = spark.createDataFrame([(t,) for t in totals], "t int")
    got = [r[0] for r in df.select(K.grade_columns(F.col("t"))[0]).collect()]
    assert got == ["F", "D", "D", "C", "C", "B", "B", "A"]


@pytest.mark.parametrize("hours,large,want", [
    (5, 10.0, 25), (5, 30.0, 15), (5, 60.0, 8), (6, 10.0, 18), (15, 30.0, 25), (15, 60.0, 18),
    (16, 60.0, 25), (None, 60.0, 8), (0, 30.0, 15), (168, 10.0, 25)])
def test_time_commitment_matrix(spark, hours, large, want):
    df = spark.createDataFrame([(hours, large, 10)], "weekly_hours_available int, large_pr_pct double, closed_prs long")
    assert df.select("*", K.complexity_column()).select(K.time_commitment()["score"]).first()[0] == want


def test_time_commitment_without_closed_prs(spark):
    df = spark.createDataFrame([(40, None, 0)], "weekly_hours_available int, large_pr_pct double, closed_prs long")
    assert df.select("*", K.complexity_column()).select(K.time_commitment()["label"]).first()[0] == "Unknown"


def test_tech_alignment_rules(spark):
    rows = [(["Java"], "JavaScript", 20), (["JavaScript"], "Java", 5), ([" python "], "Python", 5),
            ([], "Python", 0), (None, "Go", 0), (["go", "rust", "c"], None, 10), (["Go", "Rust"], "go", 25)]
    df = spark.createDataFrame([(a, b) for a, b, _ in rows], "tech_stack array<string>, primary_language string")
    got = [r[0] for r in df.select("*", *K.language_columns()).select(K.tech_alignment()["score"]).collect()]
    assert got == [w for _, _, w in rows]


def test_histogram_equal_values_and_caps(spark):
    vals = [(1, 5.0), (1, 5.0), (2, 0.0), (2, 10.0), (2, 3.0), (2, 9.99)]
    df = spark.createDataFrame(vals, "repo_id long, v double")
    rows = {(r.repo_id, r.bin): r for r in histogram(df, "repo_id", "v", 10, "n").collect()}
    assert rows[(1, 1)].n == 2 and rows[(1, 1)].bin_start == 5.0 and rows[(1, 1)].bin_end == 5.0
    assert rows[(2, 10)].n == 2 and rows[(2, 1)].n == 1 and rows[(2, 4)].n == 1
    assert sum(r.n for r in rows.values()) == len(vals)


def _brute_quantile(values, p):
    v = sorted(values)
    h = p * (len(v) - 1)
    i = int(h)
    f = h - i
    return v[i] if f == 0 else v[i] + f * (v[i + 1] - v[i])


def test_exact_quantiles_against_brute_force(spark):
    rng = random.Random(7)
    data = []
    for g in range(6):
        n = rng.choice([1, 2, 3, 10, 57])
        data += [(g, float(rng.choice([rng.randint(-50, 500), 7]))) for _ in range(n)]
    df = spark.createDataFrame(data, "g long, v double")
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", {"med": 0.5, "p90": 0.9}).collect()}
    for g in {d[0] for d in data}:
        vals = [v for k, v in data if k == g]
        assert got[g].n == len(vals)
        assert got[g].med == pytest.approx(_brute_quantile(vals, 0.5))
        assert got[g].p90 == pytest.approx(_brute_quantile(vals, 0.9))


def test_approx_percentiles_within_rank_error(spark):
    from forgelens.operators.pulls import approx_pr_merge_time_percentiles
    rng = random.Random(3)
    rows = []
    base = utc(2026, 10, 1)
    for repo in range(4):
        for k in range(rng.choice([1, 2, 5, 40, 300])):
            rows.append((repo, k, base, rng.randint(1, 10_000_000)))
    df = spark.createDataFrame(rows, "repo_id long, pr_number long, created_at timestamp, s long").select(
        "repo_id", "pr_number", F.lit("t").alias("title"), F.lit("a").alias("author_username"),
        F.lit(True).alias("is_merged"), "created_at",
        (F.col("created_at") + F.make_interval(secs=F.col("s"))).alias("merged_at"))
    got = {r.repo_id: r for r in approx_pr_merge_time_percentiles(df).collect()}
    for repo in {r[0] for r in rows}:
        hours = sorted(((2 * s * 100 + 3600) // 7200) / 100 for rp, _, _, s in rows if rp == repo)
        n = len(hours)
        for p, col in ((0.5, "median_merge_hours"), (0.9, "p90_merge_hours")):
            value = getattr(got[repo], col)
            ranks = [i for i, h in enumerate(hours) if abs(h - value) < 1e-9]
            assert ranks, (repo, p, value)
            target = p * (n - 1)
            if n <= 100:
                assert any(int(target) <= r <= int(target) + 1 for r in ranks), (repo, p)
            else:
                assert min(abs(r - target) for r in ranks) <= 0.01 * n, (repo, p)


def test_approx_issue_median_on_real_tables(spark):
    import os

    from forgelens.operators.maintainers import approx_issue_response_median, issue_response_times
    from forgelens.sources.tables import read_table
    issues = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "issues")
    values = {}
    for r in issue_response_times(issues).collect():
        values.setdefault(r.repo_id, []).append(r.response_time_hours)
    for r in approx_issue_response_median(issues).collect():
        v = sorted(values[r.repo_id])
        n = len(v)
        assert r.answered_issues == n
        ranks = [i for i, x in enumerate(v) if x == r.median_response_hours]
        target = 0.5 * (n - 1)
        if n <= 100:
            assert any(int(target) <= i <= int(target) + 1 for i in ranks)
        else:
            assert min(abs(i - target) for i in ranks) <= 0.01 * n


def test_exact_quantiles_large_skewed_group(spark):
    rng = random.Random(11)
    data = [(0, float(rng.choice([rng.randint(0, 100000), 42, 42, 7]) / 100)) for _ in range(30000)]
    data += [(1, float(rng.randint(-500, 500))) for _ in range(997)] + [(2, 3.0)] * 5
    df = spark.createDataFrame(data, "g long, v double")
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", {"med": 0.5, "p90": 0.9, "p1": 0.01}).collect()}
    for g in (0, 1, 2):
        vals = [v for k, v in data if k == g]
        assert got[g].n == len(vals)
        for name, p in (("med", 0.5), ("p90", 0.9), ("p1", 0.01)):
            assert getattr(got[g], name) == pytest.approx(_brute_quantile(vals, p)), (g, name)
