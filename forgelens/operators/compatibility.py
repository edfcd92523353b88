"""Profile-to-repository compatibility: four 0-25 dimensions, total, grade,
insights and a side-by-side comparison.

Repository-side values are aggregated once into ``repository_features``
(one row per repository); the profile side is column arithmetic, so a pair's
scores are a projection over a profile row and a feature row. Pairs are either
every profile with every repository or a supplied candidate table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelens import DEFAULT_AS_OF, DEFAULT_DAYS
from forgelens.functions.exprs import title_case
from forgelens.operators.health import LISTING_BEGINNER_PATTERNS, community_health_summary, has_label_like
from forgelens.operators.pulls import (SIZE_L, SIZE_S, SIZE_XL, SIZE_XS, first_pr_stats,
                                       pr_size_analysis)

MAX_POINTS = 25

# Texts shown with each dimension's label.
TECH_EMPTY = ("No Match", "You haven't specified any tech stack preferences.")
TECH_STRONG = "Strong Match"
TECH_WEAK = "Weak Match"
COMMUNITY_BANDS = (
    (20, "Excellent Fit", "Community culture aligns well with your preferences."),
    (12, "Good Fit", "Community is reasonably aligned with your preferences."),
    (None, "Moderate Fit", "Some aspects of the community may not match your preferences."),
)
ENTRY_BANDS = (
    (20, "Low Barrier", "Very welcoming to new contributors."),
    (12, "Moderate Barrier", "Some friction for newcomers, but manageable."),
    (None, "High Barrier", "May be challenging for first-time contributors."),
)
TIME_UNKNOWN = (15, "Unknown", "Not enough data to assess time commitment.")
# (score, label, detail) by weekly hours band and PR complexity.
TIME_UP_TO_5 = {
    "low": (25, "Perfect Match", "PRs are small and fit your available time."),
    "medium": (15, "Tight Fit", "PRs may require focused time blocks."),
    "high": (8, "Time Mismatch", "PRs are large and may exceed your availability."),
}
TIME_UP_TO_15 = {
    "medium": (25, "Perfect Match", "PR complexity matches your availability."),
    "other": (18, "Good Match", "You have enough time for most PRs."),
}
TIME_AMPLE = (25, "Ample Time", "You have plenty of time for any PR size.")

# Grade thresholds with their recommendation.
GRADES = (
    (80, "A", "Excellent fit. Start contributing today!"),
    (65, "B", "Good fit. A few things to consider."),
    (50, "C", "Moderate fit. Read the codebase first."),
    (35, "D", "Challenging fit. Be prepared for friction."),
    (None, "F", "Poor fit. Consider a different repo."),
)
# Next steps by grade group.
ACTIONS_AB = ["→ Read the CONTRIBUTING.md file",
              "→ Browse open issues and find one that interests you",
              "→ Introduce yourself in an issue or discussion"]
ACTIONS_C = ["→ Clone the repo and run it locally first",
             "→ Read through recent PRs to understand the review culture",
             "→ Start with documentation improvements"]
ACTIONS_DF = ["→ Look for repos with a higher compatibility score",
              "→ Build your skills in the repo's primary language first",
              "→ Consider contributing to more beginner-friendly projects"]

DIMENSION_STRUCT = "struct<score:int,max:int,label:string,detail:string>"


# ---------------------------------------------------------------- features

def repository_features(repositories: DataFrame, commits: DataFrame, prs: DataFrame,
                        issues: DataFrame, reviews: DataFrame, as_of=DEFAULT_AS_OF,
                        days: int = DEFAULT_DAYS, beginner_limit: int = 50) -> DataFrame:
    """Every repository-side value the four scores need, one row per repository."""
    beginner = (F.col("state") == "open") & has_label_like(F.col("labels"), LISTING_BEGINNER_PATTERNS)
    summary = community_health_summary(repositories, commits, prs, issues, reviews, as_of, days,
                                       extra_issue_counts={"_cand": beginner})
    sizes = pr_size_analysis(prs)
    small = F.col("size_bucket").isin(SIZE_XS, SIZE_S)
    size_stats = sizes.groupBy("repo_id").agg(
        F.avg(F.when(small, F.col("avg_merge_hours"))).alias("small_pr_hours"),
        F.count_if(small).cast("int").alias("small_buckets"),
        F.sum("total_prs").cast("long").alias("closed_prs"),
        F.sum(F.when(F.col("size_bucket").isin(SIZE_L, SIZE_XL), F.col("total_prs"))).alias("_large"))
    firsts = first_pr_stats(prs)
    out = (repositories.select("repo_id", "primary_language")
           .join(summary, "repo_id", "left").join(size_stats, "repo_id", "left")
           .join(firsts, "repo_id", "left"))
    first_rate = F.when(F.coalesce(F.col("first_time_pr_count"), F.lit(0)) > 0, F.floor(
        (F.col("_first_merged") * 2000 + F.col("first_time_pr_count")) / (F.col("first_time_pr_count") * 2))
        / F.lit(10.0)).otherwise(F.lit(0.0))
    closed = F.coalesce(F.col("closed_prs"), F.lit(0))
    return out.select(
        "repo_id", "primary_language", "commit_frequency_per_week", "pr_comment_avg", "merge_rate",
        "good_first_issues_count", "bus_factor",
        F.least(F.coalesce(F.col("_cand"), F.lit(0)), F.lit(beginner_limit)).cast("long").alias("beginner_issue_rows"),
        first_rate.cast("double").alias("first_time_merge_rate"),
        F.col("small_pr_hours").cast("double"),
        F.coalesce(F.col("small_buckets"), F.lit(0)).cast("int").alias("small_buckets"),
        closed.cast("long").alias("closed_prs"),
        F.when(closed > 0, F.coalesce(F.col("_large"), F.lit(0)) * F.lit(100.0) / closed)
        .cast("double").alias("large_pr_pct"))


# ---------------------------------------------------------------- profile side

def _stack() -> Column:
    return F.coalesce(F.col("tech_stack"), F.array().cast("array<string>"))


def _lang() -> Column:
    return F.lower(F.coalesce(F.col("primary_language"), F.lit("")))


def prepare_features(features: DataFrame) -> DataFrame:
    """Repository-side values every pair reuses, computed once per repository.

    The lower- and title-cased language, the entry-barrier result (it does not
    depend on the profile) and the pull-request complexity band.
    """
    if "_lang" in features.columns:
        return features
    extra = language_columns()
    if "beginner_issue_rows" in features.columns:
        extra.append(entry_barrier().alias("_entry"))
    if "large_pr_pct" in features.columns:
        extra.append(complexity_column())
    return features.select("*", *extra)


def language_columns() -> list[Column]:
    return [_lang().alias("_lang"), title_case(_lang()).alias("_lang_title")]


def complexity_column() -> Column:
    large = F.col("large_pr_pct")
    return F.when(large > 50, "high").when(large > 25, "medium").otherwise("low").alias("_complexity")


def prepare_profiles(profiles: DataFrame) -> DataFrame:
    """Profile-side display values, computed once per profile rather than per pair."""
    return profiles.select(
        *PROFILE_COLUMNS, title_case(_experience()).alias("_exp_title"),
        F.array_join(F.slice(_stack(), 1, 3), ", ").alias("_stack_shown"),
        F.concat(_hours().cast("string"), F.lit(" hours/week")).alias("_hours_shown"),
        F.array_join(F.coalesce(F.col("contribution_type"), F.array().cast("array<string>")), ", ")
        .alias("_types_shown"))


def _flag(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(False))


def _hours() -> Column:
    return F.coalesce(F.col("weekly_hours_available"), F.lit(5))


def _experience() -> Column:
    return F.coalesce(F.col("experience_level"), F.lit("beginner"))


def _dimension(score: Column, label: Column, detail: Column) -> Column:
    return F.struct(score.cast("int").alias("score"), F.lit(MAX_POINTS).alias("max"),
                    label.alias("label"), detail.alias("detail"))


def _banded(score: Column, bands) -> Column:
    label = None
    detail = None
    for threshold, lab, det in bands:
        if threshold is None:
            label = label.otherwise(F.lit(lab))
            detail = detail.otherwise(F.lit(det))
        elif label is None:
            label = F.when(score >= threshold, F.lit(lab))
            detail = F.when(score >= threshold, F.lit(det))
        else:
            label = label.when(score >= threshold, F.lit(lab))
            detail = detail.when(score >= threshold, F.lit(det))
    return _dimension(score, label, detail)


def stack_matches(stack: Column, lang: Column) -> Column:
    """Some lower-cased stack entry is a substring of the lower-cased language."""
    return F.coalesce(F.exists(stack, lambda t: lang.contains(F.lower(t))), F.lit(False))


def _tech_score() -> Column:
    stack = _stack()
    empty = F.size(stack) == 0
    bonus = F.least(F.size(stack), F.lit(2)) * 5
    match = stack_matches(stack, F.col("_lang"))
    return F.when(empty, F.lit(0)).when(match, F.lit(15) + bonus).otherwise(bonus)


def tech_alignment() -> Column:
    stack = _stack()
    empty = F.size(stack) == 0
    match = stack_matches(stack, F.col("_lang"))
    shown = F.col("_lang_title")
    score = _tech_score()
    label = F.when(empty, F.lit(TECH_EMPTY[0])).when(match, F.lit(TECH_STRONG)).otherwise(F.lit(TECH_WEAK))
    detail = (F.when(empty, F.lit(TECH_EMPTY[1]))
              .when(match, F.concat(F.lit("Your "), shown, F.lit(" skills match the repo's primary language.")))
              .otherwise(F.concat(F.lit("Repo uses "), shown, F.lit(", which isn't in your tech stack."))))
    return _dimension(score, label, detail)


def _community_score() -> Column:
    freq = F.col("commit_frequency_per_week")
    comments = F.col("pr_comment_avg")
    activity = F.when(_flag("prefers_active_community"),
                      F.when(freq > 50, 10).when(freq > 20, 7).when(freq > 5, 4).otherwise(2)).otherwise(0)
    reviews = F.when(_flag("comfortable_with_reviews"),
                     F.when(comments > 3, 8).when(comments > 1, 5).otherwise(3)).otherwise(0)
    exp = _experience()
    experience = (F.when((exp == "advanced"), F.when(F.col("bus_factor") <= 2, 7).otherwise(0))
                  .when(exp == "intermediate", F.when(F.col("merge_rate") > 60, 7).otherwise(0))
                  .when((F.col("merge_rate") > 70) & (F.col("good_first_issues_count") > 0), 7)
                  .otherwise(0))
    return F.least(activity + reviews + experience, F.lit(MAX_POINTS))


def community_fit() -> Column:
    return _banded(_community_score(), COMMUNITY_BANDS)


def entry_barrier() -> Column:
    rows = F.col("beginner_issue_rows")
    issues = F.when(rows >= 10, 10).when(rows >= 5, 7).when(rows >= 1, 4).otherwise(0)
    rate = F.col("first_time_merge_rate")
    newcomers = F.when(rate >= 70, 10).when(rate >= 50, 7).when(rate >= 30, 4).otherwise(2)
    hours = F.col("small_pr_hours")
    small = (F.when(F.col("small_buckets") == 0, 0).when(hours.isNull(), 1)
             .when(hours <= 48, 5).when(hours <= 168, 3).otherwise(1))
    score = F.least(issues + newcomers + small, F.lit(MAX_POINTS))
    return _banded(score, ENTRY_BANDS)


def _triple(t) -> tuple[Column, Column, Column]:
    return F.lit(t[0]), F.lit(t[1]), F.lit(t[2])


def _time_parts(which=(0, 1, 2)) -> list[Column]:
    complexity = F.col("_complexity")
    h = _hours()
    parts = []
    for i in which:
        v = (F.when(F.col("closed_prs") == 0, _triple(TIME_UNKNOWN)[i])
             .when((h <= 5) & (complexity == "low"), _triple(TIME_UP_TO_5["low"])[i])
             .when((h <= 5) & (complexity == "medium"), _triple(TIME_UP_TO_5["medium"])[i])
             .when(h <= 5, _triple(TIME_UP_TO_5["high"])[i])
             .when((h <= 15) & (complexity == "medium"), _triple(TIME_UP_TO_15["medium"])[i])
             .when(h <= 15, _triple(TIME_UP_TO_15["other"])[i])
             .otherwise(_triple(TIME_AMPLE)[i]))
        parts.append(v)
    return parts


def time_commitment() -> Column:
    return _dimension(*_time_parts())


def grade_columns(total: Column) -> list[Column]:
    grade = None
    rec = None
    for threshold, g, r in GRADES:
        if threshold is None:
            grade, rec = grade.otherwise(F.lit(g)), rec.otherwise(F.lit(r))
        elif grade is None:
            grade, rec = F.when(total >= threshold, F.lit(g)), F.when(total >= threshold, F.lit(r))
        else:
            grade, rec = grade.when(total >= threshold, F.lit(g)), rec.when(total >= threshold, F.lit(r))
    return [grade.alias("grade"), rec.alias("recommendation")]


def _actions(grade: Column) -> Column:
    def arr(items):
        return F.array(*[F.lit(x) for x in items])
    return F.when(grade.isin("A", "B"), arr(ACTIONS_AB)).when(grade == "C", arr(ACTIONS_C)).otherwise(arr(ACTIONS_DF))


def insight_columns() -> list[Column]:
    dims = F.array(F.col("tech_alignment"), F.col("community_fit"), F.col("entry_barrier"),
                   F.col("time_commitment"))

    def line(symbol):
        return lambda d: F.concat(F.lit(symbol + " "), d["label"], F.lit(": "), d["detail"])
    return [
        F.transform(F.filter(dims, lambda d: d["score"] >= 15), line("✓")).alias("strengths"),
        F.transform(F.filter(dims, lambda d: d["score"] < 15), line("⚠")).alias("concerns"),
        _actions(F.col("grade")).alias("action_items"),
    ]


# ---------------------------------------------------------------- pairs

PROFILE_COLUMNS = ("profile_id", "tech_stack", "experience_level", "contribution_type",
                   "weekly_hours_available", "comfortable_with_reviews", "prefers_active_community")


def profile_repository_pairs(profiles: DataFrame, features: DataFrame, pairs: DataFrame) -> DataFrame:
    """Profile rows side by side with repository feature rows for each ``(profile_id, repo_id)`` of ``pairs``."""
    return pairs.select("profile_id", "repo_id").join(prepare_profiles(profiles), "profile_id") \
        .join(prepare_features(features), "repo_id")


def scored_pairs(pairs: DataFrame) -> DataFrame:
    """All four dimension structs, total, grade and recommendation per pair."""
    dims = pairs.select("*", tech_alignment().alias("tech_alignment"), community_fit().alias("community_fit"),
                        F.col("_entry").alias("entry_barrier"), time_commitment().alias("time_commitment"))
    total = (F.col("tech_alignment.score") + F.col("community_fit.score") + F.col("entry_barrier.score")
             + F.col("time_commitment.score"))
    return dims.select("*", total.cast("int").alias("total_score"), *grade_columns(total))


def _dim_cols(struct_name: str) -> list[Column]:
    return [F.col(f"{struct_name}.score").alias("score"), F.col(f"{struct_name}.max").alias("max"),
            F.col(f"{struct_name}.label").alias("label"), F.col(f"{struct_name}.detail").alias("detail")]


def score_tech_alignment(pairs: DataFrame) -> DataFrame:
    return pairs.select("profile_id", "repo_id", tech_alignment().alias("d")).select(
        "profile_id", "repo_id", *_dim_cols("d"))


def score_community_fit(pairs: DataFrame) -> DataFrame:
    return pairs.select("profile_id", "repo_id", community_fit().alias("d")).select(
        "profile_id", "repo_id", *_dim_cols("d"))


def score_entry_barrier(features: DataFrame) -> DataFrame:
    return prepare_features(features).select("repo_id", F.col("_entry").alias("d")).select(
        "repo_id", *_dim_cols("d"))


def score_time_commitment(pairs: DataFrame) -> DataFrame:
    return pairs.select("profile_id", "repo_id", time_commitment().alias("d")).select(
        "profile_id", "repo_id", *_dim_cols("d"))


def compatibility_score(pairs: DataFrame) -> DataFrame:
    """Four scores, total, grade and recommendation; no label or detail text is built."""
    scores = pairs.select(
        "profile_id", "repo_id", _tech_score().cast("int").alias("tech_score"),
        _community_score().cast("int").alias("community_score"),
        F.col("_entry.score").alias("entry_score"), _time_parts((0,))[0].cast("int").alias("time_score"))
    total = F.col("tech_score") + F.col("community_score") + F.col("entry_score") + F.col("time_score")
    return scores.select("*", total.cast("int").alias("total_score"), *grade_columns(total))


def compatibility_insights(pairs: DataFrame) -> DataFrame:
    return scored_pairs(pairs).select("profile_id", "repo_id", *insight_columns())


def compatibility_report(pairs: DataFrame) -> DataFrame:
    s = scored_pairs(pairs)
    return s.select("profile_id", "repo_id", "total_score", "grade", "recommendation",
                    "tech_alignment", "community_fit", "entry_barrier", "time_commitment",
                    *insight_columns())


def match_tier(score: Column) -> Column:
    pct = score * 4
    return F.when(pct >= 80, "✓✓✓").when(pct >= 60, "✓✓").when(pct >= 40, "✓").otherwise("✗")


def profile_repo_comparison(pairs: DataFrame) -> DataFrame:
    """Four rows per pair: stack, experience, availability and contribution type."""
    s = pairs.select("profile_id", "repo_id", "primary_language", "_exp_title", "_stack_shown",
                     "_hours_shown", "_types_shown", _tech_score().alias("t_score"),
                     _community_score().alias("c_score"), community_fit()["label"].alias("c_label"),
                     *[c.alias(n) for c, n in zip(_time_parts((0, 1)), ("w_score", "w_label"))])

    def row(dimension, profile_value, repo_value, match):
        return F.struct(F.lit(dimension).alias("dimension"), profile_value.alias("profile_value"),
                        repo_value.alias("repo_value"), match.alias("match"))

    rows = F.array(
        row("Tech Stack", F.col("_stack_shown"), F.coalesce(F.col("primary_language"), F.lit("")),
            match_tier(F.col("t_score"))),
        row("Experience Level", F.col("_exp_title"), F.col("c_label"), match_tier(F.col("c_score"))),
        row("Weekly Availability", F.col("_hours_shown"), F.col("w_label"), match_tier(F.col("w_score"))),
        row("Contribution Type", F.col("_types_shown"), F.lit("Code contributions"), F.lit("✓")),
    )
    return s.select("profile_id", "repo_id", F.inline(rows))


# ---------------------------------------------------------------- top-k per profile

_EXPERIENCE_CLASSES = ("advanced", "intermediate", "other")
_HOURS_CLASSES = ("up_to_5", "up_to_15", "more")


def _classes_literal() -> Column:
    """Every profile class that changes the community or time score (36 in all)."""
    items = []
    for prefers in (False, True):
        for reviews in (False, True):
            for exp in _EXPERIENCE_CLASSES:
                for hours in _HOURS_CLASSES:
                    items.append(F.struct(F.lit(prefers).alias("prefers_active_community"),
                                          F.lit(reviews).alias("comfortable_with_reviews"),
                                          F.lit(exp).alias("exp_class"),
                                          F.lit(hours).alias("hours_class")))
    return F.array(*items)


def _profile_class(df: DataFrame) -> DataFrame:
    exp = _experience()
    h = _hours()
    return df.withColumn("exp_class", F.when(exp.isin("advanced", "intermediate"), exp).otherwise("other")) \
        .withColumn("hours_class", F.when(h <= 5, "up_to_5").when(h <= 15, "up_to_15").otherwise("more"))


_CLASS_KEYS = ["prefers_active_community", "comfortable_with_reviews", "exp_class", "hours_class"]


def best_repositories_per_profile(profiles: DataFrame, features: DataFrame, repositories: DataFrame,
                                  k: int = 5) -> DataFrame:
    """The ``k`` best repositories per profile, without scoring every pair.

    A pair's total is the profile's stack bonus, plus 15 when the stack
    matches the language, plus a repository value that depends on the profile
    only through its class (preferences, experience, hours band; 36 classes).
    So a profile's top ``k`` lies within the top ``k`` of its class overall
    together with, for each of its stack entries, the top ``k`` of its class
    among repositories whose language contains that entry. Those candidate
    lists are small per class; each profile scores only its candidates.
    Language containment is an equi-join on the substrings of each distinct
    language, not a product of entries and languages.
    """
    names = repositories.select("repo_id", "full_name")
    features = prepare_features(features)
    feats = features.join(names, "repo_id")
    # Repository value per class: community + entry + time, with a representative profile row.
    per_class = feats.select("*", F.explode(_classes_literal()).alias("cls")).select(
        "*", *[F.col(f"cls.{c}").alias(c) for c in _CLASS_KEYS])
    rep_hours = (F.when(F.col("hours_class") == "up_to_5", 5).when(F.col("hours_class") == "up_to_15", 15)
                 .otherwise(16))
    rep_exp = F.when(F.col("exp_class") == "other", F.lit("beginner")).otherwise(F.col("exp_class"))
    valued = per_class.select(
        "repo_id", "full_name", "primary_language", *_CLASS_KEYS,
        rep_hours.alias("weekly_hours_available"), rep_exp.alias("experience_level"),
        *[c for c in features.columns if c not in ("repo_id", "primary_language")])
    valued = valued.select(
        "repo_id", "full_name", "primary_language", "_lang", *_CLASS_KEYS,
        (_community_score() + F.col("_entry.score") + _time_parts((0,))[0]).alias("base"))
    order = [F.desc("base"), F.asc("full_name"), F.asc("repo_id")]

    top_any = (valued.withColumn("_r", F.row_number().over(Window.partitionBy(*_CLASS_KEYS).orderBy(*order)))
               .where(F.col("_r") <= k).select(*_CLASS_KEYS, "repo_id"))

    entries = (profiles.select(F.explode(_stack()).alias("t")).select(F.lower("t").alias("t"))
               .where(F.col("t").isNotNull()).distinct())
    langs = features.select(F.col("_lang").alias("lang")).distinct()
    # every substring of a language, the empty one included
    subs = langs.select("lang", F.explode(F.sequence(F.lit(0), F.length("lang"))).alias("i")).select(
        "lang", "i", F.explode(F.sequence(F.lit(0), F.length("lang") - F.col("i"))).alias("n")).select(
        "lang", F.substring(F.col("lang"), F.col("i") + 1, F.col("n")).alias("t")).distinct()
    lang_entry = subs.join(entries, "t")
    matched = valued.withColumnRenamed("_lang", "lang").join(lang_entry, "lang")
    top_entry = (matched.withColumn("_r", F.row_number().over(
        Window.partitionBy(*_CLASS_KEYS, "t").orderBy(*order)))
        .where(F.col("_r") <= k).select(*_CLASS_KEYS, "t", "repo_id"))

    prof = _profile_class(profiles.select(*PROFILE_COLUMNS))
    prof = prof.withColumn("prefers_active_community", _flag("prefers_active_community")) \
        .withColumn("comfortable_with_reviews", _flag("comfortable_with_reviews"))
    # top_any holds at most 36 classes times k rows, whatever the data size
    by_class = prof.select("profile_id", *_CLASS_KEYS).join(F.broadcast(top_any), _CLASS_KEYS)
    by_entry = (prof.select("profile_id", *_CLASS_KEYS, F.explode(_stack()).alias("t"))
                .select("profile_id", *_CLASS_KEYS, F.lower("t").alias("t"))
                .join(top_entry, _CLASS_KEYS + ["t"]))
    candidates = (by_class.select("profile_id", "repo_id")
                  .unionByName(by_entry.select("profile_id", "repo_id")).distinct())
    pairs = profile_repository_pairs(profiles, features, candidates)
    scored = compatibility_score(pairs).join(names, "repo_id")
    w = Window.partitionBy("profile_id").orderBy(F.desc("total_score"), F.asc("full_name"), F.asc("repo_id"))
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("profile_id", F.col("rank").cast("int"), "repo_id", "full_name", "total_score", "grade"))
