"""Runnable jobs: each reads the tables under a store root and runs one operator.

Every job takes ``(spark, root)`` plus keyword parameters with the documented
defaults, so it can be scheduled as is or called from another plan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens import DEFAULT_AS_OF, DEFAULT_DAYS
from forgelens.operators import activity as AC
from forgelens.operators import beginner_issues as BI
from forgelens.operators import compatibility as K
from forgelens.operators import contributors as C
from forgelens.operators import fetching as FP
from forgelens.operators import health as H
from forgelens.operators import likelihood as ML
from forgelens.operators import load as L
from forgelens.operators import maintainers as M
from forgelens.operators import newcomers as NC
from forgelens.operators import normalize as N
from forgelens.operators import profiles as Q_PROFILES
from forgelens.operators import pulls as P
from forgelens.operators import quality as Q
from forgelens.operators import recommend as RC
from forgelens.operators import relations as RL
from forgelens.operators import reviewers as RV
from forgelens.operators import sync as SY
from forgelens.operators import waits as W
from forgelens.plans import report as R
from forgelens.plans.snapshot import new_run_dir, publish
from forgelens.session import materialized, output_dir, prepare_session
from forgelens.sources import api_pages as A
from forgelens.sources.parts import part_of, read_list, read_parts, write_list, write_parts
from forgelens.sources.record_fields import record_schema_report as field_report
from forgelens.sources.tables import SCHEMAS, STORED_TABLES, Store, stream_place, table_entry, table_path
from forgelens.streaming import ingest_stream as IS
from forgelens.streaming import weekly_commits as WC


def _store(spark: SparkSession, root: str) -> Store:
    prepare_session(spark)
    return Store(spark, root)


# Contributors

def top_contributors(spark, root, as_of=DEFAULT_AS_OF, days=DEFAULT_DAYS, n=10) -> DataFrame:
    return C.top_contributors(_store(spark, root).commits, as_of, days, n)


def contributor_weekly_activity(spark, root, as_of=DEFAULT_AS_OF, days=DEFAULT_DAYS) -> DataFrame:
    return C.contributor_weekly_activity(_store(spark, root).commits, as_of, days)


def contributor_retention(spark, root, denominator="cohort") -> DataFrame:
    return C.contributor_retention(_store(spark, root).commits, denominator)


def retention_matrix(spark, root) -> DataFrame:
    return C.retention_matrix(C.contributor_retention(_store(spark, root).commits))


def bus_factor(spark, root, as_of=DEFAULT_AS_OF, days=DEFAULT_DAYS) -> DataFrame:
    s = _store(spark, root)
    return C.bus_factor(s.repositories, s.commits, as_of, days)


# Pull requests

def pr_merge_rate(spark, root, as_of=DEFAULT_AS_OF, days=DEFAULT_DAYS) -> DataFrame:
    s = _store(spark, root)
    return P.pr_merge_rate(s.repositories, s.pull_requests, as_of, days)


def pr_merge_times(spark, root, as_of=DEFAULT_AS_OF, days=DEFAULT_DAYS) -> DataFrame:
    return P.pr_merge_times(_store(spark, root).pull_requests, as_of, days)


def pr_merge_time_percentiles(spark, root, as_of=DEFAULT_AS_OF, days=DEFAULT_DAYS) -> DataFrame:
    return P.pr_merge_time_percentiles(_store(spark, root).pull_requests, as_of, days)


def approx_pr_merge_time_percentiles(spark, root, as_of=DEFAULT_AS_OF, days=DEFAULT_DAYS) -> DataFrame:
    return P.approx_pr_merge_time_percentiles(_store(spark, root).pull_requests, as_of, days)


def pr_merge_time_histogram(spark, root, as_of=DEFAULT_AS_OF, days=DEFAULT_DAYS, bins=30) -> DataFrame:
    return P.pr_merge_time_histogram(_store(spark, root).pull_requests, as_of, days, bins)


def pr_weekly_activity(spark, root, as_of=DEFAULT_AS_OF, days=DEFAULT_DAYS) -> DataFrame:
    return P.pr_weekly_activity(_store(spark, root).pull_requests, as_of, days)


def pr_size_analysis(spark, root) -> DataFrame:
    return P.pr_size_analysis(_store(spark, root).pull_requests)


def first_time_contributor_prs(spark, root) -> DataFrame:
    s = _store(spark, root)
    return P.first_time_contributor_prs(s.repositories, s.pull_requests)


# Maintainers and issues

def maintainer_activity(spark, root, as_of=DEFAULT_AS_OF, days=DEFAULT_DAYS) -> DataFrame:
    s = _store(spark, root)
    return M.maintainer_activity(s.reviews, s.pull_requests, as_of, days)


def issue_response_times(spark, root, as_of=DEFAULT_AS_OF, days=DEFAULT_DAYS) -> DataFrame:
    return M.issue_response_times(_store(spark, root).issues, as_of, days)


def issue_response_median(spark, root, as_of=DEFAULT_AS_OF, days=DEFAULT_DAYS) -> DataFrame:
    return M.issue_response_median(_store(spark, root).issues, as_of, days)


def approx_issue_response_median(spark, root, as_of=DEFAULT_AS_OF, days=DEFAULT_DAYS) -> DataFrame:
    return M.approx_issue_response_median(_store(spark, root).issues, as_of, days)


def issue_response_histogram(spark, root, as_of=DEFAULT_AS_OF, days=DEFAULT_DAYS, bins=25) -> DataFrame:
    return M.issue_response_histogram(_store(spark, root).issues, as_of, days, bins)


def issue_close_rate(spark, root, as_of=DEFAULT_AS_OF, days=DEFAULT_DAYS) -> DataFrame:
    s = _store(spark, root)
    return M.issue_close_rate(s.repositories, s.issues, as_of, days)


def pr_review_coverage(spark, root, as_of=DEFAULT_AS_OF, days=DEFAULT_DAYS) -> DataFrame:
    s = _store(spark, root)
    return M.pr_review_coverage(s.repositories, s.pull_requests, as_of, days)


def time_to_first_review(spark, root, as_of=DEFAULT_AS_OF, days=DEFAULT_DAYS) -> DataFrame:
    s = _store(spark, root)
    return M.time_to_first_review(s.repositories, s.pull_requests, s.reviews, as_of, days)


def maintainer_responsiveness(spark, root, as_of=DEFAULT_AS_OF, days=DEFAULT_DAYS) -> DataFrame:
    s = _store(spark, root)
    return M.maintainer_responsiveness(s.repositories, s.issues, s.pull_requests, s.reviews, as_of, days)


# Community health

def community_health_summary(spark, root, as_of=DEFAULT_AS_OF, days=DEFAULT_DAYS) -> DataFrame:
    s = _store(spark, root)
    return H.community_health_summary(s.repositories, s.commits, s.pull_requests, s.issues, s.reviews,
                                      as_of, days)


def good_first_issues(spark, root, limit=20) -> DataFrame:
    return H.good_first_issues(_store(spark, root).issues, limit)


def weekly_activity_trend(spark, root, as_of=DEFAULT_AS_OF, weeks=12) -> DataFrame:
    s = _store(spark, root)
    return H.weekly_activity_trend(s.commits, s.pull_requests, s.issues, as_of, weeks)


def weekly_activity_all_weeks(spark, root, as_of=DEFAULT_AS_OF, weeks=12) -> DataFrame:
    s = _store(spark, root)
    return H.weekly_activity_all_weeks(s.commits, s.pull_requests, s.issues, as_of, weeks)


def health_radar(spark, root, as_of=DEFAULT_AS_OF, days=DEFAULT_DAYS) -> DataFrame:
    return H.health_radar(community_health_summary(spark, root, as_of, days))


def health_verdict(spark, root, as_of=DEFAULT_AS_OF, days=DEFAULT_DAYS) -> DataFrame:
    return H.health_verdict(health_radar(spark, root, as_of, days))


# Compatibility

def repository_features(spark, root, as_of=DEFAULT_AS_OF, days=DEFAULT_DAYS) -> DataFrame:
    s = _store(spark, root)
    return K.repository_features(s.repositories, s.commits, s.pull_requests, s.issues, s.reviews,
                                 as_of, days)


def score_entry_barrier(spark, root, as_of=DEFAULT_AS_OF, days=DEFAULT_DAYS) -> DataFrame:
    return K.score_entry_barrier(repository_features(spark, root, as_of, days))


def _best_matches(spark, root, as_of, days, k):
    """The ``k`` best repositories of every profile, and these pairs with all their features.

    The feature table (one row per repository) is computed once and
    checkpointed, as several branches of the plan read it.
    """
    s = _store(spark, root)
    features = materialized(spark, K.prepare_features(repository_features(spark, root, as_of, days)))
    best = K.best_repositories_per_profile(s.profiles, features, s.repositories, k)
    return s.profiles, features, best


def best_match_report(spark, root, as_of=DEFAULT_AS_OF, days=DEFAULT_DAYS, k=5) -> DataFrame:
    """Full compatibility report for the ``k`` best repositories of every profile."""
    profiles, features, best = _best_matches(spark, root, as_of, days, k)
    best = materialized(spark, best)
    report = K.compatibility_report(K.profile_repository_pairs(profiles, features, best))
    return best.select("profile_id", "rank", "repo_id", "full_name").join(report, ["profile_id", "repo_id"])


def best_match_comparison(spark, root, as_of=DEFAULT_AS_OF, days=DEFAULT_DAYS, k=5) -> DataFrame:
    """Stack, experience, availability and contribution type side by side for the ``k`` best repositories."""
    profiles, features, best = _best_matches(spark, root, as_of, days, k)
    return K.profile_repo_comparison(K.profile_repository_pairs(profiles, features, best))


def best_repositories_per_profile(spark, root, as_of=DEFAULT_AS_OF, days=DEFAULT_DAYS, k=5) -> DataFrame:
    """Top ``k`` repositories per profile."""
    return _best_matches(spark, root, as_of, days, k)[2]


def validate_profiles(spark, root, out_dir: str | None = None) -> DataFrame:
    """Check every profile; write the invalid ones with their problems to a quarantine table."""
    checked = Q_PROFILES.validate_profiles(_store(spark, root).profiles)
    out = out_dir or output_dir(spark, "validate_profiles")
    checked.where(~F.col("valid")).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return checked


# Store hygiene

def deduplicate_reviews(spark, root, out_dir: str | None = None) -> DataFrame:
    """Collapse repeated review rows and write the cleaned table as a new snapshot."""
    out = out_dir or output_dir(spark, "deduplicate_reviews")
    run = new_run_dir(out)
    deduped = Q.deduplicate_reviews(_store(spark, root).reviews)
    deduped.write.mode("errorifexists").parquet(f"{run}/reviews_with_copies")
    stored = spark.read.parquet(f"{run}/reviews_with_copies")
    stored.drop("copies").write.mode("errorifexists").parquet(f"{run}/reviews.parquet")
    publish(spark, out, run)
    return stored


def orphan_rows_report(spark, root) -> DataFrame:
    s = _store(spark, root)
    return Q.orphan_rows_report(s.repositories, s.commits, s.contributors, s.pull_requests, s.issues,
                                s.reviews)


# Reports

def repository_health_report(spark, root, as_of=DEFAULT_AS_OF, days=DEFAULT_DAYS,
                             out_dir: str | None = None) -> DataFrame:
    """All report sections for all repositories; section tables are written beside the summary."""
    s = _store(spark, root)
    out = out_dir or output_dir(spark, "repository_health_report")
    report = R.repository_health_report(s.repositories, s.commits, s.pull_requests, s.issues, s.reviews,
                                        as_of, days)
    sections = {
        "top_contributors": C.top_contributors(s.commits, as_of, days),
        "contributor_retention": C.contributor_retention(s.commits),
        "pr_size_analysis": P.pr_size_analysis(s.pull_requests),
        "pr_weekly_activity": P.pr_weekly_activity(s.pull_requests, as_of, days),
        "maintainer_activity": M.maintainer_activity(s.reviews, s.pull_requests, as_of, days),
        "good_first_issues": H.good_first_issues(s.issues),
        "weekly_activity_trend": H.weekly_activity_trend(s.commits, s.pull_requests, s.issues, as_of),
    }
    write_tables({**sections, "summary": report}, out)
    return spark.read.parquet(table_path(out, "summary"))


def compare_repositories(spark, root, names=None, as_of=DEFAULT_AS_OF, days=DEFAULT_DAYS) -> DataFrame:
    """Compare the listed repositories; by default those named in the sync requests."""
    s = _store(spark, root)
    if names is None:
        listed = s.sync_requests.select(F.col("request_text").alias("name"))
    elif isinstance(names, DataFrame):
        listed = names
    else:
        listed = spark.createDataFrame([(n,) for n in names], "name string")
    report = R.repository_health_report(s.repositories, s.commits, s.pull_requests, s.issues, s.reviews,
                                        as_of, days)
    return R.compare_repositories(listed, report)


def export_health_reports(spark, root, as_of=DEFAULT_AS_OF, days=DEFAULT_DAYS,
                          out_dir: str | None = None) -> DataFrame:
    """Write the report as CSV per owner into a new run folder, then publish it."""
    s = _store(spark, root)
    base = out_dir or output_dir(spark, "export_health_reports")
    run = new_run_dir(base)
    report = R.repository_health_report(s.repositories, s.commits, s.pull_requests, s.issues, s.reviews,
                                        as_of, days)
    report.write.mode("errorifexists").parquet(f"{run}/_report")
    stored = spark.read.parquet(f"{run}/_report")
    R.export_csv(stored, s.repositories, f"{run}/csv")
    publish(spark, base, run)
    return stored.select("repo_id", "full_name", "overall", "verdict")


def health_history(spark, root, dates=None, as_of=DEFAULT_AS_OF, days=DEFAULT_DAYS) -> DataFrame:
    s = _store(spark, root)
    return R.health_history(s.repositories, s.commits, s.pull_requests, s.issues, s.reviews,
                            dates or R.history_dates(as_of), days)


# Landed pages and normalisation

def scan_api_pages(spark, root, out_dir: str | None = None) -> DataFrame:
    """Records of all readable pages; the others are written to ``invalid_pages`` for refetching."""
    pages = _store(spark, root).api_pages
    out = out_dir or output_dir(spark, "scan_api_pages")
    A.invalid_page_report(pages).write.mode("errorifexists").parquet(f"{out}/invalid_pages")
    return A.scan_api_pages(pages)


def invalid_page_report(spark, root) -> DataFrame:
    return A.invalid_page_report(_store(spark, root).api_pages)


def scan_filtered(spark, root, since=None, state="all") -> DataFrame:
    return A.scan_filtered(_store(spark, root).api_pages, since, state)


def exclude_prs_from_issues(spark, root) -> DataFrame:
    return A.exclude_prs_from_issues(_store(spark, root).api_pages)


def attach_reviews(spark, root) -> DataFrame:
    return A.attach_reviews(_store(spark, root).api_pages)


def first_issue_response(spark, root) -> DataFrame:
    return A.first_issue_response(_store(spark, root).api_pages)


def normalize_repositories(spark, root, synced_at=None) -> DataFrame:
    return N.normalize_repositories(_store(spark, root).api_pages, synced_at)


def normalize_commits(spark, root) -> DataFrame:
    return N.normalize_commits(_store(spark, root).api_pages)


def normalize_pull_requests(spark, root) -> DataFrame:
    return N.normalize_pull_requests(_store(spark, root).api_pages)


def normalize_reviews(spark, root) -> DataFrame:
    return N.normalize_reviews(_store(spark, root).api_pages)


def normalize_issues(spark, root) -> DataFrame:
    return N.normalize_issues(_store(spark, root).api_pages)


def normalize_contributors(spark, root) -> DataFrame:
    return N.normalize_contributors(_store(spark, root).api_pages)


# Loading

def write_tables(tables: dict, folder: str, parallel: int = 4) -> None:
    """Write independent tables as concurrent Spark jobs; raise if any write fails."""
    def write(item):
        name, df = item
        df.write.mode("errorifexists").parquet(table_path(folder, name))
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
        for _ in pool.map(write, tables.items()):
            pass


def write_snapshot(spark, tables: dict, base: str) -> str:
    """Write every table to a new run folder, then publish it; returns the folder."""
    run = new_run_dir(base)
    write_tables(tables, run)
    publish(spark, base, run)
    return run


def parsed_records(spark, api_pages: DataFrame) -> DataFrame:
    """Parse the latest pages once."""
    return materialized(spark, A.page_records(api_pages))


def resolve_keys(spark, root) -> DataFrame:
    s = _store(spark, root)
    return L.resolve_keys(s.repositories, N.normalize_repositories(s.api_pages))


def upsert_by_key(spark, root, out_dir: str | None = None) -> DataFrame:
    """Merge the landed pull requests into the stored table; publish it as a new snapshot.

    The snapshot has the stored schema; the result names repositories instead
    of giving their ids.
    """
    s = _store(spark, root)
    merged = L.upsert_pull_requests(s.pull_requests, s.repositories, s.api_pages, keep_ids=True)
    names = materialized(spark, L.resolve_keys(s.repositories, N.normalize_repositories(s.api_pages))
                         .select("full_name", "repo_id"))
    ids = names.withColumnRenamed("repo_id", "_named")
    rows = merged.join(ids, "full_name", "left").withColumn("repo_id", F.coalesce("repo_id", "_named")).select(s.pull_requests.columns)
    run = write_snapshot(spark, {"pull_requests": rows}, out_dir or output_dir(spark, "upsert_by_key"))
    return spark.read.parquet(table_path(run, "pull_requests")).join(names, "repo_id", "left") \
        .select([c for c in merged.columns if c != "repo_id"])


def append_reviews(spark, root) -> DataFrame:
    s = _store(spark, root)
    return L.append_reviews(s.reviews, s.repositories, s.api_pages)


def contributor_commit_span(spark, root) -> DataFrame:
    s = _store(spark, root)
    return L.contributor_commit_span(s.contributors, s.commits)


def load_changes(spark, s: Store, records: DataFrame, synced_at, run: str) -> DataFrame:
    """Load parsed records; ``run`` gets the parts of the six tables that change, and a list of all parts.

    Returns the load report.
    """
    landed = materialized(spark, N.normalize_repositories(records, synced_at).select("full_name").distinct())
    ids = L.resolve_keys(s.repositories, landed).unionByName(s.repositories.withColumn("is_new", F.lit(False))
                                                            .select("full_name", "repo_id", "is_new"))
    listed = read_list(spark, s.root)
    tables = {name: table_entry(listed, s.root, name) for name in STORED_TABLES}
    parts = {t["parts"] for t in tables.values()}.pop()  # all tables of a store are dealt alike
    changed = sorted(r["part"] for r in ids.join(landed, "full_name", "left_semi")
                     .select(part_of(F.col("repo_id"), parts).alias("part")).distinct().collect())
    stored = {name: read_parts(spark, t, SCHEMAS[name], None if name == "repositories" else changed) for name, t in tables.items()}
    new, report = L.ingest(stored, records, synced_at)
    with ThreadPoolExecutor(max_workers=4) as pool:
        written = pool.map(lambda name: write_parts(spark, new[name], tables[name], run, name, changed), STORED_TABLES)
        write_list(spark, run, dict(zip(STORED_TABLES, written, strict=True)))
    return report


def ingest_repositories(spark, root, synced_at=None, out_dir: str | None = None) -> DataFrame:
    """Load every landed repository into a new snapshot of the six tables.

    The snapshot holds only the parts that change and points to all others
    (``forgelens.sources.parts``); ``read_table`` reads it like plain tables. Pages
    with a wrong-shaped body are written to ``invalid_pages`` beside it. Returns the
    load report read back from the snapshot.
    """
    s = _store(spark, root)
    base = out_dir or output_dir(spark, "ingest_repositories")
    run = new_run_dir(base)
    report = load_changes(spark, s, parsed_records(spark, s.api_pages), synced_at, run)
    write_tables({"load_report": report, "invalid_pages": A.invalid_page_report(s.api_pages)}, run)
    publish(spark, base, run)
    return spark.read.parquet(table_path(run, "load_report"))


def refresh_health_reports(spark, root, as_of=DEFAULT_AS_OF, days=DEFAULT_DAYS, synced_at=None,
                           out_dir: str | None = None) -> DataFrame:
    """Load the landed repositories, renew their health reports and show how each verdict changed.

    The loaded tables and ``health_reports`` are published together. Only the
    rows of loaded repositories are computed anew; all other reports stay.
    """
    s = _store(spark, root)
    base = out_dir or output_dir(spark, "refresh_health_reports")
    run = new_run_dir(base)
    report = load_changes(spark, s, parsed_records(spark, s.api_pages), synced_at, run)
    write_tables({"load_report": report, "invalid_pages": A.invalid_page_report(s.api_pages)}, run)
    loaded = materialized(spark, N.normalize_repositories(s.api_pages).select("full_name").distinct())
    before = materialized(spark, R.repository_health_report(
        s.repositories, s.commits, s.pull_requests, s.issues, s.reviews, as_of, days))

    new = Store(spark, run)
    touched = materialized(spark, new.repositories.join(loaded, "full_name", "left_semi").select("repo_id").distinct())
    facts = [getattr(new, name).join(touched, "repo_id", "left_semi")
             for name in ("repositories", "commits", "pull_requests", "issues", "reviews")]
    after = materialized(spark, R.repository_health_report(*facts, as_of, days))
    write_tables({"health_reports": before.join(loaded, "full_name", "left_anti").select(after.columns)
                  .unionByName(after)}, run)
    publish(spark, base, run)
    return R.verdict_changes(loaded, before, after)


def repos_to_sync(spark, root, out_dir: str | None = None) -> DataFrame:
    """Classify requests; write the distinct new (owner, name) pairs as the fetch work list."""
    s = _store(spark, root)
    classified = SY.repos_to_sync(s.sync_requests, s.repositories)
    out = out_dir or output_dir(spark, "repos_to_sync")
    SY.fetch_work_list(classified).write.mode("errorifexists").parquet(f"{out}/fetch_work_list")
    return classified


def fetch_plan(spark, root) -> DataFrame:
    s = _store(spark, root)
    return FP.fetch_plan(s.api_pages, s.sync_requests, s.repositories)


def sync_requested_repositories(spark, root, synced_at=None, out_dir: str | None = None) -> DataFrame:
    """Serve the sync requests; landed new repositories are loaded into a new snapshot."""
    s = _store(spark, root)
    base = out_dir or output_dir(spark, "sync_requested_repositories")
    run = new_run_dir(base)
    result, pages = SY.requested_pages(s.sync_requests, s.repositories, s.api_pages, synced_at,
                                       prepare=lambda pages: parsed_records(spark, pages))
    write_tables({"load_report": load_changes(spark, s, pages, synced_at, run), "sync_results": result}, run)
    publish(spark, base, run)
    return spark.read.parquet(table_path(run, "sync_results"))


# Streaming

def streaming_weekly_commits(spark, root, state_dir: str | None = None) -> DataFrame:
    """Stream the commits table through the weekly counter and return the final counts."""
    prepare_session(spark)
    folder, files = stream_place(spark, root, "commits")
    return WC.run_weekly_commits(spark, folder, state_dir or output_dir(spark, "streaming_weekly_commits"), file_glob=files)


def streaming_ingest(spark, root, state_dir: str | None = None, synced_at=None) -> DataFrame:
    """Stream the landed pages into the store; report rows per landed repository and table."""
    prepare_session(spark)
    folder, files = stream_place(spark, root, "api_pages")
    store = IS.run_streaming_ingest(spark, folder, root, state_dir or output_dir(spark, "streaming_ingest"),
                                    file_glob=files, synced_at=synced_at)
    return IS.stored_rows_report(spark, store)


# Prediction

def pr_merge_likelihood(spark, root, out_dir: str | None = None) -> DataFrame:
    """Score open pull requests; the held-out area under the ROC curve is written beside them."""
    s = _store(spark, root)
    out = out_dir or output_dir(spark, "pr_merge_likelihood")
    with ML.trained(s.pull_requests) as (scores, auc):
        scores.write.mode("errorifexists").parquet(f"{out}/scores")
    spark.createDataFrame([("areaUnderROC", float(auc))], "metric string, value double") \
        .write.mode("errorifexists").parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/scores")


def hidden_beginner_issues(spark, root) -> DataFrame:
    """Open issues that suit beginners without saying so.

    ``held_out_area`` in every row is the model's area under the ROC curve on titles it
    hasn't seen; near 0.5, the titles don't tell beginner issues apart.
    """
    issues = _store(spark, root).issues
    examples = BI.labelled_titles(issues)
    model = BI.fit_title_model(examples.where("not held_out"))
    return BI.hidden_beginner_issues(issues, model).withColumn(
        "held_out_area", F.lit(BI.held_out_area(model, examples)).cast("double"))


def recommend_next_repositories(spark, root, k=10, out_dir: str | None = None) -> DataFrame:
    """Repositories that each contributor is most likely to join next.

    ``held_out_shares`` beside the ranking tells how often it finds the repository
    that somebody joined last, against ranking by number of people.
    """
    s = _store(spark, root)
    out = out_dir or output_dir(spark, "recommend_next_repositories")
    known = materialized(spark, RC.known_repositories(s.repositories, s.commits, s.pull_requests))
    write_tables({"ranking": RC.recommend(known, s.repositories, k),
                  "held_out_shares": RC.held_out_shares(known, s.repositories)}, out)
    return spark.read.parquet(table_path(out, "ranking"))


def stale_pull_requests(spark, root, as_of=DEFAULT_AS_OF, min_age_days=30) -> DataFrame:
    s = _store(spark, root)
    return M.stale_pull_requests(s.pull_requests, s.reviews, as_of, min_age_days)


def newcomer_journey(spark, root) -> DataFrame:
    s = _store(spark, root)
    return NC.newcomer_journey(s.pull_requests, s.reviews)


def contributor_churn(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return C.contributor_churn(_store(spark, root).commits, as_of)


# Linked names and repositories

def contributor_identities(spark, root, max_names=5) -> DataFrame:
    return RL.contributor_identities(_store(spark, root).commits, max_names)


def fork_families(spark, root) -> DataFrame:
    s = _store(spark, root)
    return RL.fork_families(s.repositories, s.commits)


# Activity over time

def response_survival(spark, root, as_of=DEFAULT_AS_OF, days=DEFAULT_DAYS) -> DataFrame:
    s = _store(spark, root)
    return W.response_survival(s.repositories, s.issues, s.pull_requests, s.reviews, as_of, days)


def contributor_spells(spark, root, days=90) -> DataFrame:
    return AC.contributor_spells(_store(spark, root).commits, days)


def activity_shifts(spark, root, as_of=DEFAULT_AS_OF, min_weeks=12) -> DataFrame:
    s = _store(spark, root)
    return AC.activity_shifts(s.repositories, s.commits, as_of, min_weeks)


def daily_activity_store(spark, root, as_of=DEFAULT_AS_OF, periods=AC.PERIODS, out_dir: str | None = None) -> DataFrame:
    """Write the daily figures of every repository, and answer ``periods`` from them."""
    s = _store(spark, root)
    out = out_dir or output_dir(spark, "daily_activity_store")
    write_tables({"daily_activity": AC.daily_activity(s.commits, s.pull_requests, s.issues)}, out)
    return AC.period_activity(spark.read.parquet(table_path(out, "daily_activity")), s.repositories, as_of, periods)


def record_schema_report(spark, root) -> DataFrame:
    return field_report(_store(spark, root).api_pages)


def reviewer_rank(spark, root) -> DataFrame:
    s = _store(spark, root)
    return RV.reviewer_rank(s.pull_requests, s.reviews)
