"""A small hand-worked store: repository 1 (acme/widget, JavaScript) with a
little activity in early 2024, and repository 2 (acme/empty) with none.
Expected values were worked out by hand; the analysis date is 2024-03-31."""

from datetime import datetime, timezone

from forgelens.sources.tables import SCHEMAS

AS_OF = "2024-03-31"


def t(month, day, hour=0, minute=0, second=0, year=2024):
    return datetime(year, month, day, hour, minute, second, tzinfo=timezone.utc)


def golden_tables(spark):
    repos = [
        (1, "acme", "widget", "acme/widget", "", "JavaScript", 10, 2, 2, t(1, 1, year=2020), t(3, 31)),
        (2, "acme", "empty", "acme/empty", None, None, 0, 0, 0, t(1, 1, year=2020), t(3, 31)),
    ]
    commits = [
        (1, "a", "bob", "b@x", "m", t(12, 15, 10, year=2023), 1, 0, 1),
        (1, "b", "ann", "a@x", "m", t(12, 31, 23, 59, 59, year=2023), 5, 1, 6),
        (1, "c", "ann", "a@x", "m", t(1, 1), 10, 2, 12),
        (1, "d", "ann", "a@x", "m", t(1, 1, 12), 20, 3, 23),
        (1, "e", "bob", "b@x", "m", t(2, 5, 9), 7, 0, 7),
        (1, "f", "cy", "c@x", "m", t(2, 6, 9), 1, 1, 2),
        (1, "g", None, "", "m", t(3, 4, 9), 0, 0, 0),
    ]
    prs = [
        (1, 1, "one", "ann", "closed", True, t(1, 10), t(1, 10, 12), t(1, 10, 12), 49, 0, 2, 4, []),
        (1, 2, "two", "bob", "closed", True, t(2, 5), t(2, 8, 12), t(2, 8, 12), 50, 0, 1, 2, []),
        (1, 3, "three", "ann", "closed", False, t(2, 6), None, t(2, 7), 1000, 0, 0, 0, []),
        (1, 4, "four", "cy", "open", False, t(3, 4), None, None, 200, 0, 0, 0, []),
    ]
    reviews = [
        (1, 1, "bob", "CHANGES_REQUESTED", t(1, 10, 6)),
        (1, 1, "bob", "APPROVED", t(1, 10, 12)),
        (1, 2, "ann", "APPROVED", t(2, 6, 18)),
    ]
    issues = [
        (1, 5, "five", "dan", "open", t(2, 5), None, t(2, 5, 6), ["Good First Issue"], 1),
        (1, 6, "six", "dan", "open", t(2, 20), None, None, ["good-first-issue"], 0),
        (1, 7, "seven", "dan", "closed", t(3, 4), t(3, 7), t(3, 4, 18), ["easy"], 2),
    ]
    contributors = [(1, "ann", "", 3, None, None), (1, "bob", "", 2, None, None), (1, "zed", "", 1, None, None)]
    profiles = [(10, ["Java"], "intermediate", ["code"], 5, ["web"], True, True, True)]
    data = {"repositories": repos, "commits": commits, "pull_requests": prs, "reviews": reviews,
            "issues": issues, "contributors": contributors, "profiles": profiles}
    return {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in data.items()}
