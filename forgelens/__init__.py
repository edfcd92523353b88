"""forgelens: Spark-native analytics over open-source repository activity.

The package turns landed API pages into six stored tables (repositories,
commits, pull requests, reviews, issues, contributors), keeps them current
with idempotent loads, and computes per-repository health signals and
profile-to-repository compatibility scores for every repository in one plan.

Every operator is a function from DataFrames to a DataFrame; ``repo_id`` is
a grouping key, so one repository is just a filter on the result.
"""

DEFAULT_AS_OF = "2026-12-01"
DEFAULT_DAYS = 90

__all__ = ["DEFAULT_AS_OF", "DEFAULT_DAYS"]
