"""Profile checks against the rules of the profile entry form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Technologies the entry form offers.
TECHNOLOGIES = ["Python", "JavaScript", "TypeScript", "Java", "C++", "C#", "Go", "Rust", "PHP",
                "Ruby", "Swift", "Kotlin", "HTML/CSS", "SQL", "React", "Vue", "Angular", "Node.js",
                "Django", "Flask", "Spring"]
# Experience levels the entry form offers.
EXPERIENCE_LEVELS = ["beginner", "intermediate", "advanced"]
# Contribution types the entry form offers.
CONTRIBUTION_TYPES = ["code", "docs", "testing", "design", "issues"]
# Interests the entry form offers.
INTERESTS = ["backend", "frontend", "fullstack", "ml", "ai", "devtools", "data", "mobile", "web",
             "cli", "api", "database", "security"]
MIN_HOURS, MAX_HOURS = 1, 40


def _outside(arr: Column, allowed: list[str]) -> Column:
    """Some element is NULL or not exactly one of ``allowed``."""
    allowed_arr = F.array(*[F.lit(x) for x in allowed])
    return F.coalesce(F.exists(arr, lambda x: x.isNull() | ~F.array_contains(allowed_arr, x)), F.lit(False))


def validate_profiles(profiles: DataFrame) -> DataFrame:
    """One row per profile with the ordered list of rule violations."""
    stack = F.col("tech_stack")
    hours = F.col("weekly_hours_available")
    checks = [
        ("empty_stack", stack.isNull() | (F.size(stack) == 0)),
        ("unknown_technology", stack.isNotNull() & _outside(stack, TECHNOLOGIES)),
        ("unknown_experience", ~F.coalesce(F.col("experience_level").isin(EXPERIENCE_LEVELS), F.lit(False))),
        ("hours_out_of_range", ~F.coalesce(hours.between(MIN_HOURS, MAX_HOURS), F.lit(False))),
        ("unknown_contribution_type", F.col("contribution_type").isNull()
         | _outside(F.col("contribution_type"), CONTRIBUTION_TYPES)),
        ("unknown_interest", F.col("interests").isNull() | _outside(F.col("interests"), INTERESTS)),
    ]
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    problems = F.filter(flagged, lambda x: x.isNotNull())
    return profiles.select("profile_id", problems.alias("problems")).select(
        "profile_id", (F.size("problems") == 0).alias("valid"), "problems")
