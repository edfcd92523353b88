"""The fields that API records of each entity should have, with their types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.sources.api_pages import as_records, parsed_time

TEXT, TIME, WHOLE, LIST = "text", "time", "integer", "array"
_ISSUE = {"number": WHOLE, "title": TEXT, "user.login": TEXT, "state": TEXT, "created_at": TIME, "closed_at": TIME,
          "comments": WHOLE, "labels": LIST}
RECORD_FIELDS = {
    "meta": {"owner.login": TEXT, "name": TEXT, "full_name": TEXT, "description": TEXT, "language": TEXT,
             "stargazers_count": WHOLE, "forks_count": WHOLE, "open_issues_count": WHOLE, "created_at": TIME},
    "commits": {"sha": TEXT, "author.login": TEXT, "commit.message": TEXT, "commit.author.name": TEXT,
                "commit.author.email": TEXT, "commit.author.date": TIME, "stats.additions": WHOLE,
                "stats.deletions": WHOLE, "stats.total": WHOLE},
    "pulls": {**_ISSUE, "merged_at": TIME, "additions": WHOLE, "deletions": WHOLE},
    "issues": _ISSUE,
    "reviews": {"user.login": TEXT, "state": TEXT, "submitted_at": TIME},
    "comments": {"created_at": TIME},
    "contributors": {"login": TEXT, "avatar_url": TEXT, "contributions": WHOLE},
}
FINDINGS = ("valid", "absent", "null_value", "wrong_type")


def _is(value: Column, kind: str) -> Column:
    found = F.schema_of_variant(value)
    if kind == LIST:
        return found.startswith("ARRAY")
    if kind == WHOLE:
        return found.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\(\d+,0\))$")
    text = F.try_variant_get(value, "$", "string")
    return (found == "STRING") & (parsed_time(text).isNotNull() if kind == TIME else F.lit(True))


def field_finding(path: str, kind: str, record: str = "elem") -> Column:
    """One of ``FINDINGS`` for the field at a dotted path of an object record.

    Going down the path, the first absent key or null decides; so does a parent that is no object.
    """
    steps = path.split(".")
    values = [F.try_variant_get(F.col(record), "$." + ".".join(steps[:n]), "variant") for n in range(1, len(steps) + 1)]
    finding = None
    for n, value in enumerate(values):
        if n:
            odd = ~F.schema_of_variant(values[n - 1]).startswith("OBJECT")
            finding = finding.when(odd, "wrong_type")
        finding = (F if finding is None else finding).when(value.isNull(), "absent").when(F.is_variant_null(value), "null_value")
    return finding.when(_is(values[-1], kind), "valid").otherwise("wrong_type")


def record_schema_report(api_pages: DataFrame) -> DataFrame:
    """Per entity and expected field, how many landed object records have it, lack it, or hold null or another type."""
    found = None
    for entity, fields in RECORD_FIELDS.items():
        listed = F.array(*[F.struct(F.lit(f).alias("field"), field_finding(f, kind).alias("finding")) for f, kind in fields.items()])
        found = (F if found is None else found).when(F.col("entity") == entity, listed)
    records = as_records(api_pages).where("is_object").select("entity", F.inline(found))
    counts = records.groupBy("entity", "field").agg(*[F.count_if(F.col("finding") == f).alias(f) for f in FINDINGS])
    every = api_pages.sparkSession.createDataFrame([(e, f) for e, fields in RECORD_FIELDS.items() for f in fields],
                                                   "entity string, field string")
    return every.join(counts, ["entity", "field"], "left").select(
        "entity", "field", *[F.coalesce(f, F.lit(0)).cast("long").alias(f) for f in FINDINGS])
