"""Page bodies that only start with JSON, and stored rows whose repository is missing."""

from datetime import datetime, timezone

import pytest

from forgelens import jobs
from forgelens.plans.snapshot import current
from forgelens.sources.api_pages import invalid_page_report
from forgelens.sources.tables import API_PAGES, SCHEMAS, table_path

AT = datetime(2027, 1, 1, tzinfo=timezone.utc)


def test_bodies_must_hold_exactly_one_value(spark):
    # made-up bodies, some with text behind the value
    bodies = {'[{"number":1}]]': "unparseable", '[{"number":1}]] garbage': "unparseable", '[{"number":1}], 2': "unparseable",
              '[{"number":1}] ': None, "[]": None, "": "unparseable", '{"a":1}': "not_array", "[1": "unparseable", '["a\\"]"]': None}
    pages = spark.createDataFrame([("o", "n", "pulls", None, i, AT, b) for i, b in enumerate(bodies)], API_PAGES)
    found = {r.page: r.reason for r in invalid_page_report(pages).collect()}
    assert [found.get(i) for i in range(len(bodies))] == list(bodies.values())


@pytest.mark.parametrize("landed", [[], [("o", "n", "meta", None, 1, AT, '{"full_name":"o/n"}')]])
def test_upsert_keeps_rows_without_a_repository(spark, tmp_path, landed):
    row = (77, 5, "lost", "a", "open", False, AT, None, None, 1, 1, 0, 0, [])
    for name, rows in (("pull_requests", [row]), ("repositories", []), ("api_pages", landed)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(str(tmp_path), name))
    assert jobs.upsert_by_key(spark, str(tmp_path), out_dir=str(tmp_path / "out")).count() == 1
    stored = spark.read.parquet(table_path(current(spark, str(tmp_path / "out")), "pull_requests")).collect()
    assert [(r.repo_id, r.pr_number, r.title) for r in stored] == [(77, 5, "lost")]
