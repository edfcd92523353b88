"""Every query with oracle SQL returns the same rows as DuckDB running that SQL."""

import pytest

from forgelens import jobs
from forgelens.operators.sql import available
from tests.conftest import data_dir
from tests.oracle import compare

NAMES = [n for n in available() if hasattr(jobs, n)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_oracle_sql(spark, name, folder):
    root = data_dir(folder)
    df = getattr(jobs, name)(spark, root)
    missing, extra = compare(df, root, name)
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
