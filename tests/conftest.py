import os
import pytest

from forgelens.session import build_session


def data_dir(sf: str = "sf0.01") -> str:
    """A folder of test tables: ``sf0.001``, ``sf0.01``, ``sf0.1`` or the ``odd`` copy beside them."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="forgelens-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def every_pair(profiles, features):
    """All profiles with all repositories, for comparing small tables by brute force."""
    from forgelens.operators.compatibility import profile_repository_pairs
    ids = profiles.select("profile_id").crossJoin(features.select("repo_id"))
    return profile_repository_pairs(profiles, features, ids)
