import pytest

from eventide.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
