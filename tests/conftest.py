import os

import duckdb
import pytest

from tideline.session import build_session
from tideline.sources.schemas import SOURCES


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "tideline-tests", shuffle_partitions=4,
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def root():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def duck_for(path: str):
    con = duckdb.connect()
    for name in SOURCES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(root):
    return duck_for(root)


@pytest.fixture(scope="session")
def odd_duck(odd_root):
    return duck_for(odd_root)
