import os

import pytest

from lakewatch.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(8, shuffle_partitions=8, app="lakewatch-tests")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def write_tables(spark, tmp_path):
    """Writes rows as tables of a new folder: ``write_tables(name=(rows, schema), ...)`` adds a file to each and returns the folder."""

    def write(**tables):
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write
