import os

import pytest


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="session")
def documents(tables_dir):
    import pyarrow.parquet as pq

    return pq.read_table(f"{tables_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def docs_of(spark):
    """A documents table of (doc_id, text) rows."""

    def make(*rows):
        return spark.createDataFrame(list(rows), "doc_id bigint, text string")

    return make
