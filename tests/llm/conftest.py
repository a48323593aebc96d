import duckdb
import pytest

from tests.llm import made_up


@pytest.fixture(scope="session")
def corpus(samples) -> str:
    """Return the path to a sample corpus of 1,000 documents."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def corpus_in_duckdb(corpus):
    connection = duckdb.connect()
    for table_name in made_up.TABLES:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{corpus}/{table_name}.parquet'"
        )
    return connection
