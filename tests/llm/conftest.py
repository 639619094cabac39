"""Fixtures that load the stored corpus for checking reports against brute-force and SQL references."""

from collections.abc import Iterator

import duckdb
import pytest

from lodgelens.sources.tables import table_path
from tests.support.frames import read_stored_rows


@pytest.fixture(scope="session")
def stored_texts(data_dir: str) -> dict[int, str | None]:
    return {
        row["doc_id"]: row["text"] for row in read_stored_rows(data_dir, "documents")
    }


@pytest.fixture(scope="session")
def corpus_duck(data_dir: str) -> Iterator[duckdb.DuckDBPyConnection]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{table_path(data_dir, 'documents')}'"
        )
        yield connection
