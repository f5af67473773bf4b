import pytest

from tests.support.compare import read_parquet_records


@pytest.fixture(scope="session")
def sample_rows(sample_folder) -> list[tuple]:
    return [
        (row["doc_id"], row["text"])
        for row in read_parquet_records(sample_folder, "documents")
    ]
