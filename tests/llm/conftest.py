import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(data_dir) -> dict[int, str]:
    documents = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))
