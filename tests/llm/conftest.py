import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory) -> str:
    """Write a small synthetic corpus of edge cases and return its path."""
    return corpora.write_corpus(
        tmp_path_factory.mktemp("corpus"), **corpora.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return corpora.write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session", params=["supplied", "awkward"])
def corpus(request) -> str:
    if request.param == "awkward":
        return request.getfixturevalue("awkward_corpus")
    return str(request.getfixturevalue("data_dir") / "sf0.01")


@pytest.fixture(scope="session")
def documents(corpus) -> list[dict]:
    return pq.read_table(f"{corpus}/documents.parquet").to_pylist()


@pytest.fixture
def make_docs(spark):
    """Return a factory that builds a DataFrame from ``(doc_id, text)`` pairs or plain texts.

    Plain texts use their zero-based index as ``doc_id``.
    """

    def create_docs(texts):
        pairs = [
            text if isinstance(text, tuple) else (i, text)
            for i, text in enumerate(texts)
        ]
        rows = [{"doc_id": doc_id, "text": text} for doc_id, text in pairs]
        schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
        return spark.createDataFrame(pa.Table.from_pylist(rows, schema))

    return create_docs
