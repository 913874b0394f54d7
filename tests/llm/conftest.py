import pytest

from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents


@pytest.fixture(scope="session")
def corpus_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, EDGE_CASE_DOCUMENTS, clashing=True)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [], clashing=True)
