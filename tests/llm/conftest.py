import pytest

from tests.llm import samples
from tripflow.llm.corpus import Corpus


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Return edge cases: nulls, empty and very long texts, duplicate rows and IDs, and conflicting extra columns."""
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    samples.with_conflicting_columns(
        samples.documents(spark, samples.EDGE_CASE_ROWS)
    ).coalesce(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return samples.documents(spark, [])


@pytest.fixture(scope="session")
def corpus(spark, generated_dir):
    return Corpus(spark, generated_dir)
