import pytest
from hypothesis import settings

from tests.llm import corpora

# Disable Hypothesis deadlines: the concurrent Spark session makes example timings unreliable.
settings.register_profile("beside-spark", deadline=None)
settings.load_profile("beside-spark")


@pytest.fixture
def odd_docs(spark):
    """Documents with null, empty and long texts, a duplicate, a null id and conflicting columns."""
    return corpora.with_conflicting_columns(
        corpora.create_df(spark, corpora.EDGE_CASE_ROWS)
    )


@pytest.fixture
def no_docs(spark):
    return corpora.create_df(spark, [])
