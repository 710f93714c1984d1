"""Small tables of texts for the tests of the text operators."""

import pytest


@pytest.fixture
def texts(spark):
    """A function that makes a table of (doc_id, text) rows, with a column that could clash."""

    def make(rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, items string").repartition(3)

    return make
