import pytest
from pyspark.sql import SparkSession

COLUMNS = "doc_id long, text string, lang string, source string, size string, keys string"


@pytest.fixture(scope="session")
def documents(spark: SparkSession):
    """Builds documents from (doc_id, text) or (doc_id, text, source); the extra columns have names operators use."""

    def build(rows):
        return spark.createDataFrame([(row[0], row[1], "en", row[2] if len(row) > 2 else "a", "x", None) for row in rows], COLUMNS)

    return build


# Made-up rows for the tests: null, empty, blank and repeated texts, a null id, and a very long text.
ODD_ROWS = [(1, None), (2, ""), (3, " \n\t"), (4, "One line"), (4, "One line"), (None, "One line"), (5, "x" * 20_000), (6, "é " * 9_000), (7, "One\nline\n")]


@pytest.fixture(scope="session")
def odd_rows():
    return ODD_ROWS
