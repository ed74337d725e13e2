import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("wordcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="wordcast-test-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


# Made-up corpus lines for the tests.
TINY_CORPUS = [
    "She was happy.",
    "She was happy today",
    "She was sad",
    "He was sad",
    "It was sad",
    "A well-known fact",
    "The shell broke",
    "The shell broke",
]


@pytest.fixture(scope="session")
def tiny_lines(spark):
    rows = [("US.blogs", i, "en", t) for i, t in enumerate(TINY_CORPUS)]
    return spark.createDataFrame(rows, "doc_id string, line_no bigint, lang string, text string")


@pytest.fixture(scope="session")
def tiny_model(spark, tiny_lines):
    from wordcast.operators.model import build_english_model

    return build_english_model(tiny_lines).cache()
