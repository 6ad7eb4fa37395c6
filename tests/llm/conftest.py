import os

import pytest
from pyspark.sql import types as T

DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("row", T.StringType()), T.StructField("size", T.LongType()),
])


def words(start, count):
    return " ".join(f"w{i}" for i in range(start, start + count))


#: Null, empty, blank, repeated, very long and oddly spaced texts; null and repeated ids; columns whose names the operators use themselves.
ROWS = [
    (1, words(0, 60), "en", "a", "x", 5),
    (2, words(0, 60), "en", "a", "x", 5),
    (3, words(0, 60).replace(" ", "\t \n", 3), "en", None, None, None),
    (4, words(1, 60), "en", "b", "y", 1),
    (5, words(500, 60), "fr", "b", "y", 1),
    (6, None, None, "c", "z", 0),
    (7, "", "en", "c", "z", 0),
    (8, "  \n ", "de", "c", "z", 0),
    (9, "!!! 123", "de", "c", "z", 0),
    (10, "two words", "de", "c", "z", 0),
    (11, "two words", "de", "c", "z", 0),
    (11, "two words", "de", "c", "z", 0),
    (None, "two words", "de", "c", "z", 0),
    (None, None, None, None, None, None),
    (12, "héllo  wörld's <|endoftext|> 　日本語 🙂", "ja", "d", "q", 9),
    (13, words(1000, 40000), "en", "a", "q", 9),
    (14, "x" * 5000, "en", "e", "q", 9),
]


@pytest.fixture()
def odd_docs(spark):
    return spark.createDataFrame(ROWS, DOCS).repartition(3)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd"), os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
