import pytest
from pyspark import RDD
from pyspark.sql.udf import UserDefinedFunction

pytest.register_assert_rewrite("tests.llm.corpora")


@pytest.fixture
def without_python_tasks(monkeypatch):
    """Fail the test if it creates a Python UDF or an RDD."""

    def fail_on_init(*_, **__):
        raise AssertionError("only Spark's own functions may be used")

    monkeypatch.setattr(UserDefinedFunction, "__init__", fail_on_init)
    monkeypatch.setattr(RDD, "__init__", fail_on_init)
