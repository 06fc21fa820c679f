"""Tests for the mailing jobs on small report files. All mailings and malformed records are synthetic."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from fareloom.session import overridden
from fareloom.sources.database import Database
from fareloom.sources.exports import scan_report_csv
from tests.samples import values

TODAY = date(2024, 11, 16)


def test_database_uses_session_config_and_propagates_errors(spark):
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.of_session(spark)
    # The database URL and password are dummy values for this test.
    settings = {
        "spark.fareloom.jdbc.url": "jdbc:derby:memory:absent",
        "spark.fareloom.jdbc.password": "made-up",
    }
    with overridden(spark, settings):
        database = Database.of_session(spark)
    assert database.options == {"password": "made-up"} and "made-up" not in repr(
        database
    )
    with pytest.raises(Py4JJavaError, match="not found"):
        database.replace(spark.range(1), "mailings")
