"""Each job that has a DuckDB statement returns the same rows as that statement.

The statements in ``strideline.plans.sql`` say what each job returns in plain
SQL over the landed tables; here both run on the smallest sample and on the
deliberately dirty copy (nulls, repeated rows, repeated keys) and the row bags
are compared with a relative float tolerance.
"""

import os

import pytest

from strideline.plans import jobs
from strideline.plans.sql import oracle_queries
from tests.compare import diff, duck, rows_of_duck, rows_of_spark

ORACLES = oracle_queries()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    c = duck(folder)
    yield c
    c.close()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_statement(spark, folder, con, name):
    expected = rows_of_duck(con, ORACLES[name])
    got = rows_of_spark(getattr(jobs, name)(spark, folder))
    problem = diff(got, expected)
    assert problem is None, f"{name}: {problem}"


def test_every_statement_names_a_job():
    assert all(callable(getattr(jobs, name, None)) for name in ORACLES)
