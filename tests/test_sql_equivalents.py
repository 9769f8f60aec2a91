"""Every job that has a plain-SQL statement returns exactly the SQL's rows.

Runs on the sf0.01 tables and on the small tables with nulls, repeated rows
and repeated keys.
"""

import os

import pytest

from streamtally.plans import batch, sql_equivalents, streams
from tests.compare import diff, duck, duck_rows, spark_rows
from tests.conftest import data_root


def _jobs():
    found = []
    for module in (batch, streams):
        for name in sorted(dir(module)):
            job = getattr(module, name)
            if (callable(job) and getattr(job, "__module__", "") == module.__name__
                    and hasattr(sql_equivalents, name.upper())):
                found.append((name, job))
    return found


JOBS = _jobs()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


def test_every_statement_has_a_job():
    names = {n.lower() for n in dir(sql_equivalents) if n.isupper() and not n.startswith("_")}
    assert names == {name for name, _ in JOBS}


@pytest.mark.parametrize("name, job", JOBS, ids=[n for n, _ in JOBS])
def test_job_matches_sql(spark, folder, con, name, job):
    got = spark_rows(job(spark, folder))
    want = duck_rows(con, getattr(sql_equivalents, name.upper()))
    assert got == want, diff(got, want)
