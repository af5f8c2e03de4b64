"""Every job runs to completion on the smallest stored tables with a stable schema."""

import inspect

import pytest

from tasadora import jobs

NAMES = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
               if f.__module__ == jobs.__name__ and not n.startswith("_"))


@pytest.mark.parametrize("name", NAMES)
def test_job_runs(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    assert df.count() >= 0
    assert len(df.columns) == len(set(df.columns)) > 0
