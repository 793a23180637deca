"""Every job with a reference statement must return exactly what the statement returns.

A job ``name`` in ``clickflow.jobs.*`` is paired with the constant
``NAME_SQL`` in the same module. Both run over the same tables, at a small
scale factor and on the copy of the tables with nulls, repeated rows and
repeated keys, and the results are compared as multisets.
"""

from __future__ import annotations

import os

import pytest

from clickflow.jobs import click_log, clicks, customers, payments, reports, words
from tests.compare import assert_same

MODULES = (clicks, click_log, words, payments, reports, customers)


def _pairs():
    for module in MODULES:
        for name in dir(module):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            job = getattr(module, name)
            if callable(job) and isinstance(sql, str) and not name.startswith("_"):
                yield pytest.param(job, sql, id=name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", list(_pairs()))
def test_matches_reference_statement(spark, job, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, data_dir), data_dir, sql)
