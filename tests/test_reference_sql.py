"""Each named job equals its reference SQL (run by DuckDB) on the test tables.

The ``odd`` folder holds nulls, repeated rows and repeated keys; the scale
folders hold the regular tables.
"""

from __future__ import annotations

import os

import pytest

from reviewlake import jobs
from reviewlake.sql import available, reference_sql

from .conftest import data_dir
from .oracle import compare


def _folders():
    base = data_dir()
    out = [f"{base}/sf0.01"]
    odd = os.path.join(base, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("folder", _folders(), ids=lambda p: os.path.basename(p))
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, name, folder):
    ok, message = compare(getattr(jobs, name)(spark, folder), reference_sql(name), folder)
    assert ok, message
