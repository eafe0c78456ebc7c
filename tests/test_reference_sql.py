"""Every job with reference SQL returns exactly the rows DuckDB computes from the same tables.

Run on the mid-size tables and on the small tables full of nulls, repeated
rows and repeated keys.
"""

import os

import pytest

from serieslake import jobs

from .compare import diff, duckdb_over

CASES = sorted(name[: -len("_SQL")].lower() for name in dir(jobs) if name.endswith("_SQL") and not name.startswith("_"))
FOLDERS = ["sf0.01", "odd"]

_connections = {}


def _con(folder):
    if folder not in _connections:
        _connections[folder] = duckdb_over(folder)
    return _connections[folder]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    job = getattr(jobs, f"{name}_job")
    sql = getattr(jobs, f"{name.upper()}_SQL")
    problem = diff(job(spark, root), _con(root), sql)
    assert not problem, problem
