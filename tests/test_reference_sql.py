"""Every job with reference SQL returns the same rows as that SQL, on clean and on odd tables."""

from __future__ import annotations

import os

import pytest

from ravel.plans import forum, sales, text, weblog
from tests.conftest import compare_with_sql, duck

MODULES = [sales, weblog, text, forum]
CASES = [
    (m, name)
    for m in MODULES
    for name in sorted(dir(m))
    if not name.startswith("_") and hasattr(m, f"{name.upper()}_SQL") and callable(getattr(m, name))
]


def test_every_reference_sql_has_a_job():
    for m in MODULES:
        for const in dir(m):
            if const.endswith("_SQL"):
                assert callable(getattr(m, const[: -len("_SQL")].lower(), None)), const


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_reference_sql(spark, data_dir, module, name, folder):
    tables = os.path.join(data_dir, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    df = getattr(module, name)(spark, tables)
    compare_with_sql(df, duck(tables), getattr(module, f"{name.upper()}_SQL"))
