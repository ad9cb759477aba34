"""Every job with an equivalent SQL statement gives the same rows as DuckDB running it.

Runs on the sf0.01 tables and on the odd tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import importlib
import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same_rows

MODULES = ["engagement", "exams", "keywords", "logs", "views", "streams"]
ORDERED = {"course_ranking", "course_ranking_inclusive", "top_keywords", "exam_years",
           "log_month_totals"}


def _cases():
    for module in MODULES:
        mod = importlib.import_module(f"learnlytics.plans.{module}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if hasattr(mod, name):
                    yield module, name


CASES = list(_cases())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_equivalent_sql(spark, module, name, folder):
    mod = importlib.import_module(f"learnlytics.plans.{module}")
    data_dir = os.path.join(data_root(), folder)
    result = getattr(mod, name)(spark, data_dir)
    assert_same_rows(result, data_dir, getattr(mod, name.upper() + "_SQL"), ordered=name in ORDERED)


def test_every_job_with_sql_is_covered():
    assert len(CASES) >= 45
