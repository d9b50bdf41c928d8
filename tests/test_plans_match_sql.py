"""Test that each plan with a DuckDB reference query returns the same rows as that query."""

import importlib
import importlib.util
import re

from presslens.plans.catalog import PLANS
from tests.support import assert_same_rows, run_sql, runs


def get_reference_sql(plan_name: str) -> str | None:
    module_name = f"{PLANS[plan_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), f"{plan_name.upper()}_SQL", None
    )


REFERENCE_SQL_BY_PLAN = {
    name: sql for name in PLANS if (sql := get_reference_sql(name))
}


@runs(map(PLANS.get, REFERENCE_SQL_BY_PLAN), "small_data", "awkward_data", "empty_data")
def test_plan_matches_reference_sql(plan, result):
    assert_same_rows(
        result.rows, run_sql(REFERENCE_SQL_BY_PLAN[plan.__name__], result.data_dir)
    )
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", result.physical_plan
    )
