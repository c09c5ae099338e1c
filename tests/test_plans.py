"""Compare each plan with its reference SQL on sample, edge-case and empty tables."""

import pytest

from skyledger.plans.registry import PLANS
from skyledger.plans.statements import list_sql_plans
from tests.comparing import assert_matches_sql

UNDOCUMENTED_PLANS = sorted(set(PLANS) - set(list_sql_plans()))


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("plan", list_sql_plans())
def test_plan_matches_reference_sql(spark, request, plan, tables):
    data_dir = request.getfixturevalue(tables)
    row_count = assert_matches_sql(PLANS[plan](spark, data_dir), plan, data_dir)
    assert row_count > 0 or tables == "empty_dir"


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("plan", UNDOCUMENTED_PLANS)
def test_plan_without_reference_sql_returns_finite_values(spark, request, plan, tables):
    result_df = PLANS[plan](spark, request.getfixturevalue(tables))
    double_columns = [name for name, dtype in result_df.dtypes if dtype == "double"]
    values = [row[name] for row in result_df.collect() for name in double_columns]
    assert all(value is None or abs(value) < float("inf") for value in values)
