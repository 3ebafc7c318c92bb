"""Physical plans of the scoring and mart jobs: no row-at-a-time Python, no unpartitioned window."""

import pytest

from gavel import jobs
from tests.conftest import data_root

JOBS = ["house_scores", "house_volatility", "house_confidence", "artist_scores", "artist_sales_activity",
        "artist_price_momentum", "artist_price_volatility", "gallery_scores", "museum_scores",
        "museum_loan_volatility", "provenance_scores", "ownership_chain_gaps", "quarterly_house_prices",
        "linear_feature_mart", "tree_feature_mart", "first_sale_per_artwork", "one_hot_levels",
        "expanding_window_folds", "kfold_assignment"]



def unpartitioned_windows(plan: str) -> list[str]:
    """Window nodes without partition columns: "Window [fns], [order]" instead of "[fns], [keys], [order]"."""
    return [line for line in plan.splitlines() if "Window [" in line and line.count("], [") < 2]


@pytest.mark.parametrize("name", JOBS)
def test_plan_stays_in_the_jvm_and_partitioned(spark, name):
    df = getattr(jobs, name)(spark, data_root("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert not unpartitioned_windows(plan), plan
