import pytest

from gavel import jobs
from gavel.plans.sqltext import sql_text
from tests.conftest import data_root
from tests.oracle import compare, run_sql


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.001"])
def test_house_scores_match_sql(spark, sf):
    root = data_root(sf)
    compare(jobs.house_scores(spark, root), run_sql(root, sql_text("house_scores")),
            ["auction_house_id"])
