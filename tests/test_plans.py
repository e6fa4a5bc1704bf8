"""Plan shape: no Python evaluation or cartesian products, filters reach the scan."""

import pytest

from shoplens.plans import jobs, offline


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", [
    (offline, "page_transitions"), (offline, "page_conversion_rates"), (offline, "daily_page_conversion"), (offline, "area_top_products"),
    (offline, "attach_top_city"), (offline, "split_ids"), (jobs, "session_funnel_job"), (jobs, "bought_together_job"),
], ids=lambda x: x if isinstance(x, str) else "")
def test_the_log_is_scanned_once(spark, data_root, module, name):
    df = getattr(module, name)(spark, f"{data_root}/sf0.001")
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert sum("FileScan" in line and "user_visit_action" in line for line in final.splitlines()) == 1


def test_projection_is_pruned(spark, data_root):
    plan = _plan(offline.category_session_counts(spark, f"{data_root}/sf0.001"))
    assert "search_keyword" not in plan and "pay_product_ids" not in plan


def test_top_n_is_limited_before_the_shuffle(spark, data_root):
    plan = _plan(offline.top_sessions_per_category(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan
    assert "TakeOrderedAndProject" in plan


def test_action_typing_runs_in_generated_code(spark, data_root):
    from shoplens.sources import read_actions

    plan = _plan(read_actions(spark, f"{data_root}/sf0.001/user_visit_action.parquet"))
    project = [line for line in plan.splitlines() if "Project [" in line]
    assert project and all(line.lstrip(" +-:").startswith("*(") for line in project)
