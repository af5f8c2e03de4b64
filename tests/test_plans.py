"""Plan shape: no Python in the history plan, no cartesian products in request joins."""

from tasadora import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_cleaning_stays_in_the_jvm(spark, sf001):
    plan = plan_text(jobs.clean_history(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Exchange" not in plan


def test_request_joins_are_equi_joins(spark, sf001):
    for job in (jobs.batch_search, jobs.batch_valuation, jobs.select_comparables,
                jobs.fx_rate_asof):
        plan = plan_text(job(spark, sf001))
        assert "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan


def test_scans_prune_columns(spark, sf001):
    plan = plan_text(jobs.batch_search(spark, sf001))
    assert "expenses" not in plan and "garage" not in plan


def test_top_ten_is_limited_before_the_shuffle(spark, sf001):
    plan = plan_text(jobs.search_top_n(spark, sf001))
    assert "WindowGroupLimit" in plan
