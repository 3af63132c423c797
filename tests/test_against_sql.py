"""Check that each job or step with a reference SQL query matches its schema and rows."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from chalkline.jobs import get_all_jobs
from chalkline.plans import sql as profile_sql
from chalkline.plans.canopy import sql as canopy_sql
from chalkline.plans.canopy import steps as canopy_steps
from chalkline.plans.county import sql as county_sql
from chalkline.plans.county import steps as county_steps
from chalkline.plans.salary import sql as salary_sql
from chalkline.plans.salary import steps as salary_steps
from chalkline.plans.series import sql as series_sql
from chalkline.plans.series import steps as series_steps
from chalkline.streaming import sql as stream_sql
from tests.support.rows import assert_same_rows

FUNCTIONS = get_all_jobs() | {
    name: function
    for steps in (canopy_steps, county_steps, salary_steps, series_steps)
    for name, function in inspect.getmembers(steps, inspect.isfunction)
    if function.__module__ == steps.__name__
}
SQL_STATEMENTS = {
    name.lower(): statement
    for module in (
        canopy_sql,
        county_sql,
        profile_sql,
        salary_sql,
        series_sql,
        stream_sql,
    )
    for name, statement in vars(module).items()
    if name.isupper() and not name.startswith("_") and name.lower() in FUNCTIONS
}
FORBIDDEN_PLAN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a (rows, plan) future per selected test. Jobs run concurrently to keep cores busy."""

    def run_job(name):
        result_df = FUNCTIONS[name](spark, data_dir)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    tests = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_job, name)
        for name in (t.callspec.params["name"] for t in tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_result_matches_reference_sql(results, sql, name):
    (actual, plan), expected = results.pop(name).result(), sql(SQL_STATEMENTS[name])
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)
    assert not [operator for operator in FORBIDDEN_PLAN_OPERATORS if operator in plan]
