"""Check that each predefined query with reference SQL matches that SQL's result and has a scalable plan."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.scalable_plans import assert_scalable
from tillscope import plans
from tillscope.operators.quality import SCORED_CUSTOMER_SCHEMA
from tillscope.runtime.scratch import materialize


def _queries_with_sql():
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for name, member in vars(module).items():
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if (
                sql
                and callable(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            ):
                yield pytest.param(member, sql, id=name)


@pytest.fixture(scope="module")
def outcomes(request, spark, small_dir):
    """Map each selected query to a future of its result. Small queries are latency-bound, so they run concurrently."""

    def run_query(query):
        result_df = query(spark, small_dir)
        assert_scalable(result_df)
        return result_df.toArrow()

    queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {query: pool.submit(run_query, query) for query in queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "sql"), list(_queries_with_sql()))
def test_query_matches_reference_sql(outcomes, small_dir, query, sql):
    assert_same_rows(outcomes[query].result(), run_sql(small_dir, sql))


def test_plan_scalability_is_checked_before_write(spark):
    with pytest.raises(AssertionError, match="wouldn't scale"):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")), "all-pairs")


def test_scored_customer_schema_defines_required_columns():
    bigint_columns = [
        "Recency",
        "Frequency",
        "R_score",
        "F_score",
        "M_score",
        "RFM_Score",
        "Customer_Lifetime_Days",
    ]
    assert SCORED_CUSTOMER_SCHEMA == {
        **dict.fromkeys(
            ["CustomerID", "LastPurchaseDate", "FirstPurchaseDate", "Country"], "string"
        ),
        **dict.fromkeys(["Monetary", "Avg_Transaction_Value"], "double"),
        **dict.fromkeys(bigint_columns, "bigint"),
    }
