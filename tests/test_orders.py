import pytest

from lakeworks.plans import orders as o

from conftest import assert_same_rows, data_dir

REPORTS = {
    "daily_revenue": o.DAILY_REVENUE_SQL,
    "daily_revenue_by_category": o.DAILY_REVENUE_BY_CATEGORY_SQL,
    "top_customers_by_revenue": o.TOP_CUSTOMERS_BY_REVENUE_SQL,
    "customer_order_summary": o.CUSTOMER_ORDER_SUMMARY_SQL,
    "product_sales_summary": o.PRODUCT_SALES_SUMMARY_SQL,
    "revenue_trailing_7_days": o.REVENUE_TRAILING_7_DAYS_SQL,
    "product_moving_revenue": o.PRODUCT_MOVING_REVENUE_SQL,
    "status_mix_by_day": o.STATUS_MIX_BY_DAY_SQL,
    "new_customers_by_day": o.NEW_CUSTOMERS_BY_DAY_SQL,
    "price_deviation_orders": o.PRICE_DEVIATION_ORDERS_SQL,
    "customer_order_concentration": o.CUSTOMER_ORDER_CONCENTRATION_SQL,
    "products_bought_together": o.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "store_sales_totals": o.STORE_SALES_TOTALS_SQL,
}


@pytest.mark.parametrize("scale", ["odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(o, f"run_{name}")(spark, folder)
    assert_same_rows(df, REPORTS[name], folder)


def test_sql_over_registered_views_equals_the_job(spark):
    from lakeworks.sources.tables import register_views

    folder = data_dir("odd")
    register_views(spark, folder)
    by_sql = spark.sql("SELECT status AS value, count(*) AS rows FROM shop_orders GROUP BY status")
    from lakeworks.plans.explore import run_value_counts

    assert sorted(by_sql.collect()) == sorted(run_value_counts(spark, folder).collect())
