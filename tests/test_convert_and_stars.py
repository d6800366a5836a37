"""Codes that look like numbers, and fact rows without their dimension."""

import pytest

from lakeworks.plans.convert import infer_types
from lakeworks.plans.silver import MissingKeys, check_coverage, fact_dimension_coverage


def test_codes_with_type_suffixes_stay_text(spark):
    rows = [("12D", "7", "1.5", "1e3"), ("7F", "8", "-2", None), ("10", None, ".5", "2")]
    got = infer_types(spark.createDataFrame(rows, "code string, whole string, number string, power string"))
    assert [t for _, t in got.dtypes] == ["string", "bigint", "double", "double"]
    assert {r.code for r in got.collect()} == {"12D", "7F", "10"}


def test_fact_rows_without_a_dimension_row(spark):
    fact = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (None, 10)], "customer_id long, product_id long")
    customers = spark.createDataFrame([(1,), (1,), (2,)], "customer_id long")
    products = spark.createDataFrame([(11,)], "product_id long")
    coverage = fact_dimension_coverage(fact, customers, products)
    assert sorted(map(tuple, coverage.collect())) == [("dim_customer", 4, 1), ("dim_product", 4, 3)]
    with pytest.raises(MissingKeys, match="dim_product lacks the keys of 3"):
        check_coverage(coverage)
    none = fact_dimension_coverage(fact.limit(0), customers, products)
    assert sorted(map(tuple, none.collect())) == [("dim_customer", 0, 0), ("dim_product", 0, 0)]
