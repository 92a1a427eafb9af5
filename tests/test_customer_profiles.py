"""Test that customer profiles use a single shuffle unless skew would overload a task."""

import pytest

from cartlens.operators.skew import ROWS_PER_TASK_SETTING
from cartlens.plans.customers import (
    PROFILE_INPUTS,
    build_customer_profiles,
    repartition_by_customer,
)
from cartlens.plans.fact import analysis_fact
from cartlens.sources.catalog import Catalog
from cartlens.sources.schemas import CUSTOMER_UNIQUE_ID
from cartlens.sources.scratch import stage
from tests.comparison import assert_rows
from tests.shop import Shop


@pytest.mark.parametrize(("rows_per_task", "shuffles"), [(100, 1), (10, 2)])
def test_adds_second_shuffle_only_for_skewed_customer(
    spark, settings, tmp_path, capsys, rows_per_task, shuffles
):
    shop = (
        Shop().order("o1", prices=(1.0,) * 30, paid=2.0).order("o2").order("o3", "bo")
    )
    fact_df = stage(analysis_fact(Catalog(spark, shop.save(tmp_path)), PROFILE_INPUTS))
    settings({ROWS_PER_TASK_SETTING: rows_per_task})
    profiles_df = build_customer_profiles(repartition_by_customer(fact_df))
    profiles_df.explain()
    assert capsys.readouterr().out.count("Exchange") == shuffles
    result_df = profiles_df.select(
        CUSTOMER_UNIQUE_ID,
        "total_orders",
        "total_revenue",
        "payment_type",
        "top_category",
    )
    assert_rows(
        result_df,
        [("ana", 2, 60, "credit_card", "Unknown"), ("bo", 1, 0, None, "Unknown")],
    )
