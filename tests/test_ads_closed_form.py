"""Advertising least squares and ridge against closed-form reference SQL."""

from __future__ import annotations

import os

import pytest

from logfit.plans import ads_models, ads_sql
from tests.conftest import data_root
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ols_matches_closed_form(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(ads_models.ad_ols_fit(spark, data_dir), ads_sql.AD_OLS_FIT_SQL, data_dir)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ridge_sweep_matches_closed_form(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(ads_models.ad_sales_regression(spark, data_dir), ads_sql.AD_SALES_REGRESSION_SQL, data_dir)
