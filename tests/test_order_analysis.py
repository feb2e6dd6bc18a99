"""Order analysis and clean copies against reference SQL and their own laws."""

from __future__ import annotations

import os

import pytest

import oracle
from ledgerfold.plans import order_analysis as A
from ledgerfold.plans import order_analysis_sql as S


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("job, sql", [
    (A.run_late_shipments, S.LATE_SHIPMENTS_SQL), (A.run_customer_retention, S.CUSTOMER_RETENTION_SQL),
    (A.run_related_sales, S.RELATED_SALES_SQL), (A.run_reclassified_sales, S.RECLASSIFIED_SALES_SQL),
    ])
def test_jobs_match_sql(spark, folder, job, sql):
    oracle.assert_same(job(spark, folder), oracle.duck(folder), sql)
