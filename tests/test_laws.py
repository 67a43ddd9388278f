"""Laws the measures must satisfy on the extracts: shares sum to one, parts sum to wholes."""

from collections import defaultdict

import pytest

from wardstar.plans import measures


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_payer_shares_sum_to_one(spark, data_dir, scale):
    stays, revenue = defaultdict(float), defaultdict(float)
    for r in measures.payer_mix(spark, f"{data_dir}/{scale}").collect():
        stays[r.facility_id] += r.stay_share or 0.0
        revenue[r.facility_id] += r.revenue_share or 0.0
    assert all(abs(v - 1) < 1e-9 for v in stays.values())
    assert all(abs(v - 1) < 1e-9 for v in revenue.values())


def test_score_counts_sum_to_responses(spark, data_dir):
    for r in measures.survey_scores(spark, f"{data_dir}/odd").collect():
        assert r.n1 + r.n2 + r.n3 + r.n4 + r.n5 == r.responses


def test_disposition_shares_sum_to_one(spark, data_dir):
    for r in measures.ed_disposition(spark, f"{data_dir}/sf0.01").collect():
        total = r.admitted_share + r.discharged_share + r.transferred_share + r.lwbs_share
        assert abs(total - 1) < 1e-9
