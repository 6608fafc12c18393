"""The dashboard refresh."""

from tests.conftest import counted
from travel_cover.operators.dashboard import dashboard_figures
from travel_cover.plans.maintenance import refresh_dashboard
from travel_cover.sources.tables import load_portfolio


def test_refresh_joins_claim_outcomes_once(spark, sf001, tmp_path):
    p = load_portfolio(spark, sf001)
    assessments, passed = counted(p.assessments)
    refresh_dashboard(spark, p.replace(assessments=assessments), str(tmp_path))
    assert passed.value == p.assessments.count()


def test_figures_join_claim_outcomes_once(spark, sf001):
    p = load_portfolio(spark, sf001)
    assessments, passed = counted(p.assessments)
    dashboard_figures(p.replace(assessments=assessments)).collect()
    assert passed.value == p.assessments.count()
