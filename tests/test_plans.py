"""Plan shape: every query stays in the JVM and never pairs rows without an equality key."""

from __future__ import annotations

import pytest

from lakeward.plans import checks, curated, identity, profile, reports, temporal
from lakeward.plans.model import TABLES

PLANS = [
    curated.properties_view, curated.preview_properties,
    reports.top_claimed_properties, reports.over_insured_policies, reports.insurer_portfolio,
    reports.broker_production, reports.claims_by_state_month, reports.loss_ratio_by_insurer, reports.customer_360,
    reports.customers_who_are_brokers, reports.properties_without_inspection, reports.customers_without_property,
    reports.brokers_without_policy, reports.history_without_property, reports.property_furnishing_totals,
    reports.latest_inspection_per_property, reports.active_policies_on_date, reports.expiring_policies,
    reports.dedupe_policies, reports.policy_details, reports.claim_severity_by_type_month,
    reports.inspection_recency_by_insurer, reports.renewal_offer_list, reports.insurer_exposure_by_state,
    checks.check_required_columns, checks.check_unique_keys, checks.check_foreign_keys,
    checks.check_property_type_domain, checks.check_text_lengths, checks.check_declared_types, checks.quality_report,
    profile.approx_column_profile, profile.approx_claim_quantiles,
    temporal.claims_within_policy_term, temporal.claims_without_cover, temporal.claim_last_inspection,
    temporal.overlapping_policies, temporal.policy_renewal_gaps, temporal.property_history_timeline,
    temporal.policy_cover_history, temporal.broker_retention, temporal.claims_after_inspection_gap,
    identity.match_persons_by_tax_id,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("query", PLANS, ids=[q.__name__ for q in PLANS])
def test_plan_stays_in_the_jvm_and_joins_on_keys(spark, sf001, query):
    plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in FORBIDDEN if node in plan]


def test_report_scans_read_only_needed_columns(spark, sf001):
    plan = reports.broker_production(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "ReadSchema" in line or "FileScan" in line]
    assert scan and all("descricao" not in line for line in scan)


def test_fixed_size_insurer_table_is_broadcast(spark, sf001):
    plan = curated.properties_view(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_policy_date_filters_reach_the_scan(spark, sf001):
    for query, column in ((reports.active_policies_on_date, "data_inicio"), (reports.expiring_policies, "data_fim")):
        plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        pushed = [line for line in plan.split("\n") if "PushedFilters" in line]
        assert pushed and any(f"IsNotNull({column})" in line and "LessThanOrEqual" in line for line in pushed)


def test_quality_report_counts_references_without_joining_tables(spark, tmp_path):
    rows = {"mobilia": [(1, 7, "x", None)], "vistoria": [(1, 7, None, "x"), (2, 7, None, "x"), (3, None, None, "x")], "cliente": [(1, 5)]}
    for name, table in TABLES.items():
        spark.createDataFrame(rows.get(name, []), table.schema).write.parquet(f"{tmp_path}/{name}.parquet")
    report = checks.quality_report(spark, str(tmp_path))
    broken = {(r.table_name, r.columns): r.violations for r in report.where("rule = 'foreign_key' AND violations > 0").collect()}
    assert broken == {("mobilia", "id_imovel"): 1, ("vistoria", "id_imovel"): 2, ("cliente", "id_pessoa"): 1}
    assert "LeftAnti" not in report._jdf.queryExecution().optimizedPlan().toString()
