"""Every query with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from conftest import assert_same, duck
from lakeward.plans import checks, claims, curated, identity, jobs, reports, temporal
from lakeward.streaming import claims as stream_claims
from lakeward.streaming import history as stream_history
from lakeward.streaming import inspections as stream_inspections

CASES = [
    (claims.claim_causes_by_year, claims.CLAIM_CAUSES_BY_YEAR_SQL),
    (claims.claim_frequency_by_year, claims.CLAIM_FREQUENCY_BY_YEAR_SQL),
    (claims.claim_reserve_by_month, claims.CLAIM_RESERVE_BY_MONTH_SQL),
    (curated.curate_policies, curated.CURATED_POLICIES_SQL),
    (curated.curate_claims, curated.CURATED_CLAIMS_SQL),
    (curated.curate_furnishings, curated.CURATED_FURNISHINGS_SQL),
    (curated.curate_inspections, curated.CURATED_INSPECTIONS_SQL),
    (curated.curate_insurers, curated.CURATED_INSURERS_SQL),
    (curated.curate_customers, curated.CURATED_CUSTOMERS_SQL),
    (curated.curate_brokers, curated.CURATED_BROKERS_SQL),
    (curated.curate_properties, curated.CURATED_PROPERTIES_SQL),
    (reports.top_claimed_properties, reports.TOP_CLAIMED_PROPERTIES_SQL),
    (reports.over_insured_policies, reports.OVER_INSURED_POLICIES_SQL),
    (reports.insurer_portfolio, reports.INSURER_PORTFOLIO_SQL),
    (reports.broker_production, reports.BROKER_PRODUCTION_SQL),
    (reports.claims_by_state_month, reports.CLAIMS_BY_STATE_MONTH_SQL),
    (reports.loss_ratio_by_insurer, reports.LOSS_RATIO_BY_INSURER_SQL),
    (reports.customer_360, reports.CUSTOMER_360_SQL),
    (reports.customers_who_are_brokers, reports.CUSTOMERS_WHO_ARE_BROKERS_SQL),
    (reports.properties_without_inspection, reports.PROPERTIES_WITHOUT_INSPECTION_SQL),
    (reports.customers_without_property, reports.CUSTOMERS_WITHOUT_PROPERTY_SQL),
    (reports.brokers_without_policy, reports.BROKERS_WITHOUT_POLICY_SQL),
    (reports.history_without_property, reports.HISTORY_WITHOUT_PROPERTY_SQL),
    (reports.property_furnishing_totals, reports.PROPERTY_FURNISHING_TOTALS_SQL),
    (reports.latest_inspection_per_property, reports.LATEST_INSPECTION_PER_PROPERTY_SQL),
    (reports.active_policies_on_date, reports.ACTIVE_POLICIES_ON_DATE_SQL),
    (reports.expiring_policies, reports.EXPIRING_POLICIES_SQL),
    (reports.dedupe_policies, reports.DEDUPE_POLICIES_SQL),
    (reports.policy_details, reports.POLICY_DETAILS_SQL),
    (reports.claim_severity_by_type_month, reports.CLAIM_SEVERITY_BY_TYPE_MONTH_SQL),
    (reports.inspection_recency_by_insurer, reports.INSPECTION_RECENCY_BY_INSURER_SQL),
    (reports.renewal_offer_list, reports.RENEWAL_OFFER_LIST_SQL),
    (reports.insurer_exposure_by_state, reports.INSURER_EXPOSURE_BY_STATE_SQL),
    (temporal.policy_cover_history, temporal.POLICY_COVER_HISTORY_SQL),
    (temporal.broker_retention, temporal.BROKER_RETENTION_SQL),
    (temporal.claims_after_inspection_gap, temporal.CLAIMS_AFTER_INSPECTION_GAP_SQL),
    (checks.check_required_columns, checks.CHECK_REQUIRED_COLUMNS_SQL),
    (checks.check_unique_keys, checks.CHECK_UNIQUE_KEYS_SQL),
    (checks.check_foreign_keys, checks.CHECK_FOREIGN_KEYS_SQL),
    (checks.check_property_type_domain, checks.CHECK_PROPERTY_TYPE_DOMAIN_SQL),
    (checks.check_text_lengths, checks.CHECK_TEXT_LENGTHS_SQL),
    (checks.check_declared_types, checks.CHECK_DECLARED_TYPES_SQL),
    (checks.data_quality_report, checks.DATA_QUALITY_REPORT_SQL),
    (checks.typed_load_with_quarantine, checks.TYPED_LOAD_WITH_QUARANTINE_SQL),
    (temporal.claims_within_policy_term, temporal.CLAIMS_WITHIN_POLICY_TERM_SQL),
    (temporal.claims_without_cover, temporal.CLAIMS_WITHOUT_COVER_SQL),
    (temporal.claim_last_inspection, temporal.CLAIM_LAST_INSPECTION_SQL),
    (temporal.overlapping_policies, temporal.OVERLAPPING_POLICIES_SQL),
    (temporal.policy_renewal_gaps, temporal.POLICY_RENEWAL_GAPS_SQL),
    (temporal.property_history_timeline, temporal.PROPERTY_HISTORY_TIMELINE_SQL),
    (identity.match_persons_by_tax_id, identity.MATCH_PERSONS_BY_TAX_ID_SQL),
    (identity.person_identity_groups, identity.PERSON_IDENTITY_GROUPS_SQL),
    (identity.assign_serial_ids, identity.ASSIGN_SERIAL_IDS_SQL),
    (jobs.read_person_contacts, jobs.READ_PERSON_CONTACTS_SQL),
    (jobs.read_claims_in_period, jobs.READ_CLAIMS_IN_PERIOD_SQL),
    (jobs.append_rows_to_source, jobs.APPEND_ROWS_TO_SOURCE_SQL),
    (jobs.cluster_policies_by_start, jobs.CLUSTER_POLICIES_BY_START_SQL),
    (jobs.cluster_persons_by_state, jobs.CLUSTER_PERSONS_BY_STATE_SQL),
    (jobs.upsert_curated_policies, jobs.UPSERT_CURATED_POLICIES_SQL),
    (jobs.incremental_property_refresh, curated.CURATED_PROPERTIES_SQL),
    (stream_history.stream_history_to_bronze, stream_history.STREAM_HISTORY_TO_BRONZE_SQL),
    (stream_claims.stream_claims_to_silver, curated.CURATED_CLAIMS_SQL),
    (stream_claims.stream_claim_daily_totals, stream_claims.CLAIM_DAILY_TOTALS_SQL),
    (stream_inspections.stream_latest_inspection_upsert, reports.LATEST_INSPECTION_PER_PROPERTY_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request):
    import os

    from conftest import data_root

    path = os.path.join(data_root(), request.param)
    return path, duck(path)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, source, query, sql):
    path, con = source
    assert_same(query(spark, path), con, sql)
