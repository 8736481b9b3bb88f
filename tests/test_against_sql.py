"""Each job against its reference SQL, run by DuckDB over the same Parquet tables."""

import os

import pytest

from observa import jobs
from observa.plans import dashboard_sql, indicators_sql, labor_sql, registry_sql, revenue_sql, snapshots_sql, tourism_sql
from tests.compare import assert_same, duck

CASES = {
    "labor_ledger": (jobs.labor_ledger, labor_sql.LABOR_LEDGER_SQL),
    "home_state_ledger": (jobs.home_state_ledger, labor_sql.HOME_STATE_LEDGER_SQL),
    "labor_fact_bands": (jobs.labor_fact_bands, labor_sql.LABOR_FACT_BANDS_SQL),
    "labor_fact_flags": (jobs.labor_fact_flags, labor_sql.LABOR_FACT_FLAGS_SQL),
    "labor_fact_lookups": (jobs.labor_fact_lookups, labor_sql.LABOR_FACT_LOOKUPS_SQL),
    "net_balance_by_month_municipality": (jobs.net_balance_by_month_municipality, labor_sql.NET_BALANCE_BY_MONTH_MUNICIPALITY_SQL),
    "net_balance_by_region_month": (jobs.net_balance_by_region_month, labor_sql.NET_BALANCE_BY_REGION_MONTH_SQL),
    "tag_activity": (jobs.tag_activity, labor_sql.TAG_ACTIVITY_SQL),
    "tourism_jobs_by_activity_month": (jobs.tourism_jobs_by_activity_month, labor_sql.TOURISM_JOBS_BY_ACTIVITY_MONTH_SQL),
    "tourism_jobs_by_region_month": (jobs.tourism_jobs_by_region_month, labor_sql.TOURISM_JOBS_BY_REGION_MONTH_SQL),
    "balance_by_section_month": (jobs.balance_by_section_month, labor_sql.BALANCE_BY_SECTION_MONTH_SQL),
    "running_employment_balance": (jobs.running_employment_balance, labor_sql.RUNNING_EMPLOYMENT_BALANCE_SQL),
    "balance_month_over_month": (jobs.balance_month_over_month, labor_sql.BALANCE_MONTH_OVER_MONTH_SQL),
    "top_municipalities_by_balance": (jobs.top_municipalities_by_balance, labor_sql.TOP_MUNICIPALITIES_BY_BALANCE_SQL),
    "late_declarations_by_month": (jobs.late_declarations_by_month, labor_sql.LATE_DECLARATIONS_BY_MONTH_SQL),
    "excluded_movement_matches": (jobs.excluded_movement_matches, labor_sql.EXCLUDED_MOVEMENT_MATCHES_SQL),
    "repeated_lines": (jobs.repeated_lines, labor_sql.REPEATED_LINES_SQL),
    "movement_column_profile": (jobs.movement_column_profile, labor_sql.MOVEMENT_COLUMN_PROFILE_SQL),
    "admissions_by_age_sex": (jobs.admissions_by_age_sex, labor_sql.ADMISSIONS_BY_AGE_SEX_SQL),
    "dismissal_reason_share": (jobs.dismissal_reason_share, labor_sql.DISMISSAL_REASON_SHARE_SQL),
    "exclusion_rate_by_municipality": (jobs.exclusion_rate_by_municipality, labor_sql.EXCLUSION_RATE_BY_MUNICIPALITY_SQL),
    "balance_by_establishment_size": (jobs.balance_by_establishment_size, labor_sql.BALANCE_BY_ESTABLISHMENT_SIZE_SQL),
    "balance_by_occupation_family_month": (jobs.balance_by_occupation_family_month, labor_sql.BALANCE_BY_OCCUPATION_FAMILY_MONTH_SQL),
    "tourism_share_of_hiring": (jobs.tourism_share_of_hiring, labor_sql.TOURISM_SHARE_OF_HIRING_SQL),
    "top_activities_by_hiring_month": (jobs.top_activities_by_hiring_month, labor_sql.TOP_ACTIVITIES_BY_HIRING_MONTH_SQL),
    "top_hiring_occupations_by_municipality": (jobs.top_hiring_occupations_by_municipality, labor_sql.TOP_HIRING_OCCUPATIONS_BY_MUNICIPALITY_SQL),
    "pay_median_by_occupation": (jobs.pay_median_by_occupation, labor_sql.PAY_MEDIAN_BY_OCCUPATION_SQL),
    "pay_by_tourism_activity": (jobs.pay_by_tourism_activity, labor_sql.PAY_BY_TOURISM_ACTIVITY_SQL),
    "average_pay_by_schooling": (jobs.average_pay_by_schooling, labor_sql.AVERAGE_PAY_BY_SCHOOLING_SQL),
    "ledger_history": (jobs.ledger_history, snapshots_sql.LEDGER_HISTORY_SQL),
    "ledger_quarantine": (jobs.ledger_quarantine, labor_sql.LEDGER_QUARANTINE_SQL),
    "activity_hierarchy": (jobs.activity_hierarchy, labor_sql.ACTIVITY_HIERARCHY_SQL),
    "dimension_key_check": (jobs.dimension_key_check, labor_sql.DIMENSION_KEY_CHECK_SQL),
    "movement_balance_stream": (jobs.movement_balance_stream, labor_sql.MOVEMENT_BALANCE_STREAM_SQL),
    "ledger_stream_ingest": (jobs.ledger_stream_ingest, labor_sql.LEDGER_COMPACT_SQL),
    "revenue_by_activity": (jobs.revenue_by_activity, revenue_sql.REVENUE_BY_ACTIVITY_SQL),
    "revenue_by_municipality": (jobs.revenue_by_municipality, revenue_sql.REVENUE_BY_MUNICIPALITY_SQL),
    "revenue_by_tax": (jobs.revenue_by_tax, revenue_sql.REVENUE_BY_TAX_SQL),
    "tax_share_by_month": (jobs.tax_share_by_month, revenue_sql.TAX_SHARE_BY_MONTH_SQL),
    "revenue_report_totals_check": (jobs.revenue_report_totals_check, revenue_sql.REVENUE_REPORT_TOTALS_CHECK_SQL),
    "revenue_by_region_month": (jobs.revenue_by_region_month, revenue_sql.REVENUE_BY_REGION_MONTH_SQL),
    "tourism_revenue_by_activity_month": (jobs.tourism_revenue_by_activity_month, revenue_sql.TOURISM_REVENUE_BY_ACTIVITY_MONTH_SQL),
    "top_municipalities_by_revenue": (jobs.top_municipalities_by_revenue, revenue_sql.TOP_MUNICIPALITIES_BY_REVENUE_SQL),
    "revenue_year_over_year": (jobs.revenue_year_over_year, revenue_sql.REVENUE_YEAR_OVER_YEAR_SQL),
    "revenue_unmatched_municipalities": (jobs.revenue_unmatched_municipalities, revenue_sql.REVENUE_UNMATCHED_MUNICIPALITIES_SQL),
    "tourism_revenue_and_jobs": (jobs.tourism_revenue_and_jobs, revenue_sql.TOURISM_REVENUE_AND_JOBS_SQL),
    "provider_registry": (jobs.provider_registry, registry_sql.PROVIDER_REGISTRY_SQL),
    "provider_unmatched": (jobs.provider_unmatched, registry_sql.PROVIDER_UNMATCHED_SQL),
    "provider_counts_by_region_category": (jobs.provider_counts_by_region_category, registry_sql.PROVIDER_COUNTS_BY_REGION_CATEGORY_SQL),
    "provider_duplicate_listings": (jobs.provider_duplicate_listings, registry_sql.PROVIDER_DUPLICATE_LISTINGS_SQL),
    "provider_status_by_category": (jobs.provider_status_by_category, registry_sql.PROVIDER_STATUS_BY_CATEGORY_SQL),
    "providers_and_jobs_by_municipality": (jobs.providers_and_jobs_by_municipality, registry_sql.PROVIDERS_AND_JOBS_BY_MUNICIPALITY_SQL),
    "wellbeing_by_region": (jobs.wellbeing_by_region, indicators_sql.WELLBEING_BY_REGION_SQL),
    "wellbeing_region_summary": (jobs.wellbeing_region_summary, indicators_sql.WELLBEING_REGION_SUMMARY_SQL),
    "wellbeing_change": (jobs.wellbeing_change, indicators_sql.WELLBEING_CHANGE_SQL),
    "services_series": (jobs.services_series, indicators_sql.SERVICES_SERIES_SQL),
    "services_index_yoy": (jobs.services_index_yoy, indicators_sql.SERVICES_INDEX_YOY_SQL),
    "tourism_jobs_cube": (jobs.tourism_jobs_cube, tourism_sql.TOURISM_JOBS_CUBE_SQL),
    "tourism_jobs_seasonally_adjusted": (jobs.tourism_jobs_seasonally_adjusted, tourism_sql.SEASONALLY_ADJUSTED_SQL),
    "final_balance_estimate": (jobs.final_balance_estimate, tourism_sql.FINAL_BALANCE_ESTIMATE_SQL),
    "ledger_snapshot_diff": (jobs.ledger_snapshot_diff, snapshots_sql.LEDGER_SNAPSHOT_DIFF_SQL),
    "provider_registry_changes": (jobs.provider_registry_changes, snapshots_sql.PROVIDER_REGISTRY_CHANGES_SQL),
    "dashboard_files": (jobs.dashboard_files, dashboard_sql.DASHBOARD_FILES_SQL),
    "services_state_ranking": (jobs.services_state_ranking, indicators_sql.SERVICES_STATE_RANKING_SQL),
    "services_series_gaps": (jobs.services_series_gaps, indicators_sql.SERVICES_SERIES_GAPS_SQL),
}

SCALES = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def connections(data_root):
    return {s: duck(os.path.join(data_root, s)) for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, connections, name, scale):
    job, sql = CASES[name]
    assert_same(job(spark, os.path.join(data_root, scale)), connections[scale], sql)
