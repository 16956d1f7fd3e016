"""Check that every job expressible in SQL returns the same columns and rows as its DuckDB reference query."""

import pytest

from acequia.plans import (
    audits,
    audits_sql,
    daily_facts,
    daily_facts_sql,
    dimensions,
    dimensions_sql,
    facts,
    facts_sql,
    indicators,
    indicators_sql,
    matching,
    matching_sql,
    parameters,
    parameters_sql,
    profiles,
    profiles_sql,
    providers,
    providers_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    samples,
    samples_sql,
    staging,
    staging_sql,
    timelines,
    timelines_sql,
)
from acequia.plans.steps import (
    check_steps,
    check_steps_sql,
    ingest_steps,
    ingest_steps_sql,
    load_steps,
    load_steps_sql,
    profile_steps,
    profile_steps_sql,
    provider_steps,
    provider_steps_sql,
    sample_steps,
    sample_steps_sql,
    summary_steps,
    summary_steps_sql,
)
from acequia.streaming import (
    registry_streams,
    registry_streams_sql,
    water_streams,
    water_streams_sql,
)
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    staging.database_round_trip: staging_sql.STAGED_REGISTRY,
    staging.widen_and_append: staging_sql.WIDENED_REGISTRATIONS,
    samples.type_samples: samples_sql.PARSED_SAMPLES,
    samples.clean_calidad: samples_sql.CLEAN_SAMPLES,
    samples.quality_daily: samples_sql.DAILY_QUALITY,
    providers.providers_strict: providers_sql.STRICT_PROVIDERS,
    providers.providers_lenient: providers_sql.CONSOLIDATED_PROVIDERS,
    providers.impute_status_mode: providers_sql.IMPUTED_STATUS,
    providers.read_registrations: providers_sql.COMBINED_REGISTRIES,
    quality.quality_gate: quality_sql.CLEAN_GATE_REPORT,
    quality.gate_blocks_publish: quality_sql.UNCLEANED_GATE_REPORT,
    quality.expectation_suite: quality_sql.EXPECTATION_OUTCOMES,
    quality.warn_unknown_share: quality_sql.UNKNOWN_SHARES,
    quality.warn_contact_format: quality_sql.CONTACT_FORMATS,
    dimensions.dim_geo: dimensions_sql.GEOGRAPHY,
    dimensions.dim_prestadores: dimensions_sql.PROVIDER_DIRECTORY,
    dimensions.dim_prestacion_geo: dimensions_sql.PROVIDER_COUNTS,
    dimensions.dim_calidad_geo: dimensions_sql.QUALITY_SCORECARD,
    dimensions.geo_foreign_keys: dimensions_sql.BACKFILL_SUMMARY,
    dimensions.directory_changes: dimensions_sql.DIRECTORY_CHANGES,
    facts.load_dim_prestador: facts_sql.LATEST_PROVIDERS,
    facts.orphan_service_facts: facts_sql.UNKNOWN_PROVIDERS,
    daily_facts.dim_prestador: daily_facts_sql.MERGED_PROVIDERS,
    audits.sample_rejects: audits_sql.REJECTED_SAMPLES,
    audits.duplicate_sample_keys: audits_sql.DUPLICATE_SAMPLE_KEYS,
    audits.grain_collisions: audits_sql.GRAIN_COLLISIONS,
    audits.imputation_audit: audits_sql.IMPUTATION_SUMMARY,
    audits.range_violations: audits_sql.RANGE_VIOLATIONS,
    audits.unit_ranking: audits_sql.UNIT_RANKING,
    audits.misread_results: audits_sql.MISPARSED_RESULTS,
    audits.repairable_coordinates: audits_sql.REPAIRED_COORDINATES,
    matching.off_catalog_departments: matching_sql.OFF_CATALOG_SPELLINGS,
    matching.geo_spelling_variants: matching_sql.SPELLING_VARIANTS,
    matching.registry_reconciliation: matching_sql.REGISTRY_RECONCILIATION,
    indicators.kpi_providers_by_service: indicators_sql.PROVIDERS_BY_SERVICE,
    indicators.kpi_operating_share: indicators_sql.OPERATING_SHARES,
    indicators.kpi_stale_coverage: indicators_sql.STALE_COVERAGE,
    indicators.municipality_scorecard: indicators_sql.MUNICIPALITY_SCORECARD,
    indicators.provider_rollup: indicators_sql.PROVIDER_ROLLUP,
    indicators.monthly_quality_trend: indicators_sql.MONTHLY_TREND,
    timelines.service_status_spells: timelines_sql.STATUS_INTERVALS,
    timelines.service_status_at_sampling: timelines_sql.STATUS_AT_SAMPLING,
    parameters.parameter_outliers: parameters_sql.PARAMETER_OUTLIERS,
    parameters.parameter_correlation: parameters_sql.PARAMETER_CORRELATIONS,
    profiles.standardize_numbers: profiles_sql.REGISTRY_NUMERIC_VALUES,
    profiles.profile_shape: profiles_sql.TABLE_SHAPES,
    profiles.profile_duplicates: profiles_sql.DUPLICATE_SAMPLES,
    profiles.null_patterns: profiles_sql.NULL_PATTERNS,
    profiles.top_values: profiles_sql.TOP_VALUES,
    profiles.top_values_other: profiles_sql.BAR_CHART_DATA,
    profiles.column_entropy: profiles_sql.COLUMN_ENTROPIES,
    profiles.rank_categoricals: profiles_sql.INFORMATIVE_COLUMNS,
    profiles.categorical_summary: profiles_sql.CATEGORICAL_SUMMARY,
    profiles.category_shares: profiles_sql.CATEGORY_SHARES,
    profiles.describe_numeric: profiles_sql.NUMERIC_SUMMARY,
    profiles.histogram: profiles_sql.HISTOGRAMS,
    profiles.box_stats: profiles_sql.BOX_PLOTS,
    profiles.top_outlier_columns: profiles_sql.TOP_OUTLIER_COLUMNS,
    profiles.correlation_matrix: profiles_sql.CORRELATION_MATRIX,
    reports.profile_samples_report: reports_sql.SAMPLE_SCORECARD,
    reports.profile_registry_report: reports_sql.REGISTRY_OUTLIERS,
    reports.profile_api_report: reports_sql.API_COLUMN_STATS,
    registry_streams.stream_provider_upsert: registry_streams_sql.CURRENT_PROVIDERS,
    registry_streams.stream_service_status: registry_streams_sql.CURRENT_SERVICE_STATUS,
    water_streams.stream_clean_samples: water_streams_sql.CURRENT_SAMPLES,
    water_streams.stream_quality_scorecard: water_streams_sql.CURRENT_SCORECARD,
    water_streams.stream_daily_quality: water_streams_sql.CURRENT_DAILY_QUALITY,
    water_streams.stream_load_checks: water_streams_sql.LOAD_VALIDATION_RESULTS,
    ingest_steps.replace_table: ingest_steps_sql.STAGED_SAMPLES,
    ingest_steps.write_report_csv: profile_steps_sql.MISSING_VALUES,
    sample_steps.require_non_blank: sample_steps_sql.NON_BLANK_SAMPLES,
    sample_steps.normalize_text: sample_steps_sql.NORMALIZED_NAMES,
    sample_steps.standardize_dates: sample_steps_sql.PARSED_DATES,
    sample_steps.extract_measurements: sample_steps_sql.PARSED_RESULTS,
    sample_steps.filter_domain: sample_steps_sql.SAMPLES_IN_CATALOG,
    sample_steps.filter_date_range: sample_steps_sql.SAMPLES_IN_DATE_RANGE,
    sample_steps.bound_coordinates: sample_steps_sql.BOUNDED_COORDINATES,
    sample_steps.pair_nulls: sample_steps_sql.PAIRED_COORDINATES,
    sample_steps.null_implausible: sample_steps_sql.PLAUSIBLE_READINGS,
    sample_steps.dedupe_nullable_key: sample_steps_sql.FIRST_SAMPLE_PER_KEY,
    provider_steps.require_not_null: provider_steps_sql.COMPLETE_REGISTRATIONS,
    provider_steps.blank_to_null: provider_steps_sql.TRIMMED_CONTACTS,
    provider_steps.coalesce_fallback: provider_steps_sql.FILLED_IDENTITIES,
    provider_steps.entity_key_strict: provider_steps_sql.STRICT_IDS,
    provider_steps.entity_key_lenient: provider_steps_sql.LENIENT_IDS,
    provider_steps.canonicalize_service: provider_steps_sql.SERVICE_SPELLINGS,
    provider_steps.canonicalize_status: provider_steps_sql.STATUS_SPELLINGS,
    provider_steps.dedupe_by_key: provider_steps_sql.STRICT_SURVIVING_ROWS,
    provider_steps.dedupe_source_priority: provider_steps_sql.LENIENT_SURVIVING_ROWS,
    provider_steps.collapse_by_max: dimensions_sql.DEDUPLICATED_PROVIDERS,
    provider_steps.preview_views: provider_steps_sql.PROVIDER_PREVIEW,
    summary_steps.distinct_rows: summary_steps_sql.DISTINCT_REPORTS,
    summary_steps.count_distinct_filtered: summary_steps_sql.PROVIDERS_PER_LOAD,
    summary_steps.rank_by_frequency: summary_steps_sql.STATUS_RANKING,
    summary_steps.group_mode: summary_steps_sql.MODAL_UNITS,
    summary_steps.group_median: summary_steps_sql.MEDIAN_READINGS,
    summary_steps.activity_summary: summary_steps_sql.STAGED_SAMPLE_ACTIVITY,
    summary_steps.threshold_status: summary_steps_sql.STATUS_PER_LOAD,
    summary_steps.groups_with_violation: summary_steps_sql.SERVED_MUNICIPALITIES_WITH_ALERTS,
    summary_steps.join_summaries: summary_steps_sql.PROVIDERS_AND_READINGS,
    summary_steps.impute_mode: summary_steps_sql.IMPUTED_UNITS,
    summary_steps.impute_mode_default: summary_steps_sql.IMPUTED_STATUSES,
    summary_steps.impute_median: summary_steps_sql.IMPUTED_BY_DEPARTMENT,
    summary_steps.impute_median_cascade: summary_steps_sql.IMPUTED_BY_DEPARTMENT_THEN_PARAMETER,
    load_steps.upsert: facts_sql.LATEST_PROVIDERS,
    load_steps.upsert_preserving: load_steps_sql.PROVIDERS_WITH_EARLIER_CONTACTS,
    load_steps.insert_if_absent: load_steps_sql.FIRST_REPORTS,
    load_steps.union_distinct_keys: load_steps_sql.FACT_MODEL_PLACES,
    load_steps.backfill_parent_keys: load_steps_sql.PLACES_TO_BACKFILL,
    check_steps.check_non_empty: check_steps_sql.TABLE_SIZES,
    check_steps.check_null_keys: check_steps_sql.NULL_KEYS,
    check_steps.check_unique_keys: check_steps_sql.DUPLICATE_KEYS,
    check_steps.check_grain_collisions: check_steps_sql.SAME_DAY_COLLISIONS,
    check_steps.check_date_range: check_steps_sql.DATES_OUT_OF_RANGE,
    check_steps.check_paired_nulls: check_steps_sql.UNPAIRED_COORDINATES,
    check_steps.check_bounding_box: check_steps_sql.COORDINATES_OUT_OF_BOUNDS,
    check_steps.check_value_ranges: check_steps_sql.READINGS_OUT_OF_RANGE,
    check_steps.check_foreign_keys: check_steps_sql.ORPHAN_FACTS,
    profile_steps.profile_nulls: profile_steps_sql.MISSING_VALUES,
    profile_steps.profile_describe: profile_steps_sql.REGISTRY_SUMMARY,
    profile_steps.column_scorecard: profile_steps_sql.REGISTRY_SCORECARD,
    profile_steps.infer_numeric_columns: profile_steps_sql.NUMBER_LIKE_COLUMNS,
    profile_steps.outliers_iqr: profile_steps_sql.IQR_OUTLIERS,
    profile_steps.outliers_zscore: profile_steps_sql.Z_SCORE_OUTLIERS,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, odd_tables, job):
    assert_matches_sql(job(spark, odd_tables), odd_tables, SQL_BY_JOB[job])
