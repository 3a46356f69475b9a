"""Every job that can be started by name. Each takes a session and locations and returns a table."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.analytics import (
    claims,
    customers,
    estimates,
    month_close,
    products,
    reserves,
    revenue,
)
from tillhouse.enrichment import device_list, documents, fetching, matching
from tillhouse.ml import (
    calibration,
    churn_table,
    customer_models,
    importance,
    warranty_jobs,
    warranty_table,
)
from tillhouse.plans import (
    catalogue_staging,
    claim_checks,
    compaction,
    corrections,
    database_load,
    drop_folders,
    facts,
    full_refresh,
    incremental,
    ingestion,
    landing,
    onboarding,
    resellers,
    staging,
    warehouse,
    warehouse_increments,
)
from tillhouse.quality import audits, awaited, profiles
from tillhouse.streaming import scoring, snapshots
from tillhouse.streaming import claims as claim_streams
from tillhouse.streaming import sales as sales_streams

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "The nightly run, and jobs on what it stores": (
        full_refresh.run_full_refresh,
        landing.run_landing,
        ingestion.run_ingestion,
        staging.run_staging,
        staging.run_file_staging,
        catalogue_staging.run_catalogue_staging,
        catalogue_staging.run_array_staging,
        onboarding.run_product_onboarding,
        warehouse.run_warehouse,
        warehouse_increments.run_warehouse_increment,
        warehouse_increments.run_late_members,
        awaited.run_awaited_members,
        corrections.run_member_corrections,
        compaction.run_warehouse_compaction,
        month_close.run_month_close,
        claim_checks.run_sales_archiving,
        claim_checks.run_claim_check,
        warranty_table.run_warranty_features,
        warranty_jobs.run_warranty_training,
        warranty_jobs.run_export_training,
        warranty_jobs.run_product_scoring,
        calibration.run_claim_rating,
        importance.run_input_importance,
        churn_table.run_churn_features,
        customer_models.run_churn_training,
        customer_models.run_churn_scoring,
        warehouse.run_warehouse_query,
        database_load.run_database_export,
        database_load.run_database_query,
        database_load.run_warehouse_from_database,
        ingestion.trial_ingestion,
        full_refresh.trial_full_refresh,
    ),
    "Product specs": (
        fetching.run_catalogue_import,
        fetching.fetch_specs_by_key,
        fetching.fetch_specs_by_name,
        fetching.fetch_specs_search_list,
        fetching.fetch_specs_search_envelope,
        fetching.spec_provider_cascade,
        device_list.device_list_export,
        documents.extract_specs,
        matching.match_unlinked_products,
    ),
    "Drop folders": (
        drop_folders.run_drop_scan,
        drop_folders.snapshot_latest,
        drop_folders.csv_header_check,
        drop_folders.csv_scan,
        drop_folders.json_array_scan,
        drop_folders.stage_latest_sales,
        resellers.reseller_consolidation,
    ),
    "Staging and warehouse tables": (
        staging.staging_refresh,
        staging.stage_specs,
        staging.stage_employees,
        database_load.database_reload,
        warehouse.warehouse_refresh,
        warehouse.dim_category,
        warehouse.dim_store,
        warehouse.dim_customer,
        warehouse.dim_employee,
        warehouse.dim_date,
        warehouse.dim_product,
        warehouse.fact_sales,
        warehouse.fact_sales_drawn_parties,
        warehouse.fact_warranty,
        facts.surrogate_keys,
        facts.assign_dimension_keys,
    ),
    "Incremental loads": (
        compaction.warehouse_backfill,
        corrections.product_corrections,
        incremental.sales_upsert,
        incremental.late_rows_reload,
        incremental.stable_product_keys,
    ),
    "Data quality": (
        profiles.feed_profile,
        profiles.parse_mixed_dates,
        profiles.coerce_numeric,
        profiles.landing_delay_profile,
        profiles.spec_field_drift,
        audits.load_audit,
        audits.orphan_quarantine,
        audits.orphan_id_suggestions,
        awaited.awaited_members,
        audits.repeated_id_audit,
        audits.spec_fanout_audit,
        audits.spec_coverage,
    ),
    "Reports": (
        revenue.revenue_rollup,
        month_close.month_close_report,
        revenue.store_year_growth,
        revenue.store_rolling_revenue,
        revenue.top_products_by_country,
        revenue.salesperson_ranking,
        revenue.sales_at_historic_price,
        estimates.approx_distinct_buyers,
        estimates.approx_amount_quantiles,
        estimates.frequent_sales_keys,
        products.product_snapshot_diff,
        products.product_price_history,
        products.product_families,
        claims.claim_rate_by_spec,
        claims.days_to_claim,
        claims.claim_vintages,
        claim_checks.claim_coverage_check,
        reserves.warranty_claim_reserve,
        claims.repair_status_by_country,
        customers.recency_summary,
        customers.churn_threshold_sweep,
        customers.rfm_segments,
        customers.customer_cohort_retention,
        customers.churn_rate_by_month,
    ),
    "Models": (
        warranty_table.warranty_features,
        warranty_table.claim_label_balance,
        warranty_jobs.one_hot_drop_first,
        warranty_jobs.train_test_split,
        warranty_jobs.chipset_baseline_report,
        warranty_jobs.warranty_forest,
        warranty_jobs.warranty_forest_tuning,
        calibration.warranty_calibrated_rates,
        importance.warranty_input_importance,
        warranty_jobs.warranty_boosted,
        warranty_jobs.warranty_training_from_export,
        warranty_jobs.warranty_risk_deciles,
        warranty_jobs.warranty_top_factors,
        warranty_jobs.warranty_model_comparison,
        warranty_jobs.product_risk_scoring,
        churn_table.churn_features,
        customer_models.churn_forest,
        customer_models.churn_top_factors,
        customer_models.customer_clusters,
    ),
    "Streams": (
        sales_streams.stream_sales_load,
        sales_streams.stream_sales_dedupe,
        sales_streams.stream_daily_revenue,
        sales_streams.stream_customer_rfm,
        claim_streams.stream_claim_status,
        claim_streams.stream_claims_match,
        snapshots.stream_snapshot_staging,
        scoring.stream_risk_scoring,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for group in JOB_GROUPS.values() for job in group
}
