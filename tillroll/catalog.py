"""Registry of jobs that run on a directory of tables, keyed by name.

Each batch job takes a SparkSession and the directory, and returns a DataFrame. Jobs that write also
accept an `output` path, which defaults to a new directory under spark.checkpoint.dir.
"""

from __future__ import annotations

from tillroll.analytics import (
    assortment,
    planning,
    pricing,
    product_lines,
    product_weeks,
    rankings,
    returns,
    sampling,
    sketches,
    subtotals,
    trends,
)
from tillroll.loading import (
    compaction,
    corrections,
    deliveries,
    incremental,
    mended_ids,
    products,
    quarantine,
    star_schema,
)
from tillroll.models import (
    divisions,
    elasticity,
    forecast,
    imputation,
    recommendations,
    season_clusters,
    smoothing,
)
from tillroll.plans import batch, decode, nightly_close
from tillroll.quality import (
    change_log,
    integrity,
    outliers,
    repairs,
    timeliness,
    validation,
)
from tillroll.reports import delivery, detail, monthly, weekly, yearly
from tillroll.streaming.changes import (
    CorrectedTotals,
    QuickVoids,
    RollingChannelSales,
    StoreActivity,
)
from tillroll.streaming.closed_weeks import ClosedWeeks
from tillroll.streaming.reclassified import ReclassifiedTotals
from tillroll.streaming.sales import SalesDeduplicator, LiveWeeklyReport, SalesIntake

JOBS = {
    job.__name__: job
    for job in (
        batch.job_spec_batch_run,
        decode.job_spec_decode,
        delivery.weekly_report_file_per_key,
        delivery.report_format_round_trip,
        delivery.weekly_yearly_reconciliation,
        detail.store_week_product_totals,
        detail.store_year_product_totals,
        detail.yearly_store_product_drilldown,
        detail.enriched_sales,
        detail.division_sales_extract,
        monthly.monthly_report,
        weekly.weekly_report_nested,
        weekly.weekly_report_season,
        weekly.weekly_report_flat,
        weekly.weekly_report_long,
        weekly.consumption_documents,
        weekly.densify_key_weeks,
        weekly.calendar_season_weeks,
        yearly.yearly_report_totals,
        yearly.yearly_report_rows,
        yearly.yearly_report_cleansed,
        integrity.orphan_sales,
        integrity.duplicate_dimension_keys,
        integrity.report_loss_reconciliation,
        integrity.business_key_collisions,
        outliers.unit_price_outliers,
        repairs.product_id_repairs,
        repairs.attribute_spelling_repairs,
        repairs.calendar_day_repairs,
        change_log.change_log_audit,
        timeliness.store_reporting_gaps,
        timeliness.late_sales_profile,
        validation.validate_inputs,
        validation.raw_sales_profile,
        corrections.sales_merge_changes,
        compaction.sales_table_compaction,
        corrections.report_restatement,
        deliveries.sale_files_ledger,
        deliveries.sale_files_ingest,
        incremental.weekly_totals_incremental,
        products.products_upsert,
        products.product_versions,
        products.yearly_totals_as_classified,
        quarantine.typed_sales,
        quarantine.sales_load_quarantine,
        quarantine.sales_deduplicate,
        mended_ids.product_id_repairs_load,
        star_schema.star_schema_load,
        nightly_close.nightly_close_job,
        assortment.assortment_changes,
        assortment.rolling_active_products,
        assortment.store_assortment_neighbours,
        planning.plan_versus_actual,
        planning.plan_store_allocation,
        pricing.price_volume_bridge,
        pricing.markdown_depth,
        product_lines.product_successor_totals,
        product_weeks.densify_product_weeks,
        product_weeks.launch_cohorts,
        product_weeks.weekly_sales_anomalies,
        rankings.top_products_per_key,
        rankings.product_abc_classes,
        rankings.store_ranking,
        returns.return_matching,
        returns.return_rates,
        sampling.stratified_audit_sample,
        sketches.approx_distinct_products,
        sketches.approx_sale_value_quantiles,
        sketches.approx_frequent_products,
        subtotals.hierarchy_subtotals,
        subtotals.country_channel_cube,
        subtotals.season_channel_mix,
        trends.weekly_running_totals,
        trends.weekly_year_over_year,
        trends.like_for_like_growth,
        divisions.missing_division_prediction,
        elasticity.price_elasticity,
        forecast.weekly_units_forecast,
        imputation.missing_store_week_estimates,
        recommendations.store_assortment_recommendations,
        season_clusters.product_season_clusters,
        smoothing.product_demand_smoothing,
    )
}

# Streaming job factories. Each takes the static tables and the directory for the job's own tables.
STREAMS = {
    "weekly_report": lambda tables, job_dir: LiveWeeklyReport(
        tables.spark, job_dir, tables.dimensions()
    ),
    "sales_intake": lambda tables, job_dir: SalesIntake(
        tables.spark, job_dir, tables.exported_dimensions()
    ),
    "sales_dedup": lambda tables, job_dir: SalesDeduplicator(tables.spark, job_dir),
    "corrected_totals": lambda tables, job_dir: CorrectedTotals(
        tables.spark, job_dir, tables.calendar()
    ),
    "rolling_channel_sales": lambda tables, job_dir: RollingChannelSales(
        tables.spark, job_dir, tables.stores()
    ),
    "quick_voids": lambda tables, job_dir: QuickVoids(tables.spark, job_dir),
    "store_activity": lambda tables, job_dir: StoreActivity(tables.spark, job_dir),
    "closed_weeks": lambda tables, job_dir: ClosedWeeks(
        tables.spark, job_dir, tables.dimensions()
    ),
    "reclassified_totals": lambda tables, job_dir: ReclassifiedTotals(
        tables.spark, job_dir, tables.calendar(), tables.products()
    ),
}
