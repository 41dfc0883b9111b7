"""Registry of the jobs exposed by the CLI."""

from mirante.plans.activities import hierarchy
from mirante.plans.dashboard import (
    overview,
    refresh,
    release,
    star,
    storage,
    update,
    upkeep,
)
from mirante.plans.employment import (
    balances,
    cancellations,
    enriched,
    forecasts,
    ledger,
    loads,
    peers,
    profiles,
    quality,
    restatement,
    sample,
    seasons,
    snapshots,
    specialisation,
    wages,
)
from mirante.plans.employment import files as employment_files
from mirante.plans.employment import models as employment_models
from mirante.plans.landing import code_lists, contents, imports, inventory
from mirante.plans.providers import categories, editions, masters, matching, registry
from mirante.plans.providers import files as provider_files
from mirante.plans.providers import stored as stored_providers
from mirante.plans.revenue import audits, disclosure, outputs
from mirante.plans.revenue import analyses as revenue_analyses
from mirante.plans.revenue import stored as stored_revenue
from mirante.plans.services import index, requests
from mirante.plans.services import analyses as services_analyses
from mirante.plans.services import stored as stored_services
from mirante.plans.wellbeing import indicators
from mirante.plans.wellbeing import models as wellbeing_models
from mirante.streaming import employment, intake, providers, services

_JOBS = (
    # Employment
    ledger.employment_ledger,
    ledger.employment_state_extract,
    enriched.employment_enriched,
    employment_files.employment_ledger_from_files,
    employment_files.employment_enriched_from_files,
    employment_files.movement_file_check,
    employment_files.movement_folder_check,
    employment_files.delivery_balance_preview,
    snapshots.ledger_dated_snapshots,
    snapshots.ledger_snapshot_recovery,
    loads.ledger_incremental_load,
    loads.monthly_balance_merge,
    cancellations.cancellation_pairing,
    quality.movement_quarantine,
    quality.duplicate_deliveries,
    profiles.movement_column_profile,
    profiles.distinct_wages,
    profiles.unknown_movement_codes,
    profiles.employment_release_check,
    balances.net_jobs_by_region_month,
    balances.tourism_jobs_by_group,
    balances.workforce_profile_cube,
    balances.activity_tree_balance,
    balances.cumulative_job_balance,
    balances.balance_by_release,
    restatement.code_list_restatement,
    wages.hiring_wage_percentiles,
    wages.approx_wage_quantiles,
    wages.wage_outliers,
    wages.wage_gap_by_sex,
    wages.tourism_wage_pressure,
    wages.wage_place_premium,
    specialisation.top_occupations_by_region,
    specialisation.tourism_location_quotient,
    specialisation.tourism_shift_share,
    specialisation.frequent_job_kinds,
    specialisation.approx_distinct_job_kinds,
    peers.similar_municipalities,
    peers.municipality_segments,
    seasons.tourism_seasonality,
    seasons.seasonally_adjusted_balance,
    forecasts.hiring_forecast,
    forecasts.late_report_nowcast,
    employment_models.hiring_wage_model,
    employment_models.resignation_model,
    sample.stratified_movement_sample,
    # Providers
    registry.provider_registry,
    registry.provider_names_literal_rules,
    registry.provider_counts_rollup,
    registry.provider_text_export,
    provider_files.provider_registry_from_archives,
    provider_files.provider_csv_stack,
    provider_files.provider_text_import,
    stored_providers.provider_current_upsert,
    stored_providers.provider_history,
    editions.provider_edition_changes,
    editions.provider_survival,
    matching.place_name_suggestions,
    matching.similar_provider_names,
    matching.provider_business_groups,
    masters.provider_master_records,
    categories.provider_category_model,
    # Revenue
    outputs.revenue_by_activity,
    outputs.revenue_by_municipality,
    outputs.revenue_by_tax,
    outputs.revenue_from_workbooks,
    disclosure.revenue_disclosure_control,
    stored_revenue.revenue_resend_replace,
    audits.report_lines_renumbered,
    audits.revenue_filled_months,
    audits.revenue_total_check,
    audits.revenue_cross_sheet_check,
    revenue_analyses.tourism_revenue_share,
    revenue_analyses.regional_revenue_growth,
    revenue_analyses.revenue_concentration,
    revenue_analyses.revenue_town_activity_estimate,
    # Well-being
    indicators.wellbeing_by_region,
    indicators.wellbeing_from_files,
    indicators.wellbeing_ranking,
    wellbeing_models.wellbeing_composite_index,
    wellbeing_models.wellbeing_gap_fill,
    # Services
    index.services_index,
    index.services_index_from_files,
    index.services_distinct_labels,
    requests.survey_request_extract,
    requests.survey_request,
    stored_services.services_index_upsert,
    services_analyses.services_revisions,
    services_analyses.services_series_gaps,
    services_analyses.services_state_vs_national,
    services_analyses.services_chained_index,
    # Cross-domain
    release.dashboard_release,
    update.dashboard_release_update,
    release.dashboard_release_changes,
    upkeep.dashboard_release_audit,
    upkeep.dashboard_release_repair,
    upkeep.dashboard_release_withdrawal,
    storage.dashboard_storage,
    refresh.dashboard_refresh,
    star.dashboard_star_schema,
    overview.municipality_scorecard,
    overview.jobs_services_correlation,
    overview.lookup_losses,
    hierarchy.activity_hierarchy,
    code_lists.import_code_lists,
    imports.import_deliveries,
    inventory.landing_inventory,
    inventory.archive_folder_check,
    inventory.workbook_sheet_inventory,
    inventory.survey_folder_check,
    contents.archive_members,
    contents.workbook_cells,
    # Streaming
    employment.stream_ledger_append,
    employment.stream_region_balance,
    employment.stream_arrival_windows,
    employment.stream_open_cancellations,
    providers.stream_provider_status,
    services.stream_services_latest,
    intake.stream_file_intake,
)

JOBS = {job.__name__: job for job in _JOBS}
