"""Registry of jobs by name. Each takes ``(spark, data_dir)`` and keyword options, and returns a DataFrame."""

from __future__ import annotations

from wardlake.plans.clinical import (
    areas,
    code_groups,
    episodes,
    incidents,
    lateness,
    visit_quality,
)
from wardlake.plans.databases import (
    backfill,
    changes,
    clones,
    compaction,
    csv_export,
    current_visits,
    extracts,
    mirrors,
    staging,
    unit_history,
)
from wardlake.plans.feeds import drive_tree, lab, periods, search, units, weather
from wardlake.plans.files import (
    card_extracts,
    column_types,
    database_backups,
    dbase,
    drive,
    hospital_backups,
    inventory,
    loose_exports,
    recipients,
    record_profiles,
    registry,
    rosters,
    sheets,
    stock,
)
from wardlake.plans.gazette import (
    articles,
    city,
    court,
    digest,
    entries,
    federal,
    folder_model,
    from_sources,
    index,
    ledger,
)
from wardlake.plans.monitoring import (
    build_load,
    build_logs,
    builds,
    costs,
    expiry,
    freshness,
    runs,
    usage,
    usage_forecast,
)
from wardlake.plans.warehouse import build, data_tests, schedules, source_freshness
from wardlake.streaming import (
    lab_results,
    run_states,
    usage_baselines,
    usage_notices,
    usage_windows,
    visit_landing,
)

JOBS = {
    job.__name__: job
    for job in (
        # Databases
        extracts.table_window_load,
        extracts.visits_window_load,
        extracts.table_copy,
        extracts.usage_table_copy,
        unit_history.unit_history_load,
        unit_history.unit_databases_load,
        csv_export.database_csv_export,
        clones.tables_clone,
        mirrors.table_mirror,
        backfill.table_backfill,
        backfill.visits_backfill_resume,
        current_visits.current_visits_merge,
        staging.staging_write_modes,
        staging.staged_day_read,
        compaction.staging_table_compact,
        compaction.table_restore,
        changes.table_changes,
        # Feeds
        lab.lab_results_load,
        lab.lab_requests,
        lab.lab_exams,
        lab.lab_window_coverage,
        units.unit_api_load,
        units.unit_extraction_rates,
        units.unit_request_failures,
        units.units_per_area,
        units.unit_feed_gaps,
        units.envelope_field_drift,
        search.search_hits_load,
        search.search_slices_reconcile,
        periods.period_api_load,
        periods.period_coverage,
        weather.weather_series_load,
        drive_tree.drive_tree_listing,
        # Files
        stock.stock_position_load,
        stock.stock_movements_load,
        stock.stock_snapshot_check,
        stock.stock_file_rejections,
        rosters.roster_export_load,
        column_types.csv_types_infer,
        sheets.sheets_load,
        sheets.column_names_clean,
        recipients.recipients_routing,
        card_extracts.lenient_csv_scan,
        registry.registry_export_load,
        loose_exports.csv_files_scan,
        loose_exports.csv_files_load,
        loose_exports.archive_manifest,
        dbase.dbf_to_csv,
        dbase.dbc_to_csv,
        hospital_backups.legacy_records_load,
        hospital_backups.legacy_dump_load,
        hospital_backups.latest_backups_load,
        hospital_backups.monthly_backups_load,
        hospital_backups.fixed_width_scan,
        record_profiles.record_fields_profile,
        hospital_backups.sql_dump_scan,
        hospital_backups.dump_rejected_statements,
        drive.drive_files_migrate,
        inventory.file_inventory,
        inventory.files_partition_by_name,
        database_backups.restore_plan,
        database_backups.backup_retention_plan,
        # Gazettes
        index.gazette_editions,
        index.gazette_index_articles,
        articles.gazette_paragraphs,
        articles.gazette_sections,
        city.gazette_day_outcomes,
        city.city_gazette_load,
        federal.federal_day_outcomes,
        federal.federal_gazette_load,
        court.court_case_links,
        court.court_case_parties,
        court.court_cases_load,
        ledger.latest_extraction_status,
        ledger.gazette_family_status,
        entries.digest_entries_filter,
        entries.cited_cases,
        entries.digest_case_votes,
        entries.digest_excerpts,
        digest.gazette_digest,
        from_sources.gazette_digest_from_sources,
        folder_model.digest_folder_suggest,
        # Clinical data
        incidents.incident_report,
        incidents.daily_incident_report,
        incidents.incident_list,
        incidents.incident_area_totals,
        code_groups.code_group_totals,
        areas.people_reach_approx,
        episodes.provider_freshness_report,
        episodes.episodes_json_envelope,
        visit_quality.text_cleanup,
        visit_quality.birth_dates_parse,
        lateness.late_rows_audit,
        lateness.arrival_delay_quantiles,
        # Monitoring
        usage.usage_report,
        usage.usage_alerts,
        usage_forecast.usage_forecast,
        freshness.table_freshness_report,
        freshness.stale_table_consumers,
        freshness.stale_table_impact,
        costs.daily_cost_conversion,
        costs.expensive_jobs_report,
        costs.build_cost,
        build_load.queries_by_build,
        runs.long_running_report,
        runs.run_outcomes,
        runs.run_log_append,
        runs.run_parameters_resolve,
        builds.build_report,
        builds.build_verdicts,
        build_logs.build_log_records,
        build_logs.build_log_digest,
        expiry.lake_expiry_plan,
        # Curated models
        build.warehouse_models_build,
        schedules.area_models_build,
        schedules.area_models_deploy,
        schedules.tagged_models_build,
        schedules.changed_models_rebuild,
        data_tests.warehouse_tests_run,
        source_freshness.source_freshness_check,
        # Streams
        visit_landing.stream_visits_landing,
        usage_windows.stream_usage_counts,
        usage_windows.stream_active_users,
        usage_baselines.stream_usage_report,
        usage_notices.stream_usage_alerts,
        lab_results.stream_lab_results_upsert,
        run_states.stream_run_states,
    )
}
