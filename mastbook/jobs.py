"""Registry of jobs that can be run by name from the command line or a scheduler."""

from mastbook.plans.audits import identity, merge, settings
from mastbook.plans.cells import tables as cell_tables
from mastbook.plans.dumps import archive, pull, reload
from mastbook.plans.dumps import checks as dump_checks
from mastbook.plans.history import changes, drift, registers
from mastbook.plans.intake import checks as source_checks
from mastbook.plans.intake import landing
from mastbook.plans.inventory import hardware, sites, spectrum
from mastbook.plans.models import anomalies, archetypes, mimo, templates
from mastbook.plans.planning import activation, delta
from mastbook.plans.reports import export, lookup
from mastbook.plans.reports import tables as report_tables
from mastbook.plans.topology import clusters, object_tree
from mastbook.streaming import cells as cell_streams
from mastbook.streaming import ingest
from mastbook.streaming import sites as site_streams

JOBS = {
    job.__name__: job
    for job in (
        landing.source_landing,
        source_checks.source_rejects,
        source_checks.source_key_conflicts,
        source_checks.code_usage,
        source_checks.object_parent_check,
        source_checks.incomplete_cells,
        cell_tables.station_ips,
        cell_tables.station_radio_modules,
        cell_tables.station_rf_sharing,
        cell_tables.cell_txrx,
        cell_tables.lte_cells,
        cell_tables.lte_wide,
        cell_tables.umts_cells,
        cell_tables.umts_site_listing,
        cell_tables.object_path_ids,
        report_tables.site_ip_list,
        report_tables.site_hardware_summary,
        report_tables.site_cell_list,
        report_tables.dump_hardware_summary,
        export.site_report_export,
        export.offline_report_export,
        export.chosen_report_export,
        lookup.site_lookup_by_source,
        lookup.stored_site_lookups,
        pull.live_pull_and_save,
        pull.pull_save_and_report,
        pull.saved_dump_check,
        dump_checks.dump_catalog,
        dump_checks.dump_line_rejects,
        dump_checks.dump_completeness_check,
        reload.lte_dump_newest,
        reload.umts_dump_newest,
        reload.dump_reload_chosen,
        archive.dump_archive_load,
        changes.dump_diff,
        changes.network_growth,
        changes.locked_cell_spells,
        changes.module_swaps,
        drift.live_drift,
        registers.cell_history,
        registers.cell_settings_on_date,
        registers.station_registry_upsert,
        registers.approx_archive_counts,
        merge.merge_loss_audit,
        merge.merge_fanout_audit,
        merge.unused_channel_sets,
        identity.layerless_cells,
        identity.misnamed_cells,
        identity.cell_identity_conflicts,
        identity.ip_address_audit,
        identity.pci_psc_collisions,
        settings.layer_inconsistencies,
        settings.rare_cell_settings,
        settings.mimo_antenna_mismatch,
        settings.rf_sharing_check,
        sites.site_technology_coverage,
        sites.site_drive_test_readiness,
        sites.site_layer_matrix,
        spectrum.layer_capacity_totals,
        spectrum.approx_power_quantiles,
        hardware.module_inventory,
        hardware.station_build_ranking,
        hardware.module_combinations,
        delta.plan_delta,
        activation.plan_apply,
        activation.lte_wide_refresh,
        object_tree.object_tree_depth,
        object_tree.object_subtree_sizes,
        clusters.site_clusters,
        templates.similar_stations,
        mimo.mimo_mode_model,
        archetypes.site_archetypes,
        anomalies.config_anomaly_scores,
        ingest.stream_dump_ingest,
        cell_streams.stream_cell_state,
        cell_streams.stream_lock_changes,
        cell_streams.stream_cell_txrx,
        site_streams.stream_site_availability,
        site_streams.stream_site_ips,
        site_streams.stream_station_pairing,
    )
}
