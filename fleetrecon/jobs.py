"""Catalog of the library's jobs, for the command line and the tests.

``JOBS`` maps a job name to its function of (spark, tables folder).
``REFERENCE_SQL`` maps a job name to DuckDB SQL that states the same result
over the landed tables registered as views under their own names; the
tests compare each job with it.
"""

from __future__ import annotations

from fleetrecon.plans import (advisories, bridge, changes, exports, identity, landing, lookups, page_reports, planning,
                              profiles, reports, summaries)

JOBS = {
    "first_network_element": lookups.first_network_element,
    "first_contract": lookups.first_contract,
    "first_advisory_bulletin": lookups.first_advisory_bulletin,
    "hardware_network": lookups.hardware_network,
    "hardware_contract": lookups.hardware_contract,
    "eol_dates": lookups.eol_dates,
    "eol_notice_dates": lookups.eol_notice_dates,
    "hardware_eol": lookups.hardware_eol,
    "advisory_totals": advisories.advisory_totals,
    "advisory_rollup": advisories.advisory_rollup,
    "critical_counts": advisories.critical_counts,
    "critical_advisories": advisories.critical_advisories,
    "advisory_severity": advisories.advisory_severity,
    "hardware_advisory_counts": advisories.hardware_advisory_counts,
    "advisories_without_bulletin": advisories.advisories_without_bulletin,
    "customer_advisory_exposure": advisories.customer_advisory_exposure,
    "top_critical_elements": advisories.top_critical_elements,
    "top_advisories": advisories.top_advisories,
    "conflicting_bulletins": advisories.conflicting_bulletins,
    "approx_advisory_quantiles": advisories.approx_advisory_quantiles,
    "bridge_candidates": bridge.bridge_candidates,
    "id_bridge": bridge.id_bridge,
    "bridged_elements": bridge.bridged_elements,
    "unbridged_elements": bridge.unbridged_elements,
    "serial_fanout": bridge.serial_fanout,
    "full_report": reports.full_report,
    "bridged_report": reports.bridged_report,
    "report_completeness": reports.report_completeness,
    "report_agreement": reports.report_agreement,
    "items_per_element": profiles.items_per_element,
    "duplicate_key_profile": profiles.duplicate_key_profile,
    "null_key_profile": profiles.null_key_profile,
    "dangling_references": profiles.dangling_references,
    "contract_conflicts": profiles.contract_conflicts,
    "element_relisting_changes": profiles.element_relisting_changes,
    "feed_row_counts": profiles.feed_row_counts,
    "feed_head": profiles.feed_head,
    "feed_select": profiles.feed_select,
    "uncovered_hardware": profiles.uncovered_hardware,
    "approx_distinct_serials": profiles.approx_distinct_serials,
    "coverage_status_summary": summaries.coverage_status_summary,
    "software_release_summary": summaries.software_release_summary,
    "product_family_coverage": summaries.product_family_coverage,
    "eol_year_summary": summaries.eol_year_summary,
    "paged_feed_scan": landing.paged_feed_scan,
    "page_cutoff": landing.page_cutoff,
    "corrupt_page_quarantine": landing.corrupt_page_quarantine,
    "records_to_table": landing.records_to_table,
    "field_profile": landing.field_profile,
    "report_readiness": landing.report_readiness,
    "page_ingest": landing.page_ingest,
    "full_report_from_pages": page_reports.full_report_from_pages,
    "bridged_report_from_pages": page_reports.bridged_report_from_pages,
    "csv_export": exports.csv_export,
    "pages_to_refetch": landing.pages_to_refetch,
    "report_files": exports.report_files,
    "asset_identity_components": identity.asset_identity_components,
    "hardware_bridged_network": bridge.hardware_bridged_network,
    "coverage_end_year_summary": summaries.coverage_end_year_summary,
    "eol_family_exposure": summaries.eol_family_exposure,
    "replacement_candidates": planning.replacement_candidates,
    "release_upgrade_targets": planning.release_upgrade_targets,
    "idle_coverage": planning.idle_coverage,
    "device_dossier": planning.device_dossier,
    "landing_cutover_check": changes.landing_cutover_check,
}

REFERENCE_SQL = {
    "first_network_element": lookups.FIRST_NETWORK_ELEMENT_SQL,
    "first_contract": lookups.FIRST_CONTRACT_SQL,
    "first_advisory_bulletin": lookups.FIRST_ADVISORY_BULLETIN_SQL,
    "hardware_network": lookups.HARDWARE_NETWORK_SQL,
    "hardware_contract": lookups.HARDWARE_CONTRACT_SQL,
    "eol_dates": lookups.EOL_DATES_SQL,
    "eol_notice_dates": lookups.EOL_NOTICE_DATES_SQL,
    "hardware_eol": lookups.HARDWARE_EOL_SQL,
    "advisory_totals": advisories.ADVISORY_TOTALS_SQL,
    "advisory_rollup": advisories.ADVISORY_ROLLUP_SQL,
    "critical_counts": advisories.CRITICAL_COUNTS_SQL,
    "critical_advisories": advisories.CRITICAL_ADVISORIES_SQL,
    "advisory_severity": advisories.ADVISORY_SEVERITY_SQL,
    "hardware_advisory_counts": advisories.HARDWARE_ADVISORY_COUNTS_SQL,
    "advisories_without_bulletin": advisories.ADVISORIES_WITHOUT_BULLETIN_SQL,
    "customer_advisory_exposure": advisories.CUSTOMER_ADVISORY_EXPOSURE_SQL,
    "top_critical_elements": advisories.TOP_CRITICAL_ELEMENTS_SQL,
    "top_advisories": advisories.TOP_ADVISORIES_SQL,
    "conflicting_bulletins": advisories.CONFLICTING_BULLETINS_SQL,
    "bridge_candidates": bridge.BRIDGE_CANDIDATES_SQL,
    "id_bridge": bridge.ID_BRIDGE_SQL,
    "bridged_elements": bridge.BRIDGED_ELEMENTS_SQL,
    "unbridged_elements": bridge.UNBRIDGED_ELEMENTS_SQL,
    "serial_fanout": bridge.SERIAL_FANOUT_SQL,
    "full_report": reports.FULL_REPORT_SQL,
    "bridged_report": reports.BRIDGED_REPORT_SQL,
    "report_completeness": reports.REPORT_COMPLETENESS_SQL,
    "items_per_element": profiles.ITEMS_PER_ELEMENT_SQL,
    "duplicate_key_profile": profiles.DUPLICATE_KEY_PROFILE_SQL,
    "null_key_profile": profiles.NULL_KEY_PROFILE_SQL,
    "dangling_references": profiles.DANGLING_REFERENCES_SQL,
    "contract_conflicts": profiles.CONTRACT_CONFLICTS_SQL,
    "element_relisting_changes": profiles.ELEMENT_RELISTING_CHANGES_SQL,
    "feed_row_counts": profiles.FEED_ROW_COUNTS_SQL,
    "feed_head": profiles.FEED_HEAD_SQL,
    "feed_select": profiles.FEED_SELECT_SQL,
    "uncovered_hardware": profiles.UNCOVERED_HARDWARE_SQL,
    "coverage_status_summary": summaries.COVERAGE_STATUS_SUMMARY_SQL,
    "software_release_summary": summaries.SOFTWARE_RELEASE_SUMMARY_SQL,
    "product_family_coverage": summaries.PRODUCT_FAMILY_COVERAGE_SQL,
    "eol_year_summary": summaries.EOL_YEAR_SUMMARY_SQL,
    "csv_export": exports.CSV_EXPORT_SQL,
    "pages_to_refetch": landing.PAGES_TO_REFETCH_SQL,
    "asset_identity_components": identity.ASSET_IDENTITY_COMPONENTS_SQL,
    "hardware_bridged_network": bridge.HARDWARE_BRIDGED_NETWORK_SQL,
    "coverage_end_year_summary": summaries.COVERAGE_END_YEAR_SUMMARY_SQL,
    "eol_family_exposure": summaries.EOL_FAMILY_EXPOSURE_SQL,
    "replacement_candidates": planning.REPLACEMENT_CANDIDATES_SQL,
    "release_upgrade_targets": planning.RELEASE_UPGRADE_TARGETS_SQL,
    "idle_coverage": planning.IDLE_COVERAGE_SQL,
    "device_dossier": planning.DEVICE_DOSSIER_SQL,
}
