"""All queries over a data folder, by name. Each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimstrata.models import anomalies, relativities, segments
from claimstrata.models import claims as claim_models
from claimstrata.plans.digests import audit, backlog, responses
from claimstrata.plans.history import claims as claim_history
from claimstrata.plans.history import contracts as contract_history
from claimstrata.plans.losses import contracts as contract_losses
from claimstrata.plans.losses import development, exposure, lags, layers, ratios, totals
from claimstrata.plans.quality import deliveries, files, formats, loads, rules
from claimstrata.plans.reconciliation import cover, duplicates, orphans, silver
from claimstrata.plans.sketches import claims as claim_sketches
from claimstrata.plans.sketches import membership
from claimstrata.plans.transactions import mapping, previews

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    report.__name__: report
    for report in (
        mapping.silver_transactions,
        mapping.silver_declared_types,
        mapping.claim_contract_matches,
        mapping.claim_digest_matches,
        mapping.claim_numbers,
        mapping.claim_type_labels,
        mapping.claim_directions,
        mapping.claim_iso_dates,
        mapping.gold_transactions,
        previews.show_digests,
        previews.show_silver,
        backlog.claim_ids_distinct,
        backlog.claim_id_digests,
        backlog.digest_table_rebuild,
        backlog.unprocessed_claim_ids,
        backlog.digest_backlog_counts,
        backlog.digest_rekey_map,
        audit.digest_integrity_audit,
        responses.json_response_fields,
        responses.digest_lookup_failures,
        responses.digest_service_health,
        rules.not_null_violations,
        rules.primary_key_violations,
        deliveries.delivery_quality_report,
        deliveries.delivery_amount_drift,
        formats.claim_value_shapes,
        formats.claim_date_repairs,
        deliveries.audit_sample_claims,
        files.claim_csv_rejects,
        files.csv_inferred_types,
        loads.silver_load_audit,
        claim_history.claims_latest_version,
        claim_history.claim_movements,
        contract_history.contract_version_history,
        contract_history.claims_contract_as_of,
        orphans.orphan_claims,
        orphans.orphan_contract_suggestions,
        silver.merge_key_collisions,
        silver.bronze_silver_control_totals,
        silver.silver_merge_dry_run,
        cover.claims_outside_cover,
        cover.contract_cover_spans,
        duplicates.suspected_duplicate_claims,
        duplicates.linked_claim_groups,
        totals.transaction_totals_cube,
        contract_losses.contract_loss_summary,
        contract_losses.largest_claims_per_contract,
        contract_losses.contract_running_loss,
        contract_losses.contract_peak_three_day_loss,
        ratios.contract_loss_ratios,
        layers.excess_of_loss_recoveries,
        development.loss_development_triangle,
        development.chain_ladder_reserves,
        development.reserve_backtest,
        lags.reporting_lag_percentiles,
        exposure.claim_frequency_by_exposure,
        claim_sketches.approx_distinct_claims,
        claim_sketches.approx_amount_quantiles,
        claim_sketches.approx_heavy_contracts,
        membership.approx_digest_membership,
        relativities.severity_relativities,
        claim_models.claim_type_model,
        claim_models.claim_severity_model,
        segments.contract_segments,
        anomalies.claim_anomaly_scores,
    )
}
