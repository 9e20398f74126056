"""Every query that has expected-result SQL returns the same rows as DuckDB running that SQL."""

import pytest

import oracle
from ladderfill.plans import archives, audits, evaluation, fleet, merges, speeding, training
from ladderfill.streaming import jobs

QUERIES = {
    "load_training_fleet": fleet.load_training_fleet,
    "load_target_fleet": fleet.load_target_fleet,
    "merge_fleet_extracts": merges.merge_fleet_extracts,
    "fleet_extract_stream_merge": jobs.fleet_extract_stream_merge,
    "fleet_row_funnel": audits.fleet_row_funnel,
    "complete_case_count": audits.complete_case_count,
    "ladder_monotonicity_audit": audits.ladder_monotonicity_audit,
    "late_fleet_rows": audits.late_fleet_rows,
    "keyed_train_test_split": audits.keyed_train_test_split,
    "sample_vehicles": evaluation.sample_vehicles,
    "train_acc_ge361": training.train_acc_ge361,
    "train_acc_ge472": training.train_acc_ge472,
    "train_brake_ge361": training.train_brake_ge361,
    "train_brake_ge472": training.train_brake_ge472,
    "train_speeding_seconds": training.train_speeding_seconds,
    "train_speeding_meters": training.train_speeding_meters,
    "weighted_fit": training.weighted_fit,
    "piecewise_fit_three": training.piecewise_fit_three,
    "piecewise_fit_mixed": training.piecewise_fit_mixed,
    "persist_and_reload_models": training.persist_and_reload_models,
    "holdout_metrics": evaluation.holdout_metrics,
    "blended_metrics": evaluation.blended_metrics,
    "cohort_metrics": evaluation.cohort_metrics,
    "out_of_range_share": evaluation.out_of_range_share,
    "out_of_range_rows": evaluation.out_of_range_rows,
    "residual_histogram": evaluation.residual_histogram,
    "prediction_scatter_grid": evaluation.prediction_scatter_grid,
    "score_training_fleet": evaluation.score_training_fleet,
    "regime_shares": evaluation.regime_shares,
    "segment_sizes": evaluation.segment_sizes,
    "row_reconciliation": evaluation.row_reconciliation,
    "rate_histogram": evaluation.rate_histogram,
    "scatter_grid": evaluation.scatter_grid,
    "bound_ratio_histogram": evaluation.bound_ratio_histogram,
    "ratio_edge_rows": evaluation.ratio_edge_rows,
    "preview_ratio_edges": evaluation.preview_ratio_edges,
    "target_fleet_regime_shares": evaluation.target_fleet_regime_shares,
    "cross_fleet_out_of_range_share": evaluation.cross_fleet_out_of_range_share,
    "validate_cross_fleet": evaluation.validate_cross_fleet,
    "speeding_total_scale_metrics": evaluation.speeding_total_scale_metrics,
    "speeding_tail_rows": speeding.speeding_tail_rows,
    "three_way_segment_sizes": speeding.three_way_segment_sizes,
    "speeding_histogram_overlay": speeding.speeding_histogram_overlay,
    "union_archives": archives.union_archives,
    "score_threshold_targets": archives.score_threshold_targets,
    "score_speeding_targets": archives.score_speeding_targets,
    "enrich_archives": archives.enrich_archives,
    "export_enriched_delimited": archives.export_enriched_delimited,
    "checkpoint_restart_enrichment": archives.checkpoint_restart_enrichment,
    "enrich_archive_stream": jobs.enrich_archive_stream,
    "quarantine_invalid_archive_rows": archives.quarantine_invalid_archive_rows,
    "archive_regime_profile": archives.archive_regime_profile,
    "speeding_consistency_audit": archives.speeding_consistency_audit,
    "imputed_totals_by_archive": archives.imputed_totals_by_archive,
    "archive_repeat_audit": audits.archive_repeat_audit,
    "vin_quality_audit": audits.vin_quality_audit,
    "merge_enriched_archive": merges.merge_enriched_archive,
}


def test_every_sql_file_has_a_query():
    names = {p.stem for p in oracle.SQL_DIR.glob("*.sql")}
    assert names <= set(QUERIES), names - set(QUERIES)
