"""Built-in queries that can be expressed in SQL, paired with their equivalent SQL statements."""

from itemflow.queries import (
    history,
    items,
    listings,
    quality,
    requests,
    seeds,
    streams,
    upkeep,
)

QUERY_SQL_PAIRS = [
    (items.scan_items, items.ALL_ITEMS_SQL),
    (items.write_items, items.COMPLETE_ITEMS_SQL),
    (items.get_item, items.ONE_ITEM_SQL),
    (items.get_items, items.REQUESTED_ITEMS_SQL),
    (items.update_status, items.ITEMS_AFTER_ONE_UPDATE_SQL),
    (items.apply_status_updates, items.CURRENT_ITEMS_SQL),
    (items.unmatched_updates, items.UNMATCHED_UPDATES_SQL),
    (items.put_items, items.ITEMS_AFTER_PUTS_SQL),
    (items.project_items, items.CHECKED_PUTS_SQL),
    (items.apply_defaults, items.PUTS_WITH_DEFAULTS_SQL),
    (items.assign_ids, items.PUTS_WITH_IDS_SQL),
    (items.status_code, items.STATUS_CODES_SQL),
    (items.local_stamp, items.UPDATE_STAMPS_SQL),
    (listings.recently_changed_items, listings.RECENTLY_CHANGED_SQL),
    (listings.sort_by_updated_at, listings.POSITIONS_BY_UPDATED_AT_SQL),
    (listings.sort_by_created_at, listings.POSITIONS_BY_CREATED_AT_SQL),
    (listings.list_items, listings.LISTING_SUMMARIES_SQL),
    (listings.newest_items_per_status, listings.NEWEST_PER_STATUS_SQL),
    (listings.list_export_job, listings.EXPORTED_LISTING_SQL),
    (listings.export_json, listings.ITEMS_AS_JSON_SQL),
    (listings.export_json_envelopes, listings.ENVELOPE_PAGES_SQL),
    (seeds.load_put_requests, seeds.SEED_PUTS_SQL),
    (seeds.seed_rejects, seeds.SEED_REJECTS_SQL),
    (seeds.seed_load_job, seeds.ITEMS_AFTER_SEEDS_SQL),
    (seeds.seed_load_resume, seeds.SEED_LEDGER_SQL),
    (seeds.seed_update_and_export, seeds.SEEDED_LISTING_SQL),
    (seeds.load_impact_job, seeds.LOADER_LEDGER_SQL),
    (requests.route_requests_job, requests.ROUTED_REQUESTS_SQL),
    (requests.validate_items, requests.CHECKED_CREATES_SQL),
    (requests.validate_updates, requests.CHECKED_UPDATES_SQL),
    (requests.fetch_items_job, requests.FETCH_ANSWERS_SQL),
    (requests.status_update_job, requests.ITEMS_AFTER_UPDATE_REQUESTS_SQL),
    (requests.create_items_job, requests.CREATED_ITEMS_SQL),
    (requests.create_and_store_items, requests.ITEMS_AFTER_CREATES_SQL),
    (requests.replay_requests_job, requests.REPLAYED_ANSWERS_SQL),
    (upkeep.save_items_with_defaults, upkeep.REPAIRED_ITEMS_SQL),
    (upkeep.replay_puts_and_updates, upkeep.REBUILT_ITEMS_SQL),
    (upkeep.retry_unmatched_updates, upkeep.RETRY_VERDICTS_SQL),
    (upkeep.restore_items_as_of, upkeep.RESTORED_ITEMS_SQL),
    (upkeep.compact_update_log, upkeep.COMPACTED_LOG_SQL),
    (upkeep.merge_stages, upkeep.MERGED_STAGES_SQL),
    (upkeep.diff_stages, upkeep.STAGE_DIFFERENCES_SQL),
    (history.item_status_history, history.STATUS_HISTORY_SQL),
    (history.daily_delta_export, history.DAILY_DELTAS_SQL),
    (history.status_transitions, history.STATUS_TRANSITIONS_SQL),
    (history.overwritten_updates, history.OVERWRITTEN_UPDATES_SQL),
    (history.time_in_status, history.TIME_IN_STATUS_SQL),
    (history.status_counts_by_name, history.STATUS_COUNTS_SQL),
    (history.undetermined_backlog, history.BACKLOG_SQL),
    (history.daily_status_census, history.DAILY_CENSUS_SQL),
    (history.fault_episodes, history.FAULT_EPISODES_SQL),
    (history.repair_times_by_name, history.REPAIR_TIMES_SQL),
    (history.flapping_items, history.FLAPPING_ITEMS_SQL),
    (history.fault_spike_days, history.FAULT_SPIKES_SQL),
    (quality.item_column_profile, quality.COLUMN_PROFILE_SQL),
    (quality.audit_time_texts, quality.TIME_TEXT_AUDIT_SQL),
    (quality.unknown_statuses, quality.UNKNOWN_STATUSES_SQL),
    (quality.write_violations, quality.WRITE_VIOLATIONS_SQL),
    (quality.create_id_conflicts, quality.ID_CONFLICTS_SQL),
    (quality.linked_item_groups, quality.LINKED_GROUPS_SQL),
    (quality.update_log_health, quality.LOG_HEALTH_SQL),
    (quality.usage_plan_audit, quality.PLAN_USAGE_SQL),
    (streams.stream_status_updates, items.CURRENT_ITEMS_SQL),
    (streams.stream_puts_and_updates, streams.ITEMS_AFTER_BOTH_LOGS_SQL),
    (streams.stream_seed_documents, streams.SEEDED_TABLES_SQL),
    (streams.stream_update_requests, streams.UPDATE_LEDGER_SQL),
    (streams.stream_create_requests, requests.CREATED_ITEMS_SQL),
    (streams.stream_status_totals, streams.STATUS_TOTALS_SQL),
    (streams.stream_hourly_updates, streams.HOURLY_UPDATES_SQL),
    (streams.stream_open_faults, streams.OPEN_FAULTS_SQL),
    (streams.stream_update_bursts, streams.SESSIONS_SQL),
    (streams.stream_fault_follow_up, streams.FAULT_FOLLOW_UPS_SQL),
    (streams.stream_whole_service, streams.SERVICE_RESPONSES_SQL),
]
