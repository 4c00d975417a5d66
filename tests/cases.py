"""Map each plan that has an exact expected result to its DuckDB reference query."""

from tidemill.plans import (
    auctions,
    auctions_sql,
    clicks,
    clicks_sql,
    courses,
    courses_sql,
    enrichment,
    enrichment_sql,
    logs,
    logs_sql,
    profiles,
    profiles_sql,
    transactions,
    transactions_sql,
    weblog,
    weblog_sql,
)

PLAN_SQL = {
    courses.file_word_count_job: courses_sql.NAME_COUNTS_BY_BATCH,
    courses.file_word_count_restart: courses_sql.NAME_COUNTS_BY_RUN,
    courses.text_folder_backfill: courses_sql.NAME_COUNTS,
    courses.token_batch_preview: courses_sql.TOP_NAMES_BY_BATCH,
    courses.course_frequent_sets: courses_sql.FREQUENT_NAME_ITEMSETS,
    auctions.auction_activity_job: auctions_sql.ITEM_COUNTS_BY_BATCH,
    auctions.auction_line_validation: auctions_sql.VALIDATED_LINES,
    auctions.auction_count_files: auctions_sql.ITEM_COUNT_LINES,
    auctions.auction_leading_items: auctions_sql.LEADING_ITEMS,
    auctions.auction_item_summary: auctions_sql.ITEM_SUMMARY,
    auctions.auction_high_bids: auctions_sql.HIGH_BIDS,
    clicks.clickstream_word_count_job: clicks_sql.TOKEN_COUNTS_BY_BATCH,
    clicks.clickstream_resume_from_commits: clicks_sql.READ_SINCE_COMMITS,
    clicks.click_running_counts: clicks_sql.RUNNING_TOKEN_COUNTS,
    clicks.click_sliding_counts: clicks_sql.SLIDING_TOKEN_COUNTS,
    clicks.click_trending_tokens: clicks_sql.TRENDING_WORDS,
    clicks.click_sessions: clicks_sql.SESSIONS,
    clicks.click_purchase_funnel: clicks_sql.PURCHASE_FUNNEL,
    logs.offset_ranges: logs_sql.OFFSET_RANGES,
    logs.offset_gaps: logs_sql.OFFSET_GAPS,
    logs.partition_skew: logs_sql.PARTITION_SKEW,
    logs.consumer_lag: logs_sql.CONSUMER_LAG,
    logs.consumer_lag_timeline: logs_sql.LAG_BY_MINUTE,
    logs.commit_rewinds: logs_sql.COMMIT_REWINDS,
    logs.keys_across_partitions: logs_sql.MULTI_PARTITION_KEYS,
    logs.batch_activity: logs_sql.BATCH_ACTIVITY,
    logs.payload_schema_report: logs_sql.SCHEMAS_BY_BATCH,
    logs.malformed_message_quarantine: logs_sql.MALFORMED_MESSAGES,
    transactions.txn_decode: transactions_sql.DECODED_TRANSACTIONS,
    transactions.txn_schema_drift: transactions_sql.SCHEMA_DRIFT,
    transactions.txn_event_time_totals: transactions_sql.EVENT_TIME_TOTALS,
    transactions.txn_arrival_delays: transactions_sql.LATENESS_BY_ALLOWANCE,
    transactions.txn_retry_dedup: transactions_sql.DEDUPLICATED_MESSAGES,
    transactions.txn_last_click: transactions_sql.LAST_CLICKS,
    transactions.customer_city_history: transactions_sql.CITY_STAYS,
    transactions.customer_latest_state: transactions_sql.LATEST_CUSTOMER_STATES,
    transactions.batch_sql: transactions_sql.TOP_CUSTOMERS_BY_HOUR,
    enrichment.txn_enrichment_job: enrichment_sql.CITY_TOTALS,
    enrichment.txn_index_upsert_job: enrichment_sql.TRANSACTION_INDEX,
    enrichment.txn_history_join: enrichment_sql.HISTORY_PAIRS,
    enrichment.txn_resume_from_commits: enrichment_sql.CITY_TOTALS_SINCE_COMMITS,
    enrichment.txn_enrichment_crash_recovery: enrichment_sql.OUTPUTS_BY_CITY,
    enrichment.txn_totals_refreshed_history: enrichment_sql.CITY_TOTALS_AS_LOADED,
    enrichment.txn_enrichment_refresh_job: enrichment_sql.OUTPUTS_AS_LOADED,
    enrichment.txn_late_history_match: enrichment_sql.LATE_HISTORY_MATCHES,
    enrichment.txn_joined_table_merge: enrichment_sql.MERGED_JOINED_TABLE,
    enrichment.txn_rejected_by_reason: enrichment_sql.REJECTS_BY_REASON,
    enrichment.quarantine_replay: enrichment_sql.REPAIRED_TOTALS,
    enrichment.txn_anomaly_scores: enrichment_sql.ANOMALY_ALERTS,
    enrichment.txn_amount_model: enrichment_sql.PREDICTED_AMOUNTS,
    enrichment.txn_city_totals_once: enrichment_sql.CITY_TOTALS_WITHOUT_FANOUT,
    enrichment.txn_unmatched: enrichment_sql.UNMATCHED_TRANSACTIONS,
    enrichment.city_totals_rollup: enrichment_sql.CITY_TOTALS_ROLLUP,
    enrichment.customer_spend_vs_history: enrichment_sql.SPEND_VS_HISTORY,
    enrichment.history_snapshot_drift: enrichment_sql.SNAPSHOT_DRIFT,
    enrichment.txn_history_rollover: enrichment_sql.CLOSED_HISTORY,
    profiles.profile_ingestion_job: profiles_sql.CURATED_INDEX,
    profiles.profile_ingestion_crash_recovery: profiles_sql.VERSIONED_INDEX,
    profiles.profile_resume_from_commits: profiles_sql.RESUMED_INDEX,
    profiles.profile_paged_backfill: profiles_sql.CURATED_PAGED_PROFILES,
    profiles.profile_index_compaction: profiles_sql.COMPACTED_VERSIONS,
    profiles.profile_index_as_of: profiles_sql.EARLIER_INDEX,
    profiles.profile_first_result: profiles_sql.FIRST_USERNAMES,
    profiles.profile_ingestion_funnel: profiles_sql.INGESTION_FUNNEL,
    profiles.profile_change_log: profiles_sql.CHANGE_FEED,
    profiles.profile_age_audit: profiles_sql.AGE_AUDIT,
    profiles.profile_dashboard_counts: profiles_sql.VISITOR_COUNTS,
    profiles.profile_geo_grid: profiles_sql.GRID_CELLS,
    profiles.profile_identity_clusters: profiles_sql.IDENTITY_CLUSTERS,
    weblog.weblog_load: weblog_sql.VALID_REQUESTS,
    weblog.weblog_visits_by_country: weblog_sql.VISITS_BY_COUNTRY,
    weblog.weblog_page_rank: weblog_sql.PAGE_RANKS,
}
