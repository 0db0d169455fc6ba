SELECT DISTINCT * EXCLUDE (order_id, revision) FROM ${timeline_revisions}
