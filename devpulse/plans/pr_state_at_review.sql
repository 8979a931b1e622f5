WITH reviews AS (
  SELECT DISTINCT event_id, pr_id, actor_login, action, acted_at FROM review_events
  WHERE action IN ('approved', 'changes_requested', 'commented')
), versions AS (
  SELECT pr_id, updated_at, state, merged_at FROM pull_requests WHERE updated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pr_id, updated_at ORDER BY ingested_at DESC NULLS LAST, closed_at DESC NULLS LAST,
    merged_at DESC NULLS LAST, state DESC NULLS LAST) = 1
)
SELECT r.event_id, r.pr_id, r.actor_login, r.action, r.acted_at, v.updated_at AS snapshot_at, v.state,
  CASE WHEN v.updated_at IS NOT NULL THEN v.merged_at IS NOT NULL END AS is_merged
FROM reviews r ASOF LEFT JOIN versions v ON r.pr_id = v.pr_id AND r.acted_at >= v.updated_at
