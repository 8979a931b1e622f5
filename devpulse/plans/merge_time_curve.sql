WITH latest AS (
  SELECT * FROM pull_requests
  QUALIFY row_number() OVER (PARTITION BY pr_id ORDER BY ingested_at DESC NULLS LAST, updated_at DESC NULLS LAST,
    merged_at DESC NULLS LAST, closed_at DESC NULLS LAST, created_at DESC NULLS LAST, repo_id DESC NULLS LAST) = 1
), watched AS (
  SELECT repo_id, merged_at IS NOT NULL AS merged,
    date_diff('hour', date_trunc('hour', created_at), date_trunc('hour', coalesce(merged_at, closed_at, ingested_at))) AS hours
  FROM latest WHERE created_at IS NOT NULL
), steps AS (
  SELECT a.repo_id, a.hours,
    (SELECT count(*) FROM watched w WHERE w.repo_id = a.repo_id AND w.hours >= a.hours) AS at_risk, count(*) AS merged
  FROM watched a WHERE a.merged GROUP BY ALL
)
SELECT repo_id, hours, at_risk, merged,
  product((at_risk - merged) / at_risk) OVER (PARTITION BY repo_id ORDER BY hours) AS share_unmerged
FROM steps
