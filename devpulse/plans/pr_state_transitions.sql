-- Pull requests whose (state, merged) combination changed across snapshots.
WITH s AS (
  SELECT pr_id, repo_id, state, merged_at,
         row_number() OVER (PARTITION BY pr_id ORDER BY ingested_at NULLS FIRST, updated_at NULLS FIRST,
                            state NULLS FIRST, merged_at NULLS FIRST, repo_id NULLS FIRST) AS rn_first,
         row_number() OVER (PARTITION BY pr_id ORDER BY ingested_at DESC NULLS LAST, updated_at DESC NULLS LAST,
                            state DESC NULLS LAST, merged_at DESC NULLS LAST, repo_id DESC NULLS LAST) AS rn_last
  FROM pull_requests
), g AS (
  SELECT pr_id, count(*) AS snapshots,
         count(DISTINCT coalesce(state, chr(0)) || '|' || CAST(merged_at IS NULL AS VARCHAR)) AS combos
  FROM pull_requests GROUP BY pr_id
)
SELECT g.pr_id, l.repo_id, g.snapshots, f.state AS first_state, l.state AS last_state,
       f.merged_at IS NULL AND l.merged_at IS NOT NULL AS became_merged
FROM g JOIN s f ON f.pr_id = g.pr_id AND f.rn_first = 1
       JOIN s l ON l.pr_id = g.pr_id AND l.rn_last = 1
WHERE g.combos >= 2
