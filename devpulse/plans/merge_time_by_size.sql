-- Mean and longest hours to merge per repo language and size bucket (latest merged snapshots).
WITH latest AS (
  SELECT * FROM pull_requests
  QUALIFY row_number() OVER (
    PARTITION BY pr_id
    ORDER BY ingested_at DESC NULLS LAST, updated_at DESC NULLS LAST,
             pr_number DESC NULLS LAST, repo_id DESC NULLS LAST, state DESC NULLS LAST,
             created_at DESC NULLS LAST, closed_at DESC NULLS LAST, merged_at DESC NULLS LAST,
             comments DESC NULLS LAST, review_comments DESC NULLS LAST, commits DESC NULLS LAST,
             additions DESC NULLS LAST, deletions DESC NULLS LAST, changed_files DESC NULLS LAST,
             author_login DESC NULLS LAST, repo_full_name DESC NULLS LAST, title DESC NULLS LAST) = 1
)
SELECT r.language, p.pr_size, count(*) AS merged_prs,
       avg(date_diff('hour', p.created_at, p.merged_at)) AS avg_hours_to_merge,
       max(date_diff('hour', p.created_at, p.merged_at)) AS max_hours_to_merge
FROM (SELECT *, CASE WHEN CAST(additions AS BIGINT) + deletions < 50 THEN 'small'
                     WHEN CAST(additions AS BIGINT) + deletions < 250 THEN 'medium' ELSE 'large' END AS pr_size
      FROM latest WHERE merged_at IS NOT NULL) p
LEFT JOIN repos r ON p.repo_id = r.repo_id
GROUP BY r.language, p.pr_size
