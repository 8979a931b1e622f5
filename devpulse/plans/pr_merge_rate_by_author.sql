-- Per pull-request author (latest snapshots): opened, merged, merge rate text, mean hours to merge.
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
SELECT author_login, count(*) AS prs_opened, count(merged_at) AS prs_merged,
       coalesce(regexp_replace(CAST(round(CAST(count(merged_at) AS DOUBLE) / NULLIF(count(*), 0) * 100, 1) AS VARCHAR), '\.0$', '') || '%', '0%')
         AS merge_rate,
       avg(CASE WHEN merged_at IS NOT NULL THEN date_diff('hour', created_at, merged_at) END) AS avg_hours_to_merge
FROM latest WHERE author_login IS NOT NULL GROUP BY author_login
