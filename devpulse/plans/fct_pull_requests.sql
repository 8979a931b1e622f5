-- Latest pull-request snapshots with merge flag, hours to merge, size, week and month.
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
SELECT p.pr_id, p.pr_number, p.repo_id, p.repo_full_name, p.title AS pr_title, p.state AS pr_state,
       p.author_login, p.created_at AS pr_created_at, p.closed_at AS pr_closed_at,
       p.merged_at AS pr_merged_at, p.comments AS comment_count,
       p.review_comments AS review_comment_count, p.commits AS commit_count,
       p.additions AS lines_added, p.deletions AS lines_deleted, p.changed_files AS files_changed,
       r.language AS primary_language,
       p.merged_at IS NOT NULL AS is_merged,
       CASE WHEN p.merged_at IS NOT NULL THEN date_diff('hour', p.created_at, p.merged_at) END
         AS hours_to_merge,
       CASE WHEN CAST(p.additions AS BIGINT) + p.deletions < 50 THEN 'small'
            WHEN CAST(p.additions AS BIGINT) + p.deletions < 250 THEN 'medium'
            ELSE 'large' END AS pr_size,
       CAST(date_trunc('week', p.created_at) AS TIMESTAMP) AS pr_week,
       CAST(date_trunc('month', p.created_at) AS TIMESTAMP) AS pr_month
FROM latest p LEFT JOIN repos r ON p.repo_id = r.repo_id
