-- The latest snapshot of each pull request (greatest ingested_at, then updated_at).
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
SELECT pr_id, pr_number, repo_id, repo_full_name, title AS pr_title, state AS pr_state,
       author_login, created_at AS pr_created_at, updated_at AS pr_updated_at,
       closed_at AS pr_closed_at, merged_at AS pr_merged_at, comments AS comment_count,
       review_comments AS review_comment_count, commits AS commit_count,
       additions AS lines_added, deletions AS lines_deleted, changed_files AS files_changed,
       ingested_at
FROM latest
