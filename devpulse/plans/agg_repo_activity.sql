-- Per repository with commits: commit, pull-request and issue totals, averages and rates.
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
), c AS (
  SELECT repo_id, repo_full_name, count(*) AS total_commits,
         count(DISTINCT author_login) AS unique_commit_authors,
         min(committed_at) AS first_commit_at, max(committed_at) AS last_commit_at
  FROM commits GROUP BY repo_id, repo_full_name
), p AS (
  SELECT repo_id, count(*) AS total_prs, count(merged_at) AS merged_prs,
         avg(CASE WHEN merged_at IS NOT NULL THEN date_diff('hour', created_at, merged_at) END) AS avg_merge,
         avg(CAST(additions AS BIGINT) + deletions) AS avg_lines
  FROM latest GROUP BY repo_id
), i AS (
  SELECT repo_id, count(*) AS total_issues, count(closed_at) AS closed_issues,
         avg(CASE WHEN closed_at IS NOT NULL THEN date_diff('hour', created_at, closed_at) END) AS avg_close
  FROM issues GROUP BY repo_id
), j AS (
  SELECT c.*, coalesce(p.total_prs, 0) AS tp, coalesce(p.merged_prs, 0) AS mp, p.avg_merge, p.avg_lines,
         coalesce(i.total_issues, 0) AS ti, coalesce(i.closed_issues, 0) AS ci, i.avg_close
  FROM c LEFT JOIN p ON c.repo_id = p.repo_id LEFT JOIN i ON c.repo_id = i.repo_id
)
SELECT repo_id, repo_full_name, total_commits, unique_commit_authors, first_commit_at, last_commit_at,
       CAST(date_diff('day', CAST(first_commit_at AS DATE), CAST(last_commit_at AS DATE)) AS BIGINT) AS active_days,
       CAST(tp AS BIGINT) AS total_prs, CAST(mp AS BIGINT) AS merged_prs, CAST(tp - mp AS BIGINT) AS unmerged_prs,
       coalesce(round(avg_merge, 1), 0.0) AS avg_hours_to_merge,
       coalesce(round(avg_lines, 0), 0.0) AS avg_lines_changed_per_pr,
       coalesce(regexp_replace(CAST(round(CAST(mp AS DOUBLE) / NULLIF(tp, 0) * 100, 1) AS VARCHAR), '\.0$', '') || '%', '0%')
         AS pr_merge_rate,
       CAST(ti AS BIGINT) AS total_issues, CAST(ci AS BIGINT) AS closed_issues, CAST(ti - ci AS BIGINT) AS open_issues,
       coalesce(round(avg_close, 1), 0.0) AS avg_hours_to_close,
       coalesce(regexp_replace(CAST(round(CAST(ci AS DOUBLE) / NULLIF(ti, 0) * 100, 1) AS VARCHAR), '\.0$', '') || '%', '0%')
         AS issue_closure_rate
FROM j
ORDER BY total_commits DESC, repo_id, repo_full_name
