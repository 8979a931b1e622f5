-- Monthly opened, closed and running open backlog per repo, gap months included.
WITH latest_issues AS (
  SELECT * FROM issues
  QUALIFY row_number() OVER (
    PARTITION BY issue_id
    ORDER BY ingested_at DESC NULLS LAST, updated_at DESC NULLS LAST,
             issue_number DESC NULLS LAST, repo_id DESC NULLS LAST, state DESC NULLS LAST,
             created_at DESC NULLS LAST, closed_at DESC NULLS LAST, comments DESC NULLS LAST,
             labels DESC NULLS LAST, author_login DESC NULLS LAST, repo_full_name DESC NULLS LAST,
             title DESC NULLS LAST) = 1
), ev AS (
  SELECT repo_id, CAST(date_trunc('month', created_at) AS TIMESTAMP) AS m, 1 AS o, 0 AS c FROM latest_issues WHERE created_at IS NOT NULL
  UNION ALL SELECT repo_id, CAST(date_trunc('month', closed_at) AS TIMESTAMP), 0, 1 FROM latest_issues WHERE closed_at IS NOT NULL
), cnt AS (SELECT repo_id, m, sum(o) AS opened, sum(c) AS closed FROM ev GROUP BY 1, 2),
b AS (SELECT repo_id, min(m) AS earliest, min(m) FILTER (WHERE opened > 0) AS first_created, max(m) AS last_m
      FROM cnt GROUP BY repo_id HAVING min(m) FILTER (WHERE opened > 0) IS NOT NULL),
months AS (SELECT repo_id, first_created, unnest(generate_series(earliest, last_m, INTERVAL 1 MONTH)) AS month FROM b),
f AS (SELECT months.repo_id, months.month, months.first_created, coalesce(cnt.opened, 0) AS opened,
             coalesce(cnt.closed, 0) AS closed
      FROM months LEFT JOIN cnt ON cnt.repo_id = months.repo_id AND cnt.m = months.month)
SELECT repo_id, month, CAST(opened AS BIGINT) AS opened, CAST(closed AS BIGINT) AS closed,
       CAST(sum(opened - closed) OVER (PARTITION BY repo_id ORDER BY month ROWS UNBOUNDED PRECEDING) AS BIGINT) AS backlog
FROM f QUALIFY month >= first_created
