-- Running totals per repo once the stream has drained.
SELECT repo_id, count(*) AS commits, count(DISTINCT sha) AS distinct_commits,
       max(committed_at) AS last_commit_at, max(ingested_at) AS last_ingested_at
FROM commits GROUP BY repo_id
