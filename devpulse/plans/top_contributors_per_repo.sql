-- The ten authors with most distinct commits per repo, with their share of the repo's commits.
WITH dc AS (SELECT sha, repo_id, min(author_login) AS author_login FROM commits
            WHERE author_login IS NOT NULL GROUP BY sha, repo_id),
pa AS (SELECT repo_id, author_login, count(*) AS commits FROM dc GROUP BY 1, 2),
r AS (SELECT *, sum(commits) OVER (PARTITION BY repo_id) AS total,
             row_number() OVER (PARTITION BY repo_id ORDER BY commits DESC, author_login) AS rank FROM pa)
SELECT repo_id, author_login, commits, CAST(commits AS DOUBLE) / CAST(total AS DOUBLE) AS share,
       CAST(rank AS INTEGER) AS rank
FROM r WHERE rank <= 10
