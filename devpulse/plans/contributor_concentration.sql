-- Commit concentration per repo over distinct (sha, repo_id) commits with a login.
WITH dc AS (SELECT sha, repo_id, min(author_login) AS author_login FROM commits
            WHERE author_login IS NOT NULL GROUP BY sha, repo_id),
pa AS (SELECT repo_id, author_login, count(*) AS n FROM dc GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY repo_id ORDER BY n DESC, author_login) AS r,
             sum(n) OVER (PARTITION BY repo_id ORDER BY n DESC, author_login ROWS UNBOUNDED PRECEDING) AS running,
             sum(n) OVER (PARTITION BY repo_id) AS total
      FROM pa)
SELECT repo_id, count(*) AS authors, CAST(max(total) AS BIGINT) AS commits,
       CAST(max(n) AS DOUBLE) / CAST(max(total) AS DOUBLE) AS top_author_share,
       CAST(sum(CASE WHEN r <= 5 THEN n ELSE 0 END) AS DOUBLE) / CAST(max(total) AS DOUBLE) AS top5_share,
       CAST(min(CASE WHEN running * 2 >= total THEN r END) AS BIGINT) AS authors_for_half
FROM r GROUP BY repo_id
