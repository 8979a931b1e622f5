-- Each author's longest run of consecutive commit days (earliest start on ties).
WITH d AS (SELECT author_login, CAST(committed_at AS DATE) AS day, count(*) AS n FROM commits
           WHERE author_login IS NOT NULL AND committed_at IS NOT NULL GROUP BY 1, 2),
g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY author_login ORDER BY day) AS INTEGER) AS run FROM d),
r AS (SELECT author_login, run, min(day) AS start, count(*) AS length, sum(n) AS n FROM g GROUP BY 1, 2),
best AS (SELECT author_login, start AS streak_start FROM r
         QUALIFY row_number() OVER (PARTITION BY author_login ORDER BY length DESC, start) = 1)
SELECT r.author_login, CAST(sum(length) AS BIGINT) AS active_days, max(length) AS longest_streak,
       min(b.streak_start) AS streak_start, CAST(sum(n) AS BIGINT) AS total_commits
FROM r JOIN best b ON r.author_login = b.author_login GROUP BY r.author_login
