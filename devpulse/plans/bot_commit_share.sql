-- Share of each repo's commit rows made by logins any contributor list marks as a bot.
WITH bots AS (SELECT DISTINCT contributor_login AS author_login FROM contributors
              WHERE contributor_type = 'Bot' AND contributor_login IS NOT NULL)
SELECT c.repo_id, count(*) AS commits, count(b.author_login) AS bot_commits,
       CAST(count(b.author_login) AS DOUBLE) / count(*) AS bot_share
FROM commits c LEFT JOIN bots b ON c.author_login = b.author_login
GROUP BY c.repo_id
