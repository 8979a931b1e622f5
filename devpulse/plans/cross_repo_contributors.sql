-- Logins listed in two or more repositories, with total contributions and their types.
WITH l AS (SELECT * FROM contributors WHERE contributor_login IS NOT NULL),
t AS (SELECT contributor_login, count(DISTINCT repo_id) AS repos,
             CAST(sum(contributions) AS BIGINT) AS total_contributions
      FROM (SELECT DISTINCT repo_id, contributor_login, contributions FROM l)
      GROUP BY contributor_login HAVING count(DISTINCT repo_id) >= 2),
ty AS (SELECT contributor_login, string_agg(DISTINCT contributor_type, ',' ORDER BY contributor_type) AS types
       FROM l WHERE contributor_type IS NOT NULL GROUP BY contributor_login)
SELECT t.contributor_login, t.repos, t.total_contributions, coalesce(ty.types, '') AS types
FROM t LEFT JOIN ty ON t.contributor_login = ty.contributor_login
