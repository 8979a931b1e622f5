-- Logins and emails that share a commit row, directly or through others, are one person.
WITH RECURSIVE ids AS (
  SELECT sha, CASE WHEN regexp_matches(author_login, '\S') THEN '0' || author_login END AS login,
         CASE WHEN regexp_matches(author_email, '\S') THEN '1' || trim(lower(author_email)) END AS email
  FROM commits),
nodes AS (
  SELECT login AS node FROM ids WHERE login IS NOT NULL UNION SELECT email FROM ids WHERE email IS NOT NULL),
links AS (
  SELECT login AS a, email AS b FROM ids WHERE login IS NOT NULL AND email IS NOT NULL
  UNION SELECT email, login FROM ids WHERE login IS NOT NULL AND email IS NOT NULL),
reached AS (
  SELECT node, node AS other FROM nodes
  UNION SELECT r.node, l.b FROM reached r JOIN links l ON r.other = l.a),
people AS (SELECT node, min(other) AS person FROM reached GROUP BY node),
totals AS (
  SELECT p.person, count(DISTINCT i.sha) AS n
  FROM people p JOIN ids i ON p.node = i.login OR p.node = i.email GROUP BY p.person)
SELECT CASE WHEN node[1] = '0' THEN 'login' ELSE 'email' END AS kind, node[2:] AS identity,
       person[2:] AS person, n AS person_commits
FROM people JOIN totals USING (person)
