-- Logins seen with two or more distinct lower-cased, trimmed emails.
SELECT author_login, count(DISTINCT e) AS emails, count(*) AS commits,
       string_agg(DISTINCT e, ',' ORDER BY e) AS email_list
FROM (SELECT author_login, lower(trim(author_email)) AS e FROM commits
      WHERE author_login IS NOT NULL AND author_email IS NOT NULL)
GROUP BY author_login HAVING count(DISTINCT e) >= 2
