SELECT t.full_name,
       CASE WHEN len(string_split(t.full_name, '/')) = 2 THEN string_split(t.full_name, '/')[1] END AS owner,
       CASE WHEN len(string_split(t.full_name, '/')) = 2 THEN string_split(t.full_name, '/')[2] END AS name,
       min(r.repo_id) AS suggested_repo_id,
       arg_min(r.full_name, r.repo_id) AS suggested_full_name
FROM (SELECT DISTINCT full_name FROM tracked_repos) t
LEFT JOIN repos r ON r.repo_id <> 0 AND lower(trim(r.full_name)) = lower(trim(t.full_name))
WHERE NOT EXISTS (SELECT 1 FROM repos x WHERE x.repo_id <> 0 AND x.full_name = t.full_name)
GROUP BY t.full_name
