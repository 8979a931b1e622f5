-- The five most-starred repos of each language.
SELECT language, CAST(rank AS INTEGER) AS rank, repo_id, full_name, stargazers_count AS stars FROM (
  SELECT *, row_number() OVER (PARTITION BY language ORDER BY stargazers_count DESC, repo_id) AS rank
  FROM repos WHERE language IS NOT NULL AND stargazers_count IS NOT NULL
) WHERE rank <= 5
