-- The five most similar titles among the other issues of the same repository, comparing all of them.
WITH newest AS (
  SELECT issue_id, repo_id, list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+')) AS words FROM issues
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY ingested_at DESC NULLS LAST, updated_at DESC NULLS LAST,
                             title DESC NULLS LAST, repo_id DESC NULLS LAST) = 1),
spread AS (SELECT issue_id, repo_id, unnest(words) AS word FROM newest),
weights AS (SELECT word, pow(ln((SELECT count(*) FROM newest) / count(*)), 2) AS weight FROM spread GROUP BY word),
weighted AS (SELECT * FROM spread JOIN weights USING (word)),
sizes AS (SELECT issue_id, sum(weight) AS size FROM weighted GROUP BY issue_id),
pairs AS (
  SELECT a.repo_id, a.issue_id, b.issue_id AS related_issue_id, sum(a.weight) AS shared
  FROM weighted a JOIN weighted b ON a.repo_id = b.repo_id AND a.word = b.word AND a.issue_id <> b.issue_id GROUP BY ALL),
scored AS (
  SELECT p.*, round(shared / sqrt(a.size * b.size), 6) AS similarity
  FROM pairs p JOIN sizes a ON a.issue_id = p.issue_id JOIN sizes b ON b.issue_id = p.related_issue_id
  WHERE a.size * b.size > 0)
SELECT repo_id, issue_id,
       CAST(row_number() OVER (PARTITION BY issue_id ORDER BY similarity DESC, related_issue_id) AS INTEGER) AS rank,
       related_issue_id, similarity
FROM scored WHERE similarity > 0 QUALIFY rank <= 5
