-- Records the ingests reject, with the reason: kept pages only (cap 5, 2 for contributors, through the
-- first short or missing page, latest copy of a page), issues listed as pull requests left out,
-- resolvable target repos only (repos pages always count).
WITH p AS (
  SELECT fetch_id, entity, repo_full_name, page, fetched_at, body,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) ELSE 0 END AS n
  FROM api_pages
  WHERE status = 200 AND entity IN ('commits', 'pulls', 'issues', 'contributors')
    AND page >= 1 AND page <= CASE WHEN entity = 'contributors' THEN 2 ELSE 5 END
), latest AS (
  SELECT * FROM p
  QUALIFY row_number() OVER (PARTITION BY fetch_id, entity, repo_full_name, page
                             ORDER BY fetched_at DESC NULLS LAST, n DESC) = 1
), kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY fetch_id, entity, repo_full_name ORDER BY page) AS k,
           coalesce(sum(CASE WHEN n < 100 THEN 1 ELSE 0 END) OVER (
             PARTITION BY fetch_id, entity, repo_full_name ORDER BY page
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS short_before
    FROM latest
  ) WHERE page = k AND short_before = 0
    AND repo_full_name IN (SELECT full_name FROM repos WHERE full_name IS NOT NULL AND repo_id <> 0)
), records AS (
  SELECT fetch_id, entity, repo_full_name, page, CAST(i AS INTEGER) AS position,
         json_extract(body, '$[' || i || ']') AS rec
  FROM (SELECT *, unnest(range(CAST(n AS BIGINT))) AS i FROM kept)
), objects AS (
  SELECT fetch_id, 'repos' AS entity, repo_full_name, page, 0 AS position, CAST(body AS JSON) AS rec
  FROM api_pages WHERE entity = 'repos' AND status = 200 AND json_valid(body)
), checked AS (
  SELECT *,
    CASE entity
      WHEN 'commits' THEN json_extract_string(rec, '$.sha') IS NULL
      WHEN 'repos' THEN coalesce(json_type(rec, '$.id') NOT IN ('BIGINT', 'UBIGINT'), true)
                        OR json_extract_string(rec, '$.full_name') IS NULL
      WHEN 'contributors' THEN false
      ELSE coalesce(json_type(rec, '$.id') NOT IN ('BIGINT', 'UBIGINT'), true)
           OR coalesce(json_type(rec, '$.number') NOT IN ('BIGINT', 'UBIGINT'), true)
           OR json_extract_string(rec, '$.title') IS NULL
    END AS missing,
    list_filter(
      CASE entity
        WHEN 'commits' THEN [json_extract_string(rec, '$.commit.author.date')]
        WHEN 'repos' THEN [json_extract_string(rec, '$.created_at'), json_extract_string(rec, '$.updated_at')]
        WHEN 'pulls' THEN [json_extract_string(rec, '$.created_at'), json_extract_string(rec, '$.updated_at'),
                           json_extract_string(rec, '$.closed_at'), json_extract_string(rec, '$.merged_at')]
        WHEN 'issues' THEN [json_extract_string(rec, '$.created_at'), json_extract_string(rec, '$.updated_at'),
                            json_extract_string(rec, '$.closed_at')]
        ELSE []
      END, lambda t: t IS NOT NULL AND TRY_CAST(trim(t) AS TIMESTAMPTZ) IS NULL) AS bad_texts
  FROM (SELECT * FROM records UNION ALL SELECT * FROM objects)
  WHERE NOT (entity = 'issues' AND coalesce(json_exists(rec, '$.pull_request'), false))
)
SELECT CAST(fetch_id AS BIGINT) AS fetch_id, entity, repo_full_name, page, position,
       CASE WHEN missing THEN 'missing_field' ELSE 'bad_timestamp' END AS reason
FROM checked
WHERE missing OR len(bad_texts) > 0
