-- Contributor rows per contributor type, null as its own group.
SELECT contributor_type, count(*) AS count FROM contributors GROUP BY contributor_type
