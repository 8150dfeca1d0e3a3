SELECT town AS code, population, census_year, revision_id FROM revisions
QUALIFY row_number() OVER (PARTITION BY town ORDER BY census_year DESC, revision_id DESC) = 1
UNION ALL
SELECT town, max(population), NULL, NULL FROM census ANTI JOIN revisions USING (town)
WHERE town IS NOT NULL AND population IS NOT NULL
GROUP BY town
