"""Expected-result SQL (DuckDB dialect) for the views and lookups, used to test the Spark jobs."""

from inspectra.plans.scoring_sql import with_scoring
from inspectra.reports.risk_sql import with_findings

FINDING_VIEW_SQL = with_findings("SELECT * FROM findings")

ROOM_VIEW_SQL = with_scoring("""
SELECT i.property_id, i.room_name, i.room_count, i.image_based_count, i.inspection_based_count,
       r.room_severity_score, r.raw_score_before_normalization AS raw_severity_score
FROM room_inventory i LEFT JOIN room_risk_scores r
  ON i.property_id = r.property_id AND i.room_name = r.room_name
""")

PROPERTY_VIEW_SQL = with_scoring("""
, ids AS (
  SELECT property_id FROM property_register UNION SELECT property_id FROM image_raw
  UNION SELECT property_id FROM current_notes UNION SELECT property_id FROM property_risk_scores),
reg AS (
  SELECT property_id, COUNT(DISTINCT (address, owner_name)) AS registrations,
         MAX(address) AS address, MAX(owner_name) AS owner_name
  FROM property_register GROUP BY property_id),
photos AS (SELECT property_id, COUNT(DISTINCT image_name) AS photos FROM image_raw GROUP BY property_id),
notes AS (SELECT property_id, COUNT(DISTINCT inspection_id) AS notes FROM current_notes GROUP BY property_id),
rooms AS (SELECT property_id, COUNT(*) AS scored_rooms FROM room_risk_scores GROUP BY property_id)
SELECT i.property_id,
       CASE WHEN reg.registrations = 1 THEN reg.address END AS address,
       CASE WHEN reg.registrations = 1 THEN reg.owner_name END AS owner_name,
       COALESCE(reg.registrations, 0) AS registrations,
       s.total_property_severity_score AS total_score, s.risk_category AS risk_band,
       COALESCE(rooms.scored_rooms, 0) AS scored_rooms, COALESCE(notes.notes, 0) AS notes,
       COALESCE(photos.photos, 0) AS photos
FROM ids i
LEFT JOIN reg ON i.property_id = reg.property_id
LEFT JOIN property_risk_scores s ON i.property_id = s.property_id
LEFT JOIN rooms ON i.property_id = rooms.property_id
LEFT JOIN notes ON i.property_id = notes.property_id
LEFT JOIN photos ON i.property_id = photos.property_id
WHERE i.property_id IS NOT NULL
""")

GROUP_SUMMARY_PROMPT_SHOWN_SQL = with_findings("""
, keyed AS (SELECT * FROM findings WHERE property_id IS NOT NULL),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY property_id ORDER BY severity DESC NULLS LAST,
         room_name ASC NULLS FIRST, record_id, defect, source) AS rn,
         COUNT(*) OVER (PARTITION BY property_id) AS n
  FROM keyed)
SELECT property_id, ANY_VALUE(n) AS row_count,
       CASE WHEN ANY_VALUE(n) > 50 THEN '(Showing first 50 of ' || ANY_VALUE(n) || ' rows)'
            ELSE '(Total: ' || ANY_VALUE(n) || ' rows)' END AS data_note,
       LIST(record_id || '/' || defect ORDER BY rn) FILTER (WHERE rn <= 50) AS shown
FROM ranked GROUP BY property_id
""")
