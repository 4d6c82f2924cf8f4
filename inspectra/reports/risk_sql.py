"""Expected-result SQL (DuckDB dialect) for the risk reports, used to test the Spark jobs."""

from inspectra.plans.scoring_sql import SCORING_CTES, as_of_ctes, scoring_ctes, with_scoring

# The finding-grain rows shared by several reports and the finding view.
FINDING_CTE = """
findings AS (
  SELECT DISTINCT f.source, f.property_id, f.room_name, f.record_id, f.defect, w.severity, f.note_sentiment
  FROM (
    SELECT 'photo' AS source, property_id, room_name, image_name AS record_id, defect,
           CAST(NULL AS VARCHAR) AS note_sentiment
    FROM photo_findings WHERE defect IS NOT NULL
    UNION ALL
    SELECT 'note', property_id, room_name, CAST(inspection_id AS VARCHAR), defect, note_sentiment
    FROM note_findings WHERE defect IS NOT NULL) f
  LEFT JOIN defect_weights w ON LOWER(f.defect) = LOWER(w.defect))
"""


def with_findings(select: str) -> str:
    return "WITH " + SCORING_CTES + ",\n" + FINDING_CTE.strip() + "\n" + select.strip()


KNOWN_DEFECTS_CTE = """
known AS (
  SELECT d.property_id, d.room_name, LOWER(d.defect) AS defect FROM room_defects d
  WHERE d.property_id IS NOT NULL AND d.room_name IS NOT NULL
    AND LOWER(d.defect) IN (SELECT LOWER(defect) FROM defect_weights))
"""

OWNER_PORTFOLIO_RISK_SQL = with_scoring("""
, holdings AS (
  SELECT DISTINCT owner_name, property_id FROM property_register
  WHERE owner_name IS NOT NULL AND owner_name <> '')
SELECT h.owner_name, COUNT(DISTINCT h.property_id) AS properties,
       COUNT(s.risk_category) AS scored,
       COUNT(*) FILTER (WHERE s.risk_category = 'High') AS high,
       COUNT(*) FILTER (WHERE s.risk_category = 'Medium') AS medium,
       COUNT(*) FILTER (WHERE s.risk_category = 'Low') AS low,
       AVG(CAST(s.total_property_severity_score AS DOUBLE)) AS mean_total
FROM holdings h LEFT JOIN property_risk_scores s ON h.property_id = s.property_id
GROUP BY h.owner_name
""")

DEFECT_PREVALENCE_BY_ROOM_SQL = with_scoring(", " + KNOWN_DEFECTS_CTE.strip() + """
SELECT room_name, defect, COUNT(DISTINCT (property_id, room_name)) AS rooms,
       COUNT(DISTINCT property_id) AS properties
FROM known GROUP BY room_name, defect
""")

DEFECT_COOCCURRENCE_SQL = with_scoring(", " + KNOWN_DEFECTS_CTE.strip() + """
, k AS (SELECT DISTINCT * FROM known WHERE defect <> 'no damage')
SELECT a.defect AS defect_a, b.defect AS defect_b, COUNT(*) AS rooms
FROM k a JOIN k b ON a.property_id = b.property_id AND a.room_name = b.room_name
 AND a.defect < b.defect
GROUP BY a.defect, b.defect
""")

NOTE_IMAGE_AGREEMENT_SQL = with_findings("""
, keyed AS (SELECT * FROM findings WHERE property_id IS NOT NULL AND room_name IS NOT NULL),
both_sources AS (
  SELECT property_id, room_name FROM keyed GROUP BY property_id, room_name
  HAVING COUNT(DISTINCT source) = 2),
sets AS (
  SELECT b.property_id, b.room_name,
    COALESCE(LIST_SORT(LIST(DISTINCT LOWER(k.defect)) FILTER (
      WHERE k.source = 'note' AND k.severity IS NOT NULL AND LOWER(k.defect) <> 'no damage')), []) AS note_defects,
    COALESCE(LIST_SORT(LIST(DISTINCT LOWER(k.defect)) FILTER (
      WHERE k.source = 'photo' AND k.severity IS NOT NULL AND LOWER(k.defect) <> 'no damage')), []) AS photo_defects
  FROM both_sources b JOIN keyed k ON b.property_id = k.property_id AND b.room_name = k.room_name
  GROUP BY b.property_id, b.room_name)
SELECT property_id, room_name, note_defects, photo_defects,
  CASE WHEN LEN(LIST_DISTINCT(note_defects || photo_defects)) = 0 THEN NULL
       ELSE CAST(LEN(LIST_INTERSECT(note_defects, photo_defects)) AS DOUBLE)
            / LEN(LIST_DISTINCT(note_defects || photo_defects)) END AS jaccard
FROM sets
""")

SENTIMENT_CTE = """
sentiment AS (
  SELECT n.property_id, COUNT(*) AS labelled,
    COUNT(*) FILTER (WHERE l.note_sentiment = 'positive') AS positive,
    COUNT(*) FILTER (WHERE l.note_sentiment = 'negative') AS negative,
    COUNT(*) FILTER (WHERE l.note_sentiment = 'neutral') AS neutral,
    COUNT(*) FILTER (WHERE l.note_sentiment = 'mixed') AS mixed,
    COUNT(*) FILTER (WHERE l.note_sentiment IS NULL
                     OR l.note_sentiment NOT IN ('positive', 'negative', 'neutral', 'mixed')) AS other
  FROM current_notes n JOIN current_note_labels l ON n.inspection_id = l.inspection_id
  WHERE n.property_id IS NOT NULL GROUP BY n.property_id)
"""

SENTIMENT_BY_PROPERTY_SQL = with_scoring(", " + SENTIMENT_CTE.strip() + " SELECT * FROM sentiment")

SENTIMENT_RISK_CORRELATION_SQL = with_scoring(", " + SENTIMENT_CTE.strip() + """
, xy AS (
  SELECT CAST(s.negative AS DOUBLE) / s.labelled AS x, CAST(p.total_property_severity_score AS DOUBLE) AS y
  FROM sentiment s JOIN property_risk_scores p ON s.property_id = p.property_id
  WHERE s.labelled > 0 AND p.total_property_severity_score IS NOT NULL)
SELECT COUNT(*) AS properties,
  CASE WHEN COUNT(*) < 2 OR STDDEV_POP(x) = 0 OR STDDEV_POP(y) = 0 THEN NULL ELSE CORR(x, y) END AS correlation
FROM xy
""")

MONTHLY_INSPECTION_ACTIVITY_SQL = with_scoring("""
SELECT property_id, CAST(DATE_TRUNC('month', inspected_at AT TIME ZONE 'UTC') AS DATE) AS month,
       COUNT(DISTINCT inspection_id) AS notes, COUNT(DISTINCT room_name) AS rooms
FROM current_notes WHERE property_id IS NOT NULL GROUP BY ALL
""")

ROOM_SCORE_EXPLANATION_SQL = with_findings("""
, contrib AS (
  SELECT d.property_id, d.room_name, LIST_SORT(LIST(d.defect || '=' || CAST(w.severity AS VARCHAR))) AS contributions
  FROM room_defects d JOIN defect_weights w ON LOWER(d.defect) = LOWER(w.defect)
  GROUP BY d.property_id, d.room_name),
srcs AS (
  SELECT property_id, room_name, LIST_SORT(LIST(DISTINCT source)) AS sources
  FROM findings WHERE severity IS NOT NULL GROUP BY property_id, room_name)
SELECT r.property_id, r.room_name, r.room_severity_score, c.contributions, s.sources
FROM room_risk_scores r
LEFT JOIN contrib c ON r.property_id = c.property_id AND r.room_name = c.room_name
LEFT JOIN srcs s ON r.property_id = s.property_id AND r.room_name = s.room_name
""")

TOP_RISKIEST_PROPERTIES_SQL = with_scoring("""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_property_severity_score DESC NULLS LAST, property_id) AS INTEGER) AS rank,
       property_id, total_property_severity_score, risk_category
FROM property_risk_scores
ORDER BY total_property_severity_score DESC NULLS LAST, property_id LIMIT 100
""")

WORST_ROOM_PER_PROPERTY_SQL = with_scoring("""
SELECT property_id, room_name, room_severity_score FROM room_risk_scores
WHERE room_severity_score IS NOT NULL
QUALIFY room_severity_score = MAX(room_severity_score) OVER (PARTITION BY property_id)
""")

HIGH_STRUCTURAL_RISK_PROPERTIES_SQL = with_scoring("""
SELECT * FROM property_risk_scores WHERE risk_category = 'High'
  AND property_id IN (SELECT property_id FROM room_defects WHERE LOWER(defect) = 'crack')
""")

UNSCORED_PROPERTIES_SQL = with_scoring("""
, known AS (
  SELECT property_id FROM property_register WHERE property_id IS NOT NULL
  UNION SELECT property_id FROM image_raw WHERE property_id IS NOT NULL
  UNION SELECT property_id FROM current_notes WHERE property_id IS NOT NULL)
SELECT k.property_id,
  CASE WHEN k.property_id NOT IN (SELECT property_id FROM image_raw WHERE property_id IS NOT NULL)
        AND k.property_id NOT IN (SELECT property_id FROM current_notes WHERE property_id IS NOT NULL)
       THEN 'no evidence'
       WHEN k.property_id NOT IN (SELECT property_id FROM room_defects WHERE property_id IS NOT NULL)
       THEN 'no labelled finding'
       ELSE 'no scorable room' END AS reason,
  k.property_id IN (SELECT property_id FROM property_register WHERE property_id IS NOT NULL) AS in_register
FROM known k WHERE k.property_id NOT IN (SELECT property_id FROM property_risk_scores)
""")

PROPERTIES_BY_RISK_BAND_SQL = with_scoring("""
, details AS (SELECT DISTINCT property_id, address, owner_name FROM property_register)
SELECT s.property_id, s.total_property_severity_score, s.risk_category, d.address, d.owner_name
FROM property_risk_scores s LEFT JOIN details d ON s.property_id = d.property_id
WHERE s.risk_category IN ('High', 'Medium')
""")

ROOM_RISK_FROZEN_INVENTORY_SQL = (
    "WITH " + as_of_ctes("t_", "2026-01-01 00:00:00") + ",\n"
    + scoring_ctes("f_", inventory="t_room_inventory") + "\nSELECT * FROM f_room_risk_scores")

RISK_AS_OF_SQL = "WITH " + as_of_ctes("", "2026-01-01 00:00:00") + "\nSELECT * FROM property_risk_scores"

RISK_BAND_CHANGES_SQL = (
    "WITH " + as_of_ctes("a_", "2025-10-01 00:00:00") + ",\n" + as_of_ctes("b_", "2026-04-01 00:00:00") + """
SELECT COALESCE(a.property_id, b.property_id) AS property_id,
       a.total_property_severity_score AS total_before, a.risk_category AS band_before,
       b.total_property_severity_score AS total_after, b.risk_category AS band_after
FROM a_property_risk_scores a FULL OUTER JOIN b_property_risk_scores b ON a.property_id = b.property_id
WHERE a.total_property_severity_score IS DISTINCT FROM b.total_property_severity_score
   OR a.risk_category IS DISTINCT FROM b.risk_category
""")

APPROX_SCORE_QUANTILE_COUNT_SQL = with_scoring(
    "SELECT COUNT(*) FROM property_risk_scores WHERE total_property_severity_score IS NOT NULL")

DEFECT_FINDINGS_BY_MONTH_SQL = with_scoring("""
, dated AS (
  SELECT r.property_id, r.room_name, 'photo:' || r.image_name AS record, r.uploaded_at,
         UNNEST(l.image_defect.labels) AS defect
  FROM image_raw r JOIN current_photo_labels l ON r.image_name = l.image_name
  UNION ALL
  SELECT n.property_id, n.room_name, 'note:' || CAST(n.inspection_id AS VARCHAR), n.uploaded_at,
         UNNEST(l.note_defect.labels)
  FROM current_notes n JOIN current_note_labels l ON n.inspection_id = l.inspection_id),
known AS (
  SELECT property_id, room_name, record, LOWER(defect) AS defect,
         CAST(DATE_TRUNC('month', uploaded_at AT TIME ZONE 'UTC') AS DATE) AS month
  FROM dated
  WHERE property_id IS NOT NULL AND room_name IS NOT NULL AND LOWER(defect) <> 'no damage'
    AND LOWER(defect) IN (SELECT LOWER(defect) FROM defect_weights))
SELECT month, defect, COUNT(DISTINCT (property_id, room_name)) AS rooms,
       COUNT(DISTINCT property_id) AS properties, COUNT(DISTINCT record) AS records
FROM known GROUP BY month, defect
""")

OWNER_DEFECT_PROFILE_SQL = with_scoring(", " + KNOWN_DEFECTS_CTE.strip() + """
, holdings AS (
  SELECT DISTINCT owner_name, property_id FROM property_register
  WHERE owner_name IS NOT NULL AND owner_name <> ''),
owner_rooms AS (
  SELECT h.owner_name, s.property_id, s.room_name
  FROM holdings h JOIN room_risk_scores s ON h.property_id = s.property_id),
totals AS (SELECT owner_name, COUNT(*) AS scored_rooms FROM owner_rooms GROUP BY owner_name),
k AS (SELECT DISTINCT * FROM known WHERE defect <> 'no damage'),
hits AS (
  SELECT o.owner_name, k.defect, COUNT(*) AS rooms
  FROM owner_rooms o JOIN k ON o.property_id = k.property_id AND o.room_name = k.room_name
  GROUP BY o.owner_name, k.defect)
SELECT h.owner_name, h.defect, h.rooms, t.scored_rooms, CAST(h.rooms AS DOUBLE) / t.scored_rooms AS share
FROM hits h JOIN totals t ON h.owner_name = t.owner_name
""")

DEFECT_FIRST_REPORTED_SQL = with_scoring("""
, reported AS (
  SELECT r.property_id, r.room_name, r.uploaded_at AS landed, 'photo' AS source, UNNEST(l.image_defect.labels) AS defect
  FROM image_raw r JOIN current_photo_labels l ON r.image_name = l.image_name
  UNION ALL
  SELECT n.property_id, n.room_name, (SELECT MIN(x.uploaded_at) FROM inspection_logs x
                                      WHERE x.inspection_id = n.inspection_id), 'note', UNNEST(l.note_defect.labels)
  FROM current_notes n JOIN current_note_labels l ON n.inspection_id = l.inspection_id),
ranked AS (
  SELECT property_id, room_name, LOWER(defect) AS defect, landed, source,
         MIN(landed) OVER (PARTITION BY property_id, room_name, LOWER(defect)) AS first_at
  FROM reported
  WHERE property_id IS NOT NULL AND room_name IS NOT NULL AND LOWER(defect) <> 'no damage'
    AND LOWER(defect) IN (SELECT LOWER(defect) FROM defect_weights))
SELECT property_id, room_name, defect, first_at AS first_reported_at,
       CASE WHEN COUNT(DISTINCT source) = 2 THEN 'both' ELSE MIN(source) END AS first_source
FROM ranked WHERE landed = first_at GROUP BY property_id, room_name, defect, first_at
""")
