"""Expected-result SQL (DuckDB dialect) for the data-quality reports, used to test the Spark jobs."""

from inspectra.plans.scoring_sql import with_scoring

REGISTER_CONFLICTS_SQL = """
SELECT property_id, COUNT(*) AS register_rows, COUNT(DISTINCT (address, owner_name)) AS distinct_rows,
       COUNT(*) - COUNT(DISTINCT (address, owner_name)) AS exact_repeats
FROM property_register GROUP BY property_id HAVING COUNT(*) > 1
"""

CORRECTED_NOTES_REPORT_SQL = """
WITH v AS (SELECT DISTINCT * FROM inspection_logs)
SELECT inspection_id, COUNT(*) AS versions, MIN(uploaded_at) AS first_uploaded_at,
       MAX(uploaded_at) AS last_uploaded_at,
       COUNT(DISTINCT ROW(room_name)) > 1 AS room_changed,
       COUNT(DISTINCT ROW(property_id)) > 1 AS property_changed
FROM v GROUP BY inspection_id HAVING COUNT(*) > 1
"""

LATE_NOTES_SQL = """
SELECT inspection_id, property_id, inspected_at, uploaded_at,
       CAST(EPOCH_US(uploaded_at) - EPOCH_US(inspected_at) AS DOUBLE) / 3600000000.0 AS delay_hours
FROM (SELECT DISTINCT * FROM inspection_logs)
WHERE EPOCH_US(uploaded_at) - EPOCH_US(inspected_at) > 48 * 3600000000
"""

DAILY_LANDING_VOLUME_SQL = """
SELECT CAST(uploaded_at AT TIME ZONE 'UTC' AS DATE) AS landing_date, 'note' AS source, COUNT(*) AS rows_landed,
       COUNT(*) FILTER (WHERE EPOCH_US(uploaded_at) - EPOCH_US(inspected_at) > 48 * 3600000000) AS late_rows
FROM inspection_logs GROUP BY 1
UNION ALL
SELECT CAST(uploaded_at AT TIME ZONE 'UTC' AS DATE), 'photo', COUNT(*), NULL
FROM image_raw GROUP BY 1
"""

ROOM_NAME_VARIANTS_SQL = with_scoring("""
, both_sources AS (
  SELECT 'note' AS source, room_name, property_id FROM current_notes
  UNION ALL SELECT 'photo', room_name, property_id FROM image_raw)
SELECT source, room_name, COUNT(*) AS records, COUNT(DISTINCT property_id) AS properties
FROM both_sources
WHERE room_name IS NULL OR room_name NOT IN ('Kitchen', 'Living Room', 'Bedroom', 'Balcony', 'Bathroom')
GROUP BY source, room_name
""")

LABEL_CHURN_SQL = """
WITH rows_ AS (
  SELECT 'note' AS source, CAST(inspection_id AS VARCHAR) AS record_id,
         LIST_SORT(LIST_DISTINCT(note_defect.labels)) AS s, note_defect.labels IS NULL AS null_set,
         labeled_at FROM inspection_logs_issues
  UNION ALL
  SELECT 'photo', image_name, LIST_SORT(LIST_DISTINCT(image_defect.labels)), image_defect.labels IS NULL,
         labeled_at FROM image_issues WHERE image_name IS NOT NULL)
SELECT source, record_id, COUNT(*) AS label_rows,
       COUNT(DISTINCT CASE WHEN null_set THEN 'null' ELSE 'set:' || CAST(to_json(s) AS VARCHAR) END) AS label_sets,
       MIN(labeled_at) AS first_labeled_at, MAX(labeled_at) AS last_labeled_at
FROM rows_ GROUP BY source, record_id
HAVING COUNT(DISTINCT CASE WHEN null_set THEN 'null' ELSE 'set:' || CAST(to_json(s) AS VARCHAR) END) > 1
"""

ORPHAN_LABEL_ROWS_SQL = """
SELECT 'note' AS source, CAST(inspection_id AS VARCHAR) AS record_id, COUNT(*) AS label_rows,
       MAX(labeled_at) AS last_labeled_at
FROM inspection_logs_issues
WHERE inspection_id NOT IN (SELECT inspection_id FROM inspection_logs)
GROUP BY inspection_id
UNION ALL
SELECT 'photo', image_name, COUNT(*), MAX(labeled_at)
FROM image_issues
WHERE image_name IS NULL
   OR image_name NOT IN (SELECT image_name FROM image_raw WHERE image_name IS NOT NULL)
GROUP BY image_name
"""

UNKNOWN_DEFECT_LABELS_SQL = """
WITH rows_ AS (
  SELECT 'note' AS source, ROW_NUMBER() OVER () AS rid, note_defect.labels AS labels FROM inspection_logs_issues
  UNION ALL
  SELECT 'photo', ROW_NUMBER() OVER (), image_defect.labels FROM image_issues),
els AS (SELECT source, rid, UNNEST(labels) AS label FROM rows_)
SELECT source, label, COUNT(*) AS occurrences, COUNT(DISTINCT rid) AS label_rows
FROM els
WHERE label IS NULL OR LOWER(label) NOT IN (SELECT LOWER(defect) FROM defect_weights)
GROUP BY source, label
"""

UNLABELLED_BACKLOG_SQL = with_scoring("""
SELECT 'note' AS source, CAST(inspection_id AS VARCHAR) AS record_id, property_id, uploaded_at AS first_uploaded_at
FROM current_notes WHERE inspection_id NOT IN (SELECT inspection_id FROM current_note_labels)
UNION ALL
SELECT 'photo', image_name, property_id, MIN(uploaded_at)
FROM image_raw
WHERE image_name IS NOT NULL AND image_name NOT IN (SELECT image_name FROM current_photo_labels)
GROUP BY image_name, property_id
""")

SHARED_IMAGE_NAMES_SQL = """
WITH named AS (SELECT * FROM image_raw WHERE image_name IS NOT NULL AND image_name <> '')
SELECT image_name, COUNT(DISTINCT property_id) AS properties,
       LIST_SORT(LIST(DISTINCT property_id) FILTER (WHERE property_id IS NOT NULL)) AS property_ids,
       COUNT(*) AS records
FROM named GROUP BY image_name HAVING COUNT(DISTINCT property_id) >= 2
"""

MISSING_PHOTO_FILES_SQL = """
WITH names AS (
  SELECT image_name, COUNT(*) AS records FROM image_raw
  WHERE image_name IS NOT NULL AND image_name <> '' GROUP BY image_name)
SELECT n.image_name, n.records,
  EXISTS (SELECT 1 FROM stage_files s WHERE LOWER(s.relative_path) = LOWER(n.image_name)) AS case_variant_file,
  EXISTS (SELECT 1 FROM stage_files s WHERE s.relative_path LIKE '%/' || n.image_name
          AND RIGHT(s.relative_path, LENGTH(n.image_name) + 1) = '/' || n.image_name) AS folder_file
FROM names n WHERE n.image_name NOT IN (SELECT relative_path FROM stage_files)
"""

UNREFERENCED_STORE_FILES_SQL = """
SELECT relative_path, OCTET_LENGTH(content) AS size_bytes, last_modified FROM stage_files
WHERE relative_path NOT IN (SELECT image_name FROM image_raw WHERE image_name IS NOT NULL)
"""

LIST_PHOTO_STORE_SQL = """
SELECT relative_path, OCTET_LENGTH(content) AS size_bytes, last_modified FROM stage_files
"""

PHOTO_FILE_INTEGRITY_SQL = """
SELECT relative_path, OCTET_LENGTH(content) AS size_bytes,
  CASE WHEN OCTET_LENGTH(content) = 0 THEN 'empty'
       WHEN SUBSTRING(hex(content), 1, 16) = '89504E470D0A1A0A'
            AND RIGHT(hex(content), 24) = '0000000049454E44AE426082' THEN 'png'
       WHEN SUBSTRING(hex(content), 1, 16) = '89504E470D0A1A0A' THEN 'truncated_png'
       WHEN SUBSTRING(hex(content), 1, 6) = 'FFD8FF' THEN 'jpeg'
       ELSE 'other' END AS kind
FROM stage_files
"""

DUPLICATE_PHOTO_CONTENT_SQL = """
WITH f AS (SELECT relative_path, content FROM stage_files WHERE OCTET_LENGTH(content) > 0),
g AS (SELECT content, MIN(relative_path) AS group_first_path, COUNT(*) AS group_size
      FROM f GROUP BY content HAVING COUNT(*) > 1)
SELECT f.relative_path, g.group_first_path, g.group_size FROM f JOIN g ON f.content = g.content
"""

EVIDENCE_MANIFEST_SQL = """
SELECT r.image_name,
  CASE WHEN r.image_path IS NULL AND r.property_id IS NULL AND r.room_name IS NULL THEN r.image_name
       ELSE CONCAT_WS(' | ',
         CASE WHEN r.image_path IS NOT NULL THEN '**Image Path:** ' || r.image_path END,
         CASE WHEN r.property_id IS NOT NULL THEN '**Property Id:** ' || r.property_id END,
         CASE WHEN r.room_name IS NOT NULL THEN '**Room Name:** ' || r.room_name END) END AS caption,
  r.image_name IN (SELECT relative_path FROM stage_files) AS file_found
FROM image_raw r WHERE r.image_name IS NOT NULL AND r.image_name <> ''
"""

RESOLVE_IMAGE_PATHS_SQL = """
SELECT CASE WHEN s.relative_path IS NOT NULL THEN '@RAW_DATA_IMAGES/' || s.relative_path ELSE r.image_path END
         AS image_path, r.property_id, r.room_name, r.image_name, r.uploaded_at
FROM image_raw r LEFT JOIN stage_files s ON r.image_name = s.relative_path
"""

LAND_INSPECTION_NOTES_SQL = """
SELECT * FROM inspection_logs WHERE inspection_id IS NOT NULL AND uploaded_at IS NOT NULL
"""

LAND_IMAGE_RECORDS_SQL = """
SELECT * FROM image_raw WHERE image_name IS NOT NULL AND image_name <> '' AND uploaded_at IS NOT NULL
"""

PROPERTY_ACTIVITY_COUNTS_SQL = """
WITH n AS (SELECT property_id, COUNT(*) AS note_rows, COUNT(DISTINCT inspection_id) AS distinct_notes,
                  MAX(uploaded_at) AS last_n FROM inspection_logs GROUP BY property_id),
p AS (SELECT property_id, COUNT(*) AS photo_rows, COUNT(DISTINCT image_name) AS distinct_photos,
             MAX(uploaded_at) AS last_p FROM image_raw GROUP BY property_id)
SELECT COALESCE(n.property_id, p.property_id) AS property_id, COALESCE(n.note_rows, 0) AS note_rows,
       COALESCE(n.distinct_notes, 0) AS distinct_notes, COALESCE(p.photo_rows, 0) AS photo_rows,
       COALESCE(p.distinct_photos, 0) AS distinct_photos, GREATEST(n.last_n, p.last_p) AS last_uploaded_at
FROM n FULL OUTER JOIN p ON n.property_id IS NOT DISTINCT FROM p.property_id
"""


def _profile_sql() -> str:
    from inspectra.schemas import TABLE_SCHEMAS

    parts = []
    for table, schema in TABLE_SCHEMAS.items():
        for f in schema.fields:
            kind = f.dataType.typeName()
            empty = f"COUNT(*) FILTER (WHERE {f.name} = '')" if kind == "string" else "CAST(NULL AS BIGINT)"
            distinct = "CAST(NULL AS BIGINT)" if kind == "struct" else f"COUNT(DISTINCT {f.name})"
            parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, COUNT(*) AS row_count, "
                         f"COUNT(*) - COUNT({f.name}) AS nulls, {empty} AS empty_strings, "
                         f"{distinct} AS distinct_values FROM {table}")
    return "\nUNION ALL\n".join(parts)


# One profiling row per column of each declared table.
DATA_QUALITY_SUMMARY_SQL = _profile_sql()
