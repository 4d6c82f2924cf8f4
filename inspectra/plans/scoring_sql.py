"""Expected-result SQL (DuckDB dialect) for the scoring chain, used to test the Spark jobs.

The stored tables are registered as views under their own names. Room scores
are computed in integer cents, ``(200 * raw + n) // (2 * n)``, which is half-up
rounding of ``raw / n`` without floating point.
"""

# Shared CTEs: current notes and labels (latest wins, ties between differing rows
# withheld), the room inventory, room defects, raw severity, room and property scores.
# Placeholders name the source relations, a prefix for the CTE names and the bands.
SCORING_CTES_TEMPLATE = """
{p}notes_distinct AS (SELECT DISTINCT * FROM {logs}),
{p}notes_top AS (
  SELECT * FROM {p}notes_distinct
  QUALIFY uploaded_at = MAX(uploaded_at) OVER (PARTITION BY inspection_id)),
{p}current_notes AS (
  SELECT * FROM {p}notes_top
  QUALIFY COUNT(*) OVER (PARTITION BY inspection_id) = 1),
{p}note_labels_distinct AS (SELECT DISTINCT * FROM {note_issues}),
{p}note_labels_top AS (
  SELECT * FROM {p}note_labels_distinct
  QUALIFY labeled_at = MAX(labeled_at) OVER (PARTITION BY inspection_id)),
{p}current_note_labels AS (
  SELECT * FROM {p}note_labels_top
  QUALIFY COUNT(*) OVER (PARTITION BY inspection_id) = 1),
{p}photo_labels_distinct AS (SELECT DISTINCT * FROM {photo_issues} WHERE image_name IS NOT NULL),
{p}photo_labels_top AS (
  SELECT * FROM {p}photo_labels_distinct
  QUALIFY labeled_at = MAX(labeled_at) OVER (PARTITION BY image_name)),
{p}current_photo_labels AS (
  SELECT * FROM {p}photo_labels_top
  QUALIFY COUNT(*) OVER (PARTITION BY image_name) = 1),
{p}photo_groups AS (
  SELECT property_id, room_name, COUNT(DISTINCT image_name) AS c
  FROM {images} GROUP BY property_id, room_name),
{p}note_groups AS (
  SELECT property_id, room_name, COUNT(DISTINCT inspection_id) AS c
  FROM {p}current_notes GROUP BY property_id, room_name),
{p}room_inventory AS (
  SELECT COALESCE(p.property_id, n.property_id) AS property_id,
         COALESCE(p.room_name, n.room_name) AS room_name,
         CAST(GREATEST(COALESCE(p.c, 0), COALESCE(n.c, 0)) AS BIGINT) AS room_count,
         CAST(p.c AS BIGINT) AS image_based_count,
         CAST(n.c AS BIGINT) AS inspection_based_count
  FROM {p}photo_groups p FULL OUTER JOIN {p}note_groups n
    ON p.property_id = n.property_id AND p.room_name = n.room_name),
{p}photo_findings AS (
  SELECT r.property_id, r.room_name, r.image_name, UNNEST(l.image_defect.labels) AS defect
  FROM {images} r JOIN {p}current_photo_labels l ON r.image_name = l.image_name),
{p}note_findings AS (
  SELECT n.property_id, n.room_name, n.inspection_id, l.note_sentiment,
         UNNEST(l.note_defect.labels) AS defect
  FROM {p}current_notes n JOIN {p}current_note_labels l ON n.inspection_id = l.inspection_id),
{p}room_defects AS (
  SELECT DISTINCT property_id, room_name, defect FROM (
    SELECT property_id, room_name, defect FROM {p}photo_findings
    UNION ALL
    SELECT property_id, room_name, defect FROM {p}note_findings)),
{p}raw_room_severity AS (
  SELECT d.property_id, d.room_name, CAST(SUM(w.severity) AS BIGINT) AS raw_severity_score
  FROM {p}room_defects d JOIN {weights} w ON LOWER(d.defect) = LOWER(w.defect)
  GROUP BY d.property_id, d.room_name),
{p}room_risk_scores AS (
  SELECT r.property_id, r.room_name,
         CAST(CASE WHEN i.room_count = 0 THEN NULL
              ELSE CAST((200 * r.raw_severity_score + i.room_count) // (2 * i.room_count)
                        AS DECIMAL(18, 0)) * 0.01 END AS DECIMAL(18, 2)) AS room_severity_score,
         i.room_count AS rooms_of_this_type,
         r.raw_severity_score AS raw_score_before_normalization
  FROM {p}raw_room_severity r JOIN {p}room_inventory i
    ON r.property_id = i.property_id AND r.room_name = i.room_name),
{p}property_risk_scores AS (
  SELECT property_id,
         CAST(SUM(room_severity_score) AS DECIMAL(28, 2)) AS total_property_severity_score,
         CASE WHEN SUM(room_severity_score) >= {high} THEN 'High'
              WHEN SUM(room_severity_score) >= {medium} THEN 'Medium'
              ELSE 'Low' END AS risk_category
  FROM {p}room_risk_scores GROUP BY property_id)
"""


def scoring_ctes(prefix: str = "", logs: str = "inspection_logs",
                 note_issues: str = "inspection_logs_issues", images: str = "image_raw",
                 photo_issues: str = "image_issues", weights: str = "defect_weights",
                 high: float = 20, medium: float = 10, inventory: str | None = None) -> str:
    """The scoring CTEs over the given relations, names prefixed with ``prefix``.

    ``inventory`` replaces the room inventory the room scores divide by.
    """
    text = SCORING_CTES_TEMPLATE.format(p=prefix, logs=logs, note_issues=note_issues,
                                        images=images, photo_issues=photo_issues,
                                        weights=weights, high=high, medium=medium)
    if inventory is not None:
        text = text.replace(f"JOIN {prefix}room_inventory i", f"JOIN {inventory} i")
    return text.strip()


def as_of_ctes(prefix: str, cutoff: str) -> str:
    """Scoring CTEs over only the rows landed and labelled at or before ``cutoff`` (UTC)."""
    ts = f"TIMESTAMPTZ '{cutoff}+00'"
    return scoring_ctes(
        prefix,
        logs=f"(SELECT * FROM inspection_logs WHERE uploaded_at <= {ts})",
        note_issues=f"(SELECT * FROM inspection_logs_issues WHERE labeled_at <= {ts})",
        images=f"(SELECT * FROM image_raw WHERE uploaded_at <= {ts})",
        photo_issues=f"(SELECT * FROM image_issues WHERE labeled_at <= {ts})")


SCORING_CTES = scoring_ctes()


def with_scoring(select: str) -> str:
    """A statement over the shared scoring CTEs."""
    return "WITH " + SCORING_CTES.strip() + "\n" + select.strip()


CURRENT_INSPECTION_NOTES_SQL = with_scoring("SELECT * FROM current_notes")

CURRENT_NOTE_ISSUES_SQL = with_scoring(
    "SELECT inspection_id, inspector_notes, note_sentiment, note_defect, labeled_at "
    "FROM current_note_labels")

CURRENT_IMAGE_ISSUES_SQL = with_scoring(
    "SELECT image_name, image_path, image_defect, labeled_at FROM current_photo_labels")

BUILD_ROOM_INVENTORY_SQL = with_scoring("SELECT * FROM room_inventory")

ROOM_DEFECTS_SQL = with_scoring("SELECT * FROM room_defects")

RAW_ROOM_SEVERITY_SQL = with_scoring("SELECT * FROM raw_room_severity")

ROOM_RISK_SCORES_SQL = with_scoring("SELECT * FROM room_risk_scores")

PROPERTY_RISK_SCORES_SQL = with_scoring("SELECT * FROM property_risk_scores")
