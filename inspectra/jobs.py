"""Runnable jobs: each takes a session and the folder of stored tables and returns a DataFrame.

These are the entry points a scheduler or a notebook calls. Jobs that must
store results write them below a fresh folder in the shared checkpoint folder
(see ``inspectra.session``) and return DataFrames over the written files.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.operators import approx, graph, near_duplicates, sampling, scoring
from inspectra.operators import current as current_ops
from inspectra.plans import batch_pipeline, enrichment, history, property_upkeep, scoring_job, upsert
from inspectra.reports import exposure, quality, risk, stale_rooms
from inspectra.reports import unlisted_defects as unlisted
from inspectra.schemas import IMAGE_RAW, INSPECTION_LOGS, TABLE_SCHEMAS
from inspectra.serving import evidence, lookups, views
from inspectra.session import apply_job_conf, new_run_dir, split_by_size
from inspectra.sources import fs
from inspectra.sources.tables import InspectionTables, table_path
from inspectra.streaming import activity, labelling, landing, pipeline_stream, refresh
from inspectra.streaming import alerts as stream_alerts
from inspectra.streaming import history as stream_history


def _tables(spark: SparkSession, tables_dir: str) -> InspectionTables:
    apply_job_conf(spark)
    split_by_size(spark, sum(fs.size(spark, table_path(tables_dir, name)) for name in TABLE_SCHEMAS))
    return InspectionTables.load(spark, tables_dir)


def _scores(spark: SparkSession, tables_dir: str, **kwargs) -> scoring_job.ScoreSet:
    return scoring_job.compute_scores(_tables(spark, tables_dir), **kwargs)


# ---------------------------------------------------------------- merges


def current_inspection_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all landed notes into a fresh current-notes table; conflicts go to a side table."""
    t = _tables(spark, tables_dir)
    out, _ = upsert.upsert_latest(spark, new_run_dir(spark, "current_notes"),
                                  t.inspection_logs, "inspection_id", "uploaded_at")
    return out


def current_note_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all stored note label rows into a fresh note label table by inspection_id."""
    t = _tables(spark, tables_dir)
    out, _ = upsert.upsert_latest(spark, new_run_dir(spark, "current_note_labels"),
                                  t.inspection_logs_issues, "inspection_id", "labeled_at")
    return out


def current_image_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all stored photo label rows into a fresh photo label table by image_name."""
    t = _tables(spark, tables_dir)
    named = t.image_issues.filter("image_name IS NOT NULL")
    out, _ = upsert.upsert_latest(spark, new_run_dir(spark, "current_photo_labels"),
                                  named, "image_name", "labeled_at")
    return out.select("image_name", "image_path", "image_defect", "labeled_at")


# ---------------------------------------------------------------- scoring


def build_room_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct photos and current notes per property and room, written as the inventory table."""
    s = _scores(spark, tables_dir)
    path = f"{new_run_dir(spark, 'room_inventory')}/room_inventory"
    s.inventory.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def room_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (property, room, defect) across current photo and note labels."""
    return _scores(spark, tables_dir).defects


def raw_room_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of matched severity weights per property and room."""
    return _scores(spark, tables_dir).raw


def room_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch scoring run; returns the stored room score table."""
    s = scoring_job.write_scores(spark, _scores(spark, tables_dir), new_run_dir(spark, "scores"))
    return s.room_scores


def property_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch scoring run; returns the stored property score table."""
    s = scoring_job.write_scores(spark, _scores(spark, tables_dir), new_run_dir(spark, "scores"))
    return s.property_scores


FROZEN_INVENTORY_CUTOFF = "2026-01-01 00:00:00"


def room_risk_frozen_inventory(spark: SparkSession, tables_dir: str,
                               cutoff: str = FROZEN_INVENTORY_CUTOFF) -> DataFrame:
    """Room scores over all labels, divided by an inventory frozen at ``cutoff``."""
    t = _tables(spark, tables_dir)
    images = current_ops.as_of(t.image_raw, "uploaded_at", cutoff)
    notes, _ = current_ops.current_notes(current_ops.as_of(t.inspection_logs, "uploaded_at", cutoff))
    frozen = scoring.room_inventory(images, notes)
    return scoring_job.compute_scores(t, inventory=frozen).room_scores


# ---------------------------------------------------------------- history

AS_OF_MOMENT = "2026-01-01 00:00:00"
CHANGES_FROM = "2025-10-01 00:00:00"
CHANGES_TO = "2026-04-01 00:00:00"


def risk_as_of(spark: SparkSession, tables_dir: str, moment: str = AS_OF_MOMENT) -> DataFrame:
    """Property scores as they stood at ``moment``, from rows landed and labelled by then."""
    return _scores(spark, tables_dir, cutoff=moment).property_scores


def risk_band_changes(spark: SparkSession, tables_dir: str, before: str = CHANGES_FROM,
                      after: str = CHANGES_TO) -> DataFrame:
    """Properties whose total or band differs between two moments, with both states."""
    t = _tables(spark, tables_dir)
    a = scoring_job.compute_scores(t, cutoff=before).property_scores
    b = scoring_job.compute_scores(t, cutoff=after).property_scores
    return history.band_changes(a, b)


# ---------------------------------------------------------------- risk reports


def owner_portfolio_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner or developer: properties, scored properties, band counts, mean total."""
    t = _tables(spark, tables_dir)
    s = scoring_job.compute_scores(t)
    return risk.owner_portfolio_risk(t.property_register, s.property_scores)


def defect_prevalence_by_room(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Property rooms and properties showing each known defect, per stored room name."""
    t = _tables(spark, tables_dir)
    return risk.defect_prevalence_by_room(scoring_job.compute_scores(t).defects, t.defect_weights)


def defect_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Property rooms showing each pair of different known defects together."""
    t = _tables(spark, tables_dir)
    return risk.defect_cooccurrence(scoring_job.compute_scores(t).defects, t.defect_weights)


def _findings(t: InspectionTables, s: scoring_job.ScoreSet) -> DataFrame:
    return views.finding_view(s.images, s.photo_labels, s.notes, s.note_labels, t.defect_weights)


def note_image_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per property room seen by both sources: each source's weighted defects and their overlap."""
    t = _tables(spark, tables_dir)
    return risk.note_image_agreement(_findings(t, scoring_job.compute_scores(t)))


def sentiment_by_property(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled current notes per property, counted by sentiment."""
    s = _scores(spark, tables_dir)
    return risk.sentiment_by_property(s.notes, s.note_labels)


def sentiment_risk_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation between a property's share of negative notes and its total score."""
    s = _scores(spark, tables_dir)
    return risk.sentiment_risk_correlation(risk.sentiment_by_property(s.notes, s.note_labels),
                                           s.property_scores)


def monthly_inspection_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current notes and inspected rooms per property and month of inspection."""
    return risk.monthly_inspection_activity(_scores(spark, tables_dir).notes)


def room_score_explanation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each room score with its weighted defects and the sources that reported them."""
    t = _tables(spark, tables_dir)
    s = scoring_job.compute_scores(t)
    return risk.room_score_explanation(s.room_scores, s.defects, _findings(t, s), t.defect_weights)


def top_riskiest_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 highest property totals, ranked."""
    return risk.top_riskiest_properties(_scores(spark, tables_dir).property_scores)


def worst_room_per_property(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scored property's highest-scoring room or rooms."""
    return risk.worst_room_per_property(_scores(spark, tables_dir).room_scores)


def high_structural_risk_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-band properties with at least one crack finding."""
    s = _scores(spark, tables_dir)
    return risk.high_structural_risk_properties(s.property_scores, s.defects)


def unscored_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known properties without a score, with the reason."""
    t = _tables(spark, tables_dir)
    s = scoring_job.compute_scores(t)
    return risk.unscored_properties(t.property_register, t.image_raw, s.notes, s.defects, s.property_scores)


def properties_by_risk_band(spark: SparkSession, tables_dir: str,
                            bands: tuple = ("High", "Medium")) -> DataFrame:
    """Properties in the given bands with total, address and owner."""
    t = _tables(spark, tables_dir)
    return lookups.properties_by_risk_band(scoring_job.compute_scores(t).property_scores,
                                           t.property_register, bands)


# ---------------------------------------------------------------- approximate and sampled


def approx_room_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The room inventory with sketched distinct counts."""
    s = _scores(spark, tables_dir)
    return approx.approx_room_inventory(s.images, s.notes)


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of property totals."""
    return approx.approx_score_quantiles(_scores(spark, tables_dir).property_scores)


def landing_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 95th percentile note landing delay per landing month."""
    return approx.landing_delay_percentiles(_tables(spark, tables_dir).inspection_logs)


AUDIT_FRACTION = 0.01
AUDIT_SEED = 20260101


def sampled_audit_properties(spark: SparkSession, tables_dir: str, fraction: float = AUDIT_FRACTION,
                             seed: int = AUDIT_SEED) -> DataFrame:
    """A seeded sample of ceil(fraction * n) scored properties per risk band."""
    scores = _scores(spark, tables_dir).property_scores
    return sampling.stratified_sample(scores, "risk_category", "property_id", fraction, seed)


def linked_property_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Properties connected through shared photo names, grouped into components."""
    return graph.linked_property_groups(_tables(spark, tables_dir).image_raw)


def near_duplicate_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notes that are near copies of a note written for another property."""
    return near_duplicates.near_duplicate_notes(_scores(spark, tables_dir).notes)


# ---------------------------------------------------------------- data quality


def data_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row, NULL, empty-string and distinct-value counts of every column of the seven tables."""
    t = _tables(spark, tables_dir)
    return quality.data_quality_summary({name: getattr(t, name) for name in TABLE_SCHEMAS})


def register_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Property ids registered more than once."""
    return quality.register_conflicts(_tables(spark, tables_dir).property_register)


def corrected_notes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notes landed in more than one version."""
    return quality.corrected_notes_report(_tables(spark, tables_dir).inspection_logs)


def late_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notes landed more than 48 hours after they were written."""
    return quality.late_notes(_tables(spark, tables_dir).inspection_logs)


def daily_landing_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows landed per day and source, with late notes."""
    t = _tables(spark, tables_dir)
    return quality.daily_landing_volume(t.inspection_logs, t.image_raw)


def room_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-standard stored room names per source."""
    s = _scores(spark, tables_dir)
    return quality.room_name_variants(s.notes, s.images)


def label_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notes and photos relabelled with different label sets."""
    t = _tables(spark, tables_dir)
    return quality.label_churn(t.inspection_logs_issues, t.image_issues)


def orphan_label_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label rows whose note or photo record does not exist."""
    t = _tables(spark, tables_dir)
    return quality.orphan_label_rows(t.inspection_logs, t.inspection_logs_issues, t.image_raw, t.image_issues)


def unknown_defect_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored labels that match no severity weight."""
    t = _tables(spark, tables_dir)
    return quality.unknown_defect_labels(t.inspection_logs_issues, t.image_issues, t.defect_weights)


def unlabelled_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed notes and photos without a label row yet."""
    s = _scores(spark, tables_dir)
    return quality.unlabelled_backlog(s.notes, s.note_labels, s.images, s.photo_labels)


def stale_room_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rooms whose photos or notes changed after their last label, to be labelled and scored again."""
    t = _tables(spark, tables_dir)
    return stale_rooms.stale_room_scores(t.image_raw, t.image_issues, t.inspection_logs, t.inspection_logs_issues)


def reconcile_property_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store notes and photos under registered property ids; report each miswritten id and its effect."""
    return property_upkeep.reconcile_property_ids(
        spark, _tables(spark, tables_dir), new_run_dir(spark, "reconciled_ids"))


def shared_image_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photo names recorded under more than one property."""
    return quality.shared_image_names(_tables(spark, tables_dir).image_raw)


def missing_photo_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photo names without a file in the store."""
    t = _tables(spark, tables_dir)
    return quality.missing_photo_files(t.image_raw, t.stage_files)


def unreferenced_store_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored files that no photo record names."""
    t = _tables(spark, tables_dir)
    return quality.unreferenced_store_files(t.image_raw, t.stage_files)


def list_photo_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored file with its size and time."""
    return quality.list_photo_store(_tables(spark, tables_dir).stage_files)


def photo_file_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored file classified by its bytes."""
    return quality.photo_file_integrity(_tables(spark, tables_dir).stage_files)


def duplicate_photo_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored files whose bytes equal another file's."""
    return quality.duplicate_photo_content(_tables(spark, tables_dir).stage_files)


def photo_exposure_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, brightness and contrast of photos from phones and cameras; NULL where a photo can't be read."""
    apply_job_conf(spark)
    return exposure.photo_exposure(spark.read.parquet(table_path(tables_dir, "camera_photos")))


def discover_unlisted_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recurring problems in notes that no defect label covers."""
    t = _tables(spark, tables_dir)
    s = scoring_job.compute_scores(t)
    return unlisted.unlisted_defects(s.notes, s.note_labels, t.defect_weights)


# ---------------------------------------------------------------- views and evidence


def finding_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finding-grain view, registered for SQL."""
    return _register_views(spark, tables_dir)[2]


def room_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Room-grain view, registered for SQL."""
    return _register_views(spark, tables_dir)[1]


def property_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Property-grain view, registered for SQL."""
    return _register_views(spark, tables_dir)[0]


def _register_views(spark: SparkSession, tables_dir: str):
    t = _tables(spark, tables_dir)
    s = scoring_job.compute_scores(t)
    prop = views.property_view(t.property_register, s.images, s.notes, s.room_scores, s.property_scores)
    room = views.room_view(s.inventory, s.room_scores)
    find = _findings(t, s)
    views.register_views(prop, room, find)
    return prop, room, find


# A question an analyst asks often: properties at or above a score, worst first.
SAMPLE_QUESTION_SQL = f"""
SELECT p.property_id, p.total_score, p.risk_band, p.scored_rooms, p.notes, p.photos,
       count(f.defect) AS weighted_findings
FROM {views.PROPERTY_VIEW} p
LEFT JOIN {views.FINDING_VIEW} f ON f.property_id = p.property_id AND f.severity > 0
WHERE p.total_score >= :min_score
GROUP BY p.property_id, p.total_score, p.risk_band, p.scored_rooms, p.notes, p.photos
"""


def ad_hoc_sql_questions(spark: SparkSession, tables_dir: str, statement: str = SAMPLE_QUESTION_SQL,
                         args: dict | None = None) -> DataFrame:
    """Register the views and run a statement with bound parameters over them."""
    _register_views(spark, tables_dir)
    return views.run_sql(spark, statement, args if args is not None else {"min_score": 10})


def evidence_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photo evidence (caption, file found) for the photo records."""
    t = _tables(spark, tables_dir)
    rows = t.image_raw.select("image_path", "property_id", "room_name", "image_name")
    return evidence.evidence_manifest(rows, t.stage_files)


def group_summary_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One capped summary prompt per property from its findings."""
    t = _tables(spark, tables_dir)
    return evidence.summary_prompts(_findings(t, scoring_job.compute_scores(t)))


def group_summaries(spark: SparkSession, tables_dir: str, model=None) -> DataFrame:
    """Each property's prompt completed by a text model (default: the extractive stand-in)."""
    prompts = group_summary_prompts(spark, tables_dir)
    return evidence.complete_prompts(prompts, model or evidence.extractive_summary)


# ---------------------------------------------------------------- models and enrichment


NOTE_ROOM_MODEL = "note_room"
NOTE_DEFECT_MODEL = "note_defects"
NOTE_SENTIMENT_MODEL = "note_sentiment"
PHOTO_ROOM_MODEL = "photo_room"
PHOTO_DEFECT_MODEL = "photo_defects"


def _save(spark: SparkSession, model, name: str, models_dir: str | None) -> None:
    root = models_dir or new_run_dir(spark, "models")
    model.write().overwrite().save(f"{root}/{name}")


def _model(spark: SparkSession, models_dir: str | None, name: str, train):
    """A saved model from ``models_dir`` when there is one, else a freshly trained one."""
    if models_dir and fs.exists(spark, f"{models_dir}/{name}"):
        return PipelineModel.load(f"{models_dir}/{name}")
    return train().model


def train_note_defect_model(spark: SparkSession, tables_dir: str, models_dir: str | None = None) -> DataFrame:
    """Fit and save the note defect model; held-out quality per label."""
    s = _scores(spark, tables_dir)
    tr = enrichment.train_note_defect_model(s.notes, s.note_labels)
    _save(spark, tr.model, NOTE_DEFECT_MODEL, models_dir)
    if models_dir:
        _save(spark, enrichment.train_note_sentiment_model(s.notes, s.note_labels).model,
              NOTE_SENTIMENT_MODEL, models_dir)
    return tr.report.select("label", "support", "precision", "recall", "f1")


def train_note_room_model(spark: SparkSession, tables_dir: str, models_dir: str | None = None) -> DataFrame:
    """Fit and save the note room model; held-out quality per room."""
    tr = enrichment.train_note_room_model(_scores(spark, tables_dir).notes)
    _save(spark, tr.model, NOTE_ROOM_MODEL, models_dir)
    return tr.report.select(F.col("cls").alias("room"), "support", "precision", "recall")


def train_image_defect_model(spark: SparkSession, tables_dir: str, models_dir: str | None = None) -> DataFrame:
    """Fit and save the photo defect model; held-out quality per label."""
    t = _tables(spark, tables_dir)
    s = scoring_job.compute_scores(t)
    tr = enrichment.train_image_defect_model(t.image_raw, s.photo_labels, t.stage_files)
    _save(spark, tr.model, PHOTO_DEFECT_MODEL, models_dir)
    return tr.report.select("label", "support", "precision", "recall", "f1")


def train_image_room_model(spark: SparkSession, tables_dir: str, models_dir: str | None = None) -> DataFrame:
    """Fit and save the photo room model; held-out quality per room."""
    t = _tables(spark, tables_dir)
    tr = enrichment.train_image_room_model(t.image_raw, t.stage_files)
    _save(spark, tr.model, PHOTO_ROOM_MODEL, models_dir)
    return tr.report.select(F.col("cls").alias("room"), "support", "precision", "recall")


def backfill_note_rooms(spark: SparkSession, tables_dir: str, models_dir: str | None = None) -> DataFrame:
    """Fill blank rooms of the current notes with the text room model; write the notes table."""
    s = _scores(spark, tables_dir)
    notes = s.notes.checkpoint()
    model = _model(spark, models_dir, NOTE_ROOM_MODEL, lambda: enrichment.train_note_room_model(notes))
    path = f"{new_run_dir(spark, 'notes_filled')}/notes"
    enrichment.fill_note_rooms(notes, model).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("inspection_id", "property_id", "room_name", "inspector_notes")


def backfill_note_issues(spark: SparkSession, tables_dir: str, models_dir: str | None = None) -> DataFrame:
    """Label every current note with defects and sentiment; upsert into the note label table."""
    s = _scores(spark, tables_dir)
    defects, sentiment = _note_models(spark, s, models_dir)
    issues = enrichment.label_notes(s.notes, defects, sentiment).withColumn("labeled_at", F.current_timestamp())
    out, _ = upsert.upsert_latest(spark, new_run_dir(spark, "note_labels"), issues, "inspection_id", "labeled_at")
    return out.select("inspection_id", "inspector_notes", "note_sentiment", "note_defect")


def resolve_image_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set photo paths from the store listing; write the photo table."""
    t = _tables(spark, tables_dir)
    path = f"{new_run_dir(spark, 'photos_resolved')}/photos"
    enrichment.resolve_image_paths(t.image_raw, t.stage_files).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def assign_image_rooms(spark: SparkSession, tables_dir: str, models_dir: str | None = None) -> DataFrame:
    """Overwrite the room of every photo with a stored file by the image room model; write the photo table."""
    t = _tables(spark, tables_dir)
    pixels = enrichment.named_file_pixels(t.image_raw, t.stage_files).checkpoint()
    model = _model(spark, models_dir, PHOTO_ROOM_MODEL,
                   lambda: enrichment.train_image_room_model(t.image_raw, pixels))
    path = f"{new_run_dir(spark, 'photos_rooms')}/photos"
    enrichment.assign_image_rooms(t.image_raw, pixels, model).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def backfill_image_issues(spark: SparkSession, tables_dir: str, models_dir: str | None = None) -> DataFrame:
    """Label every photo record with a path from its file; upsert into the photo label table by name."""
    t = _tables(spark, tables_dir)
    s = scoring_job.compute_scores(t)
    # a model fitted here also learns from photos without a path
    wanted = t.image_raw.filter(F.col("image_path").isNotNull()) if models_dir else t.image_raw
    pixels = enrichment.named_file_pixels(wanted, t.stage_files).checkpoint()
    model = _model(spark, models_dir, PHOTO_DEFECT_MODEL, lambda: enrichment.train_image_defect_model(
        t.image_raw, s.photo_labels, t.stage_files if models_dir else pixels))
    issues = enrichment.label_images(t.image_raw, pixels, model)
    # Records of one photo may differ in their path, which would make them a conflict; the greatest path stands.
    named = issues.filter(F.col("image_name").isNotNull()).groupBy("image_name").agg(
        F.max(F.struct("image_path", "image_defect")).alias("r")).select("r.image_path", "image_name", "r.image_defect")
    stamped = named.withColumn("labeled_at", F.current_timestamp())
    upsert.upsert_latest(spark, new_run_dir(spark, "photo_labels"), stamped, "image_name", "labeled_at")
    return issues


def batch_end_to_end_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch run into a fresh folder; returns the stored property scores."""
    t = _tables(spark, tables_dir)
    return batch_pipeline.run_batch(spark, t, new_run_dir(spark, "batch")).scores.property_scores


# ---------------------------------------------------------------- landing and streaming
#
# Each streaming job below reads the stored tables' files as landing streams,
# drains them with an ``availableNow`` trigger and returns the resulting table.
# A long-running deployment calls the same ``start_*`` functions with
# ``trigger=streaming.landing.HOURLY`` and keeps the query running.


def land_inspection_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the note files into a fresh append-only notes table (invalid rows quarantined)."""
    out = new_run_dir(spark, "landing")
    landing.land_notes(spark, tables_dir, out).awaitTermination()
    return landing.read_landed(spark, f"{out}/inspection_logs", INSPECTION_LOGS)


def land_image_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the photo-record files into a fresh append-only photo table (invalid rows quarantined)."""
    out = new_run_dir(spark, "landing")
    landing.land_photos(spark, tables_dir, out).awaitTermination()
    return landing.read_landed(spark, f"{out}/image_raw", IMAGE_RAW)


def stream_land_notes(spark: SparkSession, tables_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The note landing stream, drained one file per micro-batch."""
    out = new_run_dir(spark, "stream_landing")
    landing.land_notes(spark, tables_dir, out, max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return landing.read_landed(spark, f"{out}/inspection_logs", INSPECTION_LOGS)


def stream_land_photos(spark: SparkSession, tables_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The photo-record landing stream, drained one file per micro-batch."""
    out = new_run_dir(spark, "stream_landing")
    landing.land_photos(spark, tables_dir, out, max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return landing.read_landed(spark, f"{out}/image_raw", IMAGE_RAW)


def stream_room_risk_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the four record and label streams through the incremental refresh; current room scores."""
    t = _tables(spark, tables_dir)
    out = new_run_dir(spark, "refresh")
    refresh.start_refresh(spark, tables_dir, out, t.defect_weights).awaitTermination()
    return refresh.current_room_scores(spark, refresh.ScoreTables(out))


def stream_property_risk_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the four streams through the incremental refresh; current property scores."""
    t = _tables(spark, tables_dir)
    out = new_run_dir(spark, "refresh")
    refresh.start_refresh(spark, tables_dir, out, t.defect_weights).awaitTermination()
    return refresh.current_property_scores(spark, refresh.ScoreTables(out))


def _note_models(spark: SparkSession, s: scoring_job.ScoreSet, models_dir: str | None = None):
    """The note defect and sentiment models: saved ones when given, else fitted on the stored labels."""
    notes, labels = s.notes.checkpoint(), s.note_labels.checkpoint()
    return (_model(spark, models_dir, NOTE_DEFECT_MODEL,
                   lambda: enrichment.train_note_defect_model(notes, labels)),
            _model(spark, models_dir, NOTE_SENTIMENT_MODEL,
                   lambda: enrichment.train_note_sentiment_model(notes, labels)))


def stream_note_issues(spark: SparkSession, tables_dir: str, models_dir: str | None = None) -> DataFrame:
    """Label landed notes as a stream and upsert by inspection_id; the current note label table."""
    s = _scores(spark, tables_dir)
    defects, sentiment = _note_models(spark, s, models_dir)
    out = new_run_dir(spark, "note_labelling")
    labelling.start_note_labelling(spark, tables_dir, out, defects, sentiment).awaitTermination()
    return labelling.current_note_labels(spark, f"{out}/note_labels").select(
        "inspection_id", "inspector_notes", "note_sentiment", "note_defect")


def stream_image_issues(spark: SparkSession, tables_dir: str, models_dir: str | None = None) -> DataFrame:
    """Label landed photo records from their files as a stream and upsert by name; the photo label table."""
    t = _tables(spark, tables_dir)
    s = scoring_job.compute_scores(t)
    photos = t.stage_files if models_dir else enrichment.named_file_pixels(t.image_raw, t.stage_files).checkpoint()
    model = _model(spark, models_dir, PHOTO_DEFECT_MODEL,
                   lambda: enrichment.train_image_defect_model(t.image_raw, s.photo_labels, photos))
    out = new_run_dir(spark, "photo_labelling")
    labelling.start_photo_labelling(spark, tables_dir, out, photos, model).awaitTermination()
    return labelling.current_photo_labels(spark, f"{out}/photo_labels").select(
        "image_name", "image_path", "image_defect")


def stream_end_to_end_scores(spark: SparkSession, tables_dir: str, models_dir: str | None = None) -> DataFrame:
    """One stream from landed notes and photos through labelling to current property scores."""
    t = _tables(spark, tables_dir)
    s = scoring_job.compute_scores(t)
    defects, sentiment = _note_models(spark, s, models_dir)
    photos = t.stage_files if models_dir else enrichment.named_file_pixels(t.image_raw, t.stage_files).checkpoint()
    models = pipeline_stream.Models(
        note_room=_model(spark, models_dir, NOTE_ROOM_MODEL, lambda: enrichment.train_note_room_model(s.notes)),
        note_defects=defects, note_sentiment=sentiment,
        photo_room=_model(spark, models_dir, PHOTO_ROOM_MODEL,
                          lambda: enrichment.train_image_room_model(t.image_raw, photos)),
        photo_defects=_model(spark, models_dir, PHOTO_DEFECT_MODEL,
                             lambda: enrichment.train_image_defect_model(t.image_raw, s.photo_labels, photos)))
    out = new_run_dir(spark, "pipeline_stream")
    pipeline_stream.start_pipeline(spark, tables_dir, out, t.stage_files, t.defect_weights, models).awaitTermination()
    return pipeline_stream.current_property_scores(spark, out)


def stream_property_activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-property counts of landed notes and photos, drained from the landing streams."""
    apply_job_conf(spark)
    out = new_run_dir(spark, "activity")
    activity.start_activity_counts(spark, tables_dir, out).awaitTermination()
    return activity.current_counts(spark, out)


def high_risk_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert once per property at the first moment it became High, drained from the landing streams."""
    t = _tables(spark, tables_dir)
    out = new_run_dir(spark, "alerts")
    stream_alerts.start_alerts(spark, tables_dir, out, t.defect_weights).awaitTermination()
    return stream_alerts.emitted_alerts(spark, out)


def property_risk_history(spark: SparkSession, tables_dir: str, history_dir: str | None = None) -> DataFrame:
    """Every property's score and risk band over time; a lasting ``history_dir`` is extended by what has landed since."""
    t = _tables(spark, tables_dir)
    out = history_dir or new_run_dir(spark, "risk_history")
    stream_history.start_history(spark, tables_dir, out, t.defect_weights).awaitTermination()
    return stream_history.risk_history(spark, out)


def defect_first_reported(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each known defect of a property room was first reported, and by which source."""
    t = _tables(spark, tables_dir)
    s = scoring_job.compute_scores(t)
    return risk.defect_first_reported(s.images, s.photo_labels, s.notes, s.note_labels, t.inspection_logs,
                                      t.defect_weights)


def defect_findings_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing month and known defect: rooms, properties and records reporting it."""
    t = _tables(spark, tables_dir)
    s = scoring_job.compute_scores(t)
    return risk.defect_findings_by_month(s.images, s.photo_labels, s.notes, s.note_labels, t.defect_weights)


def owner_defect_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner and known defect: the owner's scored rooms showing it, and the share."""
    t = _tables(spark, tables_dir)
    s = scoring_job.compute_scores(t)
    return risk.owner_defect_profile(t.property_register, s.room_scores, s.defects, t.defect_weights)
