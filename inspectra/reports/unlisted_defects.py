"""Find recurring problems that inspectors describe but no defect label covers, such as damp or rust.

A note that complains (its sentiment is negative or mixed) although its labels name no listed defect has a complaint
that the labels leave unexplained. Phrases that, among notes without a listed defect, occur far more often in
complaints than in others point to a missing label. Remarks found in all kinds of notes don't, nor do phrases that
mostly come with a listed defect: there a label was merely forgotten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectra.functions.columns import small_dimension

#: A phrase has up to this many words and stands in so many unexplained complaints, about so many properties, at least.
PHRASE_WORDS, LEAST_NOTES, LEAST_PROPERTIES = 3, 5, 3
#: Among a phrase's notes without a listed defect, the least share of complaints, and how many standard errors this
#: must lie above the share in all such notes.
LEAST_SHARE, LEAST_SURPRISE = 0.5, 5.0
#: Phrases that come with a listed defect this many times as often as notes in general belong to that defect.
MOST_LISTED = 1.1
#: A phrase is left out if a longer one covers this share of its notes.
COVERED = 0.9


def phrases(text: Column) -> Column:
    """The distinct phrases of a note, lower-cased; none runs over a punctuation mark."""
    parts = F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}\s'-]+")
    words = F.transform(parts, lambda part: F.filter(F.split(part, r"\s+"), lambda w: w != ""))

    def runs(part: Column) -> Column:
        sizes = F.array(*(F.lit(n) for n in range(1, PHRASE_WORDS + 1)))
        return F.flatten(F.transform(sizes, lambda n: F.when(F.size(part) >= n, F.transform(
            F.sequence(F.lit(1), F.size(part) - n + 1), lambda i: F.array_join(F.slice(part, i, n), " "))).otherwise(
                F.array().cast("array<string>"))))

    return F.array_distinct(F.flatten(F.transform(words, runs)))


def _judged(notes: DataFrame, note_labels: DataFrame, weights: DataFrame) -> DataFrame:
    """Labelled notes with text, and whether each has a complaint that its labels don't explain."""
    listed, _ = small_dimension(weights.filter(F.lower("defect") != "no damage").select(F.lower("defect").alias("label")))
    labels = note_labels.filter("note_sentiment IS NOT NULL").select("inspection_id", "note_sentiment", F.explode_outer(
        "note_defect.labels").alias("label")).withColumn("label", F.lower(F.trim("label")))
    labels = labels.join(listed.withColumn("listed", F.lit(1)), "label", "left").groupBy("inspection_id").agg(
        F.first("note_sentiment").alias("sentiment"), F.max("listed").alias("listed"))
    unlisted = F.col("listed").isNull()
    complains = F.col("sentiment").isin("negative", "mixed")
    return (notes.filter("trim(inspector_notes) != ''").join(labels, "inspection_id")
            .select("inspection_id", "property_id", "inspector_notes", unlisted.cast("int").alias("unlisted"),
                    (unlisted & complains).cast("int").alias("open")))


def unlisted_defects(notes: DataFrame, note_labels: DataFrame, weights: DataFrame) -> DataFrame:
    """One row per phrase that names a problem without a label of its own, from current notes and their labels.

    ``notes`` counts the notes with the phrase, ``unexplained`` those of them whose labels don't account for their
    complaint, ``surprise`` the standard errors above what chance would give; ``example`` is one of the notes.
    """
    judged = _judged(notes, note_labels, weights).checkpoint()
    total, unlisted, complaints = judged.agg(F.count("*"), F.sum("unlisted"), F.sum("open")).first()
    share, listed = (complaints or 0) / (unlisted or 1), 1 - (unlisted or 0) / (total or 1)
    found = judged.select("unlisted", "open", F.explode(phrases(F.col("inspector_notes"))).alias("phrase"))
    found = found.groupBy("phrase").agg(F.count("*").alias("notes"), F.sum("unlisted").alias("unlisted"),
                                        F.sum("open").alias("unexplained"))
    error = F.sqrt(F.greatest(F.col("unlisted"), F.lit(1)) * max(share * (1 - share), 1e-9))
    found = found.withColumn("surprise", F.round((F.col("unexplained") - F.col("unlisted") * share) / error, 2)).filter(
        (F.col("unexplained") >= LEAST_NOTES) & (F.col("unexplained") >= LEAST_SHARE * F.col("unlisted"))
        & (F.col("surprise") >= LEAST_SURPRISE)
        & (F.col("notes") - F.col("unlisted") <= MOST_LISTED * listed * F.col("notes"))).drop("unlisted").checkpoint()
    words = F.split("phrase", " ")
    shorter = F.array(F.array_join(F.slice(words, F.lit(1), F.size(words) - 1), " "),
                      F.array_join(F.slice(words, F.lit(2), F.size(words)), " "))
    covered = found.filter(F.size(words) > 1).select(F.explode(shorter).alias("phrase"), F.col("notes").alias("longer"))
    covered = covered.groupBy("phrase").agg(F.max("longer").alias("longer"))
    kept = found.join(covered, "phrase", "left").filter(
        F.col("longer").isNull() | (F.col("longer") < COVERED * F.col("notes"))).drop("longer")
    kept, _ = small_dimension(kept)
    where = judged.select("property_id", "inspector_notes", "open", F.explode(phrases(F.col("inspector_notes"))).alias(
        "phrase")).join(kept, "phrase").groupBy("phrase").agg(
        F.approx_count_distinct("property_id").alias("properties"),
        F.min(F.struct(1 - F.col("open"), F.length("inspector_notes"), "inspector_notes")).alias("short"))
    rows = kept.join(where.filter(F.col("properties") >= LEAST_PROPERTIES), "phrase").withColumn(
        "example", F.col("short.inspector_notes"))
    # Phrases cut from the same sentence stand in the same notes; the first one speaks for them.
    begins = F.struct(F.instr(F.lower("example"), F.col("phrase")), -F.length("phrase"))
    return rows.groupBy("notes", "unexplained", "properties", "surprise", "example").agg(
        F.min_by("phrase", begins).alias("phrase")).select(
        "phrase", "notes", "unexplained", "properties", "surprise", "example")
