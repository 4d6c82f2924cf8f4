"""Operators without a SQL statement, checked by brute force, exact bounds or round trips."""

from __future__ import annotations

import math
import random
import struct
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from inspectra import jobs
from inspectra.functions.columns import photo_file_kind
from inspectra.operators import approx, current, graph, near_duplicates, sampling, scoring
from inspectra.plans import scoring_job
from inspectra.serving import evidence
from inspectra.sources.tables import InspectionTables


def _png(width, height, rgb_rows, filter_type=0):
    raw = b"".join(bytes([filter_type]) + bytes(row) for row in rgb_rows)

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    head = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", head) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


def test_photo_kinds(spark):
    # File bytes made up for the test: a complete PNG, a truncated one, a JPEG header, empty, a PDF header.
    good = _png(8, 8, [[0] * 24] * 8)
    files = spark.createDataFrame([("a", good), ("b", good[:40]), ("c", b"\xff\xd8\xff\x00"), ("d", b""),
                                   ("e", b"%PDF")], "p string, content binary")
    got = dict(files.select("p", photo_file_kind(F.col("content")).alias("k")).collect())
    assert got == {"a": "png", "b": "truncated_png", "c": "jpeg", "d": "empty", "e": "other"}


def _brute_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = {}
    for p, n in pairs:
        find(p)
        if n in by_name:
            parent[find(p)] = find(by_name[n])
        else:
            by_name[n] = p
    groups = {}
    for p in parent:
        groups.setdefault(find(p), []).append(p)
    return {p: (min(g), len(g)) for g in groups.values() if len(g) > 1 for p in g}


def test_linked_property_groups_match_union_find(spark, data_dir_for):
    root = data_dir_for("odd")
    pairs = duckdb.sql(f"""SELECT DISTINCT property_id, image_name FROM '{root}/image_raw.parquet'
        WHERE property_id IS NOT NULL AND image_name IS NOT NULL AND image_name <> ''""").fetchall()
    want = _brute_components(pairs)
    got = {r.property_id: (r.group_id, r.group_size) for r in jobs.linked_property_groups(spark, root).collect()}
    assert got == want and got


def test_components_follow_long_chains(spark):
    pairs = spark.createDataFrame([(f"p{i:02d}", f"n{i}") for i in range(12)] +
                                  [(f"p{i + 1:02d}", f"n{i}") for i in range(12)], "property_id string, image_name string")
    labels = graph.component_labels(pairs, "property_id", "image_name")
    assert {r.component for r in labels.collect()} == {"p00"}


def test_near_duplicates_match_brute_force(spark, data_dir_for):
    root = data_dir_for("sf0.01")
    notes, _ = current.current_notes(InspectionTables.load(spark, root).inspection_logs)
    got = {r.inspection_id: r.partner_id for r in near_duplicates.near_duplicate_notes(notes).collect()}
    rows = notes.filter("property_id IS NOT NULL AND inspector_notes IS NOT NULL").select(
        "inspection_id", "property_id", "inspector_notes").collect()
    docs = []
    for r in rows:
        w = r.inspector_notes.lower().split()
        if len(w) >= 12:
            docs.append((r.inspection_id, r.property_id, {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}))
    want = {}
    for a, pa, sa in docs:
        partners = [b for b, pb, sb in docs if pb != pa and len(sa & sb) / len(sa | sb) >= 0.9]
        if partners:
            want[a] = min(partners)
    shingles = {a: s for a, _, s in docs}
    assert len(set(got) & set(want)) >= 0.95 * len(want)
    for a, b in got.items():
        assert len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]) >= 0.8


def test_near_copies_share_a_bucket_and_looser_ones_seldom():
    rng = np.random.default_rng(2)
    near, loose = 0, 0
    for size in range(10, 210):
        base = rng.integers(-2 ** 63, 2 ** 63, size + size // 3)
        change = size // 20  # the second set has as many other shingles; the third has a third more
        sets = [base[:size], np.append(base[change:size], base[-change:]) if change else base[:size + 1], base]
        a, b, c = (set(k.tolist()) for k in near_duplicates.bucket_keys(pa.array(sets, pa.list_(pa.int64())), 0.9))
        near += bool(a & b)
        loose += size < 40 and bool(a & c)
    assert near == 200 and loose < 5


@pytest.mark.parametrize("pairs, crowd", [(30, 50), (5, 400)])
def test_near_duplicates_are_found_in_crowded_buckets(spark, monkeypatch, pairs, crowd):
    # The notes are made-up words: each pair of near copies lies among looser copies with smaller ids.
    monkeypatch.setattr(near_duplicates, "PART_SHINGLES", 400)
    rng = random.Random(4)
    rows, copies = [], {}
    for pair in range(pairs):
        base = [f"w{rng.randrange(10**6)}" for _ in range(60)]
        for k in range(crowd + 2):
            words = list(base)
            for at in rng.sample(range(3, 57, 6), 3) if k < crowd else [59]:
                words[at] = f"x{rng.randrange(10**6)}"
            rows.append((pair * 1000 + k, f"P{pair}-{k}", " ".join(words)))
        copies |= {pair * 1000 + crowd: pair * 1000 + crowd + 1, pair * 1000 + crowd + 1: pair * 1000 + crowd}
    notes = spark.createDataFrame(rows, "inspection_id long, property_id string, inspector_notes string")
    got = {r.inspection_id: r.partner_id for r in near_duplicates.near_duplicate_notes(notes).collect()}
    assert set(got.items()) <= set(copies.items())
    assert len(got) >= 0.95 * len(copies)


def test_stratified_sample_is_exact_seeded_and_whole_rows(spark):
    df = spark.range(0, 30011).select(F.col("id").cast("string").alias("k"),
                                       (F.col("id") % 3).cast("string").alias("band"))
    a = sampling.stratified_sample(df, "band", "k", 0.01, 5)
    b = sampling.stratified_sample(df, "band", "k", 0.01, 5)
    counts = {r.band: r["count"] for r in a.groupBy("band").count().collect()}
    sizes = {r.band: r["count"] for r in df.groupBy("band").count().collect()}
    assert counts == {band: math.ceil(n / 100) for band, n in sizes.items()}
    assert sorted(r.k for r in a.collect()) == sorted(r.k for r in b.collect())
    c = sampling.stratified_sample(df, "band", "k", 0.01, 6)
    assert sorted(r.k for r in a.collect()) != sorted(r.k for r in c.collect())


def test_approximate_inventory_within_bounds(spark, data_dir_for):
    root = data_dir_for("sf0.01")
    s = scoring_job.compute_scores(InspectionTables.load(spark, root))
    exact = {(r.property_id, r.room_name, r.image_based_count is None): r for r in s.inventory.collect()}
    approx_rows = approx.approx_room_inventory(s.images, s.notes).collect()
    assert len(approx_rows) == len(exact)
    within_two, counted = 0, 0
    for r in approx_rows:
        e = exact[(r.property_id, r.room_name, r.image_based_count is None)]
        for col in ("image_based_count", "inspection_based_count"):
            if e[col] is None:
                assert r[col] is None
            else:
                assert abs(r[col] - e[col]) <= math.ceil(0.05 * e[col])
                counted += 1
                within_two += abs(r[col] - e[col]) <= math.ceil(0.02 * e[col])
    assert within_two >= 0.99 * counted


def test_approximate_inventory_counts_large_rooms_and_empty_names(spark):
    """Made-up rooms: one of 200,000 photos, one with an empty and one with no photo name."""
    images = spark.range(200_000).selectExpr("'P' AS property_id", "'Hall' AS room_name", "concat('photo ', id) AS image_name")
    images = images.unionByName(spark.createDataFrame(
        [("P", "Attic", ""), ("P", "Cellar", None)], "property_id string, room_name string, image_name string"))
    notes = spark.createDataFrame([], "property_id string, room_name string, inspection_id long")
    rows = approx.approx_room_inventory(images, notes)
    counts = {r.room_name: r.image_based_count for r in rows.collect()}
    assert abs(counts.pop("Hall") - 200_000) <= 4000 and counts == {"Attic": 1, "Cellar": 0}
    assert "hll_sketch" in rows._jdf.queryExecution().optimizedPlan().toString()


def test_score_quantiles_within_rank_error(spark, data_dir_for):
    root = data_dir_for("sf0.01")
    s = scoring_job.compute_scores(InspectionTables.load(spark, root))
    totals = sorted(r[0] for r in s.property_scores.select("total_property_severity_score").collect()
                    if r[0] is not None)
    n = len(totals)
    for r in approx.approx_score_quantiles(s.property_scores).collect():
        assert r.properties == n
        ranks = [i + 1 for i, v in enumerate(totals) if v == r.total]
        assert any(abs(k - r.quantile * n) <= 0.01 * n + 1 for k in ranks)


def test_evidence_captions(spark):
    df = spark.createDataFrame([(None, None, None, "x.png"), ("@S/y.png", "P1", "", "y.png"),
                                (None, None, None, ""), (None, None, None, None)],
                               "image_path string, property_id string, room_name string, IMAGE_NAME string")
    files = spark.createDataFrame([("y.png",)], "relative_path string")
    got = sorted(evidence.evidence_manifest(df, files).collect(), key=lambda r: r.image_name)
    assert [(r.image_name, r.caption, r.file_found) for r in got] == [
        ("x.png", "x.png", False),
        ("y.png", "**Image Path:** @S/y.png | **Property Id:** P1 | **Room Name:** ", True)]


def _photo(width, height, depth, color, scanlines, palette=b""):
    """A made-up PNG with the given header and raw scanlines."""
    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, depth, color, 0, 0, 0))
            + (chunk(b"PLTE", palette) if palette else b"") + chunk(b"IDAT", zlib.compress(scanlines)) + chunk(b"IEND", b""))


def test_summary_prompts_cap_rows(spark):
    rows = [("photo", "A", "Kitchen", f"r{i:03d}", "leak", 4, None) for i in range(51)] + \
           [("note", "B", None, f"{i}", "mold", 2, "negative") for i in range(50)]
    findings = spark.createDataFrame(rows, "source string, property_id string, room_name string, "
                                           "record_id string, defect string, severity int, note_sentiment string")
    got = {r.property_id: r for r in evidence.summary_prompts(findings).collect()}
    assert got["A"].data_note == "(Showing first 50 of 51 rows)" and len(got["A"].shown) == 50
    assert got["A"].shown[0] == "r000/leak" and got["B"].data_note == "(Total: 50 rows)"
    assert "Summarise the inspection findings of this property." in got["A"].prompt
    assert got["A"].prompt.count("\n") >= 50
    out = evidence.complete_prompts(evidence.summary_prompts(findings), evidence.extractive_summary).collect()
    assert all(r.summary and r.error is None for r in out)


def test_failing_model_reports_errors_per_row(spark):
    # Prompts and the failing model are made up for the test.
    prompts = spark.createDataFrame([("A", "fine"), ("B", "boom")], "property_id string, prompt string")

    def model(texts):
        if any(t == "boom" for t in texts):
            raise ValueError("model unavailable")
        return [t.upper() for t in texts]

    got = {r.property_id: (r.summary, r.error) for r in evidence.complete_prompts(prompts, model).collect()}
    assert got["A"] == ("FINE", None) and got["B"][0] is None and "model unavailable" in got["B"][1]


def test_weight_lookup_is_case_insensitive_without_trimming(spark):
    defects = spark.createDataFrame([("P", "R", "Crack"), ("P", "R", "crack"), ("P", "R", "crack "),
                                     ("P", "R", "Exposed Wiring")], "property_id string, room_name string, defect string")
    weights = spark.createDataFrame([("crack", 3), ("exposed_wiring", 5)], "defect string, severity int")
    assert scoring.raw_room_severity(defects, weights).first().raw_severity_score == 6


def test_long_chain_converges_in_few_rounds(spark):
    n = 200
    pairs = spark.createDataFrame([(f"p{i:04d}", f"n{i}") for i in range(n)] +
                                  [(f"p{i + 1:04d}", f"n{i}") for i in range(n)], "property_id string, image_name string")
    labels = graph.component_labels(pairs, "property_id", "image_name")
    assert {r.component for r in labels.collect()} == {"p0000"} and labels.count() == n + 1
