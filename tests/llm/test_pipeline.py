"""The corpus stages on odd rows; all texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
from inspectra.llm import decontamination, quality

SCHEMA = "doc_id long, text string, source string, copy int"


def _words(n, seed):
    rng = random.Random(seed)
    return [rng.choice("bdfgklmnprst") + "".join(rng.choices("aeioubdklmnrst", k=rng.randint(1, 6))) for _ in range(n)]


def _good(k):
    return " ".join(_words(60, k))


def _poor(k):
    return " ".join(w.upper() + "!!" for w in _words(60, k))


def test_quality_stage_judges_each_row_by_its_own_text(spark):
    rows = [(k, _good(k) if k % 3 else _poor(k), "web", k) for k in range(300)]
    odd = [(None, _poor(901), None, None), (None, _good(902), "web", 7), (5000, _poor(903), "web", 1), (5000, _good(904), "web", 2)]
    documents = spark.createDataFrame([*rows, *odd], SCHEMA).repartition(3)
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(300)], "doc_id long, quality int")
    kept = quality.good_documents(documents, labels)
    assert kept.schema == documents.schema
    texts = {r.text for r in kept.collect()}
    assert {t for _, t, *_ in odd} & texts == {_good(902), _good(904)}
    assert sum((t in texts) == (k % 3 > 0) for k, t, *_ in rows) >= 0.97 * len(rows)
    assert quality.good_documents(documents, labels.limit(0)).count() == len(rows) + len(odd)
    assert quality.good_documents(documents.limit(0), labels).count() == 0


def test_benchmark_stage_judges_each_row_by_its_own_text(spark):
    item = _words(30, 1)
    leak, clean = " ".join(_words(50, 2) + item + _words(50, 3)), " ".join(_words(90, 4))
    rows = [(None, leak, "a", 1), (None, clean, None, 2), (7, leak, "a", 3), (7, clean, "a", 4), (8, None, "a", 5), (9, "", "a", 6)]
    documents = spark.createDataFrame(rows, SCHEMA)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None)], "item_id long, text string")
    kept = decontamination.without_benchmark(documents, benchmark)
    assert kept.columns == documents.columns and {r.copy for r in kept.collect()} == {2, 4, 5, 6}
    assert decontamination.without_benchmark(documents, benchmark.limit(0)).count() == 6
    assert decontamination.without_benchmark(documents.limit(0), benchmark).count() == 0


def test_eight_word_items_without_their_last_word_are_found_at_every_position(spark):
    item, noise = _words(8, 5), _words(40, 6)
    documents = spark.createDataFrame([(k, " ".join(noise[:k] + item[:-1])) for k in range(9)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontamination.benchmark_passages(documents, benchmark).collect()
    assert {(r.doc_id, r.first_word, r.n_words) for r in found} == {(k, k + 1, 7) for k in range(9)}


def test_all_stages_keep_clean_odd_rows(spark, tmp_path, monkeypatch):
    item = " ".join(_words(30, 10))
    rows = [(k, _good(k) if k % 3 else _poor(k), "web", k) for k in range(300)]
    rows += [(None, _good(905), None, None), (7, _good(906), "web", 1), (None, f"{_good(907)} {item}", "web", 2), (600, _good(1), "web", 3)]
    tables = {"documents": (rows, SCHEMA), "labels": ([(k, int(k % 3 > 0)) for k in range(300)], "doc_id long, quality int"),
              "benchmark": ([(1, item)], "item_id long, text string")}
    for name, (content, schema) in tables.items():
        spark.createDataFrame(content, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    documents, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}

    def watched(name, stage):
        def run(spark, docs, tables_dir):
            seen[name] = docs
            return stage(spark, docs, tables_dir)
        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*stage) for stage in corpus_pipeline.STAGES])
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert all(docs.schema == documents.schema for docs in seen.values())
    cleaned = [r.text for r in seen["source mixing"].collect()]
    assert {_good(905), _good(906), _good(7)} <= set(cleaned) and not any(item in t for t in cleaned)
    assert cleaned.count(_good(1)) == 1
    ids = {i for r in packed.select("doc_ids").collect() for i in r.doc_ids}
    assert ids <= {r.doc_id for r in seen["token packing"].select("doc_id").collect()} and len(ids) > 100
