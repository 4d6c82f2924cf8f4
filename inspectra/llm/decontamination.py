"""Find benchmark passages inside documents.

A SimHash is taken of every benchmark item and of every window of a document
that has as many words as an item, or fewer at the end of the document: each bit is the majority vote of the words'
hashes, so windows that differ in a word or two differ in few bits. Fingerprints
are cut into more blocks than bits may differ; two within that radius agree in
at least one block, so joining on single blocks misses none of them. Candidates
are verified by the similarity of their word shingles, weighted by how often
each occurs.

Everything is a DataFrame expression. A window that shares no five words in a row
with any item has similarity 0 and is never fingerprinted; neither is one that
begins more than five words before such a run, as an edit there would cost it no
shingle of the run. That leaves a few windows for each text that quotes a
benchmark, and none for most.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectra.llm.shared import BROADCAST_IDS, small, stored

#: Words per shingle, and the least weighted similarity of a window and an item, in percent.
SHINGLE_WORDS, PERCENT = 5, 75
#: Blocks of four bits that fingerprints are joined on; all pairs that differ in fewer bits than blocks are found.
BLOCKS = 16
#: Items with more words are searched in equal parts of up to this size.
PART_WORDS = 60
#: Texts are first searched at every fourth word. A passage this similar can't have lost all its runs there: it has
#: kept three quarters of them, and changing a word costs the runs of five neighbouring words. If an item has no more
#: runs than this, a copy without its last word has too few, so texts are searched at every word.
FIRST_STEP = 4
#: Rows of benchmark shingles that may be broadcast (at most 40 MB); more are joined with a shuffle.
BROADCAST_SHINGLES = 1_000_000

_LANES = 0x0101010101010101


def words_of(text: Column) -> Column:
    """The lower-cased words of a text; a blank text is one empty word."""
    white = "\t\n\x0b\f\r "
    return F.split(F.btrim(F.lower(text), F.lit(white)), rf"[{white}]+")


def shingles_of(words: str, step: int = 1) -> Column:
    """Hashes of the runs of five words that begin at every ``step``-th word; none in shorter texts."""
    last = F.size(words) - SHINGLE_WORDS
    return F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(step)),
        lambda i: F.xxhash64(*[F.get(F.col(words), i + k) for k in range(SHINGLE_WORDS)])
    )).otherwise(F.array().cast("array<long>"))


def _fingerprints(words: Column) -> Column:
    """Fingerprints of the first word, the first two, and so on; of fewer than 64 words in all.

    The hash bits ``k``, ``k + 8``, ... of a word are added to number ``k`` of eight,
    each in a byte of its own; a bit is set if more than half of the words have it.
    """
    lanes = range(8)
    none = F.struct(*[F.lit(0).cast("long").alias(f"v{k}") for k in lanes])
    votes = F.aggregate(words, F.array(none), lambda sums, word: F.concat(sums, F.array(F.struct(*[
        (F.element_at(sums, -1)[f"v{k}"] + F.shiftrightunsigned(word, k).bitwiseAND(F.lit(_LANES))).alias(f"v{k}")
        for k in lanes]))))

    def majority(sums: Column, size: Column) -> Column:
        to_64 = (F.lit(63) - F.floor(size / 2)).cast("long") * F.lit(_LANES)
        return reduce(Column.bitwiseOR, [F.shiftleft(F.shiftrightunsigned(sums[f"v{k}"] + to_64, 6)
                                                     .bitwiseAND(F.lit(_LANES)), k) for k in lanes])

    return F.slice(F.transform(votes, majority), F.lit(2), F.size(words))


def _blocks(fingerprint: str) -> Column:
    """Each block of the fingerprint with its number."""
    return F.explode(F.array(*[F.shiftrightunsigned(F.col(fingerprint), 4 * k).bitwiseAND(F.lit(15)) * 16 + k
                               for k in range(BLOCKS)]))


def _weighted_similarity(a: str, b: str) -> Column:
    """Shingles in common over all shingles, each counted as often as it occurs."""
    def count(shingles: str, one: Column) -> Column:
        return F.size(F.filter(shingles, lambda x: x == one))

    common = F.aggregate(F.array_distinct(F.array_intersect(a, b)), F.lit(0),
                         lambda total, one: total + F.least(count(a, one), count(b, one)))
    return common / (F.size(a) + F.size(b) - common)


def _item_parts(benchmark: DataFrame) -> DataFrame:
    """``item_id``, ``size``, ``item_words``, ``item_shingles`` and ``item_print`` of every item or part of one."""
    words = (benchmark.select(F.col("item_id"), F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
             .where(F.size("words") >= SHINGLE_WORDS))
    parts = F.ceil(F.size("words") / PART_WORDS).cast("int")
    step = F.ceil(F.size("words") / F.col("parts")).cast("int")
    cut = (words.withColumn("parts", parts).withColumn("step", step)
           .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .select("item_id", F.slice("words", F.col("part") * F.col("step") + 1, F.col("step")).alias("item_words"))
           .where(F.size("item_words") >= SHINGLE_WORDS))
    return (cut.withColumn("size", F.size("item_words")).withColumn("item_shingles", shingles_of("item_words"))
            .withColumn("item_print", F.element_at(_fingerprints(F.col("item_words")), -1)))


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per document and benchmark item that it holds a similar passage of.

    ``doc_id``, ``item_id``, ``similarity`` (the best), ``first_word`` (from 1) and
    ``n_words`` of that passage. Reads ``doc_id`` and ``text`` of ``documents``,
    ``item_id`` and ``text`` of ``benchmark``. NULL and empty texts, documents
    without ``doc_id`` and items of fewer than five words match nothing.
    """
    items = stored(_item_parts(benchmark), "benchmark-parts")
    known = items.select(F.explode("item_shingles").alias("shingle")).distinct()
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    known = small(known, BROADCAST_SHINGLES)
    spelled = stored(benchmark.select(words_of(F.col("text")).alias("words"))
                     .select(F.explode(shingles_of("words")).alias("shingle")).distinct(), "benchmark-shingles")
    step = 1 if items.where(F.size("item_shingles") <= FIRST_STEP).head(1) else FIRST_STEP
    quoting = stored(texts.select("doc_id", words_of(F.col("text")).alias("words"))
                     .select("doc_id", F.explode(shingles_of("words", step)).alias("shingle"))
                     .join(small(spelled, BROADCAST_SHINGLES), "shingle", "left_semi").select("doc_id").distinct(),
                     "quoting-documents")
    worded = stored(texts.join(small(quoting, BROADCAST_IDS), "doc_id", "left_semi")
                    .select("doc_id", F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)).alias("words")), "quoting-words")
    quoted = stored(worded.select("doc_id", F.posexplode(shingles_of("words")).alias("at", "shingle"))
                    .join(known, "shingle", "left_semi").select("doc_id", "at").distinct(), "quoted-words")
    opens = quoted.join(quoted.select("doc_id", (F.col("at") + 1).alias("at")), ["doc_id", "at"], "left_anti")
    runs = stored(opens.groupBy("doc_id").agg(F.collect_set("at").alias("runs")), "quoted-runs")

    # "at" counts from 0, slices from 1: a window may begin at the run or up to five words before it
    begins = F.array_distinct(F.flatten(F.transform(
        "runs", lambda at: F.sequence(F.greatest(at - SHINGLE_WORDS, F.lit(0)) + 1, at + 1))))
    sizes = items.agg(F.collect_set("size").alias("sizes"))
    starts = stored(worded.join(small(runs, BROADCAST_IDS // 4), "doc_id")
                    .select("doc_id", "words", F.explode(begins).alias("first_word"))
                    .select("doc_id", "first_word", F.slice("words", F.col("first_word"), PART_WORDS).alias("ahead")),
                    "window-starts")
    printed = stored(starts.select("doc_id", "first_word", _fingerprints(F.col("ahead")).alias("prints")),
                     "window-fingerprints")
    # the last window of a text may be shorter than the item, as far as the similarity allows
    runs_left, runs_of_item = F.size("prints") - SHINGLE_WORDS + 1, F.col("size") - SHINGLE_WORDS + 1
    windows = (printed.join(F.broadcast(sizes)).withColumn("size", F.explode("sizes"))
               .where((runs_left > 0) & (runs_left * 100 >= runs_of_item * percent))
               .select("doc_id", "first_word", "size",
                       F.get("prints", F.least(F.size("prints"), "size") - 1).alias("window_print")))
    indexed = items.select("item_id", "size", "item_print", _blocks("item_print").alias("block"))
    near = stored(windows.select("*", _blocks("window_print").alias("block"))
                  .join(small(indexed, BROADCAST_SHINGLES // 10), ["size", "block"])
                  .where(F.bit_count(F.col("item_print").bitwiseXOR(F.col("window_print"))) < BLOCKS)
                  .select("doc_id", "first_word", "size", "item_id", "item_print").distinct(), "near-fingerprints")
    parts = items.select("item_id", "size", "item_print", "item_shingles")
    near = stored(near.join(starts, ["doc_id", "first_word"]).join(parts, ["item_id", "size", "item_print"])
                  .withColumn("ahead", F.slice("ahead", F.lit(1), F.col("size")))
                  .select("doc_id", "item_id", "first_word", F.size("ahead").alias("size"), "item_shingles",
                          shingles_of("ahead").alias("window_shingles")), "candidates")
    near = (near.withColumn("similarity", _weighted_similarity("item_shingles", "window_shingles"))
            .where(F.col("similarity") * 100 >= percent))
    return (near.groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("similarity", -F.col("first_word"), F.col("size"))).alias("best"))
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.col2")).alias("first_word"),
                    F.col("best.size").alias("n_words")))


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no passage of the benchmark, with all their columns.

    Rows are told apart by id and text together, so a row without ``doc_id`` is
    searched too, and a clean text stays when another row with its id goes.
    """
    row = F.xxhash64("doc_id", "text")
    found = stored(benchmark_passages(documents.select(row.alias("doc_id"), "text"), benchmark)
                   .select(F.col("doc_id").alias("found")).distinct(), "contaminated-rows")
    return documents.join(small(found, BROADCAST_IDS), row == F.col("found"), "left_anti")
