"""Find the licence of every file of a source tree.

The lines, paragraphs and comments of a file and its whole text are compared with
licence notices and full licence texts by the cosine of their sparse TF-IDF
vectors; the weight of a term comes from how many files hold it. Of the parts that
match, the one that shares most with its notice decides. A file that matches
nothing inherits the licence of the nearest directory above it that has a licence
file of its own.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.llm.license_notices import notices
from inspectra.llm.shared import prepare_python, small, stored

#: The least cosine at which a part of a file counts as a notice.
COSINE = 0.6
#: The weight of a term that all files hold.
LEAST_WEIGHT = 0.1
#: Terms that one worker counts before it hands them on, and weights that may be broadcast.
COUNTED_TERMS, BROADCAST_TERMS = 200_000, 200_000
#: The most frequent terms, whose weights every worker knows. All others weigh at least as much as the rarest of these.
COMMON_TERMS = 20_000
#: Names of files that hold the licence of their directory.
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"

_WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
_NAMING = re.compile(r"\{([^}]*)\}")
_PARAGRAPH = re.compile(r"\n[^\w\n]*(?=\n)")
_COMMENT = re.compile(r"/\*.*?\*/|<!--.*?-->|\"{3}.*?\"{3}|(?:^[ \t]*(?://|\#|--|;|%)[^\n]*(?:\n|\Z))+", re.S | re.M)
#: Lines that name the owner, which differ from file to file.
_OWNER = re.compile(r"^\W*(?:copyright\b.*(?:\d{4}|\(c\)|©)|\(c\)|©|all rights reserved).*$", re.I | re.M)
_FOUND = "array<struct<license: string, shared: double, known: double, others: array<struct<term: string, n: int>>>>"


def terms(text: str) -> Counter:
    return Counter(_WORD.findall(text.lower()))


def parts(text: str) -> Iterable[str]:
    """The whole text, its comments, paragraphs and lines, each once."""
    plain = _OWNER.sub("", text)
    return dict.fromkeys([plain, *_COMMENT.findall(plain), *_PARAGRAPH.split(plain), *text.split("\n")])


def _files_of_terms(files: DataFrame) -> DataFrame:
    """``term`` and the number of files that hold it, for every word of ``files``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())],
                                              names=["term", "files"])

        for batch in batches:
            for text in batch.column("text"):
                held.update(set(_WORD.findall((text.as_py() or "").lower())))
                if len(held) > COUNTED_TERMS:
                    yield counted()
                    held.clear()
        yield counted()

    return stored(files.select("text").mapInArrow(run, "term string, files long").groupBy("term")
                  .agg(F.sum("files").alias("files")), "files-of-terms")


def notice_of_files(files: DataFrame, templates: list[tuple[str, str]]) -> DataFrame:
    """``path``, ``license`` and ``similarity`` of the notice of each file; NULL and 0 where nothing reaches ``COSINE``."""
    held, total = _files_of_terms(files), files.count()
    own_terms = {(name, frozenset(terms(" ".join(_NAMING.findall(text)))), frozenset(terms(_OWNER.sub("", text)).items()))
                 for name, text in templates}
    vocabulary = sorted({t for *_, found in own_terms for t, _ in found})
    counts = dict.fromkeys(vocabulary, 0) | {r["term"]: r["files"] for r in held.where(F.col("term").isin(vocabulary)).collect()}
    common = {r["term"]: r["files"] for r in held.orderBy(F.desc("files"), "term").limit(COMMON_TERMS).collect()}

    def weight_of(held_by: int) -> float:
        return math.log((1 + total) / (1 + held_by)) + LEAST_WEIGHT

    weight = {t: weight_of(n) for t, n in (counts | common).items()}
    rare = weight_of(min(common.values(), default=0))
    named, unnamed = [], []
    for name, naming, found in sorted(own_terms, key=lambda x: (x[0], sorted(x[2]))):
        values = {t: (1 + math.log(n)) * weight[t] for t, n in found}
        length = math.sqrt(sum(v * v for v in values.values()))
        (named if naming else unnamed).append((name, naming, {t: v / length for t, v in values.items()}))
    squares = {t: np.array([own.get(t, 0.0) ** 2 for *_, own in unnamed]) for t in {t for *_, own in unnamed for t in own}}
    names = {t for _, naming, _ in named for t in naming}

    def possible(words: set[str]) -> list[tuple[str, frozenset, dict[str, float]]]:
        """Notices that a part of a text with these words can match: a cosine is at most the length of what is shared."""
        covered = sum((squares[t] for t in words & squares.keys()), np.zeros(len(unnamed)))
        found = [unnamed[k] for k in np.flatnonzero(covered >= COSINE ** 2 - 1e-9)]
        return found + [n for n in named if n[1] <= words] if words & names else found

    def match(text: str) -> Iterator[dict]:
        candidates = possible(set(_WORD.findall(text.lower())))
        for part in parts(text) if candidates else ():
            found = terms(part)
            values = {t: (1 + math.log(n)) * weight[t] for t, n in found.items() if t in weight}
            shared, name = max(((sum(v * own.get(t, 0.0) for t, v in values.items()), name)
                                for name, naming, own in candidates if naming <= values.keys()), default=(0.0, None))
            known = sum(v * v for v in values.values())
            others = [(t, n) for t, n in found.items() if t not in weight]
            least = known + sum(((1 + math.log(n)) * rare) ** 2 for _, n in others)
            if shared and shared >= (COSINE - 1e-9) * math.sqrt(least):
                yield {"license": name, "shared": shared, "known": known, "others": [{"term": t, "n": n} for t, n in others]}

    part_type = pa.list_(pa.struct([("license", pa.string()), ("shared", pa.float64()), ("known", pa.float64()),
                                    ("others", pa.list_(pa.struct([("term", pa.string()), ("n", pa.int32())])))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list(match(text.as_py() or "")) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(found, part_type)], names=["path", "found"])

    read = stored(files.select("path", "text").mapInArrow(run, f"path string, found {_FOUND}")
                  .withColumn("file", F.expr("uuid()")), "possible-notices")
    found = read.select("file", F.posexplode("found").alias("part", "one")).select("file", "part", "one.*")
    others = found.select("file", "part", F.explode("others").alias("other")).select("file", "part", "other.*")
    weights = stored(held.join(others.select("term").distinct(), "term", "left_semi").select(
        "term", (F.log((1 + total) / (1 + F.col("files"))) + LEAST_WEIGHT).alias("weight")), "term-weights")
    rest = (others.join(small(weights, BROADCAST_TERMS), "term").groupBy("file", "part")
            .agg(F.sum(F.pow((1 + F.log("n")) * F.col("weight"), F.lit(2))).alias("rest")))
    best = (found.join(rest, ["file", "part"], "left")
            .withColumn("similarity", F.col("shared") / F.sqrt(F.col("known") + F.coalesce("rest", F.lit(0.0))))
            .where(F.col("similarity") >= COSINE).groupBy("file")
            .agg(F.max(F.struct("shared", "similarity", "license")).alias("best")).select("file", "best.*"))
    return read.select("path", "file").join(best, "file", "left").select(
        "path", "license", F.coalesce("similarity", F.lit(0.0)).alias("similarity"))


def licenses_of_files(files: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """``path``, ``license``, ``found_in`` and ``similarity`` for every row of ``files`` (``path``, ``text``).

    ``found_in`` is the file itself or the licence file it inherits from; both are
    NULL where neither exists. NULL texts have no notice, NULL paths inherit
    nothing, and repeated rows stay. Of several licence files in a directory, the
    closest match counts, then the first by name.
    """
    prepare_python(files.sparkSession)
    own = stored(notice_of_files(files, templates or notices()), "license-notices")
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    granted = (own.where(F.col("path").rlike(LICENSE_FILE) & F.col("license").isNotNull())
               .groupBy(folder.alias("folder"))
               .agg(F.min_by(F.struct(F.col("license").alias("granted"), F.col("path").alias("file")),
                             F.struct(-F.col("similarity"), "path")).alias("first")).select("folder", "first.*"))
    # directories are few next to files: resolve each once, then hand the result to its files
    folders = own.where("path is not null").select(folder.alias("of")).distinct()
    steps = F.split("of", "/")
    above = folders.select("of", F.explode(F.sequence(F.lit(0), F.size(steps))).alias("depth"), steps.alias("steps"))
    above = above.select("of", "depth", F.array_join(F.slice("steps", F.lit(1), F.col("depth")), "/").alias("folder"))
    inherited = (above.join(granted, "folder").groupBy("of")
                 .agg(F.max_by(F.struct("granted", "file"), "depth").alias("near")).select("of", "near.*"))
    return (own.withColumn("of", folder).join(inherited, "of", "left").select(
        "path", F.coalesce("license", "granted").alias("license"),
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("file")).alias("found_in"), "similarity"))
