"""Turn documents into token ids and pack them into rows of equal length.

Every document ends with an end token. Documents longer than a row are split
into pieces without losing a token. Within a task, pieces are placed longest
first, each into the row with the least free space that still holds it; a
segment tree over the free spaces finds that row. A task packs what it has read
whenever a fixed number of tokens is reached, so its memory is bounded.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from inspectra.llm.shared import prepare_python

#: Tokens per row, and tokens that are packed together.
ROW_TOKENS, TOKENS_AT_ONCE = 2048, 4_000_000

#: How the vocabulary's merges expect text to be cut, and the same for text without neighbouring white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SIMPLE_SPLIT = SPLIT.replace(r"|\s+(?!\S)", "")
_SPACE = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]"
UNEVEN_SPACE = rf"{_SPACE}{_SPACE}|\A{_SPACE}|{_SPACE}\z"

PACKED = ("row_id long, input_ids array<int>, position_resets array<int>, cu_seqlens array<int>, "
          "doc_ids array<long>, doc_offsets array<int>")


class Tokenizer:
    """Token ids of many texts at once; each distinct word of a batch is encoded once."""

    def __init__(self, ranks_file: bytes):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks_file.splitlines())}
        self.end = max(ranks.values()) + 1
        self.opens_word = np.zeros(self.end, bool)
        self.opens_word[[i for token, i in ranks.items() if token.startswith(b" ")]] = True
        self._any, self._simple = (tiktoken.Encoding("ranks", pat_str=p, mergeable_ranks=ranks,
                                                     special_tokens={}).encode_ordinary for p in (SPLIT, SIMPLE_SPLIT))

    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        """One array per text, closed by the end token."""
        texts = texts.cast(pa.large_string()).fill_null("")
        uneven = pc.match_substring_regex(texts, UNEVEN_SPACE)
        parts = pc.split_pattern(pc.if_else(uneven, "", texts), " ")
        first = parts.offsets.to_numpy()
        follows = np.ones(len(parts.flatten()), bool)
        follows[first[:-1] - first[0]] = False
        words = parts.flatten().filter(pa.array(follows)).dictionary_encode()
        used = words.indices.to_numpy()
        distinct = pa.ListArray.from_arrays(pa.array([0, len(words.dictionary)], pa.int32()), words.dictionary)
        joined = pc.binary_join(distinct, pa.scalar(" ", pa.large_string()))[0].as_py()
        known = np.array(self._simple(" " + joined) if len(words) else [], np.int32)
        start = np.append(np.flatnonzero(self.opens_word[known]) if len(known) else known, len(known)).astype(np.int64)
        length = np.diff(start)[used] if len(used) else used
        ends = np.append(0, np.cumsum(length)).astype(np.int64)
        tokens = known[np.repeat(start[used] - ends[:-1], length) + np.arange(ends[-1])]
        bounds = ends[first - first[0] - np.arange(len(first))]
        heads = [self._any(text) if whole else self._simple(text.partition(" ")[0])
                 for text, whole in zip(texts.to_pylist(), uneven.to_pylist())]
        return [np.concatenate([head, tokens[a:b], [self.end]]).astype(np.int32)
                for head, a, b in zip(heads, bounds[:-1], bounds[1:])]


class FreeSpaces:
    """Rows by free space; each node of the tree counts the rows in its range of free spaces."""

    def __init__(self, largest: int):
        self.leaves = 1 << largest.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(largest + 1)]

    def _count(self, space: int, change: int) -> None:
        node = space + self.leaves
        while node:
            self.tree[node] += change
            node >>= 1

    def add(self, space: int, row: int) -> None:
        self.rows[space].append(row)
        self._count(space, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return the least sufficient free space and its row."""
        node = needed + self.leaves
        while not self.tree[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not self.tree[node]:
                node += 1
        space = node - self.leaves
        self._count(space, -1)
        return space, self.rows[space].pop()


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Indexes of the pieces in each row, by best fit decreasing; no length may exceed ``size``."""
    rows: list[list[int]] = []
    free = FreeSpaces(size)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        space, row = free.take(length) or (size, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        if space > length:
            free.add(space - length, row)
    return rows


def _packed_rows(pieces: list[tuple], size: int, pad: int, first_id: int) -> pa.RecordBatch:
    """The rows of ``pieces`` (document id, offset in the document, ids) as one Arrow batch."""
    rows = best_fit(np.array([len(p[2]) for p in pieces]), size)
    ids = np.full((len(rows), size), pad, np.int32)
    ends, docs, offsets = [], [], []
    for r, row in enumerate(rows):
        at, closed = 0, [0]
        for i in row:
            tokens = pieces[i][2]
            ids[r, at:at + len(tokens)] = tokens
            at += len(tokens)
            closed.append(at)
        ends.append(closed)
        docs.append([pieces[i][0] for i in row])
        offsets.append([pieces[i][1] for i in row])
    cuts = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * size)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.arange(first_id, first_id + len(rows))), pa.ListArray.from_arrays(cuts, pa.array(ids.ravel())),
         pa.array([e[:-1] for e in ends], pa.list_(pa.int32())), pa.array(ends, pa.list_(pa.int32())),
         pa.array(docs, pa.list_(pa.int64())), pa.array(offsets, pa.list_(pa.int32()))],
        names=["row_id", "input_ids", "position_resets", "cu_seqlens", "doc_ids", "doc_offsets"])


def packed_tokens(documents: DataFrame, ranks_path: str, row_tokens: int = ROW_TOKENS) -> DataFrame:
    """Rows of ``row_tokens`` token ids that hold every document of ``documents`` (``doc_id``, ``text``) once.

    ``ranks_path`` is a vocabulary file of byte-pair ranks on the driver.
    ``cu_seqlens`` has the bounds of the segments in a row, ``position_resets``
    where positions start again from 0, and ``doc_ids`` and ``doc_offsets`` name the document
    and the token it starts from. What follows the last bound is padding with the
    end token. A NULL or empty text is one end token; repeated rows stay; NULL
    ids stay NULL; other columns are ignored.
    """
    spark = documents.sparkSession
    prepare_python(spark)
    with open(ranks_path, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, pieces, tokens = Tokenizer(ranks.value), [], 0
        next_id = TaskContext.get().partitionId() << 33
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.ids(batch.column("text"))):
                tokens += len(ids)
                pieces += [(doc_id, k, ids[k:k + row_tokens]) for k in range(0, len(ids), row_tokens)]
                if tokens >= TOKENS_AT_ONCE:
                    out = _packed_rows(pieces, row_tokens, tokenizer.end, next_id)
                    next_id, pieces, tokens = next_id + out.num_rows, [], 0
                    for k in range(0, out.num_rows, 512):
                        yield out.slice(k, 512)
                    del out
                    pa.default_memory_pool().release_unused()
        if pieces:
            out = _packed_rows(pieces, row_tokens, tokenizer.end, next_id)
            for k in range(0, out.num_rows, 512):
                yield out.slice(k, 512)

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, PACKED)
