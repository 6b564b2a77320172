"""Packing of documents into training sequences of several context sizes.

Each task packs the documents it reads, in one pass and without a shuffle:

- A document longer than the largest window gives whole windows; what remains of it, like
  every shorter document, is routed to the tier of the smallest window that holds it.
- Tiers are packed from the largest window down. A sequence starts with the longest text of
  its tier, and its gap is filled from the shorter tiers, with the text that fits best. Where
  nothing fits well, a longer text is cut, so that every sequence is exactly full.
- The last tokens of a task fill ever smaller powers of two, so nothing is ever padded.

Sequences of one window are then dealt into groups for one training step each. All groups of a
window hold equally many sequences, give or take one, and sequences of similar attention
cost go to different groups, so that steps take equally long.

Every document ends with the id ``END``. Repeated rows are separate documents, NULL texts are
empty ones, and a NULL doc_id stays NULL.
"""

from __future__ import annotations

import base64
import functools
import os
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from reelrank.llm.common import new_folder, table

RANKS_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary's texts are split before pairs are merged, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
END = 1
WINDOWS = (2048, 1024, 512, 256)
STEP_TOKENS = 1 << 19
SHORTEST_CUT = 32          # tokens; shorter pieces are only cut where nothing else is left
WAITING_TOKENS = 2_000_000  # a task starts packing when so many tokens wait
COST_LEVELS = 8
MAX_BROADCAST_GROUPS = 500_000
_ROWS = 2_000

PIECES = ("doc_id long, start long, length long, token_ids array<int>, doc_tokens long, sequence_id long, "
          "offset long, window int, level int, part long, number long")

Document = tuple[int | None, np.ndarray]
Piece = tuple[Document, int, int]  # the document, where the piece starts in it, and its length


def read_ranks(path: str | None = None) -> bytes:
    """The vocabulary file's bytes; the default is ``RANKS_FILE`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


@functools.lru_cache(2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={SPECIAL: len(merges)})


def encode(text: str | None, ranks: bytes) -> np.ndarray:
    """The ids of a text and the id that ends a document."""
    coder, text = _encoding(ranks), text or ""
    ids = coder.encode(text, allowed_special="all") if SPECIAL in text else coder.encode_ordinary(text)
    ids.append(END)
    return np.array(ids, dtype=np.int32)


class Packer:
    """Packs the documents of one task; each result is a window size and its pieces."""

    def __init__(self, windows: tuple[int, ...] = WINDOWS):
        self.windows = sorted(windows, reverse=True)
        self.waiting: dict[int, list[Piece]] = {}
        self.lengths: list[int] = []  # those that occur in ``waiting``, rising
        self.tokens = 0

    def _put(self, piece: Piece) -> None:
        length = piece[2]
        if length:
            if length not in self.waiting:
                self.waiting[length] = []
                insort(self.lengths, length)
            self.waiting[length].append(piece)
            self.tokens += length

    def _take(self, at: int) -> Piece:
        length = self.lengths[at]
        piece = self.waiting[length].pop()
        if not self.waiting[length]:
            del self.waiting[length], self.lengths[at]
        self.tokens -= length
        return piece

    def _fill(self, window: int) -> list[Piece]:
        """Exactly ``window`` of the waiting tokens, which must be as many at least."""
        pieces, gap = [], window
        while gap:
            fits = bisect_right(self.lengths, gap) - 1
            left = gap - self.lengths[fits] if fits >= 0 else gap
            longer = bisect_left(self.lengths, gap + SHORTEST_CUT)
            if fits >= 0 and (left == 0 or left >= SHORTEST_CUT or longer == len(self.lengths)):
                piece = self._take(fits)
            else:
                document, start, length = self._take(min(longer, len(self.lengths) - 1))
                piece = (document, start, gap)
                self._put((document, start + gap, length - gap))
            pieces.append(piece)
            gap -= piece[2]
        return pieces

    def add(self, document: Document) -> Iterator[tuple[int, list[Piece]]]:
        """Whole windows of a long document; the rest of it waits."""
        largest, length = self.windows[0], len(document[1])
        for start in range(0, length - largest + 1, largest):
            yield largest, [(document, start, largest)]
        self._put((document, length - length % largest, length % largest))

    def pack(self, last: bool = False) -> Iterator[tuple[int, list[Piece]]]:
        """Sequences of what waits, tier by tier; all of it if these are the ``last`` ones."""
        for window, below in zip(self.windows, self.windows[1:] + [0]):
            while self.tokens >= window and self.lengths[-1] > below:
                yield window, self._fill(window)
        while last and self.tokens:
            window = min(self.windows[0], 1 << (self.tokens.bit_length() - 1))
            yield window, self._fill(window)


def _pack_partition(documents: Iterable[Document], windows: tuple[int, ...]) -> Iterator[tuple[int, list[Piece]]]:
    packer = Packer(windows)
    for document in documents:
        yield from packer.add(document)
        if packer.tokens > WAITING_TOKENS:
            yield from packer.pack()
    yield from packer.pack(last=True)


def pack_documents(docs: DataFrame, windows: tuple[int, ...] = WINDOWS, step_tokens: int = STEP_TOKENS,
                   ranks_path: str | None = None) -> DataFrame:
    """The pieces of all sequences of ``docs`` (doc_id, text), one row each.

    A row has the piece's ``token_ids``, where it starts in its document (``start``) and in its
    sequence (``offset``), the document's length ``doc_tokens``, the sequence's ``window``, and the
    training ``step`` among those of its window. ``windows`` are powers of two. The result is
    read from a table in the shared folder."""
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        documents = ((doc_id.as_py(), encode(text.as_py(), ranks.value))
                     for batch in batches for doc_id, text in zip(batch["doc_id"], batch["text"]))
        numbers: dict[tuple[int, int], int] = {}
        rows: list[tuple] = []
        for sequence, (window, pieces) in enumerate(_pack_partition(documents, windows)):
            # Attention within pieces costs their length squared.
            level = min(COST_LEVELS - 1, COST_LEVELS * sum(n * n for _, _, n in pieces) // window ** 2)
            number = numbers[window, level] = numbers.get((window, level), -1) + 1
            offset = 0
            for (doc_id, ids), start, length in pieces:
                rows.append((doc_id, start, length, ids[start:start + length], len(ids), part << 33 | sequence,
                             offset, window, level, part, number))
                offset += length
            if len(rows) >= _ROWS:
                yield _batch(rows)
                rows = []
        yield _batch(rows)

    path = new_folder(spark, "packed")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES).write.parquet(path)
    pieces = spark.read.schema(PIECES).parquet(path)
    # One row per task, window and cost: a sequence's place among all of its window, cheap ones first.
    groups = ["window", "level", "part"]
    counts = pieces.where("offset = 0").groupBy(*groups).agg(F.count(F.lit(1)).alias("n"))
    ahead = Window.partitionBy("window").orderBy("level", "part")
    places = counts.select(*groups, (F.sum("n").over(ahead) - F.col("n")).alias("before"),
                           F.ceil(F.sum("n").over(Window.partitionBy("window")) * F.col("window") / step_tokens).alias("steps"))
    # Some twenty rows per task, so joining them need not move the ids until there are very many tasks.
    if counts.count() <= MAX_BROADCAST_GROUPS:
        places = F.broadcast(places)
    return (pieces.join(places, groups).withColumn("step", (F.col("before") + F.col("number")) % F.col("steps"))
            .select("doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset", "window", "step"))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = dict(zip([c.split()[0] for c in PIECES.split(", ")], zip(*rows) if rows else [()] * 11))
    ids = columns["token_ids"]
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    columns["token_ids"] = pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))
    types = {"window": pa.int32(), "level": pa.int32()}
    return pa.RecordBatch.from_pydict({name: values if name == "token_ids" else pa.array(values, types.get(name, pa.int64()))
                                       for name, values in columns.items()})


@arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """The unsigned crc32 of ids written as little-endian unsigned 32-bit numbers."""
    values, ends = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())


def pack_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Every piece of every document, with its place in a sequence and a checksum of its ids."""
    return pack_documents(table(spark, base, "documents")).select(
        "doc_id", "start", "length", ids_crc32("token_ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset", "window", "step")
