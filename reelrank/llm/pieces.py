"""SentencePiece token ids for documents of any length, and the text back from them.

Ordinary documents are encoded whole. Giant ones are cut into chunks that are encoded in
parallel with exactly the ids of the whole text, by a max-plus scan:

- A byte-pair encoding is the one sequence of pieces in which every two neighbours, taken
  alone, would also be encoded as these two. So the best path over the text has weight 0
  for a valid neighbourhood and minus infinity otherwise, and all that a chunk needs to
  know of the text before it is which piece reaches over the cut, and how far.
- Each chunk finds, for every piece that might reach in, which pieces may reach out: its
  transfer matrix, kept as the pairs of weight 0.
- The matrices of a document are combined in order (an associative product) into the
  piece at every cut, and each chunk then encodes its own stretch between two cuts.

Models must be of the byte-pair kind, without text normalization.
"""

from __future__ import annotations

import functools
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from reelrank.llm.common import boxed, pinned, table, unboxed

MODEL_FILE = "piece_bpe_32k.model"
GIANT_CHARS = 100_000
CHUNK_CHARS = 25_000
SLICE_ROWS = 200

_STRETCH = re.compile(r"(?s).{400,}?[^ ](?= )")

State = tuple[int, str]  # where a piece ends, and the piece


class Codec:
    """One model, with what the scan needs to know of its pieces."""

    def __init__(self, model: bytes):
        self.whole = SentencePieceProcessor(model_proto=model)
        inner = ModelProto.FromString(model)
        inner.normalizer_spec.add_dummy_prefix = False  # a stretch from within a text gets no space before it
        self.part = SentencePieceProcessor(model_proto=inner.SerializeToString())
        known = (self.whole.id_to_piece(i) for i in range(len(self.whole))
                 if not (self.whole.is_control(i) or self.whole.is_unknown(i) or self.whole.is_byte(i)))
        self.pieces = {p.replace("▁", " ") for p in known}
        self.longest = max(map(len, self.pieces))
        # Where no piece has a space after another character, a word's end is always a cut.
        self.word_ends_cut = not any(" " in p.lstrip(" ") for p in self.pieces)
        self.follows = functools.lru_cache(1 << 18)(self._follows)

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text. Stretches of some hundred characters encode fastest."""
        if not self.word_ends_cut:
            return self.whole.encode(text)
        text, ids, at = (" " + text if text else "").replace("▁", " "), [], 0
        for stretch in _STRETCH.finditer(text):
            ids += self.part.encode(stretch[0])
            at = stretch.end()
        return ids + self.part.encode(text[at:])

    def _follows(self, last: str, piece: str) -> bool:
        if not last:
            return len(piece) == 1 or len(self.part.encode(piece)) == 1
        return self.part.encode(last + piece) == self.part.encode(last) + self.part.encode(piece)

    def starting(self, text: str, at: int) -> list[str]:
        """The pieces that ``text`` may go on with; any one character is a piece."""
        found = [text[at:at + 1]]
        for end in range(at + 2, min(at + self.longest, len(text)) + 1):
            if text[at:end] in self.pieces:
                found.append(text[at:end])
        return found

    def across(self, text: str, cut: int) -> list[State]:
        """Every state at ``cut``: a piece that begins before it and ends there or later."""
        if cut == 0:
            return [(0, "")]
        return [(at + len(p), p) for at in range(max(0, cut - self.longest), cut)
                for p in self.starting(text, at) if at + len(p) >= cut]

    def transfer(self, text: str, start: int, end: int) -> list[tuple[State, State]]:
        """The pairs of weight 0: with which states at ``start`` each state at ``end`` can be reached."""
        entries = self.across(text, start)
        reached: dict[int, dict[str, int]] = defaultdict(dict)  # by position and piece: a bit per entry
        for bit, (at, piece) in enumerate(entries):
            reached[at][piece] = reached[at].get(piece, 0) | 1 << bit
        for at in range(start, end):
            before = reached.pop(at, None)
            for piece in self.starting(text, at) if before else ():
                bits = 0
                for last, own in before.items():
                    if self.follows(last, piece):
                        bits |= own
                if bits:
                    after = reached[at + len(piece)]
                    after[piece] = after.get(piece, 0) | bits
        return [(entry, (at, piece)) for at, some in reached.items() for piece, bits in some.items()
                for bit, entry in enumerate(entries) if bits >> bit & 1]


def combine(first: Iterable[tuple[State, State]], then: Iterable[tuple[State, State]]) -> set[tuple[State, State]]:
    """The max-plus product of two transfer matrices, as pairs of weight 0."""
    onward = defaultdict(list)
    for middle, end in then:
        onward[middle].append(end)
    return {(start, end) for start, middle in first for end in onward[middle]}


def cuts(transfers: list[list[tuple[State, State]]]) -> list[int]:
    """Where the pieces at each cut end, from the document's start to its end."""
    reach = list(accumulate(transfers, combine, initial={((0, ""), (0, ""))}))
    (_, state), = reach[-1]
    ends = [state[0]]
    for before, step in zip(reversed(reach[:-1]), reversed(transfers)):
        possible = {end for _, end in before}
        state, = {a for a, b in step if b == state and a in possible}
        ends.append(state[0])
    return ends[::-1]


@functools.lru_cache(2)
def _codec(model: bytes) -> Codec:
    return Codec(model)


def _slices(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The batches in slices of ``SLICE_ROWS``, so that results leave the worker before more are made."""
    for batch in batches:
        for at in range(0, len(batch), SLICE_ROWS):
            yield batch.iloc[at:at + SLICE_ROWS]


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes; the default is ``MODEL_FILE`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def _encode_chunks(giants: DataFrame, model) -> DataFrame:
    """(id, token_ids) for the giant texts of ``giants`` (id, text)."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wide = _codec(model.value).longest
        for frame in frames:
            for own, text in zip(frame["id"], frame["text"]):
                text = (" " + text).replace("▁", " ")  # the model writes a space as this sign
                for k, at in enumerate(range(0, len(text), CHUNK_CHARS)):
                    low = max(0, at - wide)
                    yield pd.DataFrame({"id": [own], "chunk": [k], "low": [low], "start": [at],
                                        "end": [min(len(text), at + CHUNK_CHARS)],
                                        "text": [text[low:at + CHUNK_CHARS + wide]]})

    def transfers(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(model.value)
        for frame in frames:
            for c in frame.itertuples():
                # At the corpus' first character there is no piece before; elsewhere the window has it.
                pairs = codec.transfer(c.text, c.start - c.low, c.end - c.low)
                yield pd.DataFrame({"id": c.id, "chunk": c.chunk, "a": [a + c.low for (a, _), _ in pairs],
                                    "p": [p for (_, p), _ in pairs], "b": [b + c.low for _, (b, _) in pairs],
                                    "q": [q for _, (_, q) in pairs], "end": c.end})

    def scan(frame: pd.DataFrame) -> pd.DataFrame:
        size = frame["end"].max()
        steps = [[((a, p), (b, q)) for a, p, b, q in zip(g["a"], g["p"], g["b"], g["q"]) if b <= size]
                 for _, g in frame.groupby("chunk", sort=True)]
        found = cuts(steps)
        return pd.DataFrame({"id": frame["id"].iloc[0], "chunk": range(len(steps)), "a": found[:-1], "b": found[1:]})

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = _codec(model.value).part
        for frame in frames:
            ids = [part.encode(t[a - low:b - low]) for t, a, b, low in zip(frame["text"], frame["a"], frame["b"], frame["low"])]
            yield pd.DataFrame({"id": frame["id"], "chunk": frame["chunk"], "ids": ids})

    chunks = pinned(giants.mapInPandas(cut, "id long, chunk long, low long, start long, end long, text string")
                    .repartition("id", "chunk"))
    moves = chunks.mapInPandas(transfers, "id long, chunk long, a long, p string, b long, q string, end long")
    bounds = moves.groupBy("id").applyInPandas(scan, "id long, chunk long, a long, b long")
    return (chunks.join(bounds, ["id", "chunk"]).mapInPandas(encode, "id long, chunk long, ids array<int>")
            .groupBy("id").agg(F.array_sort(F.collect_list(F.struct("chunk", "ids"))).alias("parts"))
            .select("id", F.flatten("parts.ids").alias("token_ids")))


def encode_texts(docs: DataFrame, model_path: str | None = None, giant_chars: int = GIANT_CHARS,
                 order: str | None = None) -> DataFrame:
    """``docs`` plus ``token_ids``, which replaces a column of this name; sorted by the column ``order``, if given.

    NULL and empty texts have no ids; repeated rows are encoded alike."""
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    @pandas_udf("array<int>")
    def encoded(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(model.value)
        for some in _slices(texts):
            yield pd.Series([np.array(codec.encode(t or ""), dtype=np.int32) for t in some], dtype=object)

    giant = F.coalesce(F.char_length("text") > giant_chars, F.lit(False))
    rows = boxed(docs, "text", without=("text",))
    long = pinned(rows.where(giant).withColumn("id", F.monotonically_increasing_id()))
    ids = pinned(_encode_chunks(long.select("id", "text"), model))
    # Giant texts bring their ids along; all others are encoded where they end up.
    every = (rows.where(~giant).withColumn("given", F.lit(None).cast("array<int>"))
             .unionByName(long.join(ids, "id").select("text", "_row", F.col("token_ids").alias("given"))))
    if order:
        every = every.repartitionByRange(f"_row.{order}").sortWithinPartitions(f"_row.{order}")
    own = encoded(F.when(F.col("given").isNull(), F.col("text")))
    return unboxed(every, docs.columns, text=F.col("text"), token_ids=F.coalesce("given", own))


def decode_ids(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """``encoded`` plus ``decoded``, the text that its ``token_ids`` spell (NULL ids: NULL)."""
    model = encoded.sparkSession.sparkContext.broadcast(read_model(model_path))

    @pandas_udf("string")
    def decoded(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        whole = _codec(model.value).whole
        for some in _slices(ids):
            yield pd.Series([None if i is None else whole.decode(i.tolist()) for i in some], dtype=object)

    return encoded.withColumn("decoded", decoded("token_ids"))


def encode_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's token ids, their number, and whether they decode to the very same text."""
    coded = decode_ids(encode_texts(table(spark, base, "documents").select("doc_id", "text")))
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"))
