"""Hierarchical packing of documents into training sequences of several lengths.

Documents are routed to the shortest context size that holds them. Windows of each size
are opened by its longest pieces, and what is left of a window is filled from shorter
pieces; when none fits, one is cut to measure. So windows are full, most documents stay
whole, and short documents don't occupy long contexts. Sequences are then dealt into training
steps of equal numbers of tokens.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.llm.texts import documents, small_batches, utf8
from ledgerframe.llm.tokens import tokenizer_path, word_encoder
from ledgerframe.session import broadcast_if_small, stored

WORD_VOCABULARY = "word_bpe_49k.json"
END_ID = 2
TIERS = (512, 1024, 2048, 4096)
STEP_TOKENS = 32_768
# Tokens that a task gathers before it packs them: some hundred long windows.
BUFFER_TOKENS = 1_000_000

# A piece: length, number (a tie-break), (document id, document tokens), start, token ids.
Piece = tuple[int, int, tuple, int, np.ndarray]


class Packer:
    """Packs the documents of one task; ``rows`` collects finished pieces."""

    def __init__(self, task: int, tiers: tuple[int, ...]):
        self.task, self.tiers = task, tiers
        self.pieces: list[Piece] = []
        self.tokens = self.made = self.numbered = 0
        self.by_size: dict[int, int] = {}
        self.rows: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        """Takes a document; its full longest windows are sequences at once."""
        doc, window = (doc_id, len(ids)), self.tiers[-1]
        whole = len(ids) // window * window
        for start in range(0, whole, window):
            self._emit([(window, 0, doc, start, ids[start:start + window])], window)
        if whole < len(ids):
            self._put(doc, whole, ids[whole:])

    def _put(self, doc: tuple, start: int, ids: np.ndarray) -> None:
        self.numbered += 1
        self.pieces.append((len(ids), self.numbered, doc, start, ids))
        self.tokens += len(ids)

    def pack(self, last: bool) -> None:
        """Packs what was gathered; all but one partly filled window, unless it is the last call."""
        queue = sorted(self.pieces, key=lambda p: p[:2])
        self.pieces, self.tokens = [], 0
        while queue:
            first = queue.pop()
            size = next(t for t in self.tiers if t >= first[0])
            held, gap = [first], size - first[0]
            while gap and queue:
                at = bisect_right(queue, gap, key=lambda p: p[0])
                if at:
                    piece = queue.pop(at - 1)
                else:
                    length, number, doc, start, ids = queue.pop(0)
                    piece = (gap, number, doc, start, ids[:gap])
                    insort(queue, (length - gap, number, doc, start + gap, ids[gap:]), key=lambda p: p[:2])
                held.append(piece)
                gap -= piece[0]
            if not gap:
                self._emit(held, size)
            elif last:
                self._emit_tail(held)
            else:
                for _, _, doc, start, ids in held:
                    self._put(doc, start, ids)

    def _emit(self, held: list[Piece], size: int) -> None:
        nth = self.by_size.get(size, 0)
        self.by_size[size] = nth + 1
        sequence = (self.task << 32) + self.made
        self.made += 1
        offset = 0
        for length, _, doc, start, ids in held:
            self.rows.append((doc[0], start, length, doc[1], sequence, offset, size, nth,
                              ids.astype("<u4").tobytes()))
            offset += length

    def _emit_tail(self, held: list[Piece]) -> None:
        """A task's last tokens, cut at powers of two so that they need no padding either."""
        left = sum(p[0] for p in held)
        held = held[::-1]
        while left:
            size = gap = 1 << left.bit_length() - 1
            part = []
            while gap:
                length, number, doc, start, ids = held.pop()
                if length > gap:
                    held.append((length - gap, number, doc, start + gap, ids[gap:]))
                    length, ids = gap, ids[:gap]
                part.append((length, number, doc, start, ids))
                gap -= length
            self._emit(part, size)
            left -= size


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None,
                   tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """Packs all documents into sequences whose lengths are those in ``tiers``.

    One row per piece: the id, ``start`` (tokens of the document before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, ``sequence_length``,
    ``nth`` (how many sequences of that length its task made before) and ``ids`` (little-endian
    unsigned 32-bit). ``tiers`` are ascending powers of two. Every token is in exactly one piece and no sequence has padding: a
    task's last tokens go to sequences of smaller powers of two.

    A document is its tokens and an end token, so null and empty texts are one token. Ids
    may repeat or be null: pieces belong to rows. Other columns are not carried. An empty
    table gives no rows. Tasks pack their own rows without a shuffle and hold about
    a million tokens at a time. Sequence numbers depend on how rows lie in partitions.
    """
    small_batches(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(vocabulary or tokenizer_path(WORD_VOCABULARY)).read_text(encoding="utf-8"))
    columns = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "sequence_length", "nth", "ids"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(definition.value)
        packer = Packer(TaskContext.get().partitionId(), tiers)

        def done() -> pd.DataFrame:
            rows, packer.rows = packer.rows, []
            return pd.DataFrame(rows, columns=columns)

        for batch in batches:
            for doc_id, text in zip(batch["id"].array, batch["body"].array):
                packer.add(None if pd.isna(doc_id) else doc_id, np.append(encoder.encode(text), np.uint32(END_ID)))
                if packer.tokens >= BUFFER_TOKENS or len(packer.rows) >= 10_000:
                    packer.pack(last=False)
                    yield done()
        packer.pack(last=True)
        yield done()

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), utf8(F.col(text_col)).alias("body"))
            .mapInPandas(pack, f"id {id_type}, start long, length long, doc_tokens long, sequence_id long, "
                               "offset long, sequence_length long, nth long, ids binary")
            .withColumnRenamed("id", id_col))


def group_steps(pieces: DataFrame, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Adds ``step_group``, the number of the training step that a piece's sequence belongs to, in place of ``nth``.

    Sequences of all tasks are lined up from long to short and cut into steps. Each step but the
    last holds ``step_tokens`` if that is a multiple of the longest sequence, and has sequences
    of one length, except where one length ends and the next begins.

    ``pieces`` is the result of :func:`pack_documents`; its ``ids`` may be left out. It is stored
    first, since a second run could pack in another way. Only numbers of sequences for each
    task and length are added up. An empty table gives no rows.
    """
    pieces = stored(pieces, "pieces").withColumn("task", F.shiftright("sequence_id", 32))
    key = ["task", "sequence_length"]
    counts = pieces.where("offset = 0").groupBy(*key).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("sequence_length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = counts.select(*key, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # One row for each length, of which there are as many as powers of two up to the longest.
    longer = Window.orderBy(F.desc("sequence_length")).rowsBetween(Window.unboundedPreceding, -1)
    lengths = counts.groupBy("sequence_length").agg(F.sum(F.col("n") * F.col("sequence_length")).alias("tokens")).select(
        "sequence_length", F.coalesce(F.sum("tokens").over(longer), F.lit(0)).alias("longer"))
    places = broadcast_if_small(tasks.join(F.broadcast(lengths), "sequence_length"))
    tokens_before = F.col("longer") + (F.col("before") + F.col("nth")) * F.col("sequence_length")
    return (pieces.join(places, key).withColumn("step_group", F.floor(tokens_before / step_tokens))
            .select(*(c for c in pieces.columns if c not in ("task", "nth")), "step_group"))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces' places, with a checksum in place of their token ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "sequence_length", "nth")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens, one row per piece."""
    return group_steps(piece_digests(pack_documents(documents(spark, sf_dir))))
