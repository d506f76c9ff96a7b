"""SentencePiece encoding and decoding with a Viterbi search that runs along the text.

The best segmentation has the highest total score of its pieces. The search keeps only as
many positions as the longest piece spans. Whenever all paths that are still open go back to
one boundary, the ids before it are final and leave the window, so memory does not grow with
the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path
from struct import pack

import numpy as np
import pandas as pd
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerframe.llm.texts import documents, utf8
from ledgerframe.llm.tokens import REMEMBERED_WORDS, tokenizer_path

PIECE_VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
# Steps between two looks for a common boundary.
LOOK_EVERY = 32
# Longer words are searched each time instead of being remembered.
REMEMBERED_CHARS = 64


class PieceCoder:
    """Encodes and decodes texts with a vocabulary of scored pieces that includes all bytes."""

    def __init__(self, definition: bytes):
        model = SentencePieceProcessor(model_proto=definition)
        ids = range(model.get_piece_size())
        self.byte_ids = [i for i in ids if model.is_byte(i)]
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.pieces = {model.id_to_piece(i): (model.get_score(i), i) for i in plain}
        self.longest = max(map(len, self.pieces))
        # Finds all pieces in a text, by the place where they end.
        self.found = Automaton()
        for p, (score, i) in self.pieces.items():
            self.found.add_word(p, (len(p), score, i))
        self.found.make_automaton()
        # Characters without a piece of their own are spelled in bytes.
        self.foreign = re.compile(f"([^{re.escape(''.join(p for p in self.pieces if len(p) == 1))}])")
        self.bytes_of = [b""] * len(ids)
        for p, (_, i) in self.pieces.items():
            self.bytes_of[i] = p.replace(SPACE, " ").encode()
        for value, i in enumerate(self.byte_ids):
            self.bytes_of[i] = bytes([value])
        # Where no piece goes on past a word's end, words can be searched one by one.
        self.by_word = not any(re.search(rf"[^{SPACE}]{SPACE}|\n", p) for p in self.pieces)
        self.known: dict[str, bytes] = {}

    def search(self, text: str) -> Iterator[int]:
        """The ids of the best segmentation, each given out as soon as it is final.

        No piece reaches across a character that must be spelled in bytes.
        """
        parts = self.foreign.split(text)
        if len(parts) == 1:
            return self._best_path(text)
        return chain.from_iterable(self._spell(p) if i % 2 else self._best_path(p) for i, p in enumerate(parts))

    def _spell(self, text: str) -> list[int]:
        return [self.byte_ids[b] for b in text.encode()]

    def _best_path(self, text: str) -> Iterator[int]:
        # Scores of the open boundaries, and the last piece's size and id on the best way to each but the first.
        scores, steps = [0.0], []
        here, best, step = 0, None, None
        for at, (size, gain, piece) in self.found.iter(text):
            if at != here:
                scores.append(best)
                steps.append(step)
                here, best = at, None
                if at % LOOK_EVERY == 0:
                    common = self._common(steps)
                    yield from self._ids(steps[:common])
                    scores, steps = [s - scores[common] for s in scores[common:]], steps[common:]
            value = scores[-size] + gain
            # Longer pieces come first, so of equal scores the longest last piece wins.
            if best is None or value > best:
                best, step = value, (size, piece)
        if text:
            yield from self._ids([*steps, step])

    def _common(self, steps: list[tuple[int, int]]) -> int:
        """The last boundary that lies on every open path."""
        ends = set(range(max(0, len(steps) - self.longest + 1), len(steps) + 1))
        while len(ends) > 1:
            last = max(ends)
            ends.remove(last)
            ends.add(last - steps[last - 1][0])
        return ends.pop()

    def _ids(self, steps: list[tuple[int, int]]) -> list[int]:
        """The pieces on the way to the last boundary."""
        out, end = [], len(steps)
        while end:
            size, piece = steps[end - 1]
            out.append(piece)
            end -= size
        return out[::-1]

    def _word(self, word: str) -> bytes:
        found = list(self.search(word))
        ids = pack(f"<{len(found)}i", *found)
        if len(word) <= REMEMBERED_CHARS:
            if len(self.known) > REMEMBERED_WORDS:
                self.known.clear()
            self.known[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, which gets a space in front; an empty text has none.

        A literal U+2581 is spelled in bytes, so that decoding gives back every text exactly.
        """
        if not text:
            return np.zeros(0, "<i4")
        if SPACE in text:
            parts = text.split(SPACE)
            mark = np.array(self._spell(SPACE), "<i4")
            ids = [self._encode_plain(" " + parts[0])]
            for part in parts[1:]:
                ids += [mark, self._encode_plain(part)]
            return np.concatenate(ids)
        return self._encode_plain(" " + text)

    def _encode_plain(self, text: str) -> np.ndarray:
        text = text.replace(" ", SPACE)
        if not self.by_word:
            return np.fromiter(self.search(text), "<i4")
        known, find = self.known, self._word
        return np.frombuffer(b"".join([known.get(w) or find(w) for w in WORDS.findall(text)]), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        return b"".join([self.bytes_of[i] for i in ids.tolist()])[1:].decode(errors="replace")


WORDS = re.compile(rf"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")


@lru_cache(maxsize=2)
def piece_coder(definition: bytes) -> PieceCoder:
    """One coder per Python process, shared by its tasks."""
    return PieceCoder(definition)


class PieceVocabulary:
    """A vocabulary file sent to the tasks once, and the columns made with it."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.definition = spark.sparkContext.broadcast(
            Path(path or tokenizer_path(PIECE_VOCABULARY)).read_bytes())

    def encoded(self, text: Column) -> Column:
        """Ids as little-endian signed 32-bit numbers; none for null or empty texts."""
        definition = self.definition

        @F.pandas_udf("binary")
        def encode(texts: pd.Series) -> pd.Series:
            coder = piece_coder(definition.value)
            return pd.Series([coder.encode(x.decode()).tobytes() for x in texts], dtype=object)
        return encode(utf8(text))

    def decoded(self, ids: Column) -> Column:
        definition = self.definition

        @F.pandas_udf("string")
        def decode(rows: pd.Series) -> pd.Series:
            coder = piece_coder(definition.value)
            return pd.Series([coder.decode(np.frombuffer(x, "<i4")) for x in rows], dtype=object)
        return decode(ids)


def encode_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     vocabulary: str | None = None) -> DataFrame:
    """(id, ``ids``, ``decoded``) for every row: piece ids and the text they decode to.

    Null and empty texts have no ids and decode to an empty text. Rows are coded one by one, so
    repeated ids do no harm. Other columns are not carried.
    """
    coder = PieceVocabulary(docs.sparkSession, vocabulary)
    return (docs.select(F.col(id_col), coder.encoded(F.col(text_col)).alias("ids"))
            .select(id_col, "ids", coder.decoded(F.col("ids")).alias("decoded")))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's number of pieces, a checksum of their ids, and the digest of the decoded text."""
    return (encode_documents(documents(spark, sf_dir))
            .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"),
                    F.crc32("ids").alias("ids_crc32"), F.sha2("decoded", 256).alias("decoded_sha256")))
