"""Quality rules: counts over words and lines, and a line model that tells content from boilerplate.

A linear-chain conditional random field scores each line by its make-up and by the line
before it. The likeliest labelling of a document's lines (Viterbi) gives the share of its
text that is content, and that share decides whether the document stays.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.texts import documents, free_name, shingles, small_batches, utf8

SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
DIGITS = b"0123456789"
MARKS = b"!?=_~^\\/{}[]"
NOT_COUNTED = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))  # white space and continuation bytes

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5
MIN_CONTENT = 0.5
TRAIN_DOCS = 1_000
TRAIN_LINES = 50
RULES_TYPE = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "base_failed boolean, content_share double, kept boolean")


def repeated_words(words: list[bytes]) -> int:
    """Words inside five-word windows that occur twice or more in the text."""
    if len(words) < WINDOW_WORDS:
        return 0
    windows = shingles(words, WINDOW_WORDS)
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    at = np.flatnonzero([counts[w] > 1 for w in windows])
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + WINDOW_WORDS, -1)
    return int((edges.cumsum() > 0).sum())


def duplicate_lines(lines: list[bytes]) -> int:
    """Lines with a word that equal an earlier line."""
    worded = [x for x in lines if x and not x.isspace()]
    return len(worded) - len(set(worded))


def line_features(lines: list[bytes]) -> np.ndarray:
    """One row per line: shares of its characters and words that tell prose from other text."""
    out, seen = [], set()
    for line in lines:
        words, n = line.split(), max(1, len(line))
        share = lambda chars: 1 - len(line.translate(None, chars)) / n
        out.append((1.0, share(SYMBOLS), share(UPPER), share(DIGITS), share(MARKS), share(LETTERS),
                    1 - len(set(words)) / max(1, len(words)), min(len(line) / max(1, len(words)), 30) / 30,
                    min(len(words), 50) / 50, float(line in seen)))
        seen.add(line)
    return np.array(out)


@dataclass(frozen=True)
class LineModel:
    """Weights for 'content' against 'boilerplate', and a bonus for two lines with equal labels."""

    weights: np.ndarray
    stay: float

    def content(self, lines: list[bytes]) -> np.ndarray:
        """Viterbi decoding: True for each line that is content."""
        scores = (line_features(lines) @ self.weights).tolist()
        good, bad, back = 0.0, 0.0, []
        for s in scores:
            from_good, from_bad = (good + self.stay >= bad), (good > bad + self.stay)
            good, bad = (good + self.stay if from_good else bad) + s, good if from_bad else bad + self.stay
            back.append((from_good, from_bad))
        state, labels = good >= bad, []
        for from_good, from_bad in reversed(back):
            labels.append(state)
            state = from_good if state else from_bad
        return np.array(labels[::-1], bool)


#: Calls every line content, for tables without labels.
NO_LABELS = LineModel(np.array([1.0] + [0.0] * 9), 0.0)


def joined_examples(documents: list[tuple[np.ndarray, int]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Lines of good and bad documents one after another, each with its document's label.

    Documents are paired in order, those of the rarer label again and again. Every other pair begins
    with the bad one. So the model sees lines of both labels in one text, and where they meet.
    """
    good, bad = ([x for x, label in documents if label == kind] for kind in (1, 0))
    joined = []
    for i in range(max(len(good), len(bad)) if good and bad else 0):
        parts = [(good[i % len(good)], 1), (bad[i % len(bad)], 0)]
        if i % 2:
            parts.reverse()
        joined.append((np.concatenate([x for x, _ in parts]), np.repeat([y for _, y in parts], [len(x) for x, _ in parts])))
    return joined


def fit_line_model(documents: list[tuple[np.ndarray, int]], steps: int = 150, rate: float = 3.0) -> LineModel:
    """Maximises the likelihood of line labels, given (line features, label) of whole documents.

    Examples are :func:`joined_examples`. Forward and backward sums run over all of them at once.
    """
    examples = joined_examples(documents)
    if not examples:
        return NO_LABELS
    longest = max(len(x) for x, _ in examples)
    x = np.zeros((len(examples), longest, examples[0][0].shape[1]))
    real = np.zeros((len(examples), longest))
    y = np.zeros(real.shape)
    for i, (rows, label) in enumerate(examples):
        x[i, :len(rows)], real[i, :len(rows)], y[i, :len(rows)] = rows, 1, label
    weight = 1 / real.sum(1) / len(y)
    pairs = real[:, 1:]
    equal = (y[:, 1:] == y[:, :-1]) * pairs
    w, stay = np.zeros(x.shape[2]), 0.0
    for _ in range(steps):
        score = np.stack([np.zeros(real.shape), x @ w], -1) * real[..., None]
        link = np.array([[stay, 0.0], [0.0, stay]])
        ahead, behind = np.zeros(score.shape), np.zeros(score.shape)
        ahead[:, 0] = score[:, 0]
        for t in range(1, longest):
            step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + link, axis=1) + score[:, t]
            ahead[:, t] = np.where(real[:, t, None] > 0, step, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(behind[:, t + 1, None] + score[:, t + 1, None] + link, axis=2)
            behind[:, t] = np.where(real[:, t + 1, None] > 0, step, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        chance = np.exp(ahead[..., 1] + behind[..., 1] - total[:, None]) * real
        same = np.exp(ahead[:, :-1] + score[:, 1:] + stay + behind[:, 1:] - total[:, None, None]).sum(-1) * pairs
        w = w + rate * (np.einsum("ntf,nt,n->f", x, y - chance, weight) - 1e-4 * w)
        stay += rate * (((equal - same).sum(1) * weight).sum() - 1e-2 * stay)
    return LineModel(w, float(stay))


def train_line_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     label_col: str = "quality", max_docs: int = TRAIN_DOCS, max_lines: int = TRAIN_LINES) -> LineModel:
    """Fits the line model on at most ``max_docs`` labelled documents of at most ``max_lines`` lines.

    Documents are picked by a hash of their id, half of them good ones. A line's label is that of
    its document. Without documents of both labels all lines count as content.
    """
    small_batches(docs.sparkSession)

    @F.pandas_udf("binary")
    def features(data: pd.Series) -> pd.Series:
        return pd.Series([line_features(x.split(b"\n")).astype("<f4").tobytes() for x in data], dtype=object)

    rank = F.xxhash64("key")
    known = labels.select(F.col(id_col).alias("key"), F.col(label_col).cast("int").alias("label"))
    picked = None
    for label in (0, 1):
        part = known.where(F.col("label") == label).orderBy(rank, "key").limit(max_docs // 2)
        picked = part if picked is None else picked.union(part)
    rows = (docs.select(F.col(id_col).alias("key"), utf8(F.col(text_col)).alias("body"))
            .join(F.broadcast(picked), "key")
            .where(F.size(F.split(F.col("body").cast("string"), "\n", -1)) <= max_lines)
            .select("label", features("body").alias("x")).collect())
    return fit_line_model([(np.frombuffer(r["x"], "<f4").reshape(-1, 10).astype(float), r["label"]) for r in rows])


def quality_rules(text: Column, model: LineModel) -> Column:
    """The rules' counts and verdict on each text, as one struct column.

    ``base_failed``: fewer than ten words, or over a fifth of them in repeated windows.
    ``kept``: not so, and at least half of the text's bytes are in content lines. A null
    or empty text has no words and fails.
    """
    def judge(data: bytes) -> tuple:
        words, lines = data.split(), data.split(b"\n")
        repeated = repeated_words(words)
        failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEAT_PERCENT * len(words)
        sizes = np.array([len(x) for x in lines])
        share = float(sizes[model.content(lines)].sum() / max(1, sizes.sum()))
        return (len(words), len(data.translate(None, NOT_COUNTED)), len(data) - len(data.translate(None, SYMBOLS)),
                duplicate_lines(lines), repeated, failed, share, not failed and share >= MIN_CONTENT)

    names = [c.split()[0] for c in RULES_TYPE.split(", ")]

    @F.pandas_udf(RULES_TYPE)
    def rules(data: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(x) for x in data], columns=names)
    return rules(utf8(text))


def keep_good_documents(docs: DataFrame, model: LineModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text the rules keep, with all their columns."""
    small_batches(docs.sparkSession)
    name = free_name(docs, "rules")
    return docs.withColumn(name, quality_rules(F.col(text_col), model)).where(F.col(f"{name}.kept")).drop(name)


def labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/labels.parquet")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's rule counts and whether it is fit for training."""
    docs = documents(spark, sf_dir)
    model = train_line_model(docs, labels(spark, sf_dir))
    return docs.select("doc_id", quality_rules(F.col("text"), model).alias("r")).select("doc_id", "r.*")
