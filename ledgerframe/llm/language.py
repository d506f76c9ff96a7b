"""Language identification in two steps: the language family first, then the language in it.

Texts are described by the three-byte sequences they consist of. One linear support vector
machine for each family tells it from the rest. Within a family, where languages are alike,
one machine for each pair of languages votes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.llm.texts import documents, utf8

# Families of widely written languages, by two-letter code. Others are families of their own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz"),
}
FAMILY_OF = {language: family for family, members in FAMILIES.items() for language in members}

UNDETERMINED = "und"
BINS = 4096
# Documents of each language that the machines learn from.
SAMPLE_PER_LANGUAGE = 300
ASCII_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123))


def has_letter(data: bytes) -> bool:
    return len(data.translate(None, ASCII_LETTERS)) < len(data) or any(c.isalpha() for c in data.decode())


def profile(data: bytes) -> np.ndarray:
    """Roots of the hashed counts of all three-byte sequences, scaled to unit length."""
    b = np.frombuffer(b" " + data.lower() + b" ", np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(BINS, np.float32)
    codes = (b[:-2] | b[1:-1] << 8 | b[2:] << 16) * np.uint32(2_654_435_761) >> np.uint32(20)
    counts = np.sqrt(np.bincount(codes, minlength=BINS).astype(np.float32))
    return counts / np.linalg.norm(counts)


def fit_svm(x: np.ndarray, positive: np.ndarray, rounds: int = 300, penalty: float = 1e-3) -> np.ndarray:
    """Weights and constant of a linear support vector machine, by averaged subgradient steps.

    Both classes weigh the same. With one class only, the constant alone decides.
    """
    if positive.all() or not positive.any():
        return np.append(np.zeros(x.shape[1]), 1.0 if positive.all() else -1.0)
    x = np.column_stack([x, np.ones(len(x))])
    y = np.where(positive, 1.0, -1.0)
    weight = np.where(positive, 0.5 / positive.mean(), 0.5 / (1 - positive.mean())) / len(y)
    w, total = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for t in range(1, rounds + 1):
        wrong = y * (x @ w) < 1
        w += ((weight * wrong * y) @ x - penalty * w) / (penalty * (t + 10))
        total += w * (t > rounds // 2)
    return total / (rounds - rounds // 2)


@dataclass(frozen=True)
class LanguageModel:
    """Machines by family, and by pair of languages of one family."""

    families: dict[str, np.ndarray] = field(default_factory=dict)
    pairs: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)
    members: dict[str, list[str]] = field(default_factory=dict)

    def predict(self, data: bytes) -> tuple[str, float]:
        if not self.families or not has_letter(data):
            return UNDETERMINED, 0.0
        x = np.append(profile(data), 1.0)
        chance = {f: _chance(x @ w) for f, w in self.families.items()}
        family = max(chance, key=chance.get)
        wins = dict.fromkeys(self.members[family], 0.0)
        for (a, b), w in self.pairs.items():
            if a in wins:
                p = _chance(x @ w)
                wins[a] += (p > 0.5) + p / 1000
                wins[b] += (p <= 0.5) + (1 - p) / 1000
        language = max(wins, key=wins.get)
        rivals = max(1, len(wins) - 1)
        share = wins[language] / (1.001 * rivals) if len(wins) > 1 else 1.0
        return language, float(chance[family] * share)


def _chance(margin: float) -> float:
    return float(1 / (1 + np.exp(-4 * np.clip(margin, -10, 10))))


def train_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                         per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learns from at most ``per_language`` documents of each language, picked by a hash of the id.

    Rows without a language or a text are left out. Each machine is fitted in a task of its
    own. Without any labelled text the model answers ``und``.
    """
    @F.pandas_udf("binary")
    def profiles(data: pd.Series) -> pd.Series:
        return pd.Series([profile(x).astype("<f2").tobytes() for x in data], dtype=object)

    known = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("body")) \
        .where(F.col("lang").isNotNull() & F.col("body").isNotNull())
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    picked = known.select("id", "lang").withColumn("place", place).where(F.col("place") <= per_language)
    sample = (known.join(F.broadcast(picked.select("id", "lang").distinct()), ["id", "lang"])
              .select("lang", profiles(utf8(F.col("body"))).alias("x")))

    languages = sorted(r["lang"] for r in picked.select("lang").distinct().collect())
    members: dict[str, list[str]] = {}
    for language in languages:
        members.setdefault(FAMILY_OF.get(language, language), []).append(language)
    tasks = [(f, None, lang, lang in own) for f, own in members.items() for lang in languages]
    tasks += [(a, b, lang, lang == a) for own in members.values()
              for i, a in enumerate(own) for b in own[i + 1:] for lang in (a, b)]
    if not tasks:
        return LanguageModel()

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("x")
        x = np.array([np.frombuffer(r, "<f2") for r in rows["x"]], np.float64)
        return pd.DataFrame([(*key, fit_svm(x, rows["positive"].to_numpy(bool)).tobytes())], columns=["a", "b", "w"])

    plan = docs.sparkSession.createDataFrame(tasks, "a string, b string, lang string, positive boolean")
    fitted = (sample.join(F.broadcast(plan), "lang").groupBy("a", "b")
              .applyInPandas(fit, "a string, b string, w binary").collect())
    machines = {(r["a"], r["b"]): np.frombuffer(r["w"]) for r in fitted}
    return LanguageModel({a: w for (a, b), w in machines.items() if b is None},
                         {k: w for k, w in machines.items() if k[1] is not None}, members)


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct (``lang``, ``score``) for each text; ``und`` with score 0 if it has no letter."""
    @F.pandas_udf("lang string, score double")
    def predicted(data: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(x) for x in data], columns=["lang", "score"])
    return predicted(utf8(text))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's predicted language; a third of the documents is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = documents(spark, sf_dir).withColumn("held_out", held_out)
    model = train_language_model(docs.where(~F.col("held_out")))
    return (docs.select("doc_id", "held_out", language_of(F.col("text"), model).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"))
