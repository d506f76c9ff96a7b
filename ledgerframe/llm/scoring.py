"""Language-model scores by a hierarchical Pitman-Yor model.

The context of a word is the word before it. Every context has a restaurant in which the
words seen there are seated at tables, and every table sends one customer to the restaurant
that all contexts share. A new table there is served any word with equal chance, also one of
those that training has not met. Gibbs sampling seats both levels; predictions use mean
numbers of tables over several draws.

Counts of word pairs and the restaurants are tables that Spark aggregates and joins, so
neither the vocabulary nor the pairs have to fit into one task. Words are joined by 64-bit hashes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import TypeVar

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerframe.llm.texts import documents, utf8
from ledgerframe.session import fresh_path

END = xxh64_intdigest(b"\n")  # stands for the end of a text and comes before its first word; no word contains white space

CONCENTRATION = 1.0
WARM_UP = 2
DRAWS = 4
# Words that a task looks at together, and those that it counts before it hands them on.
SLICE = 250_000
HELD_WORDS = 2_000_000
# At most so many of the most frequent words and pairs are sent to every task, a few megabytes each.
FREQUENT_WORDS = 32_768
FREQUENT_PAIRS = 262_144

Number = TypeVar("Number", np.ndarray, Column)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once into the shared folder, where hashes and counts take less room than in a checkpoint."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_pairs(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The text's number, the previous word and the word, for all words and ends of some texts at a time."""
    keys, lengths, first = [], [], 0

    def done() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        both = np.array([END, *keys], np.uint64).view(np.int64)
        return np.repeat(np.arange(first, first + len(lengths)), lengths), both[:-1], both[1:]

    for text in texts:
        words = text.lower().split()
        keys += map(xxh64_intdigest, words)
        keys.append(END)
        lengths.append(len(words) + 1)
        if len(keys) > SLICE:
            yield done()
            first += len(lengths)
            keys, lengths = [], []
    if lengths:
        yield done()


def count_pairs(rows: DataFrame) -> DataFrame:
    """(previous, word, n) for all pairs in ``rows`` (text, trained); n counts those in training texts, or is 0."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[np.ndarray, ...]] = []

        def done() -> pd.DataFrame:
            previous, word, n = map(np.concatenate, zip(*held))
            held.clear()
            order = np.lexsort((word, previous))
            previous, word = previous[order], word[order]
            new = np.flatnonzero(np.append(True, (previous[1:] != previous[:-1]) | (word[1:] != word[:-1])))
            return pd.DataFrame({"previous": previous[new], "word": word[new], "n": np.add.reduceat(n[order], new)})

        for batch in batches:
            trained = batch["trained"].to_numpy(np.int64)
            for text, previous, word in word_pairs(batch["body"]):
                held.append((previous, word, trained[text]))
                if sum(len(h[0]) for h in held) > HELD_WORDS:
                    yield done()
        if held:
            yield done()

    return (rows.select("trained", utf8(F.col("text")).alias("body"))
            .mapInPandas(count, "previous long, word long, n long")
            .groupBy("previous", "word").agg(F.sum("n").alias("n")))


def by_word(pairs: DataFrame, **columns: tuple[Column, Column]) -> DataFrame:
    """Sums by word; each column has a value for the pair's previous word and one for its word."""
    sides = (F.struct(F.col(side).alias("key"), *(both[i].alias(name) for name, both in columns.items()))
             for i, side in enumerate(("previous", "word")))
    return pairs.select(F.inline(F.array(*sides))).groupBy("key").agg(*(F.sum(c).alias(c) for c in columns))


def count_words(pairs: DataFrame) -> DataFrame:
    """One row per word, with one table for each pair at first.

    ``total`` counts the word in training texts, which is also how many customers its
    restaurant has. ``tables`` are in its restaurant, ``served`` those that serve it
    elsewhere, ``roots`` those that serve it in the shared restaurant. ``single_tables`` and
    ``single_served`` are the parts that never change, because the pair occurs once.
    """
    none, seen, once = F.lit(0).cast("long"), (F.col("n") > 0).cast("double"), (F.col("n") == 1).cast("double")
    zero = F.lit(0.0)
    return by_word(pairs, total=(none, F.col("n")), tables=(seen, zero), served=(zero, seen),
                   single_tables=(once, zero), single_served=(zero, once)).withColumn(
        "roots", (F.col("total") > 0).cast("double"))


@dataclass(frozen=True)
class Sizes:
    """What all restaurants share: discounts, and totals of the shared restaurant and the vocabulary."""

    discount: float
    root_discount: float
    tokens: int
    words: int
    unseen: float  # estimated number of words that training has not met
    served: float
    roots: float

    @property
    def any_word(self) -> float:
        """Weight of a new table in the shared restaurant that serves one certain word."""
        return (CONCENTRATION + self.root_discount * self.roots) / (self.words + self.unseen)

    def shared(self, served: Number, roots: Number) -> Number:
        """Shared probability of words seen in training."""
        return (served - self.root_discount * roots + self.any_word) / (CONCENTRATION + self.served)

    @property
    def new_word(self) -> float:
        """Shared probability of all words together that training has not met."""
        return self.unseen * self.any_word / (CONCENTRATION + self.served)


def first_sizes(pairs: DataFrame, words: DataFrame) -> Sizes:
    """Discounts and the number of unseen words (Chao's estimate) from how many counts are one and two."""
    times = lambda column, k: F.count(F.when(F.col(column) == k, 1))
    once, twice = pairs.agg(times("n", 1), times("n", 2)).first()
    tokens, n, served, root_once, root_twice, rare, less_rare = words.agg(
        F.sum("total"), F.count(F.when(F.col("total") > 0, 1)), F.sum("served"), times("served", 1), times("served", 2),
        times("total", 1), times("total", 2)).first()
    discount, root_discount = (min(0.95, max(0.05, a / max(1, a + 2 * b)))
                               for a, b in ((once, twice), (root_once, root_twice)))
    return Sizes(discount, root_discount, tokens or 0, n, 1 + rare * max(0, rare - 1) / (2 * (less_rare + 1)),
                 served or 0.0, n)


def seen_most(rows: DataFrame, count: str, at_most: int) -> Column:
    """Condition for the rows above the lowest count that no more than ``at_most`` rows reach.

    The limit comes from a histogram of logarithms, a few hundred numbers.
    """
    lowest, total = None, 0
    for step, n in sorted(rows.where(F.col(count) > 0).groupBy(F.floor(F.log2(count) * 8)).count().collect(),
                          reverse=True):
        total += n
        if total > at_most:
            break
        lowest = step
    return F.lit(False) if lowest is None else F.col(count) >= 2 ** (lowest / 8)


def look_up(rows: DataFrame, side: str, words: DataFrame, frequent: Column, **columns: Column) -> DataFrame:
    """Adds columns of the word in column ``side``.

    Pairs of the frequent words stay where they are and the words are sent to them; no other
    word has enough pairs to burden one task.
    """
    wanted = [F.col("key").alias(side), *(c.alias(name) for name, c in columns.items())]
    near = F.broadcast(words.where(frequent).select(*wanted))
    return rows.join(near, side).unionByName(
        rows.join(near.select(side), side, "left_anti").join(words.where(~frequent).select(*wanted), side))


def seat(customers: np.ndarray, grow: np.ndarray, step: np.ndarray, discount: float,
         rng: np.random.Generator) -> np.ndarray:
    """Seats each word's customers one after another and returns its number of tables.

    A customer opens a table with weight ``grow`` (plus ``step`` for each table the word has),
    or joins one with the weight of those seated less the discounts. How many join before the
    next table opens is geometric with a beta-distributed chance, so whole runs are drawn at once.
    """
    tables = np.ones(len(customers), np.int64)
    at, seated = np.arange(len(customers)), np.ones(len(customers))
    while len(at := at[seated[at] < customers[at]]):
        chance = rng.beta(grow[at] + step[at] * tables[at], seated[at] - discount * tables[at])
        seated[at] += rng.geometric(np.clip(chance, 1e-15, 1))
        at = at[seated[at] <= customers[at]]
        tables[at] += 1
    return tables


def _random(keys: pd.Series) -> np.random.Generator:
    return np.random.default_rng(zlib.crc32(keys.to_numpy(np.int64).tobytes()))


def seat_pairs(repeated: DataFrame, words: DataFrame, frequent: Column, sizes: Sizes, draws: int) -> DataFrame:
    """Draws the tables of each pair given all others; the mean, if there are several draws."""
    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rng, shared = _random(rows["word"]), rows["shared"].to_numpy()
            others = (CONCENTRATION + sizes.discount * (rows["all_tables"] - rows["tables"]).to_numpy()) * shared
            rows["tables"] = sum(seat(rows["n"].to_numpy(), others, sizes.discount * shared, sizes.discount, rng)
                                 for _ in range(draws)) / draws
            yield rows[["previous", "word", "n", "tables"]]

    rows = look_up(repeated, "previous", words, frequent, all_tables=F.col("tables"))
    rows = look_up(rows, "word", words, frequent, shared=sizes.shared(F.col("served"), F.col("roots")))
    return rows.mapInPandas(draw, "previous long, word long, n long, tables double")


def seat_words(words: DataFrame, seated: DataFrame, sizes: Sizes, draws: int) -> DataFrame:
    """``words`` with the tables of ``seated``, and the shared restaurant seated anew."""
    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rng, customers = _random(rows["key"]), rows["served"].to_numpy()
            # Weight of a new table for the word: what others have opened, then a step for each of its own.
            share = 1 / (sizes.words + sizes.unseen)
            others = (CONCENTRATION + sizes.root_discount * (sizes.roots - rows["roots"].to_numpy())) * share
            step = np.full(len(rows), sizes.root_discount * share)
            drawn = sum(seat(customers, others, step, sizes.root_discount, rng) for _ in range(draws)) / draws
            rows["roots"] = np.where(customers > 0, drawn, 0)
            yield rows

    zero = F.lit(0.0)
    sums = by_word(seated, more_tables=(F.col("tables"), zero), more_served=(zero, F.col("tables")))
    rows = words.join(sums, "key", "left").select(
        "key", "total", (F.col("single_tables") + F.coalesce("more_tables", zero)).alias("tables"),
        F.round(F.col("single_served") + F.coalesce("more_served", zero)).alias("served"),
        "single_tables", "single_served", "roots")
    return rows.mapInPandas(draw, rows.schema)


def fit(pairs: DataFrame) -> tuple[DataFrame, DataFrame, Sizes, Column]:
    """(previous, word, n, tables) for all pairs, the words, the sizes, and which words are frequent."""
    words = written(count_words(pairs), "words")
    sizes, frequent = first_sizes(pairs, words), seen_most(words, "total", FREQUENT_WORDS)
    seated = pairs.where("n > 1").withColumn("tables", F.lit(1.0))
    for draws in [1] * WARM_UP + [DRAWS]:
        seated = written(seat_pairs(seated, words, frequent, sizes, draws), "seated")
        words = written(seat_words(words, seated, sizes, draws), "words")
        served, roots = words.agg(F.sum("served"), F.sum("roots")).first()
        sizes = replace(sizes, served=served or 0.0, roots=roots or 0.0)
    single = pairs.where("n < 2").withColumn("tables", F.col("n").cast("double"))
    return single.unionByName(seated), words, sizes, frequent


def predictions(pairs: DataFrame, words: DataFrame, sizes: Sizes, frequent: Column) -> DataFrame:
    """(previous, word, total, p): how often the word was seen, and its probability after the previous one."""
    rows = look_up(pairs, "previous", words, frequent, customers=F.col("total"), all_tables=F.col("tables"))
    rows = look_up(rows, "word", words, frequent, total=F.col("total"), shared=F.when(
        F.col("total") > 0, sizes.shared(F.col("served"), F.col("roots"))).otherwise(sizes.new_word))
    own = F.col("n") - sizes.discount * F.col("tables")
    ask = CONCENTRATION + sizes.discount * F.col("all_tables")
    return rows.select("previous", "word", "total",
                       ((own + ask * F.col("shared")) / (CONCENTRATION + F.col("customers"))).alias("p"))


def _mixed(previous: np.ndarray, word: np.ndarray) -> np.ndarray:
    return previous * np.int64(0x1E3779B97F4A7C15) ^ word


def score_documents(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fits the model on the rows where ``train`` holds and scores all rows.

    Returns the id, ``trained``, ``n_tokens`` (words and the end), ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (add-one unigrams) and ``score``, both as log10 of the
    text's probability. A word never seen in training counts as 'a new word'. Perplexity is
    10 ** (-score / n_tokens).

    A null text is empty: one end token. Rows are scored each for itself, also those that
    repeat an id. Without training texts every word is new. Other columns are not carried.

    Tasks look up the most frequent pairs themselves. Only the rare ones are shuffled to meet
    their predictions; no rare pair is frequent enough to burden one task.
    """
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(train, F.lit(False)).alias("trained"))
    counted = written(count_pairs(rows), "pairs")
    pairs, words, sizes, frequent = fit(counted)
    base_total = sizes.tokens + sizes.words + 1

    top = predictions(pairs.where(seen_most(counted, "n", FREQUENT_PAIRS)), words, sizes, frequent).toPandas()
    place = _mixed(top["previous"].to_numpy(np.int64), top["word"].to_numpy(np.int64))
    top = top.iloc[np.argsort(place)]
    # The last row equals no pair, so that every search ends at a row.
    known_pairs = docs.sparkSession.sparkContext.broadcast((
        np.append(np.sort(place), np.iinfo(np.int64).max), np.append(top["previous"].to_numpy(np.int64), 0),
        np.append(top["word"].to_numpy(np.int64), 0), np.log10(top["p"].to_numpy(float)),
        np.log10((top["total"].to_numpy(float) + 1) / base_total)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, befores, afters, logs, base_logs = known_pairs.value
        names = ["row", "id", "trained", "previous", "word", "n", "n_known", "base", "score"]
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            size = len(batch)
            n, n_known, base, total = np.zeros(size, int), np.zeros(size, int), np.zeros(size), np.zeros(size)
            for text, previous, word in word_pairs(batch["body"]):
                at = np.minimum(np.searchsorted(places, _mixed(previous, word)), len(places) - 1)
                known = (befores[at] == previous) & (afters[at] == word) & (at < len(logs))
                hit, owner = at[known], text[known]
                n += np.bincount(text, minlength=size)
                n_known += np.bincount(owner, minlength=size)
                base += np.bincount(owner, base_logs[hit], size)
                total += np.bincount(owner, logs[hit], size)
                yield pd.DataFrame({"row": row + text[~known], "previous": previous[~known], "word": word[~known]}
                                   ).reindex(columns=names).astype({"id": object, "trained": object})
            # The row's own part gets a key that spreads rows and equals no pair.
            own = row + np.arange(size)
            yield pd.DataFrame({"row": own, "id": batch["id"], "trained": batch["trained"], "previous": own, "word": own,
                                "n": n, "n_known": n_known, "base": base, "score": total})
            row += size

    parts = rows.select("id", "trained", utf8(F.col("text")).alias("body")).mapInPandas(
        score, "row long, id string, trained boolean, previous long, word long, n long, n_known long, "
               "base double, score double")
    is_rare = F.col("n").isNull()
    return (parts.join(predictions(pairs, words, sizes, frequent), ["previous", "word"], "left")
            .select("row", "id", "trained", F.coalesce("n", F.lit(0)).alias("n"),
                    F.when(is_rare, (F.col("total") > 0).cast("long")).otherwise(F.col("n_known")).alias("n_known"),
                    F.when(is_rare, F.log10((F.col("total") + 1) / F.lit(float(base_total))))
                    .otherwise(F.col("base")).alias("base"),
                    F.when(is_rare, F.log10("p")).otherwise(F.col("score")).alias("score"))
            .groupBy("row").agg(F.max("id").cast(docs.schema[id_col].dataType).alias(id_col),
                                F.max("trained").alias("trained"),
                                F.sum("n").alias("n_tokens"), F.sum("n_known").alias("n_known"),
                                F.lit(sizes.tokens).cast("long").alias("train_tokens"),
                                F.sum("base").alias("base_score"), F.sum("score").alias("score"))
            .drop("row"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's log10 probability; a seventh of the documents is held out from training."""
    train = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 != 2, F.lit(True))
    scored = score_documents(documents(spark, sf_dir), train)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
