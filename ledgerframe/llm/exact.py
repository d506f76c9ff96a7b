"""Exact deduplication by composable polynomial fingerprints.

A text of bytes b0 b1 ... has the fingerprint sum(b_i * BASE^(n-1-i)) modulo a prime. The
fingerprint of two texts joined follows from theirs: shift the first by the length of the
second, then add. So the chunks of a huge document are hashed by many tasks and combined.
Texts with equal fingerprints are then compared chunk by chunk, which makes the result exact.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.llm.texts import ascii_lower, documents, free_name, small_batches, stored, utf8, whole_text

CHUNK_BYTES = 65_536
# Two primes below 2^31: products and chunk sums stay within 64 bits.
PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_103_515_245, 69_069)
PRINT_TYPE = "n_bytes long, h1 long, h2 long"


@lru_cache(maxsize=8)
def _powers(base: int, prime: int, size: int) -> np.ndarray:
    """base^(size-1) ... base^0 modulo the prime."""
    out = np.ones(size, np.uint64)
    for i in range(size - 2, -1, -1):
        out[i] = int(out[i + 1]) * base % prime
    return out


def chunk_print(data: bytes, primes: tuple[int, int] = PRIMES) -> tuple[int, int, int]:
    """Length and both hashes of at most ``CHUNK_BYTES`` bytes."""
    values = np.frombuffer(data, np.uint8).astype(np.uint64)
    return len(data), *(
        int((values * _powers(b, p, CHUNK_BYTES)[CHUNK_BYTES - len(data):]).sum() % np.uint64(p))
        for b, p in zip(BASES, primes))


def combine(parts: Iterable[tuple[int, int, int]], primes: tuple[int, int] = PRIMES) -> tuple[int, int, int]:
    """The fingerprint of the parts' texts joined in order."""
    def join(x, y):
        return x[0] + y[0], *((h * pow(b, y[0], p) + g) % p for h, g, b, p in zip(x[1:], y[1:], BASES, primes))
    return reduce(join, parts, (0, 0, 0))


def _chunks(body: Column) -> Column:
    """The chunks of a byte column, in order; an empty text has one empty chunk."""
    last = F.floor((F.greatest(F.octet_length(body), F.lit(1)) - 1) / CHUNK_BYTES).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(body, i * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES)))


def with_fingerprint(docs: DataFrame, text_col: str, name: str, primes: tuple[int, int] = PRIMES) -> DataFrame:
    """Adds the fingerprint of each text, folded to lower case for A-Z, as struct ``name``.

    Texts of one chunk are hashed where they lie. The chunks of longer ones are dealt out
    over all tasks, hashed, and combined by position.
    """
    @F.pandas_udf(PRINT_TYPE)
    def print_of(data: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([chunk_print(x.lower(), primes) for x in data], columns=["n_bytes", "h1", "h2"])

    @F.pandas_udf(PRINT_TYPE)
    def combined(parts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([combine([(p["n_bytes"], p["h1"], p["h2"]) for p in x], primes) for x in parts],
                            columns=["n_bytes", "h1", "h2"])

    body = utf8(F.col(text_col))
    is_long = F.octet_length(body) > CHUNK_BYTES
    short = docs.where(~is_long).withColumn(name, print_of(body))
    a, b = free_name(docs, "body_a"), free_name(docs, "body_b")
    long = docs.where(is_long).withColumns({a: F.xxhash64(body), b: F.xxhash64(F.lit(1), body)})
    prints = (long.select(a, b, F.posexplode(_chunks(body)).alias("no", "chunk"))
              .repartition(a, b, "no")
              .select(a, b, "no", print_of("chunk").alias("part"))
              .groupBy(a, b)
              .agg(F.sort_array(F.collect_set(F.struct("no", "part.*"))).alias("parts"))
              .select(a, b, combined("parts").alias(name)))
    return short.unionByName(long.join(prints, [a, b]).drop(a, b))


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", name: str = "copy",
                    primes: tuple[int, int] = PRIMES) -> DataFrame:
    """Adds struct ``name`` (``keep_id``, ``group_size``, ``kept``) to every row.

    Texts are equal when identical after folding A-Z to lower case; null counts as empty.
    Of equal texts the row with the largest id is kept; should several rows share that id,
    exactly one of them. Null ids lose to all others. Other columns stay as they are; if
    ``name`` is taken, the struct replaces that column. An empty table gives no rows.

    Groups are counted by combined partial counts, so thousands of copies of one text are
    no burden on a single task. They are settled on stored fingerprints, so the texts
    themselves are marked in one pass.
    """
    small_batches(docs.sparkSession)
    docs = docs.drop(name)
    key, variant = free_name(docs, "fingerprint"), free_name(docs, "variant")
    keyed = with_fingerprint(docs, text_col, key, primes)
    prints = stored(keyed.select(key, F.col(id_col).alias("id")))
    shared = prints.groupBy(key).count().where("count > 1").select(key)

    # Equal fingerprints are no proof. Chunk by chunk, the least and the greatest text of a
    # group agree only if all its texts do.
    chunks = _chunks(utf8(ascii_lower(whole_text(F.col(text_col)))))
    clashes = stored(keyed.select(key, text_col).join(shared, key)
                     .select(key, F.posexplode(chunks).alias("no", "chunk"))
                     .groupBy(key, "no").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
                     .where("low <> high").select(key).distinct())
    if clashes.isEmpty():
        keyed, members = (df.withColumn(variant, F.lit("")) for df in (keyed, prints))
    else:
        exact = F.sha2(ascii_lower(whole_text(F.col(text_col))), 256)
        keyed = (keyed.join(clashes.withColumn(variant, F.lit(True)), key, "left")
                 .withColumn(variant, F.when(F.col(variant), exact).otherwise("")))
        members = keyed.select(key, variant, F.col(id_col).alias("id"))

    groups = stored(members.groupBy(key, variant, "id").count().groupBy(key, variant)
                    .agg(F.max("id").alias("keep_id"), F.sum("count").alias("group_size"),
                         F.max(F.struct("id", "count"))["count"].alias("ties")).where("group_size > 1"))
    found = groups.select(key, variant, F.struct("keep_id", "group_size", "ties").alias(name))
    alone = F.struct(F.col(id_col).alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(1).cast("long").alias("ties"))
    joined = keyed.join(found, [key, variant], "left").withColumn(name, F.coalesce(name, alone))
    wins = F.col(id_col).eqNullSafe(F.col(f"{name}.keep_id"))
    result = lambda rows, kept: rows.withColumn(name, F.struct(f"{name}.keep_id", f"{name}.group_size", kept.alias("kept")))
    if groups.where("ties > 1").isEmpty():
        return result(joined, wins).drop(key, variant)
    contested = wins & (F.col(f"{name}.ties") > 1)
    first = F.row_number().over(Window.partitionBy(key, variant).orderBy(id_col)) == 1
    return (result(joined.where(~contested), wins).unionByName(result(joined.where(contested), first))
            .drop(key, variant))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of equal texts, with the columns of ``docs``."""
    name = free_name(docs, "copy")
    return mark_duplicates(docs, id_col, text_col, name).where(F.col(f"{name}.kept")).select(*docs.columns)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays, and the digest of its folded text."""
    docs = documents(spark, sf_dir).select(
        "doc_id", "text", F.sha2(ascii_lower(whole_text(F.col("text"))), 256).alias("text_sha256"))
    return mark_duplicates(docs).select("doc_id", "copy.keep_id", "copy.group_size", "copy.kept", "text_sha256")
