"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is cut into segments of two bits, and each segment counted. Two fingerprints
differ in at least as many bits as the Manhattan distance of their segment counts, so the
counts serve as coordinates of a grid: near fingerprints share many coordinates. Counts are
kept in unary code (00, 01, 11), in which Manhattan distance is again a count of differing
bits. Pairs from the grid pass the distance bound first and the exact comparison last.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.components import connected_components
from ledgerframe.llm.texts import documents, free_name, shingles, small_batches, stored, utf8

SEED = 42
SEGMENTS = 32
LOW_BITS = 0x5555555555555555
# Row j*256 + v of this table holds the 64 bits that byte j of a hash sets when its value is v.
BYTE_BITS = np.zeros((8 * 256, 64), np.int64)
for _j in range(8):
    BYTE_BITS[_j * 256:(_j + 1) * 256, _j * 8:_j * 8 + 8] = (np.arange(256)[:, None] >> np.arange(8)) & 1
BYTE_ROWS = np.arange(8) * 256


def fingerprint(data: bytes, shingle_words: int) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 if it has no word."""
    hashes = [xxhash.xxh64_intdigest(s, SEED) for s in shingles(data.lower().split(), shingle_words)]
    if not hashes:
        return 0
    rows = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8) + BYTE_ROWS
    ones = np.bincount(rows.ravel(), minlength=8 * 256) @ BYTE_BITS
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def of(data: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle_words) for x in data], dtype="int64")
    return of(utf8(text))


def segment_counts(print_: Column) -> Column:
    """The 32 two-bit segments' popcounts, each in unary code."""
    high = F.shiftrightunsigned(print_, 1)
    either = print_.bitwiseOR(high).bitwiseAND(F.lit(LOW_BITS))
    both = print_.bitwiseAND(high).bitwiseAND(F.lit(LOW_BITS))
    return either.bitwiseOR(F.shiftleft(both, 1))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def block_masks(n_blocks: int) -> list[int]:
    """Bit masks that cut the segments into blocks of nearly equal size."""
    edges = [SEGMENTS * i // n_blocks * 2 for i in range(n_blocks + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def blocks_for(n_prints: int, max_bits: int) -> int:
    """Blocks so that a fingerprint meets only a few others by chance in each grid cell.

    With more blocks a cell fixes more coordinates, at the price of more cells. Two random
    segments of two bits have equal counts with a chance of 3/8.
    """
    n = max_bits + 2
    while n < max_bits + 6 and n_prints * 0.375 ** (SEGMENTS * (n - max_bits) / n) > 8:
        n += 1
    return n


def near_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in at most ``max_bits`` bits.

    At most ``max_bits`` blocks of coordinates can differ, so near fingerprints agree in all
    the others. Each fingerprint enters one grid cell for every choice of agreeing blocks,
    and a pair is reported by the first cell that holds both.

    The cells are many times the size of the fingerprints that Spark judges them by, so the
    join is told to sort them; a broadcast would gather them all in the driver.
    """
    n_blocks = blocks_for(prints.count(), max_bits)
    masks = block_masks(n_blocks)
    cells = []
    for chosen in combinations(range(n_blocks), n_blocks - max_bits):
        mask = sum(masks[i] for i in chosen)
        earlier = sum(1 << i for i in range(chosen[-1]) if i not in chosen)
        cells.append(F.struct(F.lit(len(cells)).alias("cell"), F.lit(earlier).alias("earlier"),
                              F.col("at").bitwiseAND(F.lit(_signed(mask))).alias("place")))
    placed = (prints.select("print", segment_counts(F.col("print")).alias("at"))
              .select("print", "at", F.inline(F.array(*cells))))
    x, y = placed.alias("x"), placed.drop("earlier").alias("y").hint("merge")
    apart = F.col("x.at").bitwiseXOR(F.col("y.at"))
    agreeing = sum((F.when(apart.bitwiseAND(F.lit(_signed(m))) == 0, 1 << i).otherwise(0)
                    for i, m in enumerate(masks)), F.lit(0))
    return (x.join(y, (F.col("x.cell") == F.col("y.cell")) & (F.col("x.place") == F.col("y.place"))
                   & (F.col("x.print") < F.col("y.print"))
                   & (F.bit_count(apart) <= max_bits)
                   & (F.bit_count(F.col("x.print").bitwiseXOR(F.col("y.print"))) <= max_bits)
                   & (agreeing.bitwiseAND(F.col("x.earlier")) == 0))
            .select(F.col("x.print").alias("a"), F.col("y.print").alias("b")))


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(id, print, component_id) for every row; the component id is its group's smallest id.

    Documents link when their fingerprints differ in at most ``max_bits`` bits, and groups
    are what links connect. Only distinct fingerprints are compared, so any number of
    equal ones costs nothing more. A text without words (null, empty, only white space) has
    fingerprint zero and links like any other. Rows sharing an id are grouped by their own
    texts; null ids are skipped when the smallest id is taken. Other columns are not carried.
    """
    small_batches(docs.sparkSession)
    members = stored(docs.select(F.col(id_col).alias("id"),
                                 fingerprint_column(F.col(text_col), shingle_words).alias("print")))
    prints = members.groupBy("print").agg(F.min("id").alias("least_id"))
    roots = connected_components(near_pairs(prints, max_bits))
    rooted = prints.join(roots, prints["print"] == roots["node"], "left").select(
        "print", "least_id", F.coalesce("root", "print").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    labels = rooted.join(groups, "root").select("print", "component_id")
    return members.join(labels, "print").select(F.col("id").alias(id_col), "print", "component_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their near-duplicate group.

    All columns stay. Rows with a null id belong to no group representative and stay too.
    """
    mark = free_name(docs, "stays")
    kept = (near_groups(docs, id_col, text_col, shingle_words, max_bits)
            .where(F.col(id_col) == F.col("component_id")).select(F.col(id_col).alias(mark)).distinct())
    return docs.join(kept, docs[id_col] == kept[mark], "left_semi").union(docs.where(F.col(id_col).isNull()))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the near-duplicate group it belongs to."""
    return near_groups(documents(spark, sf_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
