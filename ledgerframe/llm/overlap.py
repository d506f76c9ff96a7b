"""Documents whose sets of word runs overlap, found by a join of parity sketches.

1. Each run of words flips one bit of a sketch. Two sketches differ in at most as many bits as
   their sets differ in runs, so near documents have near sketches.
2. Sizes are cut into bands, so that near documents lie in the same or in neighbouring ones. A
   band's size limits how many bits can differ, and the sketch is cut into more blocks than that:
   by the pigeonhole principle, near documents agree in some whole blocks. Blocks are compared
   by hash, and each block found in two documents makes a candidate.
3. Candidates pass a comparison of short sketches, and then of their sets, which is exact.

Some blocks are found in very many documents: empty ones, and parts of a common passage. Each band has
blocks to spare, so a document with few of them is also found by its other blocks and takes no part
in comparisons of common ones. The rest, such as a large group of near copies, are compared with one
of each block at a time. Only documents that this leaves unconnected are compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.llm.components import connected_components
from ledgerframe.llm.texts import documents, small_batches, stored, utf8
from ledgerframe.session import broadcast_if_small

SPARE = 0.25  # blocks to spare, as a share of the others
COMMON = 20  # a block of more documents is common
ROUNDS = 4  # comparisons with one document of each common block, at most
RARER = 16  # blocks that a document's row names besides its own, so that pairs which share those are not made again
FEW_PAIRS = 1_000  # pairs for each document of a common block that are left to the short sketches
# Blocks that one task compares at a time, and the text that a task takes in before it hands on blocks.
RANGE_BLOCKS = 1_500_000
SLICE = 4 << 20

ODD = np.uint64(0x9E3779B97F4A7C15)
FACTOR = np.uint64(0xD6E8FEB86659FD93)
HALF = np.uint64(32)
HASH_BYTES = 5  # of a block or run; candidates that agree by chance fail the comparison of sets


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> HALF)) * FACTOR
    return h ^ (h >> HALF)


def distinct(h: np.ndarray) -> np.ndarray:
    """The distinct hashes, ascending."""
    h = np.sort(h)
    return h[np.append(True, h[1:] != h[:-1])] if len(h) else h


def run_hashes(data: bytes, words: int) -> np.ndarray:
    """Hashes of the distinct runs of a text's words, ascending; A-Z count as a-z."""
    found = data.lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    words = min(words, len(each))
    runs = np.full(len(each) - words + 1, words, np.uint64)
    for at in range(words):
        runs = _mix((runs + each[at:at + len(runs)]) * ODD)
    return distinct(runs)


def print_of(runs: np.ndarray) -> np.ndarray:
    """A fingerprint of the whole set, as an array of one."""
    return _mix(_mix(runs * ODD).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(runs))).view(np.int64)


def _short(h: np.ndarray) -> bytes:
    """The leading bytes of hashes, in the same order."""
    return h.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def _long(data: bytes) -> np.ndarray:
    h = np.zeros((len(data) // HASH_BYTES, 8), np.uint8)
    h[:, 8 - HASH_BYTES:] = np.frombuffer(data, np.uint8).reshape(-1, HASH_BYTES)
    return h.view(">u8").ravel().astype(np.uint64)


class Bands:
    """Bands of set sizes for a least similarity in percent, and the blocks of each."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        self.first = [1]
        while self.first[-1] < 1 << 40:
            self.first.append(self.first[-1] * 100 // percent + 1)

    def of(self, size: int) -> tuple[int, int]:
        """The two bands in which a set of this size is compared: its own and the next."""
        band = int(np.searchsorted(self.first, size, "right")) - 1
        return band, band + 1

    def apart(self, total: int) -> int:
        """How many runs two near sets of ``total`` runs together can differ in."""
        return total * (100 - self.percent) // (100 + self.percent)

    def blocks(self, band: int) -> tuple[int, int]:
        """The band's number of blocks, none if only equal sets are near; and how many are to spare."""
        most = self.apart(2 * (self.first[band + 1] - 1))
        spare = 1 + int(SPARE * most)
        return (most + 1 + spare, spare) if most else (0, 0)


def sketch_blocks(runs: np.ndarray, band: int, blocks: int) -> np.ndarray:
    """A hash of each block of the sketch; its last bit tells even from odd bands.

    A run's bit is chosen by its hash, the leading part of which gives the block. The bits set in
    a block are known by the sum without carry of their mixed numbers.
    """
    place = ((runs >> HALF) * np.uint64(blocks) >> HALF).astype(np.int64)
    starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    content = np.zeros(blocks, np.uint64)
    content[place[starts]] = np.bitwise_xor.reduceat(_mix(runs * ODD), starts)
    number = np.arange(blocks, dtype=np.uint64) + np.uint64(band << 32)
    return (_mix(_mix(number * ODD) + content) & ~np.uint64(1 << 24)) | np.uint64((band & 1) << 24)


def sketch_bits(runs: np.ndarray) -> bytes:
    """The sketch's leading bits, at least one for each run: a power of two that is no less than 256."""
    size = 1 << max(8, (len(runs) - 1).bit_length())
    bits = np.bincount((runs & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(bits, bitorder="little").tobytes()


def bits_apart(x: bytes, y: bytes) -> int:
    """In how many bits two sketches differ; the longer one is folded to the other's length."""
    size = min(len(x), len(y))
    differing = 0
    for data in (x, y):
        for at in range(0, len(data), size):
            differing ^= int.from_bytes(data[at:at + size], "little")
    return differing.bit_count()


def describe(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(id, n, print, sketch, bits, spare) for rows (id, body): the set's size, a fingerprint of it and its sketch.

    ``sketch`` has 256 bits, ``bits`` one or more for each run. ``spare`` has the blocks to spare in even and odd bands.
    """
    bands = Bands(percent)

    @F.pandas_udf("n long, print long, sketch array<long>, bits binary, spare array<int>")
    def of(bodies: pd.Series) -> pd.DataFrame:
        rows = []
        for data in bodies:
            runs = run_hashes(data, words)
            bits = np.bincount((runs & np.uint64(255)).astype(np.int64), minlength=256) & 1
            spare = [0, 0]
            for band in bands.of(len(runs)) if len(runs) else ():
                spare[band & 1] = bands.blocks(band)[1]
            rows.append((len(runs), print_of(runs)[0], np.packbits(bits).view(np.int64), sketch_bits(runs), spare))
        return pd.DataFrame(rows, columns=["n", "print", "sketch", "bits", "spare"])

    return docs.select("id", of("body").alias("s")).select("id", "s.*")


def text_slices(batches: Iterator[pd.DataFrame]) -> Iterator[list[bytes]]:
    """The texts in lists of little more than ``SLICE`` bytes; their hashes take several times that room."""
    texts, size = [], 0
    for batch in batches:
        for data in batch["body"]:
            texts.append(data)
            size += len(data)
            if size > SLICE:
                yield texts
                texts, size = [], 0
    yield texts


def shared_blocks(docs: DataFrame, words: int, percent: int, ranges: int) -> DataFrame:
    """(common, a, b): prints a < b that agree in a block or, if ``common``, a block a and a print b that has it."""
    bands = Bands(percent)

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for texts in text_slices(batches):
            prints, found = [], []
            for data in texts:
                runs = run_hashes(data, words)
                for band in bands.of(len(runs)) if len(runs) else ():
                    blocks = bands.blocks(band)[0]
                    if blocks:
                        found.append(sketch_blocks(runs, band, blocks))
                        prints.append(print_of(runs))
            if not found:
                continue
            block = np.concatenate(found)
            owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
            # The last bytes place a block in a range, the leading ones are compared there.
            place = ((block & np.uint64(0xFFFFFF)) * np.uint64(ranges) >> np.uint64(24)).astype(np.int64)
            order = np.argsort(place, kind="stable")
            cuts = np.searchsorted(place[order], np.arange(ranges + 1))
            prints = np.concatenate(prints)
            out = []
            for r, part in ((r, order[a:b]) for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b):
                owners, index = np.unique(owner[part], return_inverse=True)
                out.append((r, _short(block[part]), index.astype("<u4" if len(owners) > 65_536 else "<u2").tobytes(),
                            prints[owners].tobytes()))
            yield pd.DataFrame(out, columns=["range", "blocks", "owners", "prints"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        block = np.concatenate([_long(b) for b in rows["blocks"]])
        owner = np.concatenate([np.frombuffer(p, np.int64)[np.frombuffer(o, "<u2" if len(p) <= 8 * 65_536 else "<u4")]
                                for o, p in zip(rows["owners"], rows["prints"])])
        order = np.lexsort((owner, block))
        block, owner = block[order], owner[order]
        new = np.flatnonzero(np.append(True, (block[1:] != block[:-1]) | (owner[1:] != owner[:-1])))
        block, owner = block[new], owner[new]
        start = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
        size = np.repeat(np.diff(start, append=len(block)), np.diff(start, append=len(block)))
        common = size > COMMON
        pick = (size > 1) & ~common
        few, has = block[pick], owner[pick]
        pairs = [np.zeros((2, 0), np.int64)]
        for apart in range(1, min(COMMON, len(few))):
            same = few[apart:] == few[:-apart]
            pairs.append(np.stack([has[:-apart][same], has[apart:][same]]))
        a, b = np.concatenate(pairs, 1)
        found = pd.DataFrame({"common": False, "a": a, "b": b}).drop_duplicates()
        name = block[common].astype(np.int64) + (int(rows["range"].iloc[0]) << 40)
        return pd.concat([found, pd.DataFrame({"common": True, "a": name, "b": owner[common]})])

    return (docs.select("body").mapInPandas(split, "range int, blocks binary, owners binary, prints binary")
            .groupBy("range").applyInPandas(compare, "common boolean, a long, b long"))


def may_be_near(x: str, y: str, percent: int) -> Column:
    """Whether sizes and short sketches leave it open that two sets are near."""
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    apart = sum((F.bit_count(F.col(f"{x}.sketch")[i].bitwiseXOR(F.col(f"{y}.sketch")[i])) for i in range(4)), F.lit(0))
    return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & (apart * (100 + percent) <= (n + m) * (100 - percent))


def with_sides(pairs: DataFrame, of: DataFrame, *columns: str) -> DataFrame:
    """Pairs (a, b) with columns of ``of`` (print, ...) for both, named ``<column>_a`` and ``<column>_b``."""
    for side in ("a", "b"):
        pairs = pairs.join(of.select(F.col("print").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
    return pairs


def open_pairs(pairs: DataFrame, prints: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sketches leave it open that their sets are near, each once."""
    @F.pandas_udf("boolean")
    def open_(n: pd.Series, x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([bits_apart(s, t) * (100 + percent) <= k * (100 - percent) for k, s, t in zip(n, x, y)],
                         dtype=bool)

    return stored(with_sides(pairs.distinct(), prints, "n", "bits").where(
        open_(F.col("n_a") + F.col("n_b"), "bits_a", "bits_b")).select("a", "b"))


def sets_of(docs: DataFrame, prints: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(print, runs): the sets of the ``wanted`` prints, from the texts of rows (id, body)."""
    @F.pandas_udf("print long, runs binary")
    def set_of(bodies: pd.Series) -> pd.DataFrame:
        sets = [run_hashes(data, words) for data in bodies]
        return pd.DataFrame({"print": [print_of(runs)[0] for runs in sets], "runs": [_short(runs) for runs in sets]})

    ids = stored(prints.join(wanted, "print").select(F.col("least_id").alias("id"), F.col("print").alias("wanted")))
    # Several texts may share an id; the print tells which one is meant.
    return stored(docs.join(broadcast_if_small(ids), "id").select("wanted", set_of("body").alias("s"))
                  .where("wanted = s.print").select("s.*"))


def near_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are near, by exact comparison."""
    @F.pandas_udf("boolean")
    def overlap(x: pd.Series, y: pd.Series) -> pd.Series:
        out = []
        for s, t in zip(x, y):
            s, t = _long(s), _long(t)
            both = len(s) + len(t) - len(distinct(np.concatenate([s, t])))
            out.append(100 * both >= percent * (len(s) + len(t) - both))
        return pd.Series(out, dtype=bool)

    return stored(with_sides(broadcast_if_small(pairs), sets, "runs").where(overlap("runs_a", "runs_b")).select("a", "b"))


def telling_blocks(common: DataFrame, prints: DataFrame) -> DataFrame:
    """(block, print, n, sketch, rarer): the common blocks (block, print, odd) in which documents have to be compared.

    Near documents that share only common blocks share more of them than there are to spare. So each document
    leaves out its most common ones, as many as there are to spare, and near documents still meet in the rarest
    block that they share. Blocks of the same documents count together and are compared once. ``rarer`` has the
    document's next rarer blocks.
    """
    key = ["print", "odd"]
    dependent = (common.groupBy(*key).count().join(prints, "print").where(F.col("count") > F.col("spare")[F.col("odd")])
                 .select(*key, "n", "sketch", F.col("spare")[F.col("odd")].alias("spare")))
    rows = stored(common.join(dependent.select(*key), key))
    alike = (rows.groupBy("odd", "block").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("print")).alias("owners"))
             .groupBy("odd", "size", "owners").agg(F.min("block").alias("block"), F.count("*").alias("blocks")))
    # A document has a limited number of blocks, so no window is large.
    falling = Window.partitionBy(*key).orderBy(F.desc("size"), "block")
    return (rows.join(alike.select("block", "size", "blocks"), "block")
            .withColumn("left_out", F.sum("blocks").over(falling.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("rarer", F.collect_list("block").over(falling.rowsBetween(1, RARER))).join(dependent, key)
            .where("left_out > spare").select("block", "print", "n", "sketch", "rarer"))


def link_common(blocks: DataFrame, links: DataFrame, prints: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``links`` and what else connects the documents (print, n, sketch) of common ``blocks``.

    Not every link is found, but no two near documents stay unconnected.
    """
    placed = blocks.withColumn("root", F.col("print"))
    for turn in range(ROUNDS + 1):
        if turn:
            roots = connected_components(links)
            placed = blocks.join(roots, blocks["print"] == roots["node"], "left").select(
                "block", "print", "n", "sketch", "rarer", F.coalesce("root", "print").alias("root"))
        split = (placed.groupBy("block", "root").count().groupBy("block")
                 .agg(F.sum("count").alias("size"), F.sum(F.col("count") * F.col("count")).alias("same"))
                 .where("size * size > same"))
        rows, pairs = split.agg(F.sum("size"), F.sum((F.col("size") * F.col("size") - F.col("same")) / 2)).first()
        if not rows:
            return links
        last = turn == ROUNDS or (turn > 0 and pairs <= FEW_PAIRS * rows)
        y = placed.join(split.select("block"), "block")
        x = y if last else y.groupBy("block").agg(
            F.min_by(F.struct("print", "n", "sketch", "rarer", "root"), F.xxhash64("print", F.lit(turn))).alias("x")).select(
            "block", "x.*")
        # A pair that also shares a rarer block is compared there, as all documents of a block are in the last turn.
        apart = ((F.col("x.root") < F.col("y.root")) & ~F.arrays_overlap("x.rarer", "y.rarer") if last
                 else F.col("x.root") != F.col("y.root"))
        found = (x.alias("x").join(y.alias("y"), (F.col("x.block") == F.col("y.block")) & apart
                                   & may_be_near("x", "y", percent))
                 .select(F.least("x.print", "y.print").alias("a"), F.greatest("x.print", "y.print").alias("b")))
        links = stored(links.union(near_pairs(open_pairs(found, prints, percent), sets, percent)))
        if last:
            return links
    return links


def overlap_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                   percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) for every row; the component id is its group's smallest id.

    Two documents link when their sets of distinct ``words``-word runs share at least ``percent``
    percent of all runs in either. A text with fewer words has one run, all of it. A text without
    words (null, empty, only white space) has none and links with nothing. Equal sets always
    link and are compared once. Rows sharing an id are grouped by their own texts. Rows without
    an id link with nothing and have a null component id. Other columns are not carried.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), utf8(F.col(text_col)).alias("body"))
    members = stored(describe(rows, words, percent))
    usable = members.where("id IS NOT NULL AND n > 0")
    prints = stored(usable.groupBy("print").agg(F.min("id").alias("least_id"), *[
        F.first(c).alias(c) for c in ("n", "sketch", "bits", "spare")]))
    total = prints.agg(F.sum("n")).first()[0] or 0
    ranges = 1 + int(total * 0.75 / RANGE_BLOCKS)
    found = stored(shared_blocks(rows.where(F.col("id").isNotNull()), words, percent, ranges))

    pairs = open_pairs(found.where("NOT common").select("a", "b"), prints, percent)
    # The last bit of a block's name tells the band, for which each document has blocks to spare.
    common = found.where("common").select(F.col("a").alias("block"), F.col("b").alias("print"),
                                          F.col("a").bitwiseAND(F.lit(1)).cast("int").alias("odd"))
    blocks = stored(telling_blocks(common, prints))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("print")).union(blocks.select("print")).distinct()
    sets = sets_of(rows, prints, wanted, words)
    links = link_common(blocks, near_pairs(pairs, sets, percent), prints, sets, percent)

    roots = connected_components(links)
    rooted = prints.join(roots, prints["print"] == roots["node"], "left").select(
        "print", "least_id", F.coalesce("root", "print").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    labels = rooted.join(groups, "root").select("print", "component_id")
    return usable.join(labels, "print").select("id", "n", "component_id").union(
        members.where("id IS NULL OR n = 0").select("id", "n", "id")).select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id")


def overlapping_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's number of distinct five-word runs and the group of documents that overlap with it."""
    return overlap_groups(documents(spark, sf_dir))
