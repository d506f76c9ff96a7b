"""Removal of passages that documents share, by a depth-limited radix sort of suffixes.

Two documents share a passage when a window of ``WINDOW`` bytes starts in both. Suffixes are
sorted by their most significant digits only as far as a window reaches:

1. The first digit is a suffix's first ``DIGIT`` bytes. Of each window it is enough to sort
   the suffix whose digit has the least hash, which equal windows have at the same place. That
   leaves about one suffix in fourteen. Tasks take ranges of the digit, so each sorts a part of all
   suffixes by itself. Digits found once drop out.
2. Suffixes that also agree in all bytes around the digit are settled: every window over
   the digit repeats. Where the surroundings differ, their bytes are the next digits, and
   equal groups at full depth are exactly the repeated windows.

A digit that very many documents share would fill a range by itself. Its suffixes are dealt
out by digit and surroundings together, and their windows are dealt out one by one.

Hashes of 64 bits stand for digits, surroundings and windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.texts import documents, small_batches, stored, utf8
from ledgerframe.session import broadcast_if_small

WINDOW = 50
DIGIT = 24
REACH = WINDOW - DIGIT  # bytes that a window may have before its digit
STARTS = REACH + 1
AROUND = REACH + WINDOW  # bytes that windows over a digit can cover
ROW = AROUND + 4  # these bytes, how many lie in the text on each side, and two to spare
# Suffixes that one task sorts at a time, about 5 MB.
RANGE_SUFFIXES = 250_000
SUFFIX_SHARE = 0.075
# From about so many documents on, a digit is common. One document in ``SAMPLE`` is looked at to find out; the
# result is the same for common digits and others.
COMMON = 25_000
SAMPLE = 32
# Bytes of a text that are looked at together, and of the texts that a task sorts before it hands them on.
BLOCK = 1 << 20
SLICE = 8 << 20

SHIFTS = (np.uint64(29), np.uint64(32))
ODD = np.uint64(0x9E3779B97F4A7C15)
FACTOR = np.uint64(0xD6E8FEB86659FD93)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> SHIFTS[0])) * FACTOR
    return h ^ (h >> SHIFTS[1])


def _eights(data: bytes | np.ndarray, count: int, offset: int = 0, stride: int = 1) -> np.ndarray:
    """Eight bytes from each of ``count`` places, as numbers."""
    return np.ndarray((count,), "<u8", data, offset, (stride,))


def _slide(a: np.ndarray, width: int, best: Callable) -> np.ndarray:
    """The best of every ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        a = best(a[:-reach], a[reach:])
        reach *= 2
    rest = width - reach
    return best(a[:-rest], a[rest:]) if rest else a


def suffixes(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places, digits and surroundings of the suffixes to sort, and one hash of both.

    Empty for texts shorter than a window.
    """
    n = len(data)
    if n < WINDOW:
        return np.zeros(0, np.int64), *(np.zeros(0, np.uint64),) * 3
    padded = bytes(REACH) + data + bytes(WINDOW)
    eights = _eights(padded, len(padded) - 7)
    edge = np.zeros(REACH, np.uint64)
    parts = []
    for begin in range(0, n, BLOCK):
        # Whether a suffix is sorted depends on the windows over it, which may cross a block's ends.
        low, high = max(0, begin - REACH), min(n, begin + BLOCK + WINDOW)
        if high - low < WINDOW:
            low = high - WINDOW
        x = eights[REACH + low:REACH + high - 7]
        digit = _mix(_mix(x[:-16] * ODD + x[8:-8]) * ODD + x[16:])
        least = _slide(digit, STARTS, np.minimum)
        at = np.flatnonzero(_slide(np.concatenate([edge, least, edge]), STARTS, np.maximum) == digit)
        at = at[(at + low >= begin) & (at + low < begin + BLOCK)]
        parts.append((at + low, digit[at]))
    at, digit = (np.concatenate(p) for p in zip(*parts))
    around = (np.minimum(at, REACH) * 1000 + np.minimum(n - at, WINDOW)).astype(np.uint64)
    for offset in (*range(0, AROUND - 8, 8), AROUND - 8):
        around = _mix(around * ODD + eights[at + offset])
    return at, digit, around, _mix(digit * ODD + around)


def _first_rows(*columns: np.ndarray) -> np.ndarray:
    """For rows sorted by ``columns``, whether each differs from the row before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _range_of(digit: np.ndarray, ranges: int) -> np.ndarray:
    return ((digit >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _is_common(digit: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Whether each digit is in ``common``, which is sorted."""
    if not len(common):
        return np.zeros(len(digit), bool)
    return common[np.minimum(np.searchsorted(common, digit), len(common) - 1)] == digit


def _range_of_kind(digit: np.ndarray, around: np.ndarray, ranges: int, common: np.ndarray) -> np.ndarray:
    """The range of each suffix: by its digit or, if that is common, by its surroundings too."""
    return _range_of(np.where(_is_common(digit, common), _mix(digit * ODD + around), digit), ranges)


def _short(ids: np.ndarray) -> bytes:
    """Ids as distances from the least one, in as few bytes as the largest distance needs."""
    least = ids.min()
    apart = (ids - least).view(np.uint64)
    size = next(n for n in (2, 4, 8) if n == 8 or apart.max() < 1 << 8 * n)
    return np.array([least, size], "<i8").tobytes() + apart.astype(f"<u{size}").tobytes()


def _long(data: bytes) -> np.ndarray:
    least, size = np.frombuffer(data, "<i8", 2).tolist()
    return np.frombuffer(data, f"<u{size}", offset=16).astype(np.int64) + least


def _by_range(place: np.ndarray, ranges: int, settled: bool, *columns: np.ndarray) -> list[tuple]:
    order = np.argsort(place, kind="stable")
    cuts = np.searchsorted(place[order], np.arange(ranges + 1))
    return [(r, settled, *(c[order[a:b]].tobytes() for c in columns))
            for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]


def common_digits(rows: DataFrame) -> np.ndarray:
    """The digits that at least about ``COMMON`` documents have, sorted."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            digits = [np.unique(suffixes(x)[1]) for x in batch["body"]]
            digit, n = np.unique(np.concatenate(digits), return_counts=True)
            yield pd.DataFrame({"digit": digit.view(np.int64), "n": n})

    found = (rows.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLE)) == 0).select("body")
             .mapInPandas(count, "digit long, n long").groupBy("digit").agg(F.sum("n").alias("n"))
             .where(F.col("n") * SAMPLE >= COMMON).select("digit").toPandas())
    return np.sort(found["digit"].to_numpy(np.int64).view(np.uint64))


def sort_by_digit(rows: DataFrame, ranges: int, common: np.ndarray) -> DataFrame:
    """(id, key, state): suffixes that repeat from a lower id (``settled``), and those to sort further.

    The latter are ``open`` or, if their digit is common, ``common``.

    A task first sorts its own rows and hands on one of each kind of suffix. So a passage that
    a third of all documents carry reaches its range once for each batch of rows.
    """
    def slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            place = batch["body"].map(len).cumsum() // SLICE
            yield from (part for _, part in batch.groupby(place))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            found = [suffixes(x)[1:3] for x in batch["body"]]
            ids = np.repeat(batch["id"].to_numpy(np.int64), [len(d) for d, _ in found])
            digit, around = (np.concatenate([f[i] for f in found]) for i in (0, 1))
            order = np.lexsort((ids, around, digit))
            ids, digit, around = ids[order], digit[order], around[order]
            new = _first_rows(digit, around)
            first = ids[new][np.cumsum(new) - 1] if len(new) else ids
            again = _first_rows(digit, around, ids) & (first < ids)
            out = []
            for part, place, settled in ((new, _range_of_kind(digit[new], around[new], ranges, common), False),
                                         (again, ids[again] % ranges, True)):
                out += [(*row[:-1], _short(np.frombuffer(row[-1], "<i8"))) for row in _by_range(
                    place, ranges, settled, digit[part], around[part], ids[part])]
            yield pd.DataFrame(out, columns=["range", "settled", "digit", "around", "ids"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for settled, part in rows.groupby("settled"):
            digit, around = (np.frombuffer(b"".join(part[c]), t) for c, t in (("digit", "<u8"), ("around", "<u8")))
            ids = np.concatenate([_long(x) for x in part["ids"]])
            if not settled:
                order = np.lexsort((ids, around, digit))
                digit, around, ids = digit[order], around[order], ids[order]
                new, new_digit = _first_rows(digit, around), _first_rows(digit)
                kinds = np.bincount(np.cumsum(new_digit) - 1, new)
                again = ids[new][np.cumsum(new) - 1] < ids
                # Other kinds of a common digit may be in other ranges.
                open_ = ~again & ((kinds[np.cumsum(new_digit) - 1] > 1) | _is_common(digit, common))
                pick = again | open_
                digit, around, ids, again = digit[pick], around[pick], ids[pick], again[pick]
            else:
                again = np.ones(len(ids), bool)
            key = _mix(digit * ODD + around).view(np.int64)
            state = np.where(again, "settled", np.where(_is_common(digit, common), "common", "open"))
            out.append(pd.DataFrame({"id": ids, "key": key, "state": state}))
        return pd.concat(out)

    return (rows.mapInPandas(split, "range int, settled boolean, digit binary, around binary, ids binary")
            .groupBy("range").applyInPandas(merge, "id long, key long, state string"))


def _spelled_out(batch: pd.DataFrame, wanted: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, keys, digits and surrounding bytes of the suffixes with the wanted keys, each key once for each row."""
    ids, keys, digits, texts = [], [], [], []
    for doc_id, data, listed in zip(batch["id"], batch["body"], batch[wanted]):
        at, digit, _, key = suffixes(data)
        pick = np.flatnonzero(np.isin(key, np.asarray(listed, np.int64).view(np.uint64)))
        pick = pick[np.unique(key[pick], return_index=True)[1]]
        padded = np.frombuffer(bytes(REACH) + data + bytes(WINDOW), np.uint8)
        near = np.zeros((len(pick), ROW), np.uint8)
        near[:, :AROUND] = padded[at[pick, None] + np.arange(AROUND)]
        near[:, AROUND] = np.minimum(at[pick], REACH)
        near[:, AROUND + 1] = np.minimum(len(data) - at[pick], WINDOW)
        keys.append(key[pick]), digits.append(digit[pick]), texts.append(near)
        ids.append(np.full(len(pick), doc_id, np.int64))
    return tuple(map(np.concatenate, (ids, keys, digits, texts)))


def _windows(near: np.ndarray, digit: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each start of a window over the digit: the rows whose text holds it whole, and all rows' hashes."""
    before, after = near[AROUND::ROW].astype(int), near[AROUND + 1::ROW].astype(int)
    for start in range(STARTS):
        h = digit.copy()
        for offset in (*range(0, WINDOW - 8, 8), WINDOW - 8):
            h = _mix(h * ODD + _eights(near, len(digit), start + offset, ROW))
        yield start, np.flatnonzero((before >= REACH - start) & (after >= WINDOW - REACH + start)), h


def sort_to_depth(open_rows: DataFrame, ranges: int) -> DataFrame:
    """(id, key, starts): for open suffixes, which windows over the digit repeat from a lower id.

    Bit i of ``starts`` is the window that begins i bytes after the farthest one before the digit.
    """
    def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, key, digit, near = _spelled_out(batch, "open")
            out = _by_range(_range_of(digit, ranges), ranges, False, key, digit, ids, near)
            yield pd.DataFrame(out, columns=["range", "settled", "keys", "digits", "ids", "texts"]).drop(
                columns="settled")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        key, digit, ids = (np.frombuffer(b"".join(rows[c]), t)
                           for c, t in (("keys", "<i8"), ("digits", "<u8"), ("ids", "<i8")))
        near = np.frombuffer(b"".join(rows["texts"]), np.uint8)
        starts = np.zeros(len(ids), np.int64)
        for start, inside, h in _windows(near, digit):
            order = inside[np.lexsort((ids[inside], digit[inside], h[inside]))]
            if len(order):
                new = _first_rows(h[order], digit[order])
                again = ids[order][new][np.cumsum(new) - 1] < ids[order]
                starts[order[again]] |= 1 << start
        hit = starts > 0
        return pd.DataFrame({"id": ids[hit], "key": key[hit], "starts": starts[hit]})

    return (open_rows.mapInPandas(cut_out, "range int, keys binary, digits binary, ids binary, texts binary")
            .groupBy("range").applyInPandas(compare, "id long, key long, starts long"))


def compare_common(common_rows: DataFrame, ranges: int) -> DataFrame:
    """Like ``sort_to_depth`` for suffixes with common digits, dealt out by whole windows.

    So the documents that share a digit don't meet in one task. Of those that share a window, each
    batch of rows hands on the first.
    """
    def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, key, digit, near = _spelled_out(batch, "common")
            parts = [(_mix(h[inside] * ODD + np.uint64(start)), key[inside], ids[inside], np.full(len(inside), start, "u1"))
                     for start, inside, h in _windows(near.ravel(), digit)]
            window, key, ids, start = map(np.concatenate, zip(*parts))
            order = np.lexsort((ids, window))
            window, key, ids, start = window[order], key[order], ids[order], start[order]
            new = _first_rows(window)
            again = ids > (ids[new][np.cumsum(new) - 1] if len(new) else ids)
            place = _range_of(window, ranges)
            out = [row for part, settled in ((new, False), (again, True))
                   for row in _by_range(place[part], ranges, settled, window[part], key[part], ids[part], start[part])]
            yield pd.DataFrame(out, columns=["range", "settled", "windows", "keys", "ids", "starts"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        window, key, ids, start = (np.frombuffer(b"".join(rows[c]), t) for c, t in (
            ("windows", "<u8"), ("keys", "<i8"), ("ids", "<i8"), ("starts", "u1")))
        settled = np.repeat(rows["settled"].to_numpy(bool), rows["ids"].map(len) // 8)
        order = np.lexsort((ids, window))
        new = _first_rows(window[order])
        hit = settled[order] | (ids[order] > ids[order][new][np.cumsum(new) - 1])
        found = order[hit]
        return pd.DataFrame({"id": ids[found], "key": key[found], "starts": np.int64(1) << start[found].astype(np.int64)})

    return (common_rows.mapInPandas(cut_out, "range int, settled boolean, windows binary, keys binary, ids binary, "
                                             "starts binary")
            .groupBy("range").applyInPandas(compare, "id long, key long, starts long")
            .groupBy("id", "key").agg(F.expr("bit_or(starts)").alias("starts")))


def cut_repeats(data: bytes, settled: np.ndarray, keys: np.ndarray, starts: np.ndarray) -> tuple[bytes, int, int]:
    """The text without its repeated windows, the bytes removed, and the runs they form."""
    at, _, _, key = suffixes(data)
    key, n = key.view(np.int64), len(data)
    windows = [np.zeros(0, np.int64)]
    over = at[np.isin(key, settled)] - REACH
    windows += [over + i for i in range(STARTS)]
    deep = np.isin(key, keys)
    order = np.argsort(keys)
    bits = starts[order[np.searchsorted(keys, key[deep], sorter=order)]] if deep.any() else np.zeros(0, np.int64)
    windows += [(at[deep] - REACH + i)[bits >> i & 1 > 0] for i in range(STARTS)]
    begin = np.unique(np.concatenate(windows))
    begin = begin[(begin >= 0) & (begin <= n - WINDOW)]
    if not len(begin):
        return data, 0, 0
    apart = np.flatnonzero(np.diff(begin) > WINDOW)
    firsts = begin[[0, *(apart + 1)]].tolist()
    lasts = (begin[[*apart, -1]] + WINDOW).tolist()
    kept = b"".join([data[a:b] for a, b in zip([0, *lasts], [*firsts, n])])
    return kept, n - len(kept), len(firsts)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Removes each byte covered by a 50-byte string that also starts in a document with a lower id.

    Returns for every row the id, ``kept`` (the UTF-8 bytes left; characters may be cut),
    ``n_bytes`` (before), ``n_removed`` and ``n_spans`` (runs of removed bytes). Passages are judged on
    the texts as given, never across documents.

    Ids are whole numbers. Rows sharing an id don't count as earlier than each other, and rows
    without an id are returned whole. Null texts are empty. Other columns are not carried.
    """
    small_batches(docs.sparkSession)
    all_rows = docs.select(F.col(id_col).cast("long").alias("id"), utf8(F.col(text_col)).alias("body"))
    rows = all_rows.where(F.col("id").isNotNull())
    size = rows.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    ranges = 1 + int(size * SUFFIX_SHARE / RANGE_SUFFIXES)

    common = common_digits(rows)
    marks = stored(sort_by_digit(rows, ranges, common).groupBy("id").agg(
        *(F.collect_list(F.when(F.col("state") == state, F.col("key"))).alias(state)
          for state in ("settled", "open", "common"))))

    def further(state: str) -> DataFrame:
        listed = marks.where(F.size(state) > 0).select("id", state)
        # Texts without such suffixes stay where they are.
        few = rows.join(broadcast_if_small(listed.select("id")), "id", "left_semi")
        return few.join(listed, "id").select("id", "body", state)

    deep = sort_to_depth(further("open"), ranges)
    if len(common):
        deep = deep.unionByName(compare_common(further("common"), ranges))
    deep = deep.groupBy("id").agg(F.collect_list(F.struct("key", "starts")).alias("deep"))
    found = stored(marks.where(F.size("settled") > 0).select("id", "settled").join(deep, "id", "full"))

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(bodies: pd.Series, settled: pd.Series, keys: pd.Series, starts: pd.Series) -> pd.DataFrame:
        listed = lambda x: np.asarray([] if x is None else x, np.int64)
        return pd.DataFrame([cut_repeats(b, listed(s), listed(k), listed(m))
                             for b, s, k, m in zip(bodies, settled, keys, starts)],
                            columns=["kept", "n_removed", "n_spans"])

    whole = F.struct(F.col("body").alias("kept"), F.lit(0).cast("long").alias("n_removed"),
                     F.lit(0).cast("long").alias("n_spans"))
    size = F.octet_length("body").cast("long").alias("n_bytes")
    touched = broadcast_if_small(found.select("id"))
    done = rows.join(touched, "id", "left_semi").join(found, "id").select(
        "id", size, cut("body", "settled", "deep.key", "deep.starts").alias("r"))
    untouched = rows.join(touched, "id", "left_anti").union(all_rows.where(F.col("id").isNull())).select(
        "id", size, whole.alias("r"))
    return done.union(untouched).select(F.col("id").alias(id_col), "r.kept", "n_bytes", "r.n_removed", "r.n_spans")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, how much of it repeats earlier documents and the digest of the rest."""
    return remove_repeats(documents(spark, sf_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
