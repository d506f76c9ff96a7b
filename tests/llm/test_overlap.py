"""Groups of overlapping documents against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from ledgerframe.llm import overlap

WORDS = [a + b for a in "ba ce di fo gu la me ni ro su".split() for b in "ba ce di fo gu la me ni ro su".split()]


def brute_groups(rows, words=5, percent=80):
    """(size, smallest connected id) of each (id, text), by comparing all pairs."""
    sets = []
    for _, text in rows:
        w = (text or "").encode().lower().split()
        sets.append({b" ".join(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    roots = list(range(len(rows)))

    def root(i):
        while roots[i] != i:
            i = roots[i]
        return i

    for i, s in enumerate(sets):
        for j in range(i):
            if s and 100 * len(s & sets[j]) >= percent * len(s | sets[j]):
                roots[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return sorted((doc_id, len(s), least[root(i)]) for i, ((doc_id, _), s) in enumerate(zip(rows, sets)))


def edited(rng, text, share):
    return " ".join(rng.choice(WORDS) if rng.random() < share else w for w in text.split())


def groups(df, **args):
    return sorted(map(tuple, overlap.overlap_groups(df, **args).collect()))


def test_groups_match_all_pairs(table, odd_rows):
    rng = random.Random(4)
    rows = list(odd_rows)
    for i in range(20, 180):
        base = rng.choice(rows)[1] if rng.random() < 0.6 else None
        if not base or len(base) > 5_000:
            base = " ".join(rng.choice(WORDS) for _ in range(int(np.exp(rng.uniform(0, 6)))))
        rows.append((i, edited(rng, base, rng.choice([0, 0.01, 0.02, 0.03, 0.05]))))
    want = brute_groups(rows)
    assert len({r[2] for r in want}) < len(rows) - 30
    assert groups(table(rows, "n").repartition(3)) == want


@pytest.mark.parametrize("passage", [0, 40])
def test_large_groups_and_common_passages(table, monkeypatch, passage):
    monkeypatch.setattr(overlap, "COMMON", 5)
    rng = random.Random(passage)
    text = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    shared, base = text(passage), text(70)
    # Many documents with one passage, and a chain of near copies that ends far from its start.
    rows = [(i, f"{text(rng.choice([10, 30, 60]))} {shared}") for i in range(60)]
    for i in range(100, 160):
        rows.append((i, base))
        w = base.split()
        w[rng.randrange(len(w))] = rng.choice(WORDS)
        base = " ".join(w)
    want = brute_groups(rows)
    assert groups(table(rows)) == want
    assert sum(r[2] == 100 for r in want) > 20


def test_common_blocks_are_left_out_where_rarer_ones_tell(spark):
    prints = spark.createDataFrame([(p, 9, [0] * 4, [2, 2]) for p in range(1, 6)],
                                   "print long, n long, sketch array<long>, spare array<int>")
    # Blocks 0 and 2 belong to the same four documents, of which each has one block more; the fifth has few.
    owners = {0: [1, 2, 3, 4], 2: [1, 2, 3, 4], 4: [1, 2], 6: [3, 4], 8: [5]}
    common = spark.createDataFrame([(b, p, 0) for b, held in owners.items() for p in held],
                                   "block long, print long, odd int")
    told = overlap.telling_blocks(common, prints).select("block", "print").collect()
    assert sorted(map(tuple, told)) == [(4, 1), (4, 2), (6, 3), (6, 4)]


def test_documents_that_share_many_common_blocks_are_compared_once(spark, monkeypatch):
    made = []
    monkeypatch.setattr(overlap, "ROUNDS", 0)
    monkeypatch.setattr(overlap, "open_pairs", lambda pairs, *_: made.extend(map(tuple, pairs.collect())) or pairs)
    monkeypatch.setattr(overlap, "near_pairs", lambda pairs, *_: pairs)
    prints = spark.createDataFrame([(p, 9, [0] * 4, [0, 0]) for p in range(1, 17)],
                                   "print long, n long, sketch array<long>, spare array<int>")
    # Four documents share six blocks, each of which has one document more.
    owners = {2 * i: [1, 2, 3, 4, 10 + i] for i in range(6)}
    common = spark.createDataFrame([(b, p, 0) for b, held in owners.items() for p in held],
                                   "block long, print long, odd int")
    links = spark.createDataFrame([], "a long, b long")
    overlap.link_common(overlap.telling_blocks(common, prints), links, prints, prints, 80)
    assert sorted(made) == sorted({(a, b) for held in owners.values() for a in held for b in held if a < b})


def test_other_sizes_and_thresholds(table):
    rng = random.Random(9)
    rows = [(0, " ".join(rng.choice(WORDS) for _ in range(25)))]
    rows += [(i, edited(rng, rows[rng.randrange(len(rows))][1], 0.1)) for i in range(1, 60)]
    assert groups(table(rows), words=2, percent=50) == brute_groups(rows, 2, 50)


def test_no_documents_and_rows_without_id(table):
    assert groups(table([])) == []
    got = overlap.overlap_groups(table([(None, "a b c"), (3, "a b c"), (4, "A b\tC")])).collect()
    assert {tuple(r) for r in got} == {(None, 1, None), (3, 1, 3), (4, 1, 3)}


def test_few_megabytes_of_text_are_hashed_at_a_time():
    texts = [bytes([i]) * 300_000 for i in range(60)]
    held = list(overlap.text_slices(pd.DataFrame({"body": texts[i:i + 25]}) for i in range(0, 60, 25)))
    assert [t for part in held for t in part] == texts
    assert max(sum(map(len, part)) for part in held) < 5_000_000


def test_near_sets_always_share_enough_blocks():
    rng = np.random.default_rng(2)
    bands = overlap.Bands(80)
    for size in (4, 5, 9, 30, 200, 1_000):
        runs = np.unique(rng.integers(0, 1 << 63, size * 2, dtype=np.uint64) * np.uint64(2))
        x = runs[:size]
        for other in range(size, size * 5 // 4 + 1):
            # As many runs apart as near sets can be.
            lost = max(k for k in range(size + 1) if 100 * (size - k) >= 80 * (other + k)) if 5 * size >= 4 * other else 0
            y = np.sort(np.concatenate([x[lost:], runs[size:other + lost]]))
            shared = []
            for band in {*bands.of(len(x))} & {*bands.of(len(y))}:
                blocks, spare = bands.blocks(band)
                if blocks:
                    same = overlap.sketch_blocks(x, band, blocks) == overlap.sketch_blocks(y, band, blocks)
                    shared.append(same.sum() > spare)
            assert any(shared) or (x.tolist() == y.tolist()), (size, other, lost)
