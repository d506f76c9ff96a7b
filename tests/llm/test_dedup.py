"""Line, exact, near-duplicate and passage removal against brute-force versions."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from ledgerframe.llm import exact, lines, repeats, simhash
from ledgerframe.llm.components import connected_components

WORDS = "ash birch cedar elm fir hazel larch maple oak pine rowan willow yew alder aspen beech".split()


def made_up(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def fold(text):
    return (text or "").encode().lower()


def test_common_lines_leave_every_document(table):
    rows = [(i, f"  MENU \nown {i}\n\nmenu\nrare") for i in range(4)] + [(9, None), (10, "menu"), (11, "rare\t")]
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"])
           for r in lines.drop_common_lines(table(rows, "drop"), min_docs=5).collect()}
    assert got == {**{i: (f"own {i}\n", 5, 3) for i in range(4)}, 9: ("", 1, 0), 10: ("", 1, 1), 11: ("", 1, 1)}


def test_line_counts_use_documents_not_occurrences(table):
    got = lines.drop_common_lines(table([(1, "a\na\na"), (2, "b")]), min_docs=2).collect()
    assert {(r["doc_id"], r["n_dropped"]) for r in got} == {(1, 0), (2, 0)}


def test_lines_of_odd_rows(table, odd_rows):
    got = lines.drop_common_lines(table(odd_rows, "flags"), min_docs=3).collect()
    assert len(got) == len(odd_rows)
    assert sorted(r["text"] for r in got if r["doc_id"] in (7, 8)) == ["", "", ""]


def test_fingerprints_compose():
    data = bytes(range(256)) * 5
    parts = [exact.chunk_print(data[a:b]) for a, b in ((0, 7), (7, 700), (700, 700), (700, 1280))]
    assert exact.combine(parts) == exact.chunk_print(data)


@pytest.mark.parametrize("primes", [exact.PRIMES, (3, 2)])
def test_exact_copies(table, odd_rows, primes):
    """With tiny primes most fingerprints clash, and only the comparison of texts tells them apart."""
    rows = odd_rows + [(20 + i, made_up(random.Random(i % 5), 3)) for i in range(20)] + [(None, "alone")]
    got = exact.mark_duplicates(table(rows, "copy"), primes=primes).collect()
    groups = defaultdict(list)
    for i, t in rows:
        groups[fold(t)].append(i)
    assert len(got) == len(rows)
    for r in got:
        own = groups[fold(r["text"])]
        assert r["copy"]["group_size"] == len(own)
        assert r["copy"]["keep_id"] == max((i for i in own if i is not None), default=None)
    kept = [fold(r["text"]) for r in got if r["copy"]["kept"]]
    assert sorted(kept) == sorted(groups)


def test_exact_copies_keep_columns(table):
    docs = table([(1, "Same"), (2, "sAME"), (3, "other")], "fingerprint")
    got = exact.drop_duplicates(docs)
    assert got.columns == docs.columns
    assert {r["doc_id"] for r in got.collect()} == {2, 3}


def test_exact_copies_are_marked_in_one_pass(table):
    """The texts' fingerprints (of short texts, of chunks, of long texts) appear once in the plan."""
    marked = exact.mark_duplicates(table([(i, f"text {i % 3}") for i in range(9)]))
    plan = marked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") <= 3 and "Window" not in plan


def brute_print(text, size):
    words = fold(text).split()
    runs = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_their_definition(odd_rows):
    for _, text in odd_rows:
        if text is None or len(text) < 1000:
            assert simhash.fingerprint((text or "").encode(), 4) % 2 ** 64 == brute_print(text, 4)


@pytest.mark.parametrize("max_bits", [2, 4])
def test_near_pairs_are_complete(spark, max_bits):
    rng = random.Random(3)
    prints = {0, -1}
    for _ in range(60):
        seed = rng.getrandbits(64)
        prints |= {(seed ^ sum(1 << b for b in rng.sample(range(64), k))) - 2 ** 63 for k in range(7)}
    got = simhash.near_pairs(spark.createDataFrame([(p,) for p in prints], "print long"), max_bits).collect()
    want = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) % 2 ** 64).bit_count() <= max_bits}
    assert len(got) == len(want) and {(r["a"], r["b"]) for r in got} == want


def test_grid_cells_are_not_broadcast(spark):
    prints = spark.range(500).selectExpr("xxhash64(id) AS print").distinct()
    pairs = simhash.near_pairs(prints, 4)
    pairs.collect()
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    random.Random(1).shuffle(links)
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in (100, 101, 102)}}


def test_near_groups(table, odd_rows):
    base = made_up(random.Random(8), 400)
    rows = odd_rows + [(50, base), (51, base + " oak"), (52, made_up(random.Random(9), 400))]
    docs = table(rows, "component_id")
    got = {(r["doc_id"], r["component_id"]) for r in simhash.near_groups(docs).collect()}
    assert {(1, 1), (2, 1), (3, 1), (10, 1), (4, 4), (5, 4), (7, 7), (8, 7), (50, 50), (51, 50), (52, 52)} <= got
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {1, 4, 6, 7, 9, 50, 52}


def brute_repeats(rows):
    """Kept bytes by id, for distinct ids."""
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        own = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = {j for k, w in enumerate(own) if w in seen for j in range(k, k + 50)}
        seen.update(own)
        out[i] = (bytes(b for k, b in enumerate(data) if k not in gone), len(gone),
                  sum(k - 1 not in gone for k in gone))
    return out


@pytest.mark.parametrize("common", [repeats.COMMON, 3])
def test_repeats(table, monkeypatch, common):
    """With the low limit, the passages' digits count as common."""
    monkeypatch.setattr(repeats, "COMMON", common)
    monkeypatch.setattr(repeats, "SAMPLE", 1)
    rng = random.Random(4)
    passages = [made_up(rng, 12) + rng.choice("ß?!") for _ in range(6)]
    rows = [(i, made_up(rng, rng.randrange(30)) + "".join(p[rng.randrange(9):] for p in rng.sample(passages, 3))
             + made_up(rng, 5)) for i in range(60)]
    rows += [(70, None), (71, ""), (72, "x" * 49), (73, "x" * 49), (74, "x" * 50), (75, "y" + "x" * 200),
             (76, "ab" * 300), (77, "ba" * 300), (78, passages[0]), (79, passages[0])]
    got = {r["doc_id"]: (bytes(r["kept"]), r["n_removed"], r["n_spans"])
           for r in repeats.remove_repeats(table(rows, "digit")).collect()}
    assert got == brute_repeats(rows)


def test_phrase_in_other_surroundings_stays(table):
    # Made up: 32 bits of a hash of what surrounds the phrase agree, but no 50 bytes do.
    texts = ["rcdknruejnyhwix htt klhunlfzobowkunqchviuzdnbeybpu wzlqqxwvyAll rights reserved by the publisher of this "
             "pagefqhtihniiebulzgeclaptsq zsnhodpewcfydobyknznsvgmwndd ttyfp ",
             "zygcib l xchtmu obq ojvmgbrwswsfpfekrzhgippetsgrnjp dhrjvmcxAll rights reserved by the publisher of this "
             "pagikqoe rpjzybesfltdmjpebgymrcvfapqmeuuksnisdtb fvnhxqbpgyphmo"]
    got = repeats.remove_repeats(table(list(enumerate(texts)))).collect()
    assert sorted((r["doc_id"], r["n_removed"]) for r in got) == [(0, 0), (1, 0)]


def test_common_digits_fill_no_range():
    """Documents with one phrase in different surroundings are dealt out over all ranges."""
    phrase = b"a phrase of thirty-six bytes or more"
    found = [repeats.suffixes(made_up(random.Random(i), 9).encode() + phrase + made_up(random.Random(-i), 9).encode())
             for i in range(1, 400)]
    digit, around = (np.concatenate([f[k] for f in found]) for k in (1, 2))
    values, counts = np.unique(digit, return_counts=True)
    shared = digit == values[counts.argmax()]
    place = repeats._range_of_kind(digit[shared], around[shared], 20, values[counts > 100])
    assert shared.sum() > 100 and np.bincount(place, minlength=20).max() < shared.sum() / 5


def test_repeats_of_odd_rows(table, odd_rows):
    got = repeats.remove_repeats(table([*odd_rows, (None, "lost id " * 20)], "body")).collect()
    assert len(got) == len(odd_rows) + 1
    assert {r["doc_id"] for r in got if r["n_removed"]} == set()  # copies in capitals are other bytes


@pytest.mark.parametrize("job", [lines.drop_common_lines, exact.mark_duplicates, simhash.near_groups,
                                 repeats.remove_repeats])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffixes_do_not_depend_on_blocks(monkeypatch):
    data = made_up(random.Random(5), 400).encode()
    whole = [x.tolist() for x in repeats.suffixes(data)]
    for block in (60, 97, len(data) - 1):
        monkeypatch.setattr(repeats, "BLOCK", block)
        assert [x.tolist() for x in repeats.suffixes(data)] == whole


@pytest.mark.parametrize("ids", [[5], [-3, 65_532], [0, 2**16], [-2**63, 2**63 - 1, 0], [7, 7 + 2**32]])
def test_short_ids_round_trip(ids):
    assert repeats._long(repeats._short(np.array(ids, np.int64))).tolist() == ids
