"""Exact and near deduplication, packing, and the pipeline, on small invented tables."""

import random
import re

from gavel.llm import exact, jobs, packing, simhash
from gavel.llm.components import connected_components
from tests.llm import brute

COLUMNS = "doc_id long, text string, lang string, source string, key string, id long"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", f"s{n % 3}", "k", n) for n, (i, t) in enumerate(rows)], COLUMNS)


def test_equal_texts_keep_the_smallest_id(spark):
    rows = [(i, "common\t text") for i in range(900, 1900)] + [(5, "common text"), (7, "a  b"), (6, "a\nb"), (8, None), (9, ""), (10, " ")]
    want = {}
    for i, text in sorted(rows):
        want.setdefault(re.sub(brute.SPACE, " ", text or ""), []).append(i)
    got = exact.copies(table(spark, rows)).collect()
    assert len(got) == len(rows)
    for row in got:
        group = next(g for g in want.values() if row.doc_id in g)
        assert (row.keep_id, row.group_size, row.kept) == (group[0], len(group), row.doc_id == group[0])


def test_repeated_rows_and_null_ids_leave_one_row(spark):
    rows = [(1, "x"), (1, "x"), (None, "x"), (None, "y"), (None, "y"), (2, "z"), (2, "w")]
    docs = table(spark, rows)
    assert sum(r.kept for r in exact.copies(docs).collect()) == 4
    left = exact.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, "y"), (1, "x"), (2, "w"), (2, "z")]


def test_components_follow_long_chains(spark):
    pick = random.Random(3)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(pick.randrange(200, 300), pick.randrange(200, 300)) for _ in range(70)]
    want = brute.components(links, {n for pair in links for n in pair})
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(got.get(n, n) == root for n, root in want.items())


def test_near_copies_match_all_pairs(spark):
    pick, texts = random.Random(4), [None, "", " \n", "one", "One two", "one TWO"]
    for _ in range(12):
        words = [pick.choice("river stone market evening letter window".split()) + str(pick.randrange(50)) for _ in range(300)]
        for change in range(6):
            texts.append(" ".join(words[:change] + ["other"] * (change > 2) + words[change:]))
    rows = list(enumerate(texts))
    prints = {i: brute.simhash(t) for i, t in rows}
    links = [(i, j) for i in prints for j in prints if i < j and (prints[i] ^ prints[j]).bit_count() <= 2]
    want = brute.components(links, prints)
    got = simhash.near_copies(table(spark, rows)).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got} == {i: (prints[i], want[i]) for i in prints}
    left = {r.doc_id for r in simhash.drop_near_copies(table(spark, rows)).collect()}
    assert left == set(want.values())


def test_any_two_close_points_share_an_anchor():
    flips, pick = simhash.anchor_flips(2), random.Random(5)

    def anchors(value):
        syndrome = 0
        for place in range(1, 64):
            syndrome ^= place * (value >> (place - 1) & 1)
        return {value ^ flip for flip in flips[syndrome]}
    for _ in range(200):
        a = pick.getrandbits(63)
        b = a ^ (1 << pick.randrange(63)) ^ (1 << pick.randrange(63))
        assert anchors(a) & anchors(b) and len(anchors(a)) <= 32


def test_best_fit_picks_the_tightest_compatible_sequence():
    pieces = [(0, 70, "a", None), (1, 60, "b", None), (2, 30, "a", "x"), (3, 30, "c", "x"), (4, 10, "d", None)]
    # 30 of source a fits best beside 70, which has source a too, so it goes beside 60; the copy of it then fits beside 70.
    assert packing.pack(pieces, 100) == [0, 1, 1, 0, 1]


def test_every_character_is_packed_once(spark):
    pick = random.Random(6)
    rows = [(i, "é" * pick.choice([0, 1, 5, 20, 64, 130])) for i in range(300)] + [(None, None), (3, "again")]
    pieces = packing.pack_documents(table(spark, rows), capacity=64, cluster_col="text").collect()
    assert sum(p.end - p.start for p in pieces) == sum(len(t or "") for _, t in rows)
    rooms = {}
    for p in pieces:
        rooms[p.sequence_id] = rooms.get(p.sequence_id, 0) + p.end - p.start + 1
    assert max(rooms.values()) <= 64
    whole = packing.training_sequences(table(spark, rows), capacity=64).collect()
    assert max(r.n_chars for r in whole) <= 64 and sum(len(r.doc_ids) for r in whole) >= len(rows)


def test_near_copies_never_share_a_sequence(spark, tmp_path):
    words = [f"word{n}" for n in range(400)]
    near = next(t for n in range(400) for t in [" ".join(words[:n] + ["other"] + words[n + 1:])]
                if 0 < (simhash.fingerprint(t) ^ simhash.fingerprint(" ".join(words))).bit_count() <= 2)
    rows = [(1, " ".join(words)), (2, near), (2, "short")]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = jobs.packed_sequences(spark, str(tmp_path)).collect()
    assert len(pieces) == 3 and len({p.sequence_id for p in pieces if p.end - p.start > 5}) == 2


def test_equal_pieces_are_kept_apart_in_few_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_ROWS", 200)
    pick = random.Random(8)
    texts = [None, "", "\n" * 130, "é😀" * 70, "same " * 8] + ["same " * 8] * 300 + [f"{n} " + "x" * pick.randrange(150) for n in range(700)]
    docs = table(spark, [(n if n % 50 else None, t) for n, t in enumerate(texts)])
    got = packing.pack_pieces(docs, capacity=64).collect()
    parts = [(n if n % 50 else None, at // 64, t[at:at + 64]) for n, t in enumerate(texts) for at in range(0, len(t or ""), 64)]
    assert sorted((r.doc_id or 0, r.piece, r.length) for r in got) == sorted((i or 0, p, len(t)) for i, p, t in parts)
    by_id, held = {(i, p): t for i, p, t in parts if i is not None}, {}
    for r in got:
        held.setdefault(r.sequence_id, []).append(r)
    assert max(sum(r.length for r in rows) for rows in held.values()) <= 64
    for rows in held.values():
        named = [by_id[r.doc_id, r.piece] for r in rows if r.doc_id is not None]
        assert len(named) == len(set(named))
    one = packing.pack([(n, len(t), None, t) for n, (_, _, t) in enumerate(parts)], 64)
    assert len(held) <= 1.02 * (max(one) + 1) + 1
    assert packing.pack_pieces(docs.limit(0)).count() == 0


def test_empty_tables(spark):
    empty = table(spark, [(1, "x")]).limit(0)
    assert exact.copies(empty).count() == simhash.near_copies(empty).count() == packing.pack_documents(empty).count() == 0
    assert exact.drop_copies(empty).count() == simhash.drop_near_copies(empty).count() == 0
