"""Packing by length histogram: plans are gapless, and pieces give back the tokens of whole texts."""

import os
import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from gavel.llm import histogram_packing


def laid_out(counts, capacity):
    """(sequence, offset, length) of every piece that a plan places."""
    rows, number = histogram_packing.plan(counts, capacity), 0
    for length in sorted(counts):
        for _ in range(counts[length]):
            first, times, planned, sequence, offset = rows[np.searchsorted(rows[:, 0], number, "right") - 1].tolist()
            assert planned == length
            yield sequence + (number - first) // times, offset + (number - first) % times * length, length
            number += 1


def test_sequences_have_no_gaps():
    pick = random.Random(1)
    for _ in range(300):
        capacity = pick.choice([1, 5, 16, 100])
        counts = {n: pick.randrange(1, 60) for n in pick.sample(range(1, capacity + 1), pick.randrange(1, capacity + 1))}
        ends = Counter()
        for sequence, offset, length in sorted(laid_out(counts, capacity)):
            assert offset == ends[sequence]
            ends[sequence] += length
        assert max(ends.values()) <= capacity and sorted(ends) == list(range(len(ends)))


def test_plans_stay_small_and_pad_little():
    counts = {n: 10 ** 9 + n for n in range(1, 4097)}
    rows = histogram_packing.plan(counts, 4096)
    sequences = max(s + -(-(b - a) // t) for (a, t, _, s, _), b in zip(rows.tolist(), [*rows[1:, 0].tolist(), sum(counts.values())], strict=True))
    assert len(rows) < 20_000 and sum(n * c for n, c in counts.items()) / (4096 * sequences) > 0.99


def test_pieces_hold_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    library, pick = Tokenizer.from_file(path), random.Random(2)
    library.encode_special_tokens = True
    texts = [None, "", " \n", "<|endoftext|>", "It's WE'LL don'T 12a 'sse", "ΑΣ É é İx \x1ca\x1cb a\xa0b c \x85", "word " * 9000, "x" * 5000]
    texts += ["".join(pick.choice("aB 1'sé \n\t.,漢😀\xa0\x1c") for _ in range(pick.randrange(40))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)] + [(0, "again", "", 0), (None, "no id", "", 0)],
                                 "doc_id long, text string, start string, length int")
    texts_of = {i: [t] for i, t in enumerate(texts)} | {0: [None, "again"], None: ["no id"]}
    got = histogram_packing.pack(docs, definition, capacity=4096).collect()
    assert {r.doc_id for r in got} == set(texts_of)
    for doc, own in texts_of.items():
        want = Counter()
        for text in own:
            ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
            want.update((at, len(ids[at:at + 4096]), zlib.crc32(ids[at:at + 4096].tobytes()), len(ids)) for at in range(0, len(ids), 4096))
        assert Counter((r.start, r.length, r.ids_crc32, r.doc_tokens) for r in got if r.doc_id == doc) == want, own
    ends = Counter()
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 4096
    assert histogram_packing.pack(docs.limit(0), definition).count() == 0
