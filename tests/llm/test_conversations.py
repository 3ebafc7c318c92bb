"""Conversation repair against a plain search, on chat turns made up for the test."""

import random

from gavel.llm import conversations
from tests.llm import brute_conversations

COLUMNS = "conv_id long, turn long, role string, text string, task string, copies int"
FIELDS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")


def invented(pick, size):
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
    return [(pick.choice([None, *range(size)]) if pick.random() < 0.2 else n, pick.choice(roles) if pick.random() < 0.4 else roles[1 + n % 2],
             pick.choice(["Yes.", "No", "", " \n", None, "Why?", "é 漢!", f"Turn {n}.", f"Turn {n}.", f"Turn {n}."])) for n in range(size)]


def check(spark, talks, partitions):
    rows = [(conv, *turn, "x", 0) for conv, turns in talks.items() for turn in turns]
    random.Random(1).shuffle(rows)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        turns = spark.createDataFrame(rows, COLUMNS)
        got = {r.conv_id: tuple(r[f] for f in FIELDS) for r in conversations.report(turns).collect()}
        kept = conversations.repair(turns).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == {conv: brute_conversations.repair(turns) for conv, turns in talks.items()}
    for conv in talks:
        initials = "".join(r.role[0] for r in sorted((r for r in kept if r.conv_id == conv), key=lambda r: r.place))
        assert initials.removeprefix("s").replace("ua", "") == "" and initials != "s"


def test_repairs_match_plain_search(spark):
    pick = random.Random(7)
    check(spark, {n: invented(pick, pick.randrange(1, 12)) for n in range(300)} | {None: invented(pick, 5)}, "4")


def test_a_conversation_over_many_tasks(spark):
    pick = random.Random(8)
    check(spark, {1: invented(pick, 3), 2: invented(pick, 180), 3: invented(pick, 4), 4: [(7, "user", "Again.")] * 90}, "9")


def test_long_parts_are_joined(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PIECE", 7)
    pick = random.Random(9)
    check(spark, {1: invented(pick, 60), 2: [(0, "user", ""), (1, None, None)]}, "5")


def test_conversations_without_turns(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert conversations.report(empty).count() == conversations.repair(empty).count() == 0
    row = conversations.report(empty, spark.createDataFrame([(5,)], "conv_id long")).first()
    assert tuple(row) == (5, 0, 0, 0, 0, 0, 0, "", brute_conversations.hashlib.sha256(b"").hexdigest())
