"""Repair of conversations whose turns are missing, doubled, empty, cut off or out of order.

A good conversation has an optional system turn and then user and assistant in turn.
While reading one, it is always in one of four states (nothing yet, after system, after
user, after assistant), and every edit leads from one to another at a price. To find the
cheapest edits, the costs of reaching each state from the front meet the costs of
finishing from the back in the middle of the conversation; the best crossing splits it
into two smaller problems. That needs no memory beyond the two sets of four costs.

The same step also splits the work: turns are sorted and cut into even ranges, whatever
conversation they belong to, and each task sums up the conversations at its two ends as
costs between states. From these few sums follows the state in which a conversation goes
from one task to the next, and then every task repairs its turns on its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.common import broadcast_if_few, settled

START, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that may follow each state by an insertion or a change of role.
NEXT = (USER, USER, ASSISTANT, USER)
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
NEVER = 1 << 60
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
#: Characters that don't make a text: those that separate words.
BLANKS = " \t\n\x0b\x0c\r"
#: Pairs of first letters of roles that may stand next to each other.
LEGAL = frozenset({"su", "ua", "au"})

#: For each state before and each state after: the cost, and what orders equally cheap ways.
Table = tuple[tuple[tuple[int, object], ...], ...]


def turn_table(role: int, unwanted: bool, cut_off: bool) -> Table:
    """The cheapest edits (their first letters) up to and including one turn, between any two states.

    ``role`` is the state that the turn as it is leads to, or START for an unknown role.
    """
    def from_state(state: int) -> tuple[tuple[int, str], ...]:
        best = [(NEVER, "")] * 4
        for inserted in range(4):
            cost, edits = INSERT * inserted, "I" * inserted
            ways = [(state, cost + DELETE, edits + "D")]
            if not unwanted:
                ways.append((NEXT[state], cost + REROLE + CUT_OFF * cut_off, edits + "R"))
                if role == NEXT[state] or (role == SYSTEM and state == START):
                    ways.append((role, cost + CUT_OFF * cut_off, edits + "K"))
            for after, *way in ways:
                best[after] = min(best[after], tuple(way))
            state = NEXT[state]
        return tuple(best)
    return tuple(map(from_state, range(4)))


#: The code of a turn is role + 4 * unwanted + 8 * cut off.
TURNS = [turn_table(code % 4, bool(code & 4), bool(code & 8)) for code in range(16)]
#: What it takes to end a conversation in each state.
ENDING = ((0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, ""))

Ahead = tuple[tuple[int, int], ...]  # for each state: cost of getting there, and rank of the edits among equals


class Chain:
    """Finds the cheapest way through a sequence of steps, each given by the number of its table."""

    def __init__(self, tables: Sequence[Table]):
        self.tables = tables
        self.known_ahead: dict[tuple[Ahead, int], tuple[int, Ahead]] = {}
        self.known_behind: dict[tuple[tuple[int, ...], int], tuple[int, tuple[int, ...]]] = {}

    def ahead(self, steps: Sequence[int], entry: int) -> tuple[int, Ahead]:
        """For each state after ``steps``, the cost from ``entry`` above a common sum, and the rank of the way there.

        Ways to different states are never the same nor one the beginning of another, so their order is settled
        once and for all. Costs differ by little, so the same few vectors return and are looked up.
        """
        total, now = 0, tuple((0 if s == entry else NEVER, 0) for s in range(4))
        for step in steps:
            found = self.known_ahead.get((now, step))
            if found is None:
                table = self.tables[step]
                ways = [min((min(cost + table[s][t][0], NEVER), rank, table[s][t][1]) for s, (cost, rank) in enumerate(now) if cost < NEVER)
                        for t in range(4)]
                order = sorted({way[1:] for way in ways if way[0] < NEVER})
                least = min(way[0] for way in ways)
                found = least, tuple((way[0] - least, order.index(way[1:])) if way[0] < NEVER else (NEVER, 0) for way in ways)
                self.known_ahead[now, step] = found
            total, now = total + found[0], found[1]
        return total, now

    def behind(self, steps: Sequence[int], last: int) -> tuple[int, ...]:
        """For each state before ``steps``, the cost of getting from it to ``last``, above a common sum."""
        now = tuple(0 if s == last else NEVER for s in range(4))
        for step in reversed(steps):
            found = self.known_behind.get((now, step))
            if found is None:
                costs = [min(min(cost + c, NEVER) for (cost, _), c in zip(row, now, strict=True)) for row in self.tables[step]]
                found = tuple(c - min(costs) if c < NEVER else NEVER for c in costs)
                self.known_behind[now, step] = found
            now = found
        return now

    def states(self, steps: Sequence[int], entry: int, last: int) -> list[int]:
        """The states after each of ``steps`` on the cheapest way from ``entry`` to ``last``, the first in order of equals."""
        if len(steps) < 2:
            return [last] * len(steps)
        half = len(steps) // 2
        front, back = self.ahead(steps[:half], entry)[1], self.behind(steps[half:], last)
        middle = min(range(4), key=lambda s: (min(front[s][0] + back[s], NEVER), front[s][1]))
        return self.states(steps[:half], entry, middle) + self.states(steps[half:], middle, last)

    def summary(self, steps: Sequence[int]) -> Table:
        """All ``steps`` as a single one."""
        ways = [self.ahead(steps, entry) for entry in range(4)]
        return tuple(tuple((min(total + cost, NEVER), rank) for cost, rank in now) for total, now in ways)

    def last(self, steps: Sequence[int], entry: int = START) -> int:
        """The state after which the whole is finished most cheaply."""
        now = self.ahead(steps, entry)[1]
        return min(range(4), key=lambda s: (now[s][0] + ENDING[s][0], now[s][1]))


def _ordered(turns: DataFrame, **columns: str) -> DataFrame:
    """The turns sorted into even ranges, equal ones counted, each with its code and faults."""
    conv, turn, role, text = (F.col(f"`{columns.get(c, c)}`") for c in ("conv_id", "turn", "role", "text"))
    said = turns.select(conv.alias("conv_id"), turn.cast("long").alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"),
                        F.coalesce(text, F.lit(" ")).alias("text"))
    said = said.withColumn("key", F.md5(F.concat_ws("\0", "role", "text")))
    at = F.struct(F.col("turn").isNotNull(), "turn")  # turns without a number come first
    again = (said.groupBy(F.col("conv_id").alias("_conv"), F.col("key").alias("_key"))
             .agg(F.min(at).alias("first"), F.max(at).alias("_last")).where("first != _last").drop("_last"))
    once = said.groupBy("conv_id", "turn", "role", "text", "key").agg(F.count("*").alias("copies"))
    once = once.join(broadcast_if_few(settled(again), 1_000_000), F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("key") == F.col("_key")), "left")
    shown = F.rtrim("text", F.lit(BLANKS))
    initial = F.left("role", F.lit(1))
    place = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(START)
    faults = once.select("conv_id", "turn", "role", "text", "key", "copies", initial.alias("initial"), place.alias("place"), (shown == "").alias("blank"),
                         F.coalesce(at != F.col("first"), F.lit(False)).alias("repeated"), (~F.right(shown, F.lit(1)).isin(*".!?")).alias("open_end"))
    order = [F.asc_nulls_first(c) if isinstance(c, str) else c for c in ("conv_id", "turn", "role", F.left("text", F.lit(64)), "key")]
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return settled(faults.repartitionByRange(tasks, *order).sortWithinPartitions(*order)).withColumn("task", F.spark_partition_id())


#: The code of a turn that must go: empty, or a copy of an earlier one.
UNWANTED = 4


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[dict]]]:
    """The turns of each conversation in a task."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and row["conv_id"] != held[0]["conv_id"]:
                yield held[0]["conv_id"], held
                held = []
            held.append(row)
    if held:
        yield held[0]["conv_id"], held


def _codes(rows: list[dict]) -> bytes:
    return b"".join([bytes([UNWANTED if r["blank"] or r["repeated"] else r["place"] + 8 * r["open_end"]])
                     + bytes([UNWANTED]) * (r["copies"] - 1) for r in rows])


def _crossings(ordered: DataFrame) -> dict[tuple[int, bool], dict]:
    """What tasks must know of the conversations they share: by task, for the first (False) and last (True) one.

    ``entry`` and ``last`` are the states at its ends there, ``before`` the first letter and number of the turn before it.
    """
    kind = ordered.schema["conv_id"].dataType.simpleString()

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain, first, final = Chain(TURNS), None, None
        for conv, rows in _stretches(batches):
            final = conv, rows
            first = first or final
        for conv, rows in ([first] if first is final else [first, final]) if first else []:
            table = chain.summary(_codes(rows))
            yield pa.RecordBatch.from_pylist([{
                "task": rows[0]["task"], "conv_id": conv, "only": first is final, "is_last": rows is not first[1],
                "costs": [c for row in table for c, _ in row], "ranks": [r for row in table for _, r in row],
                "initial": rows[-1]["initial"], "turn": rows[-1]["turn"]}], schema)
    text = f"task int, conv_id {kind}, only boolean, is_last boolean, costs array<long>, ranks array<long>, initial string, turn long"
    schema = pa.schema([("task", pa.int32()), ("conv_id", _arrow_type(ordered, "conv_id")), ("only", pa.bool_()), ("is_last", pa.bool_()),
                        ("costs", pa.list_(pa.int64())), ("ranks", pa.list_(pa.int64())), ("initial", pa.string()), ("turn", pa.int64())])
    light = ordered.select("task", "conv_id", "copies", "turn", "initial", "place", "blank", "repeated", "open_end")
    found = sorted(light.mapInArrow(ends, text).collect(), key=lambda r: (r.task, r.is_last))  # two rows a task at most
    shared: dict[tuple[int, bool], dict] = {}
    at = 0
    while at < len(found):
        end = at + 1
        while end < len(found) and found[end].conv_id == found[at].conv_id:
            end += 1
        group = found[at:end]
        if len(group) > 1:
            tables = [tuple(tuple(zip(g.costs[i:i + 4], g.ranks[i:i + 4], strict=True)) for i in range(0, 16, 4)) for g in group]
            chain, steps = Chain(tables), range(len(group))
            states = [START, *chain.states(steps, START, chain.last(steps))]
            for n, g in enumerate(group):
                here = {"entry": states[n], "last": states[n + 1], "ends": n == len(group) - 1,
                        "before": (group[n - 1].initial, group[n - 1].turn) if n else None}
                shared[g.task, False if g.only else g.is_last] = here
        at = end
    return shared


def _arrow_type(df: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(df.schema[column].dataType)


#: An edit, the turn it applies to (none for an insertion), and the role and text that it leaves.
Edit = tuple[str, dict | None, str, str]


def _edited(rows: list[dict], edits: list[str], state: int) -> Iterator[Edit]:
    turns = (row for row in rows for _ in range(row["copies"]))
    for letter in "".join(edits):
        row = None if letter == "I" else next(turns)
        if letter in "IR":
            state = NEXT[state]
            yield letter, row, ROLES[state], row["text"] if row else ""
        else:
            state = row["place"] if letter == "K" else state
            yield letter, row, row["role"], row["text"]


def _repairs(batches: Iterator[pa.RecordBatch], shared: dict) -> Iterator[tuple[list[dict], Iterator[Edit], dict | None]]:
    """For each conversation of a task: its turns, their edits, and what it shares with other tasks."""
    chain, known = Chain(TURNS), {}

    def repair(rows: list[dict], end: bool | None) -> tuple[list[dict], Iterator[Edit], dict | None]:
        here, codes = shared.get((rows[0]["task"], end)), _codes(rows)
        edits = None if here else known.get(codes)
        if edits is None:
            entry, last = (here["entry"], here["last"]) if here else (START, chain.last(codes))
            states = [entry, *chain.states(codes, entry, last)]
            edits = [TURNS[c][s][t][1] for c, (s, t) in zip(codes, pairwise(states), strict=True)]
            if here is None or here["ends"]:
                edits.append(ENDING[last][1])
            if here is None and len(codes) <= 16 and len(known) < 100_000:
                known[codes] = edits
        return rows, _edited(rows, edits, here["entry"] if here else START), here
    end, waiting = False, None  # the first of a task, then those between (None), then the last (True)
    for _, rows in _stretches(batches):
        if waiting:
            yield repair(waiting, end)
            end = None
        waiting = rows
    if waiting:
        yield repair(waiting, end is None or end)


def repair(turns: DataFrame, **columns: str) -> DataFrame:
    """The turns of each conversation after the cheapest repair: ``conv_id``, ``place``, ``edit``, ``turn``, ``role``, ``text``.

    A repaired conversation has an optional system turn, then user and assistant in turn,
    or nothing at all. Edits are Keep, Rerole (costs 3), Insert (3; an empty text without a turn number) and Delete (4). Turns without
    a visible character and copies of earlier turns must go and so aren't listed; keeping one that doesn't end in
    ``.``, ``!`` or ``?`` costs 3. Among equally cheap repairs the one whose initials come first in order is taken.
    ``place`` gives the order within a conversation.

    Turns are taken by number, those without one first, equal numbers by role and text. A
    null role or text counts as one space. Turns without a conv_id form one conversation.
    ``columns`` maps conv_id, turn, role and text to other names.
    """
    ordered = _ordered(turns, **columns)
    shared, kind = _crossings(ordered), ordered.schema["conv_id"].dataType.simpleString()
    schema = pa.schema([("conv_id", _arrow_type(ordered, "conv_id")), ("place", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()),
                        ("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = 0
        for rows, edits, _ in _repairs(batches, shared):
            out = []
            for place, (edit, row, role, text) in enumerate(edits, place + 1):
                if edit != "D":
                    out.append({"conv_id": rows[0]["conv_id"], "place": (rows[0]["task"] << 40) + place, "edit": edit,
                                "turn": row and row["turn"], "role": role, "text": text})
            yield pa.RecordBatch.from_pylist(out, schema)
    return ordered.mapInArrow(run, f"conv_id {kind}, place long, edit string, turn long, role string, text string")


COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")


def _counted(rows: list[dict], before: tuple[str, int | None] | None) -> dict[str, int]:
    """Faults of some turns, by the first fault of each, and pairs of roles that may not stand together."""
    found = dict.fromkeys(COUNTS, 0)
    initial, turn = before or (None, None)
    numbers = set()
    for r in rows:
        copies = r["copies"]
        if r["blank"]:
            found["blank"] += copies
        else:
            found["duplicate"] += copies - (not r["repeated"])
            found["truncated"] += not r["repeated"] and r["open_end"]
        found["illegal"] += copies - 1 + (initial is not None and initial + r["initial"] not in LEGAL)
        initial = r["initial"]
        numbers.add(r["turn"])
    known = numbers - {None}
    return found | {"lowest": min(known, default=None), "highest": max(known, default=None), "numbers": len(known - {turn})}


#: Characters of a conversation that travel together if several tasks have a part of it.
PIECE = 1 << 20


def report(turns: DataFrame, conversations: DataFrame | None = None, **columns: str) -> DataFrame:
    """One row per conversation: what was wrong, and what its repair took.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` the turns with that first
    fault; ``illegal`` neighbours whose roles don't follow each other. ``cost`` and ``audit`` (the initials of the
    edits) describe the repair, ``repaired_sha256`` is the digest of its ``role:text`` lines.
    See ``repair`` for the rules. Ids in ``conversations`` (column ``conv_id``) without turns get a row of zeros.
    """
    ordered = _ordered(turns, **columns)
    shared, kind = _crossings(ordered), ordered.schema["conv_id"].dataType.simpleString()
    numbers = [*COUNTS, "lowest", "highest", "numbers"]
    fields = {c: pa.int64() for c in ("task", "part", *numbers)} | {c: pa.string() for c in ("audit", "text", "repaired_sha256")}
    arrow = pa.schema([("conv_id", _arrow_type(ordered, "conv_id")), *fields.items()])
    text = f"conv_id {kind}, " + ", ".join(f"{c} {'long' if t == pa.int64() else 'string'}" for c, t in fields.items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[dict] = []
        for rows, edits, here in _repairs(batches, shared):
            audit, lines, found = [], [], _counted(rows, here and here["before"])
            for edit, row, role, said in edits:
                audit.append(edit)
                if edit != "D":
                    lines.append(f"{role}:{said}")
                found["cost"] += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + CUT_OFF * (edit in "KR" and row["open_end"])
            whole, first = "\n".join(lines), {"conv_id": rows[0]["conv_id"], "task": rows[0]["task"], "part": 0, "audit": "".join(audit)} | found
            if here is None:
                out.append(first | {"repaired_sha256": hashlib.sha256(whole.encode()).hexdigest()})
            else:  # an empty part adds no line, an empty line does
                out.append(first | {"text": whole + "\n" if lines else ""} if len(whole) < PIECE else first | {"text": ""})
                if len(whole) >= PIECE:
                    out += [{"conv_id": first["conv_id"], "task": first["task"], "part": at + 1, "text": (whole + "\n")[at:at + PIECE]}
                            for at in range(0, len(whole) + 1, PIECE)]
            if len(out) >= 1000:
                yield pa.RecordBatch.from_pylist(out, arrow)
                out = []
        yield pa.RecordBatch.from_pylist(out, arrow)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds up the parts of conversations, which come one after the other, without keeping their texts."""
        now, audit, digest, held = None, [], None, ""

        def done() -> pa.RecordBatch:
            digest.update(held.removesuffix("\n").encode())
            return pa.RecordBatch.from_pylist([now | {"audit": "".join(audit), "text": None, "repaired_sha256": digest.hexdigest()}], arrow)
        for batch in batches:
            for row in batch.to_pylist():
                if now is None or row["conv_id"] != now["conv_id"]:
                    if now:
                        yield done()
                    now, audit, digest, held = row, [], hashlib.sha256(), ""
                elif row["part"] == 0:
                    for c in (*COUNTS, "numbers"):
                        now[c] += row[c]
                    for c, pick in (("lowest", min), ("highest", max)):
                        now[c] = pick((v for v in (now[c], row[c]) if v is not None), default=None)
                audit.append(row["audit"] or "")
                if row["text"]:  # the last line end doesn't count, so a part waits for the next
                    digest.update(held.encode())
                    held = row["text"]
        if now:
            yield done()
    parts = settled(ordered.mapInArrow(run, text))
    split = parts.where("repaired_sha256 is null").repartition("conv_id").sortWithinPartitions("conv_id", "task", "part").mapInArrow(join, text)
    gaps = F.coalesce(F.col("highest") - F.col("lowest") + 1 - F.col("numbers"), F.lit(0)).alias("gaps")
    found = parts.where("repaired_sha256 is not null").union(split).select("conv_id", gaps, *COUNTS, "audit", "repaired_sha256")
    if conversations is None:
        return found
    ids = conversations.select(F.col("conv_id").alias("_conv")).distinct()
    nothing = {c: F.lit(0) for c in ("gaps", *COUNTS)} | {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return ids.join(found, F.col("_conv").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_conv").alias("conv_id"), *[F.coalesce(c, v).alias(c) for c, v in nothing.items()])
