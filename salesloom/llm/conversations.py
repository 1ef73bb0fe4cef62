"""Repairing the structure of conversations at the least cost.

A sound conversation is an optional system turn, then user and assistant turns in
alternation, ending with the assistant.  Each turn is reduced to one letter for its
role and fault, so a conversation becomes a short signature.  Signatures are sorted
by their endings: all conversations that end alike come together, and each distinct
ending is one node of a suffix-shared automaton.  A node knows, for each state of
the grammar, the least cost of a sound ending and the first edits of it.  Nodes that
behave alike share one table, so the automaton stays small however many
conversations there are.

No conversation is gathered in memory: its turns are streamed in order, and only its
signature and its edits, one letter a turn, are held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
ROLES = "sua"
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
DELETE_COST, CHANGE_COST = 4, 3
#: Endings of this length decide which task repairs a conversation.
ENDING = 64

#: States of the grammar: at the start, after the system turn, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, 0): SYSTEM, (START, 1): USER, (SYSTEM, 1): USER, (ASSISTANT, 1): USER, (USER, 2): ASSISTANT}
#: Where the only turn that may be inserted leads.
INSERTED = (USER, USER, ASSISTANT, USER)

REPORT = "gaps: long, blank: long, duplicate: long, truncated: long, illegal: long, cost: long, audit: string"
TURN = ["turn", "role", "head", "digest"]


class Node:
    """What is best for one way to end: per state, the cost above ``least`` and the order of the edits among the states."""

    def __init__(self, costs: tuple[int, ...], ranks: tuple[int, ...]) -> None:
        self.costs, self.ranks = costs, ranks
        self.before: dict[str, tuple[Node, int, tuple]] = {}


class Endings:
    """The automaton's nodes along the ending of the current signature; the next signature reuses those it shares."""

    def __init__(self) -> None:
        last = Node((0, 6, 3, 0), (0, 2, 1, 0))
        self.known = {(last.costs, last.ranks): last}
        self.signature = ""
        self.nodes, self.least, self.edits, self.illegal = [last], [0], [(("", 0), ("II", 0), ("I", 0), ("", 0))], [0]

    def _before(self, letter: str, after: Node) -> tuple[Node, int, tuple]:
        """The node for an ending with one more turn in front, its added cost, and per state the edits and the next state."""
        role, fault = divmod(ord(letter) - ord("a"), 4)
        best = []
        for state in range(4):
            options, at = [], state
            for inserted in range(3):
                add, made = CHANGE_COST * inserted, "I" * inserted
                options.append((add + DELETE_COST + after.costs[at], made + "D", after.ranks[at], at))
                if fault in (SOUND, TRUNCATED):
                    add += CHANGE_COST * (fault == TRUNCATED)
                    to = INSERTED[at]
                    options.append((add + CHANGE_COST + after.costs[to], made + "R", after.ranks[to], to))
                    to = FOLLOWS.get((at, role))
                    if to is not None:
                        options.append((add + after.costs[to], made + "K", after.ranks[to], to))
                at = INSERTED[at]
            best.append(min(options))
        least = min(cost for cost, *_ in best)
        order = sorted({(made, rank) for _, made, rank, _ in best})
        costs = tuple(cost - least for cost, *_ in best)
        ranks = tuple(order.index((made, rank)) for _, made, rank, _ in best)
        node = self.known.setdefault((costs, ranks), Node(costs, ranks))
        return node, least, tuple((made, to) for _, made, _, to in best)

    def repair(self, signature: str) -> tuple[int, int, str]:
        """Wrong neighbours, least cost and cheapest edits of a signature, which is given from its end to its start."""
        shared, longest = 0, min(len(signature), len(self.signature))
        while shared < longest:
            step = max(1, (longest - shared) // 2)
            if signature[shared : shared + step] == self.signature[shared : shared + step]:
                shared += step
            elif step == 1:
                break
            else:
                longest = shared + step
        for held in (self.nodes, self.least, self.edits, self.illegal):
            del held[shared + 1 :]
        for at in range(shared, len(signature)):
            letter, after = signature[at], self.nodes[-1]
            if letter not in after.before:
                after.before[letter] = self._before(letter, after)
            node, least, edits = after.before[letter]
            pair = at > 0 and ((ord(letter) - 97) // 4, (ord(signature[at - 1]) - 97) // 4)
            self.nodes.append(node)
            self.least.append(self.least[-1] + least)
            self.edits.append(edits)
            self.illegal.append(self.illegal[-1] + (at > 0 and pair not in ((0, 1), (1, 2), (2, 1))))
        self.signature = signature
        state, audit = START, []
        for edits in reversed(self.edits):
            made, state = edits[state]
            audit.append(made)
        return self.illegal[-1], self.least[-1] + self.nodes[-1].costs[START], "".join(audit)


def _distinct_turns(rows: DataFrame) -> DataFrame:
    """Each distinct turn once, with its number of copies and what orders the turns of a conversation."""
    return (
        rows.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
        .groupBy("conv_id", "turn", "role", "text")
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("head", F.substring("text", 1, 32))
        .withColumn("digest", F.unhex(F.sha2("text", 256)))
    )


def _signatures(turns: DataFrame) -> DataFrame:
    """``conv_id, gaps, signature``: one letter for the role and first fault of each turn, in order."""
    bare = F.rtrim("text", F.lit(WHITE))
    narrow = turns.select(
        "conv_id",
        *TURN,
        "copies",
        F.when(bare == "", BLANK).when(F.right(bare, F.lit(1)).isin(*".!?"), SOUND).otherwise(TRUNCATED).alias("fault"),
    )
    first = narrow.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("first"))
    first = first.select(*(F.col(c).alias(f"first_{c}") for c in ("conv_id", "role", "digest")), "first.turn")
    first = first.withColumnRenamed("turn", "first_turn")
    same = [F.col(c).eqNullSafe(F.col(f"first_{c}")) for c in ("conv_id", "role", "digest", "turn")]
    role = F.position(F.substring("role", 1, 1), F.lit(ROLES))
    role = F.when((F.col("role") == "") | (role == 0), len(ROLES)).otherwise(role - 1)

    def letter(fault):
        return F.char(ord("a") + 4 * role + fault)

    lettered = (
        narrow.join(first, same, "left")
        .withColumn("more", letter(F.when(F.col("fault") == BLANK, BLANK).otherwise(DUPLICATE)))
        .withColumn("letter", F.when(F.col("first_role").isNotNull(), letter(F.col("fault"))).otherwise(F.col("more")))
        .select("conv_id", *TURN, F.concat("letter", F.expr("repeat(more, int(copies - 1))")).alias("letters"))
    )

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, conversation, held = TaskContext.get().partitionId(), None, []

        def row():
            return pa.RecordBatch.from_pydict({"conv_id": [conversation], "part": [part], "letters": ["".join(held)]}, spelled)

        for batch in batches:
            for conv_id, letters in zip(batch["conv_id"].to_pylist(), batch["letters"].to_pylist(), strict=True):
                if held and conv_id != conversation:
                    yield row()
                    held = []
                conversation = conv_id
                held.append(letters)
        if held:
            yield row()

    spelled = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("letters", pa.string())])
    parts = F.transform(F.array_sort(F.collect_list(F.struct("part", "letters"))), lambda p: p["letters"])
    signatures = (
        lettered.repartitionByRange("conv_id", *TURN)
        .sortWithinPartitions("conv_id", *TURN)
        .select("conv_id", "letters")
        .mapInArrow(spell, "conv_id long, part int, letters string")
        .groupBy("conv_id")
        .agg(F.array_join(parts, "").alias("signature"))
    )
    gaps = narrow.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    )
    return signatures.join(gaps.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")


def _plans(signatures: DataFrame) -> DataFrame:
    """``conv_id, report`` with the counts of faults, the least cost and the cheapest edits of each conversation."""

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endings = Endings()
        for batch in batches:
            reports = []
            for gaps, signature in zip(batch["gaps"].to_pylist(), batch["signature"].to_pylist(), strict=True):
                illegal, cost, audit = endings.repair(signature)
                faults = {fault: sum(signature.count(chr(97 + 4 * r + fault)) for r in range(4)) for fault in range(4)}
                reports.append(
                    {"gaps": gaps, "blank": faults[BLANK], "duplicate": faults[DUPLICATE], "truncated": faults[TRUNCATED],
                     "illegal": illegal, "cost": cost, "audit": audit}
                )
            report = pa.struct([(n, pa.string() if n == "audit" else pa.int64()) for n in names])
            yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(reports, report)], ["conv_id", "report"])

    names = [field.split(":")[0] for field in REPORT.split(", ")]
    ending = F.reverse("signature")
    return (
        signatures.withColumn("signature", ending)
        .repartitionByRange(F.substring("signature", 1, ENDING), "conv_id")
        .sortWithinPartitions("signature")
        .mapInArrow(plan, f"conv_id long, report struct<{REPORT}>")
    )


def _repaired(rows: DataFrame) -> DataFrame:
    """All conversations in order: a row with its report at position 0, then its repaired turns."""
    turns = _distinct_turns(rows)
    planned = _plans(_signatures(turns)).select("conv_id", "report", F.lit(0).alias("copies"))
    steps = turns.unionByName(planned, allowMissingColumns=True).withColumn("is_turn", F.col("report").isNull())
    report = pa.struct([(n.split(":")[0], pa.string() if "string" in n else pa.int64()) for n in REPORT.split(", ")])
    schema = pa.schema(
        [("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("report", report)]
    )

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, position, last = "", 0, 0, ""
        out: list[tuple] = []

        def turn(conv_id, role, text):
            nonlocal position, last
            position, last = position + 1, role[:1]
            out.append((conv_id, position, role, text, None))

        def expected():
            return "assistant" if last == "u" else "user"

        def insert(conv_id):
            nonlocal at
            while at < len(audit) and audit[at] == "I":
                turn(conv_id, expected(), "")
                at += 1

        for batch in batches:
            for row in batch.to_pylist():
                conv_id = row["conv_id"]
                if row["report"] is not None:
                    audit, at, position, last = row["report"]["audit"], 0, 0, ""
                    out.append((conv_id, 0, None, None, row["report"]))
                for _ in range(row["copies"]):
                    edit = audit[at]
                    at += 1
                    if edit != "D":
                        turn(conv_id, row["role"] if edit == "K" else expected(), row["text"])
                    insert(conv_id)
                if row["report"] is not None:
                    insert(conv_id)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in out], schema)
            out.clear()

    return (
        steps.repartition("conv_id")
        .sortWithinPartitions("conv_id", "is_turn", *TURN)
        .select("conv_id", "role", "text", "copies", "report")
        .mapInArrow(follow, f"conv_id long, position long, role string, text string, report struct<{REPORT}>")
    )


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The turns of every conversation after the cheapest repair: ``conv_id, position, role, text``.

    ``rows`` has ``conv_id`` and ``turn`` (long), ``role`` and ``text``; other columns
    are ignored.  Turns are taken by ``turn``, nulls first, then by role and text; a null
    role or text counts as one space, and rows without a ``conv_id`` are one conversation.
    Blank turns, and those whose role and text came before, are deleted.  Other turns are
    kept, get the other role, or are deleted too, and empty turns are inserted, whatever
    costs least.  ``position`` counts from 1.
    """
    return _repaired(rows).filter("position > 0").drop("report")


def repair_report(rows: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cost and the edits of its repair, and a digest of the result.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` the
    turns with that first fault; ``illegal`` the neighbours whose roles may not follow each
    other.  ``audit`` has one letter for each turn kept (K), given the other role (R),
    deleted (D) or inserted (I); of the cheapest repairs it is the first in the alphabet.
    ``repaired_sha256`` is that of the repaired turns as lines of ``role:text``.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report, conv_id, sha = None, None, None

        def done():
            columns = [pa.array([conv_id], pa.int64()), pa.array([report.as_py()], report.type), pa.array([sha.hexdigest()])]
            return pa.RecordBatch.from_arrays(columns, ["conv_id", "report", "repaired_sha256"])

        for batch in batches:
            columns = (batch[name].to_pylist() for name in ("conv_id", "position", "role", "text"))
            for i, (owner, position, role, text) in enumerate(zip(*columns, strict=True)):
                if position == 0:
                    if sha is not None:
                        yield done()
                    report, conv_id, sha = batch["report"][i], owner, hashlib.sha256()
                else:
                    sha.update(f"{'' if position == 1 else chr(10)}{role}:{text}".encode())
        if sha is not None:
            yield done()

    kind = f"conv_id long, report struct<{REPORT}>, repaired_sha256 string"
    return _repaired(rows).mapInArrow(digest, kind).select("conv_id", "report.*", "repaired_sha256")
