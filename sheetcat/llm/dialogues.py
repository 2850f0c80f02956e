"""Repair of conversations at the least cost, so that an optional system turn is followed by pairs of user and assistant.

Turns can be kept, given another role, deleted, or inserted. The cheapest edits are found by dynamic programming from the
last turn back: each turn maps the costs of four states (nothing yet, after system, after user, after assistant) to those
before it. Long conversations are cut into chunks that all start at once from a guessed cost vector. Only the differences
between the costs decide what is cheapest, and these soon stop depending on the guess. Chunks whose guess differs from the
result of the chunk after them by more than a constant are run again until none does. Then the edits are read off forwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetcat.session import materialize

DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1
INITIALS, FAULTS = "sua", ("fine", "truncated", "blank", "duplicate")
#: For every state, where an inserted turn leads, and where a kept one leads by its initial. The states are: nothing yet,
#: after system, after user, after assistant.
NEXT = (2, 2, 3, 2)
KEPT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
INSERTED_ROLES = ("user", "user", "assistant", "user")
#: What is still to be inserted after the last turn, and the differences in its cost.
END_EDITS, END = ("", "II", "I", ""), (0, 4, 2, 0)
#: Everything but ASCII white space.
VISIBLE = r"[^\x20\x09-\x0D]"
ORDER = ("turn", "role", "head", "digest")


class Steps:
    """Steps over one turn, each worked out once: there are few different turns and few different cost vectors."""

    def __init__(self):
        self.known: dict[tuple, tuple] = {}

    def back(self, code: int, after: tuple) -> tuple:
        """(costs before the turn less the smallest, edits of each state up to this turn, states they lead to, their costs).

        Of equally cheap edits those with the first initials count.
        """
        found = self.known.get((code, after))
        if found:
            return found
        initial, fault = ("sua "[code % 4], FAULTS[code // 4])
        cut_off = CUT_OFF * (fault == "truncated")
        choices = []
        for q in range(4):
            options = [(DELETE, "D", q)]
            if fault in ("fine", "truncated"):
                options += [(REROLE + cut_off, "R", NEXT[q])]
                if initial in KEPT[q]:
                    options += [(cut_off, "K", KEPT[q][initial])]
            choices.append(options)
        costs = [min(c + after[to] for c, _, to in options) for options in choices]
        for _ in range(4):
            costs = [min(costs[q], INSERT + costs[NEXT[q]]) for q in range(4)]
        edits, states, spent = [], [], []
        for q in range(4):
            text, cost = "", 0
            while True:
                cheapest = [(e, c, to) for c, e, to in choices[q] if c + after[to] == costs[q]]
                if INSERT + costs[NEXT[q]] == costs[q]:
                    cheapest.append(("I", INSERT, NEXT[q]))
                edit, c, q = min(cheapest)
                text, cost = text + edit, cost + c
                if edit != "I":
                    break
            edits.append(text)
            states.append(q)
            spent.append(cost)
        low = min(costs)
        found = self.known[code, after] = (tuple(c - low for c in costs), edits, states, spent)
        return found

    def before(self, codes: bytes, after: tuple) -> tuple:
        """The cost vector before all turns of ``codes``."""
        return reduce(lambda v, code: self.back(code, v)[0], reversed(codes), after)

    def trace(self, codes: bytes, after: tuple) -> list[tuple]:
        """For each state before the turns: (edits, state after them, cost)."""
        steps = []
        for code in reversed(codes):
            steps.append(self.back(code, after))
            after = steps[-1][0]
        out = []
        for q in range(4):
            edits, cost = [], 0
            for _, texts, states, spent in reversed(steps):
                edits.append(texts[q])
                cost += spent[q]
                q = states[q]
            out.append(("".join(edits), q, cost))
        return out


def ordered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, head, digest): ``ORDER`` puts the turns of a conversation in order. Null roles and texts
    count as empty; turns without a number come first. Equal numbers are ordered by role and text."""
    text = F.coalesce("text", F.lit(""))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        text.alias("text"), F.left(text, F.lit(32)).alias("head"), F.md5(text).alias("digest"))


def fault_codes(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, head, digest, codes): equal rows of ``ordered_turns`` as one, with a byte for each.

    A code is the place of the role's initial in "sua", else 3, and four times the place of the fault in ``FAULTS``. Blank goes
    before duplicate, and that before truncated.
    """
    last = F.regexp_extract("text", f"({VISIBLE})[\\x20\\x09-\\x0D]*$", 1)
    key = ["conv_id", "role", "digest"]
    alike = (turns.select("conv_id", *ORDER, (last == "").alias("blank"), (~last.isin(*".!?")).alias("open"))
             .groupBy("conv_id", *ORDER, "blank", "open").agg(F.count("*").alias("n")))
    alike = materialize(alike, "turns")
    first = alike.groupBy(*key).agg(F.min(F.struct("turn")).alias("first"))
    joined = alike.join(first, [alike[c].eqNullSafe(first[c]) for c in key]).select(alike["*"], "first")
    initial = F.left("role", F.lit(1))
    place = F.when(initial.isin(*INITIALS), F.instr(F.lit(INITIALS), initial) - 1).otherwise(3)
    one = lambda fault: F.lpad(F.hex(place + 4 * FAULTS.index(fault)), 2, "0")
    again = F.when(F.col("blank"), one("blank")).otherwise(one("duplicate"))
    here = (F.when(F.col("blank"), one("blank")).when(~F.struct("turn").eqNullSafe(F.col("first")), one("duplicate"))
            .when(F.col("open"), one("truncated")).otherwise(one("fine")))
    codes = F.unhex(F.concat(here, F.repeat(again, (F.col("n") - 1).cast("int"))))
    return joined.select("conv_id", *ORDER, codes.alias("codes"))


def fold_chunks(coded: DataFrame, size: int) -> DataFrame:
    """(conv_id, part, no, codes): the codes of each conversation in order, cut into chunks of about ``size`` turns.

    Ranges of the order are dealt to tasks, so a long conversation spreads over several.
    """
    order = [F.col("conv_id"), *map(F.col, ORDER)]
    rows = coded.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", F.spark_partition_id().alias("part"), "codes")

    def fold(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, now, part, no = bytearray(), None, 0, 0
        for frame in frames:
            done = []
            for conv, part, codes in zip(frame["conv_id"].astype(object).where(frame["conv_id"].notna(), None), frame["part"], frame["codes"]):
                if held and (conv != now or len(held) >= size):
                    done.append((now, part, no, bytes(held)))
                    held.clear()
                    no += 1
                now = conv
                held += codes
            yield pd.DataFrame(done, columns=["conv_id", "part", "no", "codes"])
        if held:
            yield pd.DataFrame([(now, part, no, bytes(held))], columns=["conv_id", "part", "no", "codes"])

    return rows.mapInPandas(fold, f"conv_id {coded.schema['conv_id'].dataType.simpleString()}, part int, no int, codes binary")


def settle_chunks(chunks: DataFrame) -> DataFrame:
    """``chunks`` with ``after``: the cost vector behind each chunk, right but for a constant."""
    schema = (f"conv_id {chunks.schema['conv_id'].dataType.simpleString()}, part int, no int, codes binary, after array<int>, "
              "before array<int>")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps = Steps()
        for frame in frames:
            yield frame.assign(before=[steps.before(c, tuple(map(int, a))) for c, a in zip(frame["codes"], frame["after"])])

    order = Window.partitionBy("conv_id").orderBy("part", "no")
    end = F.array(*map(F.lit, END))
    found = materialize(chunks.withColumn("after", end).withColumn("before", end).mapInPandas(run, schema), "chunks")
    while True:
        known = F.coalesce(F.lead("before").over(order), end)
        checked = found.withColumn("known", known)
        wrong = checked.where("after != known")
        if wrong.isEmpty():
            return found.drop("before")
        again = wrong.withColumn("after", F.col("known")).drop("known").mapInPandas(run, schema)
        found = materialize(checked.where("after = known").drop("known").unionByName(again), "chunks")


def plan_repairs(turns: DataFrame, chunk: int = 100_000) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text) with its faults and the cheapest repair.

    ``blank``, ``duplicate`` (role and text of an earlier turn) and ``truncated`` (the end is none of ``.!?``) count turns by
    the first of these faults. ``illegal`` counts neighbours that are not system and user, or user and assistant in turn.
    ``audit`` has a letter for each edit in order: K (keep, free), R (new role, 2), D (delete, 3) or I (insert an empty turn,
    2). Blank and duplicate turns are always deleted, and a truncated turn that stays costs 1. Of equally cheap audits the
    first in ASCII order is taken. ``cost`` is their sum. Rows without a conversation id form one conversation.
    """
    chunks = settle_chunks(fold_chunks(fault_codes(ordered_turns(turns)), chunk))
    ways = "array<struct<edits: string, state: int, cost: long>>"
    schema = (f"conv_id {chunks.schema['conv_id'].dataType.simpleString()}, part int, no int, blank long, duplicate long, truncated long, "
              f"illegal long, first string, last string, ways {ways}")

    def trace(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps = Steps()
        for frame in frames:
            rows = []
            for codes, after in zip(frame["codes"], frame["after"]):
                roles = codes.translate(bytes(ord("sua "[c % 4]) for c in range(256))).decode()
                faults = [sum(codes.count(4 * FAULTS.index(f) + i) for i in range(4)) for f in ("blank", "duplicate", "truncated")]
                legal = sum(a + b in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
                ways = [{"edits": e, "state": q, "cost": c} for e, q, c in steps.trace(codes, tuple(map(int, after)))]
                rows.append((*faults, len(roles) - 1 - legal, roles[0], roles[-1], ways))
            out = pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "illegal", "first", "last", "ways"], index=frame.index)
            yield pd.concat([frame[["conv_id", "part", "no"]], out], axis=1)

    traced = chunks.mapInPandas(trace, schema)

    def stitch(held: Column, chunk: Column) -> Column:
        way = chunk["ways"][held["state"]]
        seam = F.concat(held["last"], chunk["first"])
        broken = (F.length(seam) == 2) & ~seam.isin("su", "ua", "au")
        return F.struct(F.concat(held["edits"], way["edits"]).alias("edits"), way["state"].alias("state"),
                        (held["cost"] + way["cost"]).alias("cost"), chunk["last"].alias("last"),
                        (held["seams"] + broken.cast("long")).alias("seams"))

    start = F.struct(F.lit("").alias("edits"), F.lit(0).alias("state"), F.lit(0).cast("long").alias("cost"), F.lit("").alias("last"),
                     F.lit(0).cast("long").alias("seams"))
    per_chunk = F.array_sort(F.collect_list(F.struct("part", "no", "first", "last", "ways")))
    found = (traced.groupBy("conv_id").agg(*[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")],
                                           F.aggregate(per_chunk, start, stitch).alias("all")))
    rest = F.array(*map(F.lit, END_EDITS))[F.col("all.state")]
    return found.select("conv_id", "blank", "duplicate", "truncated", (F.col("illegal") + F.col("all.seams")).alias("illegal"),
                        (F.col("all.cost") + INSERT * F.length(rest)).alias("cost"), F.concat("all.edits", rest).alias("audit"))


def repair_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, place, role, text, edit): the turns of every repaired conversation, by the ``audit`` of ``plan_repairs``.

    ``place`` counts from 0. The turns of a conversation lie together and in order. They stream through one task, which holds
    a batch of them and the audit at a time.
    """
    rows = ordered_turns(turns).select("conv_id", F.lit(1).alias("kind"), *ORDER, "text")
    audits = plans.select("conv_id", F.lit(0).alias("kind"), F.col("audit").alias("text"))
    order = ["conv_id", "kind", *ORDER]
    both = (audits.unionByName(rows, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(*order)
            .select("conv_id", "kind", "role", "text"))

    def apply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        audit, at, state, place, now = "", 0, 0, 0, None
        for frame in frames:
            out = []

            def insert() -> None:
                nonlocal at, state, place
                while audit[at:at + 1] == "I":
                    out.append((now, place, INSERTED_ROLES[state], "", "I"))
                    at, state, place = at + 1, NEXT[state], place + 1

            ids = frame["conv_id"].astype(object).where(frame["conv_id"].notna(), None)
            for conv, kind, role, text in zip(ids, frame["kind"], frame["role"], frame["text"]):
                if kind == 0:
                    audit, at, state, place, now = text, 0, 0, 0, conv
                    insert()
                    continue
                edit = audit[at]
                at += 1
                if edit != "D":
                    role = role if edit == "K" else INSERTED_ROLES[state]
                    out.append((now, place, role, text, edit))
                    state, place = KEPT[state][role[0]], place + 1
                insert()
            yield pd.DataFrame(out, columns=["conv_id", "place", "role", "text", "edit"])

    kind = both.schema["conv_id"].dataType.simpleString()
    return both.mapInPandas(apply, f"conv_id {kind}, place long, role string, text string, edit string")
