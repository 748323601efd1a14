"""Repair of conversations whose turns don't alternate as a chat template needs.

A repaired conversation is empty, or it has a system turn at most and then
pairs of a user and an assistant turn. Turns can be kept, given the other role,
deleted or inserted, each at a cost, and the cheapest edits are found by
dynamic programming: the costs of finishing from every state, from the last
turn to the first. Only every so-manyth of these cost vectors is stored, about
as many as there are turns between two of them. The edits are then read off
forwards, and the vectors of one block at a time are computed again. Memory
thus grows with the square root of a conversation's length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import SPACES, settled
from blotter.operators.ordered import row_places

#: Costs of giving a turn the other role, deleting it, inserting one, and leaving one cut off.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: States are: nothing yet, after a system, a user and an assistant turn. This
#: is the state after the next user or assistant turn that fits.
FOLLOWS = (2, 2, 3, 2)
#: The state that a kept turn leads to, by its role's initial and the state before it.
KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
#: Role of an inserted or changed turn, by the state that it leads to.
ROLES = {2: "user", 3: "assistant"}
#: Cost of finishing where no turn is left, by state.
AT_END = (0, 2 * INSERT, INSERT, 0)
#: Turns whose marks are brought together first, before those of a whole conversation are.
PIECE = 4096


def costs_before(initial: str, fault: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cheapest cost of finishing from each state before a turn, from those after it."""
    kept, left = KEPT.get(initial, {}), CUT_OFF if fault == "t" else 0
    costs = [DELETE + cost for cost in after]
    if fault not in "bd":
        for state, follows in enumerate(FOLLOWS):
            costs[state] = min(costs[state], REROLE + left + after[follows])
            if state in kept:
                costs[state] = min(costs[state], left + after[kept[state]])
    # Up to two turns may be inserted before this one; a third leads back to the state after the first.
    return tuple(min(cost, INSERT + costs[FOLLOWS[state]], 2 * INSERT + costs[FOLLOWS[FOLLOWS[state]]])
                 for state, cost in enumerate(costs))


def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits: keep, rerole, delete, insert.

    ``faults`` marks blank (b), duplicate (d) and cut-off (t) turns; the first
    two must go. Of equally cheap edits the first in ASCII order is returned.
    """
    n = len(initials)
    step = isqrt(n) + 1
    vector, checkpoints = AT_END, {}
    for i in range(n - 1, -1, -1):
        if (i + 1) % step == 0:
            checkpoints[i + 1] = vector
        vector = costs_before(initials[i], faults[i], vector)
    total, state, edits = vector[0], 0, []
    for start in range(0, n, step):
        end = min(start + step, n)
        block = [checkpoints.get(end, AT_END)]
        for i in range(end - 1, start - 1, -1):
            block.append(costs_before(initials[i], faults[i], block[-1]))
        for i in range(start, end):
            after, before = block[end - i - 1], block[end - i]
            while before[state] != DELETE + after[state] and before[state] == INSERT + before[FOLLOWS[state]]:
                edits.append("I")
                state = FOLLOWS[state]
            kept = KEPT.get(initials[i], {}).get(state)
            if before[state] == DELETE + after[state]:
                edits.append("D")
            elif kept is not None and before[state] == (CUT_OFF if faults[i] == "t" else 0) + after[kept]:
                edits.append("K")
                state = kept
            else:
                edits.append("R")
                state = FOLLOWS[state]
    edits += "I" * (AT_END[state] // INSERT)
    return total, "".join(edits)


def _repairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for marks in batch["marks"]:
            initials, faults = marks[::2], marks[1::2]
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            rows.append((*(faults.count(f) for f in "bdt"), illegal, *cheapest_edits(initials, faults)))
        found = pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit"])
        yield pd.concat([batch.drop(columns="marks").reset_index(drop=True), found], axis=1)


def _turns(turns: DataFrame) -> DataFrame:
    """The columns in use, with a key that is never null. A null role or text is one space."""
    return turns.select(F.struct("conv_id").alias("conv"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
                        F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text")).withColumn(
        "digest", F.sha2("text", 256))


def find_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken
    by number, null first; ties go by role, then by a hash of the text. A turn
    is blank if it has nothing but white space, else a duplicate if an earlier
    one has its role and text, else cut off if it doesn't end in ``.``, ``!`` or
    ``?``. Returns ``conv_id``, ``gaps`` (missing turn numbers), the number of
    ``blank``, ``duplicate`` and ``truncated`` turns and of ``illegal`` pairs of
    neighbours, and the ``cost`` and ``audit`` of :func:`cheapest_edits`. A null
    ``conv_id`` is a conversation of its own. An empty table has no result.
    """
    last = F.substring(F.rtrim(F.col("text"), F.lit(SPACES)), -1, 1)
    marked = _turns(turns).select("conv", "turn", "role", "digest", F.when(last == "", "b").when(
        last.isin(".", "!", "?"), "-").otherwise("t").alias("fault"))
    marked = settled(row_places(marked, ["conv"], [F.col("turn"), F.col("role"), F.col("digest")], "place"), "turns")
    same = ["conv", "role", "digest"]
    first = marked.groupBy(*same).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    initial = F.substring("role", 1, 1)
    mark = F.concat(F.when(initial.isin(*KEPT), initial).otherwise("-"),
                    F.when((F.col("fault") != "b") & (F.col("place") > F.col("first")), "d").otherwise(F.col("fault")))

    def joined(order: str, text: str):
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, text))), lambda s: s[text]), "")

    # Two characters a turn, so that a very long conversation is no longer than its own audit.
    marks = (marked.join(first, same, "left").select("conv", "place", mark.alias("mark"), F.floor(
        F.col("place") / PIECE).alias("piece")).groupBy("conv", "piece").agg(joined("place", "mark").alias("mark"))
        .groupBy("conv").agg(joined("piece", "mark").alias("marks")))
    numbers = marked.groupBy("conv", "turn").agg(F.lit(1)).groupBy("conv").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    found = marks.join(numbers, "conv").select("conv.conv_id", "gaps", "marks").mapInPandas(
        _repairs, f"conv_id {id_type}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                  "audit string")
    return settled(found, "repairs")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the audit of each conversation to its turns, which follow it."""
    audit, at, last, state, place = "", 0, 0, 0, 0
    for batch in batches:
        source, out = [], []
        for i, (found, role, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("audit", "role", "text")))):
            if found is not None:
                audit, at, last, state, place = found, 0, len(found.rstrip("I")), 0, 0
                continue
            # Turns inserted before this one, its own edit, and after the last one the rest.
            own = at + len(audit[at:last]) - len(audit[at:last].lstrip("I")) + 1
            own = own if own < last else len(audit)
            for edit in audit[at:own]:
                if edit != "D":
                    state = KEPT[role[0]][state] if edit == "K" else FOLLOWS[state]
                    source.append(i)
                    out.append((place, role if edit == "K" else ROLES[state], "" if edit == "I" else text))
                    place += 1
            at = own
        places, roles, texts = zip(*out) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id").take(pa.array(source, pa.int64())), pa.array(places, pa.int64()),
             pa.array(roles, pa.string()), pa.array(texts, pa.string())], ["conv_id", "place", "role", "text"])


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of all conversations after the repairs of :func:`find_repairs`.

    Returns ``conv_id``, ``place`` (from 0), ``role`` and ``text``. The turns of
    a conversation lie in one partition in their order. They pass through as a
    stream, so a very long conversation needs no more memory than a short one.
    """
    audits = repairs.select(F.struct("conv_id").alias("conv"), "audit")
    rows = audits.unionByName(_turns(turns), allowMissingColumns=True)
    order = ["conv", F.col("audit").isNull(), "turn", "role", "digest"]
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return rows.repartition("conv").sortWithinPartitions(*order).select("conv.conv_id", "audit", "role", "text").mapInArrow(
        _edited, f"conv_id {id_type}, place long, role string, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest, id_type = None, None, None
    for batch in batches:
        done, id_type = [], batch.schema.field("conv_id").type
        for key, place, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if place == 0:
                if digest:
                    done.append((conv, digest.hexdigest()))
                conv, digest = key, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
        yield _digest_rows(done, id_type)
    if digest:
        yield _digest_rows([(conv, digest.hexdigest())], id_type)


def _digest_rows(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    keys, digests = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(keys, id_type), pa.array(digests, pa.string())], ["conv_id", "sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of its lines ``role:text``, from the rows of
    :func:`repaired_turns` as they come. A conversation without turns has no row."""
    id_type = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(_digests, f"conv_id {id_type}, sha256 string")
