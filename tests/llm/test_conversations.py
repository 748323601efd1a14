"""Conversation repair against a search of all edits. All turns are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re
from hashlib import sha256

import pytest

from blotter.llm.conversations import cheapest_edits, conversation_digests, find_repairs, repaired_turns

LEGAL = re.compile("(s?(ua)+)?")


def all_edits(initials, faults):
    """Cheapest edits, then first in ASCII order, by trying them in that order."""
    queue, longest = [(0, "", 0, "")], 2 * len(initials) + 2
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(initials) and LEGAL.fullmatch(roles):
            return cost, edits
        if len(roles) < longest:
            for role in "ua":
                heapq.heappush(queue, (cost + 5, edits + "I", at, roles + role))
        if at < len(initials):
            left = 5 * (faults[at] == "t")
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, roles))
            if faults[at] not in "bd":
                heapq.heappush(queue, (cost + left, edits + "K", at + 1, roles + initials[at]))
                for role in "ua":
                    heapq.heappush(queue, (cost + left + 1, edits + "R", at + 1, roles + role))


def test_edits_are_the_cheapest_and_the_first_of_them():
    rng = random.Random(3)
    for _ in range(400):
        n = rng.randint(0, 5)
        initials, faults = ("".join(rng.choices(letters, k=n)) for letters in ("suua-", "---tbd"))
        assert cheapest_edits(initials, faults) == all_edits(initials, faults), (initials, faults)


def applied(turns, edits):
    """The turns after the edits, roles following from the turn before."""
    out, rest = [], iter(turns)
    for edit in edits:
        turn = next(rest) if edit != "I" else None
        if edit == "K":
            out.append(turn)
        elif edit != "D":
            role = "assistant" if out and out[-1][0][0] == "u" else "user"
            out.append((role, turn[1] if turn else ""))
    return out


def rows():
    rng = random.Random(4)
    found = [(7, 0, "user", "Hi."), (7, 0, "user", "Hi."), (7, 4, "assistant", "Hello!"), (7, None, "system", "Be kind."),
             (8, 1, None, None), (8, 2, "tool", "x"), (None, 3, "user", "Who?"), (None, 4, "assistant", "Me"),
             (9, None, "user", " \t"), (10, 5, "assistant", "Only one.")]
    # One conversation holds most turns, many of them equal.
    found += [(11, i, rng.choice(["user", "assistant", "user", "system"]), rng.choice(["Same.", f"No. {i}.", f"cut {i}", ""]))
              for i in range(6000)]
    return found


@pytest.fixture(scope="module")
def turns(spark):
    schema = "conv_id long, turn long, role string, text string, place string, digest string, audit string, conv string"
    return spark.createDataFrame([(*r, "p", "d", "a", "c") for r in rows()], schema).repartition(5)


def test_repairs_of_odd_and_very_long_conversations(turns):
    repairs = find_repairs(turns)
    repaired = repaired_turns(turns, repairs)
    texts, digests = {}, {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    conversations = {}
    for conv, turn, role, text in rows():
        conversations.setdefault(conv, []).append((turn, role or " ", " " if text is None else text))
    found = {r.conv_id: r for r in repairs.collect()}
    assert set(found) == set(conversations)
    for conv, its in conversations.items():
        its.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], sha256(t[2].encode()).hexdigest()))
        seen, faults = set(), ""
        for _, role, text in its:
            faults += ("b" if not text.strip() else "d" if (role, text) in seen else "-" if text.strip()[-1] in ".!?" else "t")
            seen.add((role, text))
        initials = "".join(role[0] if role[0] in "sua" else "-" for _, role, _ in its)
        r, numbers = found[conv], {t for t, _, _ in its if t is not None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, "bdt"))
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert (r.cost, r.audit) == (cheapest_edits if len(its) > 9 else all_edits)(initials, faults)
        want = applied([t[1:] for t in its], r.audit)
        assert texts.get(conv, []) == want
        assert LEGAL.fullmatch("".join(role[0] for role, _ in want))
        assert digests.get(conv) == (sha256("\n".join(f"{a}:{b}" for a, b in want).encode()).hexdigest() if want else None)


def test_checkpoints_do_not_change_the_edits():
    rng = random.Random(6)
    initials, faults = ("".join(rng.choices(letters, k=3000)) for letters in ("sua-", "--tbd"))
    cost, edits = cheapest_edits(initials, faults)
    spent, roles, at = 0, "", 0
    for edit in edits:
        if edit == "I":
            spent, roles = spent + 5, roles + ("a" if roles[-1:] == "u" else "u")
            continue
        if edit == "D":
            spent += 2
        else:
            spent += (edit == "R") + 5 * (faults[at] == "t")
            roles += initials[at] if edit == "K" else "a" if roles[-1:] == "u" else "u"
        at += 1
    assert (spent, at) == (cost, 3000) and LEGAL.fullmatch(roles)


def test_no_turns_give_no_repairs(turns):
    none = turns.limit(0)
    repairs = find_repairs(none)
    assert repairs.count() == 0 and conversation_digests(repaired_turns(none, repairs)).count() == 0
