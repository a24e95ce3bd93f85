"""Repair the structure of conversations by the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user
and an assistant turn. The states of such a conversation after each of the
given turns form a lattice, and an edit is a step in it. The cheapest way
through is searched from both ends at once; where several cost the same, the
one whose edits come first in the alphabet is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import pairwise

from pyspark.sql import DataFrame

from dimforge.llm.conversations import Turn, map_conversations

BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"
#: What a step costs: to delete a turn, to insert one, to keep one, to change its role; and for leaving a turn cut off.
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
CUT_OFF = 1
#: Role that must follow each role; START stands for the beginning.
START, NEXT_ROLE = "", {"": "u", "s": "u", "u": "a", "a": "u"}
ROLE_NAMES = {"u": "user", "a": "assistant"}
#: Roles after which a conversation may end.
COMPLETE = ("", "a")

REPAIR_SCHEMA = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role: string, text: string>>"
)

#: Number of turns passed and the role of the last turn of the repaired conversation.
Place = tuple[int, str]


class Lattice:
    """All edits of a conversation, given each turn's first role letter and fault."""

    def __init__(self, roles: list[str], faults: list[str | None]) -> None:
        self.roles, self.faults = roles, faults
        self.start, self.ends = (0, START), [(len(roles), role) for role in COMPLETE]

    def _turn(self, at: int) -> tuple[bool, int]:
        """Whether turn ``at`` may stay, and what staying costs."""
        return self.faults[at] not in ("blank", "duplicate"), CUT_OFF if self.faults[at] == "truncated" else 0

    def after(self, place: Place) -> Iterator[tuple[str, int, Place]]:
        """Edits possible at ``place`` in alphabetical order, with cost and the place they lead to."""
        at, last = place
        role = NEXT_ROLE[last]
        if at < len(self.roles):
            yield "D", COSTS["D"], (at + 1, last)
        yield "I", COSTS["I"], (at, role)
        if at < len(self.roles):
            may_stay, extra = self._turn(at)
            if may_stay:
                if self.roles[at] == role or (last == START and self.roles[at] == "s"):
                    yield "K", COSTS["K"] + extra, (at + 1, self.roles[at])
                yield "R", COSTS["R"] + extra, (at + 1, role)

    def before(self, place: Place) -> Iterator[tuple[str, int, Place]]:
        """Edits that lead to ``place``, with cost and the place they come from."""
        at, last = place
        sources = [role for role, following in NEXT_ROLE.items() if following == last]
        for role in sources:
            yield "I", COSTS["I"], (at, role)
        if at:
            yield "D", COSTS["D"], (at - 1, last)
            may_stay, extra = self._turn(at - 1)
            if may_stay:
                if last == "s" == self.roles[at - 1]:
                    yield "K", COSTS["K"] + extra, (at - 1, START)
                for role in sources:
                    if self.roles[at - 1] == last:
                        yield "K", COSTS["K"] + extra, (at - 1, role)
                    yield "R", COSTS["R"] + extra, (at - 1, role)


def cheapest_edits(lattice: Lattice) -> tuple[int, str]:
    """Least cost of a repair, and its edits; the first in the alphabet of those that cost the same.

    Dijkstra's search runs from both ends. It goes on until no further way of
    the least cost can cross between the two searched parts, so that every
    such way is known when the edits are picked.
    """
    ahead, back = {lattice.start: 0}, dict.fromkeys(lattice.ends, 0)
    # Steps of cost 0 pass one turn, so by turn number a place comes after all that lead to it.
    forward, reverse = [(0, *lattice.start)], [(0, -at, role) for at, role in lattice.ends]
    done: dict[Place, None] = {}
    least = 0 if lattice.start in back else float("inf")
    while forward and reverse and forward[0][0] + reverse[0][0] <= least:
        if forward[0][0] <= reverse[0][0]:
            cost, at, role = heappop(forward)
            place, steps, known, other, heap, sign = (at, role), lattice.after, ahead, back, forward, 1
            if place in done:
                continue
            done[place] = None
        else:
            cost, at, role = heappop(reverse)
            place, steps, known, other, heap, sign = (-at, role), lattice.before, back, ahead, reverse, -1
            if cost > back[place]:
                continue
        for _, step, to in steps(place):
            if cost + step < known.get(to, float("inf")):
                known[to] = cost + step
                heappush(heap, (cost + step, sign * to[0], to[1]))
            if to in other:
                least = min(least, cost + step + other[to])

    useful: set[Place] = set()

    def leads_on(spent: int, to: Place) -> bool:
        """Whether a way of the least cost goes through ``to`` when ``spent`` is paid on arrival."""
        return (to in back and spent + back[to] == least) or (to in useful and ahead[to] == spent)

    for place in reversed(done):
        if any(leads_on(ahead[place] + step, to) for _, step, to in lattice.after(place)):
            useful.add(place)
    spent, place, audit = 0, lattice.start, []
    while spent < least or place not in lattice.ends:
        edit, step, place = next(s for s in lattice.after(place) if leads_on(spent + s[1], s[2]))
        spent += step
        audit.append(edit)
    return least, "".join(audit)


def turn_faults(turns: list[Turn]) -> list[str | None]:
    """First fault of each turn: blank, duplicate of an earlier turn, or truncated."""
    seen, faults = set(), []
    for turn in turns:
        end = turn[1].rstrip(BLANKS)[-1:]
        faults.append("blank" if not end else "duplicate" if turn in seen else None if end in ".!?" else "truncated")
        seen.add(turn)
    return faults


def apply_edits(turns: list[Turn], audit: str) -> list[Turn]:
    """The conversation after the edits of ``audit``."""
    repaired, given, last = [], iter(turns), START
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(given)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLE_NAMES[NEXT_ROLE[last]]
        repaired.append((role, text))
        last = role[0]
    return repaired


def repair(numbers: list[int | None], turns: list[Turn]) -> dict:
    """Faults of one conversation and its cheapest repair."""
    known = [n for n in numbers if n is not None]
    faults, roles = turn_faults(turns), [role[:1] for role, _ in turns]
    cost, audit = cheapest_edits(Lattice(roles, faults))
    return {
        "gaps": max(known) - min(known) + 1 - len(set(known)) if known else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in pairwise(roles)),
        "cost": cost,
        "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in apply_edits(turns, audit)],
    }


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Find the faults of every conversation and repair its structure.

    ``rows`` has conv_id, turn, role and text; other columns are ignored, and
    a null role or text reads as one space. Returns one row per conv_id:

    * gaps: turn numbers missing between the first and the last (turns without a number don't count);
    * blank, duplicate, truncated: turns by their first fault. A truncated one doesn't end with ``.``, ``!`` or ``?``;
    * illegal: neighbouring turns whose roles can't follow each other;
    * cost and audit: the cheapest repair as one letter per edit: D deletes a turn (always a blank or duplicate
      one), I inserts an empty one, K keeps one and R changes its role;
    * repaired: the turns afterwards.

    An empty table gives no rows.
    """
    return map_conversations(rows, repair, REPAIR_SCHEMA, missing=" ")
