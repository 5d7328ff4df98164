"""Declarative chat templates: the delimiters around each role's text and the allowed order of roles."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import permutations, product

from pyspark.sql import Column
from pyspark.sql import functions as F

START, REJECTED = "start", "rejected"
ROLE_PLACEHOLDER = "{role}"

_ESCAPE = "\\"


@dataclass(frozen=True)
class TurnFormat:
    """A turn's opening and closing markers, and whether its text and closing marker count toward the loss."""

    before: str
    after: str
    learn_text: bool = False
    learn_end: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Defines how conversations are serialized to text.

    ``transitions`` is a finite-state machine that maps each state to its allowed roles and their next states.
    The initial state is ``start``, which emits ``begin``; a disallowed role leads to the terminal ``rejected``
    state. A conversation is complete if it ends in one of the ``final`` states. Roles missing from ``frames``
    fall back to ``other``, whose opening marker contains the ``{role}`` placeholder.

    Every marker must contain one of the ``controls``. Text is escaped by doubling backslashes and inserting a
    backslash after the first character of each control string. A template whose output could not be parsed
    unambiguously raises ``ValueError``.
    """

    begin: str
    frames: Mapping[str, TurnFormat]
    other: TurnFormat
    controls: tuple[str, ...]
    transitions: Mapping[str, Mapping[str, str]]
    final: tuple[str, ...]

    def __post_init__(self):
        targets = {
            target for edges in self.transitions.values() for target in edges.values()
        }
        if START not in self.transitions or not targets <= self.transitions.keys() - {
            START,
            REJECTED,
        }:
            raise ValueError(
                f"Transitions must leave {START!r}, never return to it, and lead to declared states"
            )
        if any(
            len(control) < 2 or _ESCAPE in control for control in self.controls
        ) or _markers_can_overlap(self.controls):
            raise ValueError(
                "Control strings need two characters and no backslash, and may not overlap"
            )
        role_prefix, _, separator = self.other.before.partition(ROLE_PLACEHOLDER)
        prefixes = [
            role_prefix,
            *(turn_format.before for turn_format in self.frames.values()),
        ]
        markers = [*prefixes, separator, *self._endings]
        if not all(
            any(control in marker for control in self.controls) for marker in markers
        ):
            raise ValueError(
                f"Every marker, also on both sides of {ROLE_PLACEHOLDER}, must hold a control string"
            )
        if any(
            a in b
            for marker_group in (prefixes, self._endings)
            for a, b in permutations(marker_group, 2)
        ):
            raise ValueError("No marker may be part of another")

    @property
    def states(self) -> list[str]:
        """All state names. Column expressions identify a state by its index in this list."""
        return list(dict.fromkeys([START, REJECTED, *self.transitions]))

    @property
    def _endings(self) -> list[str]:
        return sorted(
            {turn_format.after for turn_format in (*self.frames.values(), self.other)}
        )

    def step(self, state: Column, role: Column) -> Column:
        """Return the index of the next state after a turn by ``role``."""
        states = self.states
        roles = sorted({name for edges in self.transitions.values() for name in edges})
        transition_table = [
            [
                states.index(self.transitions.get(source, {}).get(name, REJECTED))
                for name in (None, *roles)
            ]
            for source in states
        ]
        return F.lit(transition_table)[state][F.array_position(F.lit(roles), role)]

    def emit(self, state: Column, role: Column, text: Column) -> Column:
        """Render a turn in ``state`` as ``(role, text, loss)`` segments: opening marker, text and closing marker."""

        def build_segments(fmt: TurnFormat, marker: Column) -> Column:
            prefix = F.concat(
                F.when(state == self.states.index(START), self.begin).otherwise(""),
                marker,
            )
            parts = (
                (prefix, False),
                (self.escape(text), fmt.learn_text),
                (F.lit(fmt.after), fmt.learn_end),
            )
            fields = (
                (role.alias("role"), part.alias("text"), F.lit(loss).alias("loss"))
                for part, loss in parts
            )
            return F.array(*[F.struct(*segment) for segment in fields])

        role_cases = [
            F.when(role == name, build_segments(fmt, F.lit(fmt.before)))
            for name, fmt in self.frames.items()
        ]
        fallback_marker = F.replace(
            F.lit(self.other.before), F.lit(ROLE_PLACEHOLDER), self.escape(role)
        )
        return F.coalesce(*role_cases, build_segments(self.other, fallback_marker))

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings so that the text cannot be mistaken for a marker."""
        text = F.replace(text, F.lit(_ESCAPE), F.lit(2 * _ESCAPE))
        for control in self.controls:
            text = F.replace(
                text, F.lit(control), F.lit(control[0] + _ESCAPE + control[1:])
            )
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a full or partial formatted conversation back into ``(role, text)`` turns."""
        role_prefix, _, separator = self.other.before.partition(ROLE_PLACEHOLDER)

        def build_turn(role: Column, text: Column) -> Column:
            return F.struct(role.alias("role"), self.unescape(text).alias("text"))

        def parse_turn(raw_turn: Column) -> Column:
            role_cases = [
                F.when(
                    raw_turn.startswith(fmt.before),
                    build_turn(F.lit(name), _strip_prefix(raw_turn, fmt.before)),
                )
                for name, fmt in self.frames.items()
            ]
            role_and_text = F.split(
                _strip_prefix(raw_turn, role_prefix), re.escape(separator), 2
            )
            return F.coalesce(
                *role_cases,
                build_turn(self.unescape(role_and_text[0]), F.get(role_and_text, 1)),
            )

        body = F.when(
            formatted.startswith(self.begin), _strip_prefix(formatted, self.begin)
        ).otherwise(formatted)
        return F.transform(
            F.array_remove(F.split(body, "|".join(map(re.escape, self._endings))), ""),
            parse_turn,
        )


def _strip_prefix(text: Column, prefix: str) -> Column:
    return F.substr(text, F.lit(len(prefix) + 1))


def _markers_can_overlap(controls: tuple[str, ...]) -> bool:
    """Check whether two control string occurrences can overlap, which would let text complete an adjacent marker."""
    has_substring = any(a in b for a, b in permutations(controls, 2))
    suffix_pairs = (
        (a[start:], b)
        for a, b in product(controls, repeat=2)
        for start in range(1, len(a))
    )
    return has_substring or any(b.startswith(suffix) for suffix, b in suffix_pairs)


INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    frames={
        "system": TurnFormat("[SYSTEM]", "[/SYSTEM]"),
        "user": TurnFormat("[INST] ", " [/INST]"),
        "assistant": TurnFormat("[ANSWER]", "</s>", learn_text=True),
        "tool": TurnFormat("[TOOL]", "[/TOOL]"),
    },
    other=TurnFormat("[ROLE]{role}[TEXT]", "[/TEXT]"),
    controls=tuple(
        "<s> </s> [SYSTEM] [/SYSTEM] [INST] [/INST] [ANSWER] [TOOL] [/TOOL] [ROLE] [TEXT] [/TEXT]".split()
    ),
    transitions={
        START: {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    final=("answered",),
)
