"""Minimum-cost morpheme segmentation: a trie builds a word's lattice, and the Viterbi algorithm finds the best path.

A path's cost is the sum of its morpheme costs and the connection costs between their kinds, from one word
boundary to the other. An out-of-vocabulary stem is a sequence of guessed syllables, so every word has a path,
and the running time is linear in the word's length.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby

EDGE = "edge"
STEM = "stem"
GUESS = "guess"
ENDING = "ending"
ENDING_TAG = "END"
UNLISTED_TAG = "NNG"
FOREIGN_TAG = "SL"

ConnectionCosts = Mapping[tuple[str, str], int]

_ENTRIES_KEY = ""


def build_trie(entries: Iterable[tuple[str, str, int]]) -> dict:
    """Build a trie of nested dictionaries, keyed by syllable, from ``(morpheme, tag, cost)`` entries."""
    root = {}
    for morpheme, tag, cost in entries:
        node = root
        for syllable in morpheme:
            node = node.setdefault(syllable, {})
        node.setdefault(_ENTRIES_KEY, []).append(
            (ENDING if tag == ENDING_TAG else STEM, tag, cost)
        )
    return root


def analyse(
    word: str, trie: dict, connection_costs: ConnectionCosts
) -> list[tuple[str, str, str]]:
    """Segment a word into ``(morpheme, kind, tag)`` tuples.

    The word must be Hangul syllables, ASCII letters, or letters followed by syllables. The letters form one
    foreign stem that the syllables connect to, so they can be analysed as its particle.
    """
    foreign_stem = re.match("[A-Za-z]*", word)[0]
    morphemes = [(foreign_stem, STEM, FOREIGN_TAG)] if foreign_stem else []
    path = _find_min_cost_path(
        word[len(foreign_stem) :],
        STEM if foreign_stem else EDGE,
        trie,
        connection_costs,
    )
    for is_guess, steps in groupby(path, key=lambda step: step[1] == GUESS):
        if is_guess:
            stem = "".join(syllable for syllable, _, _ in steps)
            lexicon_tags = (
                tag
                for end, kind, tag, _ in _iter_arcs(stem, 0, trie)
                if (end, kind) == (len(stem), STEM)
            )
            morphemes.append((stem, GUESS, next(lexicon_tags, UNLISTED_TAG)))
        else:
            morphemes.extend(steps)
    return morphemes


def _iter_arcs(
    syllables: str, start: int, trie: dict
) -> Iterator[tuple[int, str, str, int]]:
    """Yield ``(end, kind, tag, cost)`` for each candidate morpheme beginning at index ``start``."""
    yield start + 1, GUESS, UNLISTED_TAG, 0
    node, end = trie, start
    while end < len(syllables) and (node := node.get(syllables[end])):
        end += 1
        yield from ((end, *entry) for entry in node.get(_ENTRIES_KEY, ()))


def _find_min_cost_path(
    syllables: str, initial_kind: str, trie: dict, connection_costs: ConnectionCosts
) -> list[tuple[str, str, str]]:
    """Return the steps of the Viterbi path. Ties at the same position and kind go to the longer last morpheme."""
    best = [{initial_kind: (0,)}, *({} for _ in syllables)]
    for start in range(len(syllables)):
        for end, kind, tag, cost in _iter_arcs(syllables, start, trie):
            for prev_kind, (path_cost, *_) in best[start].items():
                if (prev_kind, kind) in connection_costs:
                    candidate = (
                        path_cost + connection_costs[prev_kind, kind] + cost,
                        start,
                        prev_kind,
                        tag,
                    )
                    best[end][kind] = min(best[end].get(kind, candidate), candidate)
    end, steps = len(syllables), []
    kind = min(
        best[end],
        key=lambda last_kind: (
            best[end][last_kind][0] + connection_costs[last_kind, EDGE],
            last_kind,
        ),
    )
    while end:
        _, start, prev_kind, tag = best[end][kind]
        steps.append((syllables[start:end], kind, tag))
        end, kind = start, prev_kind
    return steps[::-1]
