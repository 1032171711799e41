"""Stretches of a text that repeat themselves, found as runs of words.

A *run* is a stretch of consecutive words with smallest period q that can't be made longer on either side
with that period. Reported are runs of at least ``max(min_words, min_repeats * q)`` words; what follows
their first q words is repetition and is left out of the collapsed text.

Every run with two or more repeats holds a *Lyndon root*: a stretch of q words that is the longest Lyndon
word at its start, under the order of words or under the opposite one. Those longest Lyndon words come
from the first phase of Baier's suffix sorter, which groups suffixes by just that prefix
(:func:`lyndon_lengths`). Each is extended as far as the text goes on with its length as period.

A task works on the texts of a batch as one sequence with a boundary after each. Words that can't lie in a run
are left out first: every eight words of a reported run occur again q words away (hence the least values
of ``min_words`` and ``min_repeats``), so only stretches of such windows are sorted.

Defined results: a null text has no words, and its collapsed text is empty; a text without words likewise.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .subwords import ranges
from .text import mixed, ragged_words, window_hashes, with_columns

WINDOW = 8


def lyndon_lengths(ranks: list[int]) -> np.ndarray:
    """The length of the longest Lyndon word at each place of a sequence of small numbers.

    Suffixes start in one group for each first element. Groups are taken from the highest down. Each
    suffix in a group continues the nearest earlier suffix that is in a lower group: that one's prefix grows by
    the group's, once for each suffix that continues it, and moves to a new group just above its old one.
    When a group's turn comes, its prefix is the longest Lyndon word of its suffixes.
    """
    n = len(ranks)
    top = max(ranks, default=-1) + 1
    members: list[list[int]] = [[] for _ in range(top)]
    for i, r in enumerate(ranks):
        members[r].append(i)
    size = [1] * top
    below = list(range(-1, top - 1))
    above = list(range(1, top + 1))
    group = list(ranks)
    # Places that are not taken yet, as a chain: a place's left and right neighbour.
    left, right = list(range(-1, n)), list(range(1, n + 2))
    out = [0] * n
    now = top - 1
    while now >= 0:
        held = [i for i in members[now] if group[i] == now]
        members[now] = []
        prefix = size[now]
        grown: dict[int, int] = {}
        for i in held:
            out[i] = prefix
            before, after = left[i], right[i]
            right[before] = after  # the last entry stands for the place before the first
            left[after] = before
            if before >= 0:
                grown[before] = grown.get(before, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for j, times in grown.items():
            moves.setdefault((times, group[j]), []).append(j)
        # Groups that grow from the same one: the more often its prefix is continued, the higher it goes.
        for times, old in sorted(moves, reverse=True):
            new, next_up = len(members), above[old]
            members.append(moves[times, old])
            size.append(size[old] + times * prefix)
            below.append(old)
            above.append(next_up)
            below[next_up] = above[old] = new
            for j in members[new]:
                group[j] = new
        now = below[now]
    return np.array(out, dtype=np.int64)


def repeated_stretches(words: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First places and lengths of the stretches of at least ``least`` words that are covered by windows
    which occur more than once in their text. ``ends`` delimits the texts in ``words``."""
    none = np.zeros(0, np.int64)
    if len(words) < least:
        return none, none
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    place = np.flatnonzero(text[: len(words) - WINDOW + 1] == text[WINDOW - 1 :])
    with np.errstate(over="ignore"):
        window = mixed(window_hashes(words, WINDOW)[place] + text[place].astype(np.uint64))
    order = np.argsort(window, kind="stable")
    same = window[order[1:]] == window[order[:-1]]
    again = place[order[np.append(same, False) | np.append(False, same)]]
    if not len(again):
        return none, none
    open_ = np.cumsum(np.bincount(again, minlength=len(words) + 1) - np.bincount(again + WINDOW, minlength=len(words) + 1))[:-1] > 0
    new = np.append(True, text[1:] != text[:-1])
    starts = np.flatnonzero(open_ & (new | ~np.append(False, open_[:-1])))
    stops = np.flatnonzero(open_ & np.append(new[1:] | ~open_[1:], True)) + 1
    long = stops - starts >= least
    return starts[long], (stops - starts)[long]


def runs_of(words: np.ndarray, ends: np.ndarray, min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in the texts that ``ends`` delimits, rising; ``words`` has a
    number for each word, and starts count from the first text's first word."""
    starts, lengths = repeated_stretches(words, ends, min_words)
    if not len(starts):
        return []
    inside = ranges(starts, lengths)
    _, ranks = np.unique(words[inside], return_inverse=True)
    # A boundary follows each stretch. It is lower than all words and all earlier boundaries.
    count, first = len(starts), np.cumsum(lengths + 1) - lengths - 1
    boundary = np.zeros(len(inside) + count, bool)
    boundary[first + lengths] = True
    sequence = np.empty(len(boundary), np.int64)
    sequence[boundary] = np.arange(count)[::-1]

    roots = []
    for order in (ranks, ranks.max() - ranks):
        sequence[~boundary] = order + count
        size = lyndon_lengths(sequence.tolist())
        at = np.flatnonzero(~boundary)
        # A run of three or more repeats goes on after its first root, so at least its next word is the same.
        at = at[sequence[at] == sequence[at + size[at]]]
        roots.append(np.stack([np.searchsorted(first, at, side="right") - 1, size[at], at]))
    stretch, period, at = np.unique(np.concatenate(roots, axis=1), axis=1)
    found = set()
    cuts = np.flatnonzero(np.append(True, (stretch[1:] != stretch[:-1]) | (period[1:] != period[:-1])))
    for a, b in zip(cuts, np.append(cuts[1:], len(at))):
        k, q = stretch[a], int(period[a])
        low, high = first[k], first[k] + lengths[k]
        # How far a root can be extended: to the nearest places where the text differs from q words later.
        differs = np.concatenate([[low - 1], low + np.flatnonzero(sequence[low : high - q] != sequence[low + q : high]), [high - q]])
        after = np.unique(np.searchsorted(differs, at[a:b]))
        for left, right in zip(differs[after - 1] + 1, differs[after]):
            if right + q - left >= max(min_words, min_repeats * q):
                found.add((int(left - low + starts[k]), int(right + q - left), q))
    return sorted(found)


def word_runs(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None, min_words: int = 24,
              min_repeats: int = 3) -> DataFrame:
    """The columns ``keep`` (all by default), ``runs`` and ``collapsed``.

    ``runs`` holds the start (a word's number from 0), length and period of each run, by start and then
    period. ``collapsed`` is the text without the words that any run has after its first period, with one
    space between words."""
    if min_repeats < 3 or min_words < 3 * WINDOW:
        raise ValueError(f"runs need at least 3 repeats and {3 * WINDOW} words")

    def finder():
        def find(texts):
            hashes, ends = ragged_words(texts)
            runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            kept = np.ones(len(hashes), bool)
            for start, length, period in runs_of(hashes, ends, min_words, min_repeats):
                text = int(np.searchsorted(ends, start, side="right")) - 1
                runs[text].append((start - int(ends[text]), length, period))
                kept[start + period : start + length] = False
            collapsed = []
            for text, found, a, b in zip(texts, runs, ends[:-1], ends[1:]):
                words = text.split()
                collapsed.append(b" ".join(w for w, k in zip(words, kept[a:b]) if k) if found else b" ".join(words))
            return [runs, [c.decode("utf-8", "replace") for c in collapsed]]

        return find

    return with_columns(docs, text_col, "runs array<struct<start: long, length: long, period: long>>, collapsed string",
                        finder, docs.columns if keep is None else keep)


def most_repeated(runs: Column) -> Column:
    """Of an array of runs, the one with the most repeats (length by period, compared exactly); the first of
    equals. Null without runs."""
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
