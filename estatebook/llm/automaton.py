"""Array-backed Aho-Corasick automaton that matches all word n-grams of a set of passages.

N-grams overlap, so an explicit trie would store each word about a dozen times. Instead, a state
encodes the offset in the passages of the first n-gram with that prefix, plus the number of words
consumed from there. Transitions to the passage's next word are implicit. Only branching edges
(``forks``), where an n-gram diverges from an earlier one, are stored.

A state depends on at most the last ``window`` words. A text can therefore be split into many lanes,
each with a short overlap, and all lanes advanced together with vectorized operations.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from estatebook.llm.mapped import ABSENT, find, build_hash_table
from estatebook.llm.words import (
    ALPHANUMERICS,
    HashedWords,
    splitmix64,
    offsets,
    chunk_texts,
    places,
)

_ROOT_STATE = 0
# Sentinel for separators between texts and for out-of-vocabulary words.
_NO_WORD = ABSENT
_WORDS_PER_LANE = 48


class Automaton(NamedTuple):
    """N-gram matcher over 64-bit word hashes. A state is ``start * (window + 1) + depth``."""

    window: int
    vocabulary: np.ndarray
    vocabulary_slots: np.ndarray
    words: np.ndarray
    forks: np.ndarray
    fork_slots: np.ndarray
    fork_targets: np.ndarray
    # Per state: its failure link (longest proper suffix), and whether it or a suffix is a match.
    fallbacks: np.ndarray
    reports: np.ndarray
    # Per n-gram: its accepting state (sorted ascending) and the index of its passage.
    end_states: np.ndarray
    end_passages: np.ndarray

    @staticmethod
    def bytes_per_word(window: int) -> int:
        """Return an upper bound on memory per passage word, including hash tables."""
        return 5 * (window + 1) + 96

    @classmethod
    def of(cls, passages: pa.Array, window: int) -> "Automaton":
        """Build an automaton for all n-grams of ``window`` words; shorter passages match whole."""
        chunks = (
            HashedWords(passages[chunk_slice], ALPHANUMERICS)
            for chunk_slice in chunk_texts(passages)
        )
        hashes, counts = map(
            np.concatenate, zip(*((chunk.hashes, chunk.counts) for chunk in chunks))
        )
        word_ids, vocabulary = pd.factorize(hashes)
        words = _insert_separators(word_ids.astype(np.int32), counts)

        branches, terminals = [], []
        for level in _build_trie_levels(words, counts, window):
            is_branch = level.states != level.parents + 1
            branches.append(
                (
                    _hash_edge(level.parents, level.words)[is_branch],
                    level.states[is_branch],
                )
            )
            terminals.append(
                (level.end_states.astype(np.int32), level.end_passages.astype(np.int32))
            )
        edges, targets = map(np.concatenate, zip(*branches))
        end_states, end_passages = map(np.concatenate, zip(*terminals))
        order = end_states.argsort()
        num_states = len(words) * (window + 1)
        automaton = cls(
            window,
            vocabulary,
            build_hash_table(vocabulary),
            words,
            edges,
            build_hash_table(edges),
            np.append(targets, _ROOT_STATE).astype(np.int32),
            np.zeros(num_states, np.int32),
            np.zeros(num_states, bool),
            end_states[order],
            end_passages[order],
        )
        automaton.reports[end_states] = True
        for level in _build_trie_levels(words, counts, window):
            edge_words = np.where(level.parents == _ROOT_STATE, _NO_WORD, level.words)
            failure_links = automaton._step(
                automaton.fallbacks[level.parents], edge_words
            )
            automaton.fallbacks[level.states] = failure_links
            automaton.reports[level.states] |= automaton.reports[failure_links]
        return automaton

    def to_arrays(self) -> dict[str, np.ndarray]:
        """Return all fields as numeric arrays. Flags use uint8 because Arrow bit-packs booleans."""
        flat = self._replace(
            window=np.array([self.window]), reports=self.reports.view(np.uint8)
        )
        return flat._asdict()

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, pa.Array]) -> "Automaton":
        """Reconstruct an automaton from the output of `to_arrays` without copying."""
        flat = cls(*(arrays[name].to_numpy() for name in cls._fields))
        return flat._replace(window=flat.window.item(), reports=flat.reports.view(bool))

    def scan(self, texts: HashedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's last word index (across all texts) and its accepting state."""
        word_ids = find(texts.hashes, self.vocabulary, self.vocabulary_slots)
        stream = _insert_separators(word_ids, texts.counts)
        overlap = self.window - 1
        num_lanes = -(-len(stream) // _WORDS_PER_LANE)
        padded = np.pad(stream, (overlap, _WORDS_PER_LANE), constant_values=_NO_WORD)
        lane_states = [np.full(num_lanes, _ROOT_STATE)]
        for step in range(overlap + _WORDS_PER_LANE):
            lane_states.append(
                self._step(lane_states[-1], padded[step::_WORDS_PER_LANE][:num_lanes])
            )
        word_states = np.column_stack(lane_states[-_WORDS_PER_LANE:]).ravel()
        word_states = word_states[np.arange(len(word_ids)) + texts.owners() + 1]

        match_ends = np.flatnonzero(self.reports[word_states])
        states = word_states[match_ends]
        matches = [np.zeros((2, 0), np.int64)]
        while len(states):
            nearest_end_states = self.end_states.take(
                self.end_states.searchsorted(states), mode="clip"
            )
            matches.append(
                np.array([match_ends, states])[:, nearest_end_states == states]
            )
            has_suffix_match = self.reports[self.fallbacks[states]]
            match_ends = match_ends[has_suffix_match]
            states = self.fallbacks[states[has_suffix_match]]
        match_ends, states = np.hstack(matches)
        return np.sort(match_ends), states[match_ends.argsort()].astype(np.int32)

    def lengths(self, states: np.ndarray) -> np.ndarray:
        """Return the length in words of the n-gram ending in each state."""
        return states % (self.window + 1)

    def passages(self, states: np.ndarray) -> np.ndarray:
        """Return the distinct indices of passages with an n-gram ending in any of the states."""
        states = np.unique(states)
        starts, stops = (
            self.end_states.searchsorted(states, side) for side in ("left", "right")
        )
        return np.unique(
            self.end_passages[starts.repeat(stops - starts) + places(stops - starts)]
        )

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state by one word, following failure links as needed."""
        next_states = np.full(len(words), _ROOT_STATE, np.int32)
        lanes = np.flatnonzero(words != _NO_WORD)
        states, words = states[lanes], words[lanes]
        while len(lanes):
            start, depth = np.divmod(states, self.window + 1)
            has_implicit_edge = (self.words[start + depth] == words) & (
                depth < self.window
            )
            branch_targets = self.fork_targets[
                find(_hash_edge(states, words), self.forks, self.fork_slots)
            ]
            next_states[lanes] = targets = np.where(
                has_implicit_edge, states + 1, branch_targets
            )
            unmatched = np.flatnonzero(
                (targets == _ROOT_STATE) & (states != _ROOT_STATE)
            )
            lanes = lanes[unmatched]
            states = self.fallbacks[states[unmatched]]
            words = words[unmatched]
        return next_states


class _TrieLevel(NamedTuple):
    """The states at one trie depth, their incoming edges, and the n-grams that end there."""

    states: np.ndarray
    parents: np.ndarray
    words: np.ndarray
    end_states: np.ndarray
    end_passages: np.ndarray


def _build_trie_levels(
    words: np.ndarray, counts: np.ndarray, window: int
) -> Iterator[_TrieLevel]:
    """Build the trie of all n-grams breadth-first, yielding one level at a time."""
    ngram_counts = np.maximum(counts - window + 1, counts > 0)
    passages = np.arange(len(counts)).repeat(ngram_counts)
    starts = offsets(counts + 1)[passages] + places(ngram_counts) + 1
    states = np.full(len(starts), _ROOT_STATE)
    for depth in range(1, window + 1):
        edge_words = words[starts + depth - 1]
        prefix_ids, _ = pd.factorize(_hash_edge(states, edge_words))
        # IDs are assigned in order of appearance, so each new prefix raises the running maximum.
        first_idx = np.flatnonzero(
            np.diff(np.maximum.accumulate(prefix_ids), prepend=-1)
        )
        parents = states[first_idx]
        states = starts[first_idx][prefix_ids] * (window + 1) + depth
        is_terminal = np.minimum(counts[passages], window) == depth
        yield _TrieLevel(
            states[first_idx],
            parents,
            edge_words[first_idx],
            states[is_terminal],
            passages[is_terminal],
        )
        passages = passages[~is_terminal]
        starts = starts[~is_terminal]
        states = states[~is_terminal]


def _insert_separators(word_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.insert(word_ids, offsets(counts), _NO_WORD)


def _hash_edge(states: np.ndarray, words: np.ndarray) -> np.ndarray:
    return splitmix64(states.astype(np.int64) << 32 | words)
