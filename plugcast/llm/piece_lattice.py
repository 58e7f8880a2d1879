"""Optimal segmentation of a word into vocabulary pieces, in one pass over its characters.

An Aho-Corasick automaton finds the pieces that end at each position, and the Viterbi algorithm tracks
the best path to that position. Unigram models score paths by log probability.

Byte-pair encoding (BPE) scores are merge priorities, so they cannot be summed. However, a sequence of
pieces is a valid BPE output if and only if every adjacent pair, encoded in isolation, yields the same
two pieces. The same pass therefore handles BPE by allowing only such compatible pairs, which leaves one
path to each position.
"""

import math
from collections import deque
from collections.abc import Callable, Hashable, Sequence

NO_PIECE = -1

# Subtracted from the lowest piece score for unknown characters, as in SentencePiece's unigram model.
_UNKNOWN_PENALTY = 10.0
# Many words share a prefix, so the forward pass is cached for this many leading characters.
_HEAD = 5
_NEG_INF = -math.inf


class BoundedCache(dict):
    """A memoization cache that is cleared once the total weight of its keys reaches ``capacity``."""

    __slots__ = ("capacity", "compute", "weigh", "weight")

    def __init__(
        self, compute: Callable, weigh: Callable = lambda _: 1, capacity: int = 400_000
    ):
        self.compute = compute
        self.weigh = weigh
        self.capacity = capacity
        self.weight = 0

    def __missing__(self, key: Hashable):
        if self.weight >= self.capacity:
            self.clear()
            self.weight = 0
        self.weight += self.weigh(key)
        value = self[key] = self.compute(key)
        return value


class Lattice:
    """Segments words into ``pieces``. Empty pieces are placeholders that reserve an id."""

    def __init__(self, pieces: list[str], scores: list[float], byte_pair: bool):
        self.pieces = pieces
        self.lengths = [len(piece) for piece in pieces]
        self.priorities = {
            piece: score for piece, score in zip(pieces, scores) if piece
        }
        self.byte_pair = byte_pair
        self.scores = [0.0] * len(scores) if byte_pair else scores
        self.unknown_score = min(self.scores) - _UNKNOWN_PENALTY
        self.allowed, self.merges = BoundedCache(self._may_adjoin), BoundedCache(
            self._merges
        )
        self.heads = BoundedCache(self._advance, capacity=30_000)
        self._build_automaton()

    def _build_automaton(self) -> None:
        """Build a trie with failure links. Output links start at ``longest[state]`` and follow ``shorter``."""
        self.moves, self.longest = [{}], [NO_PIECE]
        for piece, text in enumerate(self.pieces):
            state = 0
            for char in text:
                state = self.moves[state].setdefault(char, len(self.moves))
                if state == len(self.moves):
                    self.moves.append({})
                    self.longest.append(NO_PIECE)
            if state:
                self.longest[state] = piece

        self.failure, self.shorter = [0] * len(self.moves), [NO_PIECE] * len(
            self.pieces
        )
        queue = deque(self.moves[0].values())
        while queue:
            parent = queue.popleft()
            for char, state in self.moves[parent].items():
                suffix = self.failure[parent]
                while suffix and char not in self.moves[suffix]:
                    suffix = self.failure[suffix]
                suffix = self.failure[state] = self.moves[suffix].get(char, 0)
                if self.longest[state] == NO_PIECE:
                    self.longest[state] = self.longest[suffix]
                else:
                    self.shorter[self.longest[state]] = self.longest[suffix]
                queue.append(state)

    def split(self, word: str) -> list[int | str]:
        """Return the piece ids of the best segmentation. Unknown characters are returned as strings."""
        _, _, backpointers = self._advance(word[_HEAD:], *self.heads[word[:_HEAD]])
        path, end = [], len(word)
        while end:
            piece = backpointers[end]
            end -= 1 if piece == NO_PIECE else self.lengths[piece]
            path.append(word[end] if piece == NO_PIECE else piece)
        return path[::-1]

    def _advance(
        self,
        chars: str,
        state: int = 0,
        path_scores: Sequence[float] = (0.0,),
        backpointers: Sequence[int] = (NO_PIECE,),
    ) -> tuple[int, list[float], list[int]]:
        """Continue the forward pass. Return the automaton state and each position's score and backpointer."""
        transitions = self.moves
        failure = self.failure
        longest = self.longest
        shorter = self.shorter
        lengths = self.lengths
        scores = self.scores
        allowed = self.allowed
        is_bpe = self.byte_pair
        path_scores = list(path_scores)
        backpointers = list(backpointers)
        for char in chars:
            while state and char not in transitions[state]:
                state = failure[state]
            state = transitions[state].get(char, 0)
            best_score = (
                _NEG_INF
                if char in self.priorities
                else path_scores[-1] + self.unknown_score
            )
            best_piece, piece = NO_PIECE, longest[state]
            while piece != NO_PIECE:
                start = -lengths[piece]
                if (not is_bpe or allowed[backpointers[start], piece]) and path_scores[
                    start
                ] + scores[piece] > best_score:
                    best_score = path_scores[start] + scores[piece]
                    best_piece = piece
                    if is_bpe:
                        break
                piece = shorter[piece]
            path_scores.append(best_score)
            backpointers.append(best_piece)
        return state, path_scores, backpointers

    def _merges(self, piece: int) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge priority) for each BPE step that builds the piece.

        Return an empty list if merging its characters never produces the piece.
        """
        symbols, steps = list(self.pieces[piece]), []
        while True:
            pair_priorities = [
                self.priorities.get(a + b, _NEG_INF)
                for a, b in zip(symbols, symbols[1:])
            ]
            priority = max(pair_priorities, default=_NEG_INF)
            steps.append((symbols[0], symbols[-1], priority))
            if priority == _NEG_INF:
                return [] if pair_priorities else steps
            pos = pair_priorities.index(priority)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]

    def _may_adjoin(self, pair: tuple[int, int]) -> bool:
        """Return whether BPE builds both pieces without merging across their boundary. Ties merge leftmost first."""
        right = self.merges[pair[1]]
        if pair[0] == NO_PIECE or not right:
            return bool(right)
        left, i, j = self.merges[pair[0]], 0, 0
        while True:
            (_, tail, left_priority), (head, _, right_priority) = left[i], right[j]
            boundary_priority = self.priorities.get(tail + head, _NEG_INF)
            if (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            ):
                return False
            if left_priority == right_priority == _NEG_INF:
                return True
            i, j = (i + 1, j) if left_priority >= right_priority else (i, j + 1)
