"""Single-pass Viterbi segmentation of a string into pieces, using an Aho-Corasick automaton.

After each character, the automaton's output links list every piece that ends there, and each is a
candidate for that position's best score. A unigram model scores a piece by its log probability.
A BPE model has merge ranks instead, but its segmentation is the only one in which every adjacent
pair of pieces is also the BPE segmentation of their concatenation (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). A BPE transition therefore scores 0 if that holds and
negative infinity otherwise.
"""

import math
from collections import deque
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

# Out-of-vocabulary characters score this far below the lowest-scoring piece, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0
_MAX_CACHED_PAIRS = 1 << 18


class ViterbiSegmenter:
    """Segments strings into the pieces in ``scores``, falling back to single characters."""

    def __init__(self, scores: Mapping[str, float], is_bpe: bool):
        self._scores, self._is_bpe = scores, is_bpe
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._step = (
            lru_cache(_MAX_CACHED_PAIRS)(self._bpe_step)
            if is_bpe
            else self._unigram_step
        )
        self._build_automaton()

    def split(self, text: str) -> list[str]:
        """Return the highest-scoring segmentation of ``text``; ties go to the longer last piece."""
        children = self._children
        failures = self._failures
        outputs = self._outputs
        score_transition = self._step
        state = 0
        best_scores = [0.0]
        last_pieces = [""]
        for character in text:
            while state and character not in children[state]:
                state = failures[state]
            state = children[state].get(character, 0)

            best_score = -math.inf
            best_piece = character
            output = outputs[state]
            while output:
                piece, offset, output = output
                score = best_scores[offset] + score_transition(
                    last_pieces[offset], piece
                )
                if score > best_score:
                    best_score, best_piece = score, piece
                    if self._is_bpe:
                        break
            best_scores.append(
                best_score
                if best_score > -math.inf
                else best_scores[-1] + self._unknown_score
            )
            last_pieces.append(best_piece)

        pieces, end = [], len(text)
        while end:
            pieces.append(last_pieces[end])
            end -= len(last_pieces[end])
        return pieces[::-1]

    def _build_automaton(self) -> None:
        """Build the automaton; each output is (piece, -len(piece), next shorter output) or None."""
        children, piece_by_state = [{}], {}
        for piece in self._scores:
            state = 0
            for character in piece:
                state = children[state].setdefault(character, len(children))
                if state == len(children):
                    children.append({})
            piece_by_state[state] = piece

        failures = [0] * len(children)
        outputs = [None] * len(children)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for character, state in children[parent].items():
                suffix = failures[parent]
                while suffix and character not in children[suffix]:
                    suffix = failures[suffix]
                failures[state] = children[suffix].get(character, 0) if parent else 0
                piece = piece_by_state.get(state)
                suffix_output = outputs[failures[state]]
                outputs[state] = (
                    (piece, -len(piece), suffix_output) if piece else suffix_output
                )
                queue.append(state)
        self._children, self._failures, self._outputs = children, failures, outputs

    def _unigram_step(self, previous: str, piece: str) -> float:
        return self._scores[piece]

    def _bpe_step(self, previous: str, piece: str) -> float:
        """Return 0 if greedy BPE merging (leftmost on ties) yields exactly these pieces, else -inf."""
        get_score, neg_inf = self._scores.get, -math.inf
        parts = list(previous + piece)
        merge_scores = [
            get_score(left + right, neg_inf) for left, right in pairwise(parts)
        ]
        while (best_score := max(merge_scores, default=neg_inf)) > neg_inf:
            merge_idx = merge_scores.index(best_score)
            parts[merge_idx] += parts.pop(merge_idx + 1)
            del merge_scores[merge_idx]
            for i in range(
                max(merge_idx - 1, 0), min(merge_idx + 1, len(merge_scores))
            ):
                merge_scores[i] = get_score(parts[i] + parts[i + 1], neg_inf)
        return 0.0 if parts == ([previous, piece] if previous else [piece]) else neg_inf
