"""A deterministic automaton that accepts exactly the token sequences that BPE can produce.

Based on Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). Starting
from a single state that accepts every byte, the construction applies two steps per merge (u, v):

1. wherever u can be followed by v, add an arc uv directly to the target state of v;
2. redirect u to a copy of its previous target state without the arc v.

All arcs with the same label share a target state, so the transition table only records which labels
each state disallows. A state that disallows v also disallows every token later formed by extending
v. These tokens get contiguous columns, so a row is stored as the bounds of its disallowed ranges.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate

# Token ids of a merge rule: (left, right, merged).
Merge = tuple[int, int, int]

# A token's bytes, whether it is allowed inside a word, and whether it is allowed at the end of one.
Spelling = tuple[bytes, bool, bool]


def _has_arc(row: array, column: int) -> bool:
    return bisect_right(row, column) % 2 == 0


def _remove_arc_range(row: array, start: int, stop: int) -> array:
    """Return a copy of a state's row without the arcs in columns ``[start, stop)``."""
    lo = bisect_left(row, start)
    hi = bisect_right(row, stop)
    bounds = [start] * (lo % 2 == 0) + [stop] * (hi % 2 == 0)
    return row[:lo] + array(row.typecode, bounds) + row[hi:]


class MergeAutomaton:
    """DFA built from BPE merge rules, each of which must create a new token from existing ones."""

    def __init__(self, vocab: Mapping[int, Spelling], merges: Sequence[Merge]):
        # In reverse merge order, count the columns each token needs for the tokens that extend it.
        widths, layout = dict.fromkeys(vocab, 1), []
        for left, right, merged in reversed(merges):
            offset = widths[left]
            widths[left] += widths[merged]
            layout.append((offset, widths[right]))

        byte_tokens = [
            token
            for token, (token_bytes, _, _) in vocab.items()
            if len(token_bytes) == 1
        ]
        columns = dict(
            zip(
                byte_tokens,
                accumulate((widths[token] for token in byte_tokens), initial=0),
            )
        )
        self.start = array("H" if len(vocab) < 2**16 else "I")
        targets = dict.fromkeys(byte_tokens, self.start)
        for (left, right, merged), (offset, right_width) in zip(
            merges, reversed(layout)
        ):
            if merged in columns or left not in columns or right not in columns:
                raise ValueError("Each merge has to make a new token from earlier ones")
            columns[merged] = columns[left] + offset
            # Earlier merges may have removed every path that reads these tokens consecutively.
            if (
                left in targets
                and right in targets
                and _has_arc(targets[left], columns[right])
            ):
                targets[merged] = targets[right]
                targets[left] = _remove_arc_range(
                    targets[left], columns[right], columns[right] + right_width
                )

        self.inner, self.final = {}, {}
        for token, target in targets.items():
            token_bytes, allowed_inside, allowed_at_end = vocab[token]
            for arcs in [self.inner] * allowed_inside + [self.final] * allowed_at_end:
                arcs[token_bytes] = token, columns[token], target
        self.longest = max(map(len, self.inner | self.final))
        if any(
            bytes([x]) not in arcs
            for arcs in (self.inner, self.final)
            for x in range(256)
        ):
            raise ValueError("The vocabulary has to hold every byte")

    def encode(self, word: bytes) -> list[int]:
        """Return the token ids along the unique path that matches ``word``.

        Longer tokens are tried first. At most one path reaches each position in the word, so
        backtracking repeats no work and the running time is linear in the word length.
        """
        inner = self.inner
        final = self.final
        max_token_len = self.longest
        length = len(word)
        token_ids, stack = [], []
        state = self.start
        start = 0
        stop = min(length, max_token_len)
        while start < length:
            arc = (final if stop == length else inner).get(word[start:stop])
            if arc and _has_arc(state, arc[1]):
                token_ids.append(arc[0])
                stack.append((state, start, stop))
                state = arc[2]
                start = stop
                stop = min(length, stop + max_token_len)
                continue
            while stop == start + 1:
                token_ids.pop()
                state, start, stop = stack.pop()
            stop -= 1
        return token_ids
