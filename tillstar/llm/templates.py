"""Licence templates, compiled to word-level finite automata.

Templates use the SPDX licence list markup. `<<beginOptional>>` and `<<endOptional>>` enclose
optional words and can be nested. `<<var;name="holder";words="1,12">>` matches any one to twelve
words. All other words are mandatory. Matching ignores case, punctuation and line breaks.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.batches import build_word_byte_mask, hash_words

# After A-Z are lowercased, every non-alphanumeric ASCII character is a word separator.
WORD_BYTE_MASK = build_word_byte_mask(
    [*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]
)

DEFAULT_VARIABLE_WORDS = (0, 20)

_TAG = re.compile(r"<<(.*?)>>", re.DOTALL)
_WORD_RANGE = re.compile(r'words="(\d+),(\d+)"')
_ANY_WORD = None


@dataclass(frozen=True)
class Match:
    """A word span `[start, end)` that matches the template named `label`."""

    label: str
    start: int
    end: int


class Template:
    """A nondeterministic finite automaton (NFA) in which state `n` means `n` steps are complete.

    Each step consumes a literal word or a wildcard; epsilon transitions skip optional steps. The
    active states are stored as an integer bitmask, so a single shift advances them all.
    """

    def __init__(self, label: str, markup: str):
        self.label = label
        steps, jumps = _parse(markup)
        optional_steps = {step for start, end in jumps for step in range(start, end)}
        self.mandatory = {
            word for step, word in enumerate(steps) if step not in optional_steps
        }
        self.mandatory.discard(_ANY_WORD)
        if not self.mandatory:
            raise ValueError(f"The template for {label!r} has no mandatory word")

        self._done = 1 << len(steps)
        self._jumps = [(1 << start, 1 << end) for start, end in sorted(jumps)]
        self._jump_starts = sum({start for start, _ in self._jumps})
        self._taking = {word: _transition_mask(steps, word) for word in steps}
        self._taking_any = self._taking.pop(_ANY_WORD, 0)
        self._initial = self._after_jumps(1)
        self._openers = {
            word for word, states in self._taking.items() if states & self._initial
        }
        if not self._openers:
            raise ValueError(
                f"The template for {label!r} must not begin with a needed variable"
            )

    def matches(self, words: Sequence[int]) -> Iterator[Match]:
        """Yield non-overlapping leftmost-longest matches. Each starts with a literal word."""
        end = 0
        for start in [pos for pos, word in enumerate(words) if word in self._openers]:
            if start >= end and (match_end := self._longest_from(words, start)):
                end = match_end
                yield Match(self.label, start, end)

    def _longest_from(self, words: Sequence[int], start: int) -> int | None:
        states, end = self._initial, None
        for pos in range(start, len(words)):
            transition_mask = self._taking.get(words[pos], 0) | (
                self._taking_any if pos > start else 0
            )
            states = self._after_jumps((states & transition_mask) << 1)
            if not states:
                break
            if states & self._done:
                end = pos + 1
        return end

    def _after_jumps(self, states: int) -> int:
        if states & self._jump_starts:
            for start, end in self._jumps:
                if states & start:
                    states |= end
        return states


class TemplateScanner:
    """Runs each template only on texts that contain all of its mandatory words."""

    def __init__(self, templates: Sequence[Template]):
        self._templates = templates
        mandatory = {word for template in templates for word in template.mandatory}
        self._vocabulary = pa.array(sorted(mandatory), pa.uint64())
        is_mandatory = [
            [word in t.mandatory for t in templates] for word in sorted(mandatory)
        ]
        self._needs = np.array(is_mandatory, np.float32).reshape(
            len(mandatory), len(templates)
        )

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list[list[Match]]]:
        """Return each text's word count and its matches, sorted by start position."""
        words, offsets = hash_words(texts, WORD_BYTE_MASK)
        vocab_indices = (
            pc.index_in(pa.array(words), self._vocabulary).fill_null(-1).to_numpy()
        )
        positions = np.flatnonzero(vocab_indices >= 0)
        is_missing = np.ones((len(texts), len(self._vocabulary)), np.float32)
        is_missing[
            np.searchsorted(offsets, positions, "right") - 1, vocab_indices[positions]
        ] = 0

        matches_by_text: list[list[Match]] = [[] for _ in range(len(texts))]
        for text_index, template_index in np.argwhere(is_missing @ self._needs == 0):
            text_words = words[offsets[text_index] : offsets[text_index + 1]].tolist()
            matches_by_text[text_index] += self._templates[template_index].matches(
                text_words
            )
        return np.diff(offsets), [
            sorted(matches, key=lambda match: match.start)
            for matches in matches_by_text
        ]


def _parse(markup: str) -> tuple[list[int | None], list[tuple[int, int]]]:
    """Parse markup into steps (word hashes or wildcards) and forward epsilon transitions."""
    steps: list[int | None] = []
    jumps, optional_starts = [], []
    for index, part in enumerate(_TAG.split(markup)):
        tag = part.partition(";")[0]
        if index % 2 == 0:
            steps += hash_words(pa.array([part]), WORD_BYTE_MASK)[0].tolist()
        elif tag == "beginOptional":
            optional_starts.append(len(steps))
        elif tag == "endOptional" and optional_starts:
            jumps.append((optional_starts.pop(), len(steps)))
        elif tag == "var":
            range_match = _WORD_RANGE.search(part)
            min_words, max_words = (
                map(int, range_match.groups())
                if range_match
                else DEFAULT_VARIABLE_WORDS
            )
            jumps += [
                (len(steps) + consumed, len(steps) + max_words)
                for consumed in range(min_words, max_words)
            ]
            steps += [_ANY_WORD] * max_words
        else:
            raise ValueError(f"Unexpected <<{part}>> in a licence template")
    if optional_starts:
        raise ValueError("A licence template leaves an optional region open")
    return steps, jumps


def _transition_mask(steps: list[int | None], word: int | None) -> int:
    return sum(1 << state for state, step in enumerate(steps) if step == word)
