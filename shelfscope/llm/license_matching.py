"""Licence template matching within a block of text, using conditional compression."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import zstandard

from shelfscope.llm.license_templates import Template

_WORD = re.compile(r"[0-9]+(?:\.[0-9]+)?|[^\W\d_]+?(?=v[0-9])|[^\W\d_]+")
_WORD_ALIASES = {"licence": "license", "licenced": "licensed", "v": "version"}
_NEGATIONS = {"not", "never", "neither", "nor"}
# Maximum missing or added words per match: the larger of this fraction of a template or this count.
_TOLERATED_SHARE, _TOLERATED_WORDS = 0.2, 4


class LicenseMatcher:
    """Matcher with one zstandard compressor per template, using its wording as a raw dictionary.

    A match extends at most ``margin`` characters from any of its words.
    """

    def __init__(self, templates: Sequence[Template]) -> None:
        self.margin = 3 * max(len(template.wording) for template in templates) // 2
        self._plain = _build_compressor(b"")
        self._wordings = [_TemplateMatcher(template) for template in templates]

    def findings(self, block: str) -> Iterator[dict]:
        """Yield non-overlapping findings, selected greedily by the most bytes saved."""
        spans = [match.span() for match in _WORD.finditer(block)]
        words = _words(block)
        while ranked := self._ranked_occurrences(words):
            for bytes_saved, template, (first, last, missing, added) in ranked:
                if not all(words[first : last + 1]):
                    continue
                if not _NEGATIONS.intersection(
                    added + words[max(0, first - 2) : first]
                ):
                    yield {
                        "start": spans[first][0],
                        "end": spans[last][1],
                        "license": template.license,
                        "usage": template.usage,
                        "bytes_saved": bytes_saved,
                        "missing": missing,
                        "added": added,
                    }
                words[first : last + 1] = [""] * (last + 1 - first)

    def _ranked_occurrences(
        self, words: list[str]
    ) -> list[tuple[int, Template, _Occurrence]]:
        """Rank matches by most bytes saved, then by fewest missing and added words.

        Each match is compressed separately, as the compressor skips short matches deep in a block.
        """
        vocabulary, matches = set(words), []
        for matcher in (m for m in self._wordings if m.needed <= vocabulary):
            for occurrence in matcher.find_in(words):
                content = _encode_words(words[occurrence.first : occurrence.last + 1])
                baseline_size = len(self._plain.compress(content))
                bytes_saved = baseline_size - len(matcher.compressor.compress(content))
                matches.append((bytes_saved, matcher.template, occurrence))
        return sorted(
            matches, key=lambda item: (-item[0], len(item[2].missing + item[2].added))
        )


class _Occurrence(NamedTuple):
    first: int
    last: int
    missing: list[str]
    added: list[str]


class _TemplateMatcher:
    def __init__(self, template: Template) -> None:
        self.template = template
        self._words, self._essential = [], []
        for index, part in enumerate(re.split("[{}]", template.wording)):
            start = len(self._words)
            self._words += _words(part)
            if index % 2:
                self._essential.append(range(start, len(self._words)))
        self.needed = {self._words[i] for phrase in self._essential for i in phrase}
        self.compressor = _build_compressor(_encode_words(self._words))

    def find_in(self, words: list[str]) -> Iterator[_Occurrence]:
        """Yield each fuzzy match's first and last word index and its missing and added words."""
        max_edits = max(_TOLERATED_WORDS, int(_TOLERATED_SHARE * len(self._words)))
        anchor = self._essential[0][0] if self._essential else 0
        for pos in (i for i, word in enumerate(words) if word == self._words[anchor]):
            start = max(0, pos - anchor - max_edits)
            window = words[start : pos - anchor + len(self._words) + max_edits]
            matcher = SequenceMatcher(None, self._words, window, autojunk=False)
            blocks = matcher.get_matching_blocks()
            alignment = {
                a + i: start + b + i for a, b, size in blocks for i in range(size)
            }
            first, last = min(alignment.values()), max(alignment.values())
            missing = [word for i, word in enumerate(self._words) if i not in alignment]
            added = [
                words[i] for i in range(first, last) if i not in alignment.values()
            ]
            has_required = all(
                _is_contiguous_match(span, alignment) for span in self._essential
            )
            is_similar = len(missing) + len(added) <= max_edits and len(missing) < len(
                alignment
            )
            if has_required and is_similar and all(added):
                yield _Occurrence(first, last, missing, added)


def _is_contiguous_match(span: range, alignment: dict[int, int]) -> bool:
    return all(i in alignment for i in span) and alignment[span[-1]] - alignment[
        span[0]
    ] < len(span)


def _words(text: str) -> list[str]:
    normalized = (word.lower().removesuffix(".0") for word in _WORD.findall(text))
    return [_WORD_ALIASES.get(word, word) for word in normalized]


def _encode_words(words: list[str]) -> bytes:
    # Pad the input because the compressor does not search for matches in the last eight bytes.
    return f" {' '.join(words)} ........".encode()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    raw_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    # A negative level skips entropy coding, whose noise would mask the savings on a short notice.
    return zstandard.ZstdCompressor(
        level=-1, dict_data=raw_dict if dictionary else None
    )
