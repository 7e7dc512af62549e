"""Candidate segment generation and segment-level feature extraction for PII tagging.

Candidates are generated over all tokens, regardless of vocabulary. A candidate has a bounded
length, stays on one line, does not split a compound and has no two consecutive lowercase or mixed
alphanumeric words. Candidates of the same length are processed together with vectorised operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from zlib import crc32

import numpy as np

from zonalis.llm.pii_patterns import extract_digits, is_valid_card_number, is_ip
from zonalis.llm.semi_crf import Candidates
from zonalis.llm.words import sizes_to_offsets, mix64

FEATURE_BITS = 16
# Weight matrix row reserved for absent features. It is never trained, so its weights stay zero.
ABSENT_FEATURE = 0
# Maximum entity length, in tokens and in whitespace-separated words.
MAX_ENTITY_TOKENS = 20
MAX_ENTITY_WORDS = 9

# Gazetteers: titles, common given names, street suffixes, months and top-level domains.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Sr Sra Dear".split()
GIVEN_NAMES = (
    "Ahmed Alice Ana Andrew Anna Barbara Bob Carlos Charles Daniel David Elena Elizabeth Emily "
    "Emma Fatima Hans James Jane Jean Jennifer Jessica John Jose Joseph Juan Julia Karen Laura "
    "Linda Lisa Maria Marie Mary Michael Mohammed Olivia Patricia Paul Peter Pierre Priya Richard "
    "Robert Sarah Sofia Susan Thomas Wei William"
).split()
STREET_SUFFIXES = "Street St Avenue Ave Road Rd Lane Ln Drive Boulevard Court Way Place Terrace".split()
MONTHS = (
    "January February March April May June July August September October November December"
).split()
TOP_LEVEL_DOMAINS = "com org net edu gov io uk".split()

# Character class bit flags.
_ALNUM, _ALPHA, _NO_DIGIT, _NO_ALPHA, _SMALL, _LARGE, _SPACE, _NEWLINE = (
    1 << n for n in range(8)
)
# Punctuation uses its code point as its shape ID, so word shape IDs start above the Unicode range.
_LOWER, _UPPER, _CAPITAL, _NUMBER, _MIXED = range(0x110000, 0x110005)
_AT, _DOT, _DOMAIN, _STREET, _MONTH, _TITLE, _GIVEN = range(0x110005, 0x11000C)
_WORD_CLASSES = {_AT: ["at"], _DOT: ["dot"], _DOMAIN: TOP_LEVEL_DOMAINS}
_CAPITALIZED_WORD_CLASSES = {
    _STREET: STREET_SUFFIXES,
    _MONTH: MONTHS,
    _TITLE: TITLES,
    _GIVEN: GIVEN_NAMES,
}
_NO_GAP, _BLANK, _LINE_BREAK = range(3)
# Context cues are the nearest alphabetic words in a window of tokens before a segment.
_CUES, _CUE_TOKENS = 3, 5
_BASE = 0x2545F4914F6CDD1D
_MIXER = 0x5851F42D4C957F2D
_SEGMENTS_PER_CHUNK = 1 << 14


class Tokens:
    """A batch of texts tokenized into alphanumeric runs and single punctuation characters.

    ``owners`` holds each token's text index, and ``starts`` and ``ends`` its character offsets in
    that text. ``bounds`` holds the index of each text's first token.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        self._texts = texts
        code_points = _code_points("\n".join(texts) + "\n")
        char_flags, char_hashes = _compute_char_features(code_points)
        is_alnum = char_flags & _ALNUM > 0
        non_space = char_flags & _SPACE == 0
        mid_word = np.concatenate([[False], is_alnum[1:] & is_alnum[:-1], [False]])
        starts = np.flatnonzero(non_space & ~mid_word[:-1])
        ends = np.flatnonzero(non_space & ~mid_word[1:]) + 1
        offsets = sizes_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        self.bounds = np.searchsorted(starts, offsets)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.starts, self.ends = (
            starts - offsets[self.owners],
            ends - offsets[self.owners],
        )

        # Combine the flags of each token's characters and its trailing whitespace.
        token_flags = np.bitwise_or.reduceat(char_flags, starts)
        self._initials = code_points[starts]
        self._words = _make_slice_hasher(char_hashes)(starts, ends)
        self._outlines = _outlines(
            self._words, self._initials, char_flags[starts], token_flags
        )
        is_number = self._outlines == _NUMBER
        is_mixed = self._outlines == _MIXED
        lengths = np.minimum(ends - starts, 20)
        self._shapes = (
            self._outlines
            | (is_number * lengths + is_mixed * np.frexp(lengths)[1]) << 21
        )

        # Classify the whitespace before each token and after the last one.
        self._edges = np.zeros(len(starts) + 1, dtype=bool)
        self._gaps = np.zeros(len(starts) + 1, np.int64)
        self._gaps[1:] = np.where(
            token_flags & _NEWLINE, _LINE_BREAK, token_flags & _SPACE > 0
        )
        self._edges[self.bounds], self._gaps[self.bounds] = True, _BLANK
        self._describe_neighbours(token_flags & (_ALPHA | _NO_ALPHA) == _ALPHA)

        # Prefix sums over the tokens.
        digit_positions = np.flatnonzero(
            (code_points >= ord("0")) & (code_points <= ord("9"))
        )
        digit_tokens = np.searchsorted(starts, digit_positions, "right") - 1
        self._digits = sizes_to_offsets(
            np.bincount(digit_tokens, minlength=len(starts))
        )
        self._lettered = sizes_to_offsets(token_flags & _ALPHA > 0)
        self._numbers = sizes_to_offsets(is_number)
        self._ats = sizes_to_offsets((self._shapes == _AT) | self._begin_with("@"))
        self._dots = sizes_to_offsets((self._shapes == _DOT) | self._begin_with("."))
        self._brackets = sizes_to_offsets(
            1 * self._begin_with("([{<") - self._begin_with(")]}>")
        )
        self._leads = self._initials * self._begin_with("0+(")

    def segments(self) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield candidates in batches of ``(start tokens, length, feature indices)``.

        The feature index matrix has one column per candidate.
        """
        is_word = self._outlines >= _LOWER
        gaps = self._gaps
        is_plain = (self._outlines == _LOWER) | (self._outlines == _MIXED)
        # Connectors are punctuation characters that join two adjacent words into a compound.
        is_connector = (
            self._begin_with(".-_@") & (gaps[:-1] == _NO_GAP) & (gaps[1:] == _NO_GAP)
        )
        is_connector &= np.roll(is_word, 1) & np.roll(is_word, -1)
        can_end = is_word & ~np.roll(is_connector, -1)
        is_boundary = (
            self._edges
            | (gaps == _LINE_BREAK)
            | np.append(is_plain & np.roll(is_plain, 1), True)
        )
        gap_counts = np.cumsum(gaps != _NO_GAP)
        active = np.flatnonzero(
            (is_word | self._begin_with("+(")) & ~np.roll(is_connector, 1)
        )
        for length in range(1, MAX_ENTITY_TOKENS + 1):
            valid_starts = active[can_end[active + length - 1]]
            for offset in range(0, len(valid_starts), _SEGMENTS_PER_CHUNK):
                starts = valid_starts[offset : offset + _SEGMENTS_PER_CHUNK]
                yield starts, length, np.array(list(self._features(starts, length)))
            ends = active + length
            active = active[
                ~is_boundary[ends]
                & (gap_counts[ends] - gap_counts[active] < MAX_ENTITY_WORDS)
            ]

    def lattices(self) -> list[list[Candidates]]:
        """Build one lattice per text, with candidate segments grouped by their last token."""
        lattices = [[[] for _ in range(n_tokens)] for n_tokens in np.diff(self.bounds)]
        for starts, length, features in self.segments():
            text_indices = self.owners[starts]
            local_starts = (starts - self.bounds[text_indices]).tolist()
            for text_index, start, feature_ids in zip(
                text_indices, local_starts, features.T
            ):
                lattices[text_index][start + length - 1].append(
                    (start, feature_ids[feature_ids != ABSENT_FEATURE])
                )
        return lattices

    def _begin_with(self, characters: str) -> np.ndarray:
        return np.logical_or.reduce(
            [self._initials == ord(char) for char in characters]
        )

    def _describe_neighbours(self, is_cue: np.ndarray) -> None:
        shapes = self._shapes
        gaps = self._gaps
        text_boundaries = self._edges
        shapes_with_gaps = shapes << 2 | gaps[:-1]
        self._form_of = _make_slice_hasher(shapes_with_gaps)
        self._outline_of = _make_slice_hasher(self._outlines << 2 | gaps[:-1])
        self._pairs = _hash_feature("pair", np.roll(shapes, 1), shapes_with_gaps)
        self._before = (
            np.where(text_boundaries[:-1], _LOWER, np.roll(shapes, 1)) << 2 | gaps[:-1]
        )
        self._after = (
            np.where(text_boundaries[1:], _LOWER, np.roll(shapes, -1)) << 2 | gaps[1:]
        )
        cue_offsets = sizes_to_offsets(is_cue)[:-1]
        cues = np.append(0, self._words[is_cue])
        window_starts = np.maximum(
            np.arange(len(shapes)) - _CUE_TOKENS, self.bounds[self.owners]
        )
        cues_in_window = cue_offsets - cue_offsets[window_starts]
        self._cues = [
            cues[(cue_offsets - lag) * (lag < cues_in_window)] for lag in range(_CUES)
        ]

    def _features(self, starts: np.ndarray, length: int) -> Iterator[np.ndarray]:
        ends = starts + length
        last_tokens = starts + length - 1

        def segment_sum(prefix_sums: np.ndarray) -> np.ndarray:
            return prefix_sums[ends] - prefix_sums[starts]

        first_shape = self._shapes[starts]
        last_shape = self._shapes[last_tokens]
        n_digits = segment_sum(self._digits)
        has_letters = segment_sum(self._lettered) > 0
        content_code = 2 * np.minimum(n_digits, 24) + has_letters
        shape_hash = self._form_of(starts + 1, ends) * _BASE + first_shape

        yield _hash_feature("segment", np.zeros_like(starts))
        yield _hash_feature("form", shape_hash)
        yield _hash_feature(
            "outline", self._outlines[starts], self._outline_of(starts + 1, ends)
        )
        yield _hash_feature("tokens", ends - starts)
        yield _hash_feature("digits", content_code)
        yield _hash_feature(
            "digits from", content_code, self._leads[starts], length > 1
        )
        if (maybe_card := n_digits >= 13).any():
            valid = self._passing(
                lambda span: is_valid_card_number(extract_digits(span)),
                starts,
                last_tokens,
                maybe_card,
            )
            for n, context in enumerate([0, has_letters, content_code, shape_hash]):
                yield _hash_feature(f"luhn {n}", valid, context) * maybe_card
        if (maybe_ip := segment_sum(self._numbers) == 4).any():
            valid = self._passing(is_ip, starts, last_tokens, maybe_ip)
            for n, context in enumerate([0, has_letters, length]):
                yield _hash_feature(f"octets {n}", valid, context) * maybe_ip
        yield _hash_feature(
            "mailbox", segment_sum(self._ats), segment_sum(self._dots) > 0
        )
        yield _hash_feature("balance", segment_sum(self._brackets))
        bigrams = np.sort(self._pairs[starts[:, None] + np.arange(1, length)])
        bigrams[:, 1:][bigrams[:, 1:] == bigrams[:, :-1]] = ABSENT_FEATURE
        yield from bigrams.T
        yield from (
            _hash_feature("first", first_shape),
            _hash_feature("opens", self._before[starts], first_shape),
        )
        yield from (
            _hash_feature("last", last_shape),
            _hash_feature("closes", last_shape, self._after[last_tokens]),
        )
        cues = [cue_hashes[starts] for cue_hashes in self._cues]
        for n, cue in enumerate(cues):
            is_new = np.logical_and.reduce([cue != other for other in (0, *cues[:n])])
            yield _hash_feature("cue", cue, n_digits > 0) * is_new
        yield _hash_feature("nearest cue", cues[0], first_shape)

    def _passing(
        self,
        validator: Callable[[str], bool],
        starts: np.ndarray,
        last_tokens: np.ndarray,
        mask: np.ndarray,
    ) -> np.ndarray:
        """Return 1 for each segment in ``mask`` whose text passes ``validator``, otherwise 0."""
        valid = np.zeros_like(starts)
        starts = starts[mask]
        last_tokens = last_tokens[mask]
        spans = zip(self.owners[starts], self.starts[starts], self.ends[last_tokens])
        valid[mask] = [
            validator(self._texts[text_index][start:end])
            for text_index, start, end in spans
        ]
        return valid


def _hash_feature(
    name: str, first: np.ndarray, *others: np.ndarray | int
) -> np.ndarray:
    """Hash a feature name and its values to weight matrix rows, never ``ABSENT_FEATURE``."""
    hashes = (first + (crc32(name.encode()) << 30)) * _MIXER
    for values in others:
        hashes += values
        hashes *= _MIXER
    return np.maximum(
        (hashes.view(np.uint64) >> 64 - FEATURE_BITS).view(np.int64), ABSENT_FEATURE + 1
    )


def _make_slice_hasher(
    values: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that computes the polynomial hash of any slice of ``values`` in O(1)."""
    prefix_sums = sizes_to_offsets(values * _powers(_BASE, len(values)))
    inverse_powers = _powers(pow(_BASE, -1, 1 << 64), len(prefix_sums))
    return (
        lambda starts, ends: (prefix_sums[ends] - prefix_sums[starts])
        * inverse_powers[starts]
    )


def _powers(base: int, count: int) -> np.ndarray:
    """Return the first ``count`` powers of ``base``, modulo ``2 ** 64``."""
    low_exponents = np.arange(512, dtype=np.uint64)
    high_exponents = np.arange(0, count, 512, dtype=np.uint64)
    return (
        np.outer(base**high_exponents, base**low_exponents)
        .ravel()[:count]
        .view(np.int64)
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(
        np.int64
    )


def _compute_char_features(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's class flags and a hash of its lowercase form."""
    counts = np.bincount(code_points)
    flags = np.zeros(len(counts), np.uint8)
    hashes = np.zeros(len(counts), np.uint64)
    present = np.flatnonzero(counts)
    flags[present] = [_compute_char_flags(chr(code)) for code in present]
    hashes[present] = mix64(
        np.array([ord(chr(code).lower()[0]) for code in present], np.uint64)
    )
    return flags[code_points], hashes.view(np.int64)[code_points]


def _compute_char_flags(character: str) -> int:
    if not character.isalnum():
        return _SPACE * character.isspace() | _NEWLINE * (character == "\n")
    flags = (_ALPHA if character.isalpha() else _NO_ALPHA) | _NO_DIGIT * (
        not character.isdigit()
    )
    return _ALNUM | flags | _SMALL * character.islower() | _LARGE * character.isupper()


def _outlines(
    word_hashes: np.ndarray,
    first_chars: np.ndarray,
    first_flags: np.ndarray,
    token_flags: np.ndarray,
) -> np.ndarray:
    """Return each token's length-independent shape, based on character flags and gazetteers."""
    cases = [
        (token_flags & _ALNUM == 0, first_chars),
        (token_flags & _NO_DIGIT == 0, _NUMBER),
        (token_flags & _NO_ALPHA > 0, _MIXED),
        (first_flags & _SMALL > 0, _LOWER),
        (token_flags & (_SMALL | _LARGE) == _LARGE, _UPPER),
    ]
    shapes = np.select(*zip(*cases), _CAPITAL)
    for shape, words in _WORD_CLASSES.items():
        shapes[np.isin(word_hashes, _hash_words(words))] = shape
    capitalized = np.flatnonzero(first_flags & _LARGE)
    for shape, words in _CAPITALIZED_WORD_CLASSES.items():
        shapes[capitalized[np.isin(word_hashes[capitalized], _hash_words(words))]] = (
            shape
        )
    return shapes


def _hash_words(words: list[str]) -> np.ndarray:
    offsets = sizes_to_offsets(np.array([len(word) for word in words]))
    return _make_slice_hasher(_compute_char_features(_code_points("".join(words)))[1])(
        offsets[:-1], offsets[1:]
    )
