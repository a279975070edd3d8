"""Deobfuscation of leetspeak, spacing and character repetition by Viterbi decoding.

Obfuscation is modelled as a noisy channel: each character is either a literal, a substitution for
a letter, or an insertion. These alternatives form a lattice, and the restored text is its
lowest-cost path, where the cost is the sum of edit costs and surprisal under a character language
model. A span is decoded only if it shows signs of obfuscation or if its tokens would spell a cue
when joined. Other text is left as is.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fareweather.frames import named
from fareweather.llm.texts import (
    BYTE_MASKS,
    TOKEN_TABLE,
    WIDE_PUNCTUATION,
    TokenizedTexts,
    sliding_uint64_view,
    concat_utf8,
    concat_ranges,
    mark_run_starts,
    iter_text_blocks,
)

ORDER = 4
SYMBOLS = 32
BOUNDARY = 0

# Candidate letters for each leetspeak character.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "li",
}
# An asterisk between two letters may mask one of these.
VOWELS = "aeiou"
# Characters that may be inserted between the letters of a word.
SEPARATORS = " ._-*/~"

# Channel costs in nats: a one-time penalty per obfuscated word, plus a cost per edit.
DISGUISE_COST = 5.0
SUBSTITUTION_COST = 1.0
SEPARATOR_COST = 0.7
# Double letters are common, so deleting the second letter of a run costs more than later ones.
REPEAT_COST = 2.0
FURTHER_REPEAT_COST = 0.2
# Costs of keeping a non-letter as a literal: inside a word, at a word boundary,
# and as a digit with no adjacent letter.
INNER_SIGN_COST = 9.0
OUTER_SIGN_COST = 6.0
DIGIT_COST = 4.0

_BEAM = 12.0
_NUM_CONTEXTS = SYMBOLS ** (ORDER - 1)
_MAX_CACHE_SIZE = 100_000
_MAX_CACHED_BYTES = 64


def _byte_flags(chars: str) -> bytes:
    return bytes(chr(code) in chars for code in range(256))


_IS_LETTER = bytes(code > 127 or chr(code).isalpha() for code in range(256))
_IS_SUBSTITUTE = _byte_flags("".join(LEETSPEAK))
_IS_FINAL_SUBSTITUTE = _byte_flags("".join(LEETSPEAK).replace("!", ""))
_IS_SEPARATOR = _byte_flags(SEPARATORS.strip())

# Maps UTF-8 bytes to model symbols: a-z are 1 to 26, continuation bytes share the next five
# symbols, lead bytes are skipped, and everything else is a word boundary.
_SYMBOL_OF_BYTE = bytes(
    code - 96 if 97 <= code <= 122 else 27 + code % 5 if code > 127 else BOUNDARY
    for code in range(256)
)
_LEAD_BYTES = bytes(range(0xC0, 0x100))

# Maps all characters that may represent the same letter to one canonical character.
_LEETSPEAK_TRANSLATION = bytes.maketrans(
    "".join(LEETSPEAK).encode(),
    "".join(letters[0] for letters in LEETSPEAK.values()).encode(),
).translate(bytes.maketrans(b"lb", b"ig"))

# Eight-byte prefixes of the normalized cues with repeats collapsed, keyed by (collapsed length,
# minimum length of a matching word, whether a whole-word match is required).
_Outlines = dict[tuple[int, int, bool], list[int]]


def count_character_ngrams(texts: pa.Array) -> np.ndarray:
    """Count n-grams of ``ORDER`` symbols. Contexts never extend into the previous word."""
    data, _ = concat_utf8(pc.utf8_lower(texts))
    symbols = np.frombuffer(
        bytes(ORDER - 1) + data.translate(_SYMBOL_OF_BYTE, _LEAD_BYTES), "u1"
    )
    ngrams = symbols[ORDER - 1 :].astype(np.int32)
    in_word = True
    for lag in range(1, ORDER):
        lagged = symbols[ORDER - 1 - lag : -lag] * in_word
        ngrams += lagged * np.int32(SYMBOLS**lag)
        in_word = lagged != BOUNDARY
    counts = np.bincount(ngrams, minlength=SYMBOLS**ORDER)
    counts[0] = 0
    return counts


def count_corpus_character_ngrams(docs: DataFrame) -> np.ndarray:
    """Count the character n-grams of all texts into a fixed-size array."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SYMBOLS**ORDER, np.int64)
        for block in iter_text_blocks(batches, size=2 << 20):
            counts += count_character_ngrams(block["text"])
        observed = np.flatnonzero(counts)
        yield pa.record_batch({"gram": observed, "n": counts[observed]})

    partial = docs.select(named(text="string(text)")).mapInArrow(
        count_partition, "gram long, n long"
    )
    totals = partial.groupBy("gram").agg(*named(n="sum(n)")).toArrow()
    counts = np.zeros(SYMBOLS**ORDER)
    counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()
    return counts


def fit_character_model(counts: np.ndarray) -> np.ndarray:
    """Return the surprisal, in nats, of each symbol given each context (Witten-Bell smoothing)."""
    probs = np.full((1, SYMBOLS), 1 / SYMBOLS)
    for order in range(ORDER):
        observed = counts.reshape(-1, SYMBOLS**order, SYMBOLS).sum(axis=0)
        n_types = np.maximum((observed > 0).sum(axis=1, keepdims=True), 1)
        backoff = np.tile(probs, (len(observed) // len(probs), 1))
        probs = (observed + n_types * backoff) / (
            observed.sum(axis=1, keepdims=True) + n_types
        )
    return -np.log(probs).astype(np.float32).ravel()


class Decoder:
    """Deobfuscates texts with a model from ``fit_character_model``, caching decoded spans.

    ``cues`` are the whole words (marked by a trailing space) and stems to match across tokens.
    """

    def __init__(self, surprisal: np.ndarray, cues: Sequence[bytes] = ()) -> None:
        self._surprise = memoryview(surprisal)
        self._outlines = _outlines(cues)
        self._known: dict[bytes, bytes] = {}

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the texts lowercased and deobfuscated. Nulls become empty strings."""
        texts = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
        words = TokenizedTexts(texts, TOKEN_TABLE)
        starts, ends = _find_candidate_spans(
            words, np.asarray(self._surprise), self._outlines
        )
        rows = np.searchsorted(words.text_bounds, starts, "right") - 1
        row_offsets = words.text_bounds[rows]
        spans = zip(
            rows.tolist(),
            (starts - row_offsets).tolist(),
            (ends - row_offsets).tolist(),
        )
        restored = texts.cast(pa.binary()).to_pylist()
        for row, row_spans in groupby(spans, lambda span: span[0]):
            text, parts, cursor = restored[row], [], 0
            for _, start, end in row_spans:
                parts += text[cursor:start], self._decode_once(text[start:end])
                cursor = end
            restored[row] = b"".join([*parts, text[cursor:]])
        return pa.array(restored, pa.binary()).cast(pa.string())

    def decode(self, span: str) -> str:
        """Return the lowest-cost decoding of a span of lowercase text.

        A state is the model context and whether the current word has incurred ``DISGUISE_COST``.
        """
        surprisal = self._surprise
        paths: dict[tuple[int, bool], tuple[float, tuple | None]] = {
            (0, False): (0.0, None)
        }
        for arcs in _build_lattice(span):
            beam_cutoff = min(cost for cost, _ in paths.values()) + _BEAM
            prev_paths, paths = paths, {}
            for (prev_context, edited), (prev_cost, backpointer) in prev_paths.items():
                for text, symbols, arc_cost, is_edit in (
                    arcs if prev_cost <= beam_cutoff else ()
                ):
                    context = prev_context
                    cost = (
                        prev_cost
                        + arc_cost
                        + (DISGUISE_COST if is_edit and not edited else 0)
                    )
                    for symbol in symbols:
                        if ngram := context * SYMBOLS + symbol:
                            cost += surprisal[ngram]
                        context = ngram % _NUM_CONTEXTS if symbol else 0
                    state = (context, context > 0 and (edited or is_edit))
                    if state not in paths or cost < paths[state][0]:
                        paths[state] = (cost, (text, backpointer))
        parts, backpointer = [], paths[0, False][1]
        while backpointer:
            text, backpointer = backpointer
            parts.append(text)
        return "".join(reversed(parts))

    def _decode_once(self, span: bytes) -> bytes:
        if (restored := self._known.get(span)) is None:
            restored = self.decode(span.decode()).encode()
            if len(self._known) >= _MAX_CACHE_SIZE:
                self._known.clear()
            if len(span) <= _MAX_CACHED_BYTES:
                self._known[span] = restored
        return restored


def _build_lattice(span: str) -> Iterator[list[tuple[str, bytes, float, bool]]]:
    """Yield each character's (text, symbols, cost, is_edit) arcs, then a final boundary arc."""
    padded = f"  {span} "
    for prev_prev_char, prev_char, char, next_char in zip(
        padded, padded[1:], span, padded[3:]
    ):
        repeat_cost = FURTHER_REPEAT_COST if char == prev_prev_char else REPEAT_COST
        if char.isalpha():
            candidates = (
                [(char, 0.0), ("", repeat_cost)] if char == prev_char else [(char, 0.0)]
            )
        else:
            adjacent_letters = prev_char.isalpha() + next_char.isalpha()
            candidates = [(char, _literal_cost(char, adjacent_letters, next_char))]
            letters = (
                VOWELS
                if char == "*" and adjacent_letters == 2
                else LEETSPEAK.get(char, "")
            )
            candidates += [(letter, SUBSTITUTION_COST) for letter in letters]
            if char in SEPARATORS:
                candidates.append(("", SEPARATOR_COST))
            elif char == prev_char and char in LEETSPEAK:
                candidates.append(("", repeat_cost))
        yield [
            (
                text,
                text.encode().translate(_SYMBOL_OF_BYTE, _LEAD_BYTES),
                cost,
                text != char,
            )
            for text, cost in candidates
        ]
    yield [("", bytes([BOUNDARY]), 0.0, False)]


def _literal_cost(char: str, adjacent_letters: int, next_char: str) -> float:
    if char.isspace() or char == "!" and not next_char.isalpha():
        return 0.0
    costs = (
        DIGIT_COST * char.isdigit(),
        OUTER_SIGN_COST * (char in LEETSPEAK),
        INNER_SIGN_COST,
    )
    return costs[adjacent_letters]


def _find_candidate_spans(
    words: TokenizedTexts, surprisal: np.ndarray, cue_index: _Outlines
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte ranges that may be obfuscated, in order.

    A token is a candidate if it has a leetspeak character next to a letter, a separator between
    letters, or a tripled or improbably doubled letter. Runs of three or more spaced characters and
    cues split across tokens are also candidates.
    """
    codes = np.frombuffer(words.data, np.uint8)
    is_letter, is_leet, is_final_leet, is_separator = (
        np.frombuffer(words.data.translate(flags), bool)
        for flags in (_IS_LETTER, _IS_SUBSTITUTE, _IS_FINAL_SUBSTITUTE, _IS_SEPARATOR)
    )
    is_repeat = codes[:-1] == codes[1:]
    is_lag2_repeat = codes[:-2] == codes[2:]
    is_two_byte_repeat = (
        is_lag2_repeat[:-1] & is_lag2_repeat[1:] & (codes[:-3] >= _LEAD_BYTES[0])
    )
    obfuscation_masks = (
        is_leet[:-1] & is_letter[1:] | is_letter[:-1] & is_final_leet[1:],
        is_letter[:-2]
        & (is_separator[1:-1] & is_letter[2:] | is_repeat[:-1] & is_repeat[1:]),
        is_two_byte_repeat[:-2] & is_two_byte_repeat[2:],
    )
    is_candidate = np.zeros(len(words.starts), bool)
    doubled = np.flatnonzero(is_repeat & is_letter[1:]) + 1
    unlikely = doubled[
        surprisal[_ngrams_ending_at(codes, doubled)] > DISGUISE_COST + REPEAT_COST
    ]
    for positions in (*map(np.flatnonzero, obfuscation_masks), unlikely):
        is_candidate[np.searchsorted(words.starts, positions, "right") - 1] = True

    data = words.data
    for punctuation in map(str.encode, WIDE_PUNCTUATION):
        data = data.replace(punctuation, b'"' * len(punctuation))
    continues_span = _mark_spaced_characters(words, data) | _mark_cue_fragments(
        words, data, cue_index
    )
    span_ids = np.cumsum(~continues_span)

    selected = np.flatnonzero(is_candidate | (np.bincount(span_ids)[span_ids] > 1))
    is_first = mark_run_starts(span_ids[selected])
    return (
        words.starts[selected[is_first]],
        (words.starts + words.sizes)[selected[np.roll(is_first, -1)]],
    )


def _mark_spaced_characters(words: TokenizedTexts, data: bytes) -> np.ndarray:
    """Mark all but the first token of each run of three or more single characters.

    Punctuation, such as quotes, may precede the first character and follow the last.
    """
    codes = np.frombuffer(data, np.uint8)
    is_letter, is_leet, is_final_leet = (
        np.frombuffer(data.translate(flags), bool)
        for flags in (_IS_LETTER, _IS_SUBSTITUTE, _IS_FINAL_SUBSTITUTE)
    )

    def is_isolated(pos: np.ndarray, adjacent: np.ndarray) -> np.ndarray:
        return ~is_letter[adjacent] & (
            is_letter[pos] | is_final_leet[pos] & ~is_final_leet[adjacent]
        )

    first_pos = words.starts
    last_pos = words.starts + words.sizes - 1
    second_pos = first_pos + 1 + (codes[first_pos] >= 0xC0) + (codes[first_pos] >= 0xE0)
    for _ in range(2):
        last_pos -= codes[last_pos] >> 6 == 2
    lone_leet = (first_pos == last_pos) & is_leet[first_pos]
    can_start = lone_leet | is_isolated(last_pos, last_pos - 1)
    can_end = lone_leet | is_isolated(first_pos, second_pos)
    continues_span = np.roll(can_start, 1) & can_end & ~mark_run_starts(words.rows())
    span_ids = np.cumsum(~continues_span)
    return continues_span & (np.bincount(span_ids)[span_ids] >= 3)


def _outlines(cues: Sequence[bytes]) -> _Outlines:
    cue_index = defaultdict(list)
    for cue in cues:
        whole_word = cue.endswith(b" ")
        normalized = bytes(
            code for code, _ in groupby(cue.translate(_LEETSPEAK_TRANSLATION, b" "))
        )
        prefix = int.from_bytes(normalized[:8], "little")
        cue_index[
            len(normalized), len(cue) + (-1 if whole_word else 1), whole_word
        ].append(prefix)
    return cue_index


def _mark_cue_fragments(
    words: TokenizedTexts, data: bytes, cue_index: _Outlines
) -> np.ndarray:
    """Mark all but the first token of each run of adjacent tokens that may spell a cue.

    Matching normalizes separators, leetspeak and repeats; the decoder makes the final decision.
    """
    is_letter = np.frombuffer(data.translate(_IS_LETTER), bool)
    positions = np.flatnonzero(
        ~np.frombuffer(data.translate(_byte_flags(SEPARATORS)), bool)
    )
    normalized = data.translate(_LEETSPEAK_TRANSLATION, SEPARATORS.encode())
    in_word = np.frombuffer(normalized.translate(_IS_LETTER), bool)
    starts, ends = (
        np.flatnonzero(in_word & ~np.roll(is_letter, shift)[positions])
        for shift in (1, -1)
    )

    codes = np.frombuffer(normalized, np.uint8)
    is_run_start = mark_run_starts(codes)
    run_bounds = np.flatnonzero(np.append(is_run_start, True))
    run_ids = np.searchsorted(run_bounds, starts, "right") - 1
    prefixes = sliding_uint64_view(codes[is_run_start].tobytes())[run_ids]

    rows = words.rows()
    continues_span = np.zeros(len(words.starts), bool)
    for (size, min_length, whole_word), cue_prefixes in cue_index.items():
        hits = np.flatnonzero(
            np.isin(prefixes & BYTE_MASKS[min(size, 8)], np.array(cue_prefixes, "u8"))
        )
        last_run, next_run = run_bounds.take(
            run_ids[hits] + [[size - 1], [size]], mode="clip"
        )
        min_ends = np.maximum(last_run, starts[hits] + min_length - 1)
        hit_ends = ends.take(np.searchsorted(ends, min_ends), mode="clip")
        first, last = (
            np.searchsorted(words.starts, positions[[starts[hits], hit_ends]], "right")
            - 1
        )
        is_match = (hit_ends >= min_ends) & (rows[first] == rows[last])
        if whole_word:
            is_match &= hit_ends < next_run
        continues_span[concat_ranges(first[is_match] + 1, (last - first)[is_match])] = (
            True
        )
    return continues_span


def _ngrams_ending_at(codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the id of the n-gram ending at each byte position, truncated at the word boundary."""
    symbol_table = np.array(list(_SYMBOL_OF_BYTE))
    ngrams = np.zeros_like(positions)
    in_word = True
    for lag in range(ORDER):
        symbols = symbol_table[codes.take(positions - lag, mode="wrap")] * in_word
        ngrams += symbols * SYMBOLS**lag
        in_word = symbols != BOUNDARY
    return ngrams
