"""Dense toxicity features: lexicon densities, second-person proximity, capitalisation, punctuation and obfuscation."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from lodgelens.llm.words import Words, distinct, text_bytes, in_ascii_range

# Common English abusive terms. Additional terms, in any language, are learned from the corpus labels.
SEED_LEXICONS = {
    "insults": """clown coward creep cretin degenerate disgusting dumb filth fool freak garbage idiot idiots imbecile
        jerk liar loser losers moron morons pathetic pig scum scumbag stupid trash ugly useless vermin worthless""",
    "profanity": "arse asshole bastard bitch bullshit crap damn dick fuck fucker fucking piss prick shit slut whore",
    "threats": "choke destroy hang hurt kill murder punch shoot stab strangle",
}
# Second-person terms in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine tu toi vous votre t\u00fa usted ustedes eres"

LEARNED_LEXICONS = ("sure_words", "likely_words", "sure_stems", "likely_stems")
_ABUSIVE = (*SEED_LEXICONS, *LEARNED_LEXICONS)
_SECOND_PERSON_BIT = 1 << len(_ABUSIVE)

FEATURES = (
    *(
        f"{lexicon}_{measure}"
        for lexicon in (*_ABUSIVE, "any")
        for measure in ("count", "density")
    ),
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "exclamation_rate",
    "punctuation_rate",
    "lookalike_rate",
    "stretched_letter_rate",
    "spaced_letter_rate",
    "words",
)

_STEM_BYTES = range(3, 9)
_PROXIMITY_WORDS = 5

# Non-ASCII spaces, quotes and dashes. All other non-ASCII characters are treated as letters.
_UNICODE_PUNCTUATION = r"[\x{a0}-\x{bf}\x{2000}-\x{206f}]"

# Maps leetspeak digits and symbols inside a word to the letters they replace.
_LEETSPEAK_TABLE = np.frombuffer(
    bytes.maketrans(b"013457@$!*", b"oieastasiu"), np.uint8
)


@dataclass(frozen=True)
class Lexicons:
    """Lookup table from word and stem (prefix) hashes to a bitmask of the lexicons that contain them."""

    terms: pd.Index
    bits: np.ndarray

    @classmethod
    def of(cls, learned_lexicons: Mapping[str, np.ndarray]) -> "Lexicons":
        seed_hashes = [
            Words.of(pa.array([words])).hashes()
            for words in (*SEED_LEXICONS.values(), SECOND_PERSON)
        ]
        lexicon_hashes = [
            *seed_hashes[:-1],
            *(learned_lexicons[name] for name in LEARNED_LEXICONS),
            seed_hashes[-1],
        ]
        terms = pd.Index(distinct(np.concatenate(lexicon_hashes)))
        bitmasks = sum(
            terms.isin(hashes) * (1 << i) for i, hashes in enumerate(lexicon_hashes)
        )
        return cls(terms, np.append(bitmasks, 0).astype(np.uint8))

    def bits_of(self, words: Words) -> np.ndarray:
        bitmasks = self.bits[self.terms.get_indexer(words.hashes())]
        for length in _STEM_BYTES:
            word_idx, stems = words.stem_hashes(length)
            bitmasks[word_idx] |= self.bits[self.terms.get_indexer(stems)]
        return bitmasks


def features(texts: pa.Array, lexicons: Lexicons) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text. Empty texts produce all zeros."""
    words, offsets, leet_positions = _normalise_words(texts)
    data = words.data
    bitmasks = lexicons.bits_of(words)
    is_letter = in_ascii_range(words.data, "a", "z")
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.diff(offsets)

    def count_words(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.bounds))

    def compute_byte_rate(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, offsets)) / n_bytes

    is_abusive = bitmasks & (_SECOND_PERSON_BIT - 1) > 0
    is_second_person = bitmasks & _SECOND_PERSON_BIT > 0
    counts = [
        *(count_words(bitmasks & (1 << i)) for i in range(len(_ABUSIVE))),
        count_words(is_abusive),
    ]
    precedes_single_letter = (
        (data[words.ends] == ord(" "))
        & is_letter[words.ends + 1]
        & (data[words.ends + 2] == ord(" "))
    )
    return np.column_stack(
        [
            *(measure for count in counts for measure in (count, count / n_words)),
            count_words(is_second_person) / n_words,
            _proximity_scores(
                words.bounds,
                np.flatnonzero(is_abusive),
                np.flatnonzero(is_second_person),
            ),
            pc.count_substring_regex(texts, r"\p{Lu}").to_numpy() / n_bytes,
            compute_byte_rate(np.flatnonzero((data == ord("!")) | (data == ord("?")))),
            compute_byte_rate(
                np.flatnonzero(
                    in_ascii_range(data, "!", "/") | in_ascii_range(data, ":", "@")
                )
            ),
            compute_byte_rate(leet_positions),
            compute_byte_rate(
                np.flatnonzero(
                    is_letter[2:] & (data[2:] == data[1:-1]) & (data[2:] == data[:-2])
                )
            ),
            count_words((words.ends - words.starts == 1) & precedes_single_letter)
            / n_words,
            words.counts,
        ]
    )


def extract_term_hashes(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the distinct word hashes and distinct stem (prefix) hashes for each text."""
    words = _normalise_words(texts)[0]
    hashes = words.hashes()
    stems = np.zeros((len(words.starts), len(_STEM_BYTES)), np.uint64)
    for i, length in enumerate(_STEM_BYTES):
        word_idx, stems[word_idx, i] = words.stem_hashes(length)
    spans = [slice(start, end) for start, end in pairwise(words.bounds.tolist())]
    return [
        (distinct(hashes[span]), distinct(stems[span][stems[span] != 0]))
        for span in spans
    ]


def _normalise_words(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Lowercase, decode leetspeak and tokenise. Return the words, text offsets and positions of decoded bytes."""
    data, offsets = text_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " ")
    )
    is_letter = in_ascii_range(data, "a", "z") | (data >= 0x80)
    decoded = _LEETSPEAK_TABLE[data]
    is_leet = decoded != data
    idx = np.flatnonzero(is_leet)
    after_letter, before_letter = (
        is_letter[idx + step] | is_leet[idx + step] & is_letter[idx + 2 * step]
        for step in (-1, 1)
    )
    leet_positions = idx[after_letter & before_letter]
    data = data.copy()
    data[leet_positions], is_letter[leet_positions] = decoded[leet_positions], True
    return Words.marked(data, offsets, is_letter), offsets, leet_positions


def _proximity_scores(
    bounds: np.ndarray, abusive_idx: np.ndarray, second_person_idx: np.ndarray
) -> np.ndarray:
    """Sum the inverse distances between second-person terms and nearby abusive words for each text."""
    scores = np.zeros(len(bounds) - 1)
    text_idx = np.searchsorted(bounds, second_person_idx, "right") - 1
    for distance in range(1, _PROXIMITY_WORDS + 1):
        for neighbours in (second_person_idx - distance, second_person_idx + distance):
            is_match = (
                np.isin(neighbours, abusive_idx)
                & (neighbours >= bounds[text_idx])
                & (neighbours < bounds[text_idx + 1])
            )
            np.add.at(scores, text_idx[is_match], 1 / distance)
    return scores
