"""Streaming encoder and decoder that convert between text and token ids in bounded memory."""

import codecs
import re
import unicodedata
from array import array
from itertools import pairwise

import numpy as np
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

from lodgelens.llm.vocabulary import Vocabulary

_MEMO_PIECES, _MEMO_CHARS = 500_000, 32

# A pre-token is complete after two characters of lookahead, and a partial match can resume from its last three.
_PIECE_LOOKAHEAD, _RESUMING_CHARS = 2, 3

# Python and the tokenizers library use different Unicode versions. They agree on Latin, Greek, Cyrillic and
# common punctuation; text with any other character is normalised and pre-tokenized by the slower library path.
_VERSION_DEPENDENT = re.compile("[^\x00-\u052f\u2000-\u206f]")

# Matches the last character that cannot combine with the preceding one, or else the start of the text.
_LAST_STARTER = regex.compile(r"(?r)[^\p{M}\u1160-\u11ff]|\A")


class StreamEncoder:
    """Incremental BPE encoder that accepts chunks of any size and emits each id once no later input can change it.

    Each of its four stages buffers a bounded suffix: a possible special token prefix, a character that combining
    marks may follow, the end of an incomplete pre-token, and the bytes within the vocabulary's lookahead.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        sorted_specials = sorted(vocabulary.specials, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, sorted_specials)) or "(?!)")
        self._special_chars = max(map(len, sorted_specials), default=1)
        self._piece = regex.compile(vocabulary.pieces)
        self._cutter = pre_tokenizers.Split(
            Regex(vocabulary.pieces), "removed", invert=True
        )
        self._folder = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._unmatched = self._unfolded = self._uncut = ""
        self._window = b""

    @property
    def held(self) -> int:
        """Number of buffered characters and bytes that have not yet been emitted."""
        return (
            len(self._unmatched)
            + len(self._unfolded)
            + len(self._uncut)
            + len(self._window)
        )

    def feed(self, chunk: str, final: bool) -> bytes:
        """Encode a chunk and return the newly stable ids as packed 32-bit integers. A final chunk resets the state."""
        text = self._unmatched + chunk
        ids = []
        consumed = 0
        stable_end = len(text) if final else len(text) - self._special_chars + 1
        for match in self._special.finditer(text):
            if match.start() < stable_end:
                ids.append(self._ordinary(text[consumed : match.start()], True))
                ids.append(_pack_ids([self._vocabulary.specials[match[0]]]))
                consumed = match.end()
        stable_end = max(consumed, stable_end)
        self._unmatched = text[stable_end:]
        return b"".join([*ids, self._ordinary(text[consumed:stable_end], final)])

    def _ordinary(self, text: str, final: bool) -> bytes:
        pretokens, stable_prefix = self._cut(
            self._fold(text, final) if self._vocabulary.folds else text, final
        )
        resumed_ids = (
            self._advance(pretokens.pop(0), True) if self._window and pretokens else b""
        )
        get_cached = self._vocabulary.memo.get
        complete_ids = [
            get_cached(pretoken) or self._learn(pretoken) for pretoken in pretokens
        ]
        return b"".join(
            [resumed_ids, *complete_ids, self._advance(stable_prefix, False)]
        )

    def _fold(self, text: str, final: bool) -> str:
        text = self._unfolded + text
        stable_end = len(text) if final else _LAST_STARTER.search(text).start()
        text, self._unfolded = text[:stable_end], text[stable_end:]
        if _VERSION_DEPENDENT.search(text):
            return self._folder.normalize_str(text)
        # The tokenizers library lowercases character by character, so a sigma never takes its word-final form.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _cut(self, text: str, final: bool) -> tuple[list[str], str]:
        """Pre-tokenize the text, returning the complete pre-tokens and the stable prefix of an incomplete one."""
        text, self._uncut = self._uncut + text, ""
        if final and not _VERSION_DEPENDENT.search(text):
            return self._piece.findall(text), ""
        splits = self._cutter.pre_tokenize_str(text)
        complete = [
            pretoken
            for pretoken, (_, end) in splits
            if final or end + _PIECE_LOOKAHEAD <= len(text)
        ]
        if len(complete) == len(splits):
            return complete, ""
        start, end = splits[len(complete)][1]
        stable_end = max(start, end - _RESUMING_CHARS)
        self._uncut = text[stable_end:]
        return complete, text[start:stable_end]

    def _learn(self, pretoken: str) -> bytes:
        """Encode and cache a pre-token. Each starts with an empty window, so its ids do not depend on context."""
        ids = self._advance(pretoken, True)
        cache = self._vocabulary.memo
        if len(cache) >= _MEMO_PIECES:
            cache.clear()
        if len(pretoken) <= _MEMO_CHARS:
            cache[pretoken] = ids
        return ids

    def _advance(self, fragment: str, ends_pretoken: bool) -> bytes:
        """Slide the window over a pre-token fragment, emitting tokens followed by at least ``lookahead`` bytes."""
        vocabulary = self._vocabulary
        data = fragment.encode()
        ids = []
        step = 2 * vocabulary.lookahead + 1
        for start in range(0, len(data), step):
            if len(self._window) >= step:
                for token in self._merged(vocabulary.inner_ids):
                    length = len(vocabulary.spellings[token])
                    if len(self._window) - length < vocabulary.lookahead:
                        break
                    ids.append(token)
                    self._window = self._window[length:]
            self._window += data[start : start + step]
        if ends_pretoken:
            ids += self._merged(vocabulary.last_ids)
            self._window = b""
        return _pack_ids(ids)

    def _merged(self, last_ids: list[int]) -> list[int]:
        """Tokenize the window by applying BPE merges, lowest rank first. Ties resolve to the leftmost pair."""
        get_rank = self._vocabulary.ranks.get
        merged_ids = self._vocabulary.products
        inner_ids = self._vocabulary.inner_ids
        no_merge_rank = len(merged_ids)
        tokens = [inner_ids[byte] for byte in self._window]
        tokens[-1] = last_ids[self._window[-1]]
        ranks = [get_rank(pair, no_merge_rank) for pair in pairwise(tokens)]
        while ranks and (min_rank := min(ranks)) < no_merge_rank:
            pos = ranks.index(min_rank)
            del ranks[pos], tokens[pos]
            tokens[pos] = merged_id = merged_ids[min_rank]
            if pos > 0:
                ranks[pos - 1] = get_rank((tokens[pos - 1], merged_id), no_merge_rank)
            if pos < len(ranks):
                ranks[pos] = get_rank((merged_id, tokens[pos + 1]), no_merge_rank)
        return tokens


class StreamDecoder:
    """Incremental decoder from token ids to text. Buffers partial UTF-8 sequences until a later token completes them.

    Invalid byte sequences are replaced with U+FFFD.
    """

    def __init__(self, token_bytes: list[bytes], separator: bytes = b"") -> None:
        self._token_bytes = token_bytes
        self._separator = separator
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")
        self._started = False

    def feed(self, ids: np.ndarray, final: bool) -> str:
        """Decode a chunk of ids and return the complete characters. A final chunk resets the state."""
        valid_ids = (
            ids[(ids >= 0) & (ids < len(self._token_bytes))].astype(np.int64).tolist()
        )
        data = self._separator.join(
            [self._token_bytes[token_id] for token_id in valid_ids]
        )
        if self._started and valid_ids:
            data = self._separator + data
        self._started = not final and (self._started or bool(valid_ids))
        return self._characters.decode(data, final)


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()
