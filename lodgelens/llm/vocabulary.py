"""Load byte-level BPE vocabularies from public tokenizer files and compute the lookahead their merges require."""

import base64
import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(0x100) if byte not in _PRINTABLE]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + i): byte for i, byte in enumerate(_UNPRINTABLE)
}

# The two pre-tokenization patterns used by public tokenizers: one keeps whitespace, the other drops it.
KEEP_WHITESPACE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
DROP_WHITESPACE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary. ``ranks`` maps token ID pairs to merge ranks, and ``products`` maps ranks to merged IDs.

    A byte's initial ID is ``inner_ids[byte]``, or ``last_ids[byte]`` at the end of a pre-token. ``folds`` indicates
    whether text is NFC-normalized and lowercased first. ``memo`` is a per-process cache populated by the encoders.
    """

    spellings: list[str]
    specials: dict[str, int]
    ranks: dict[tuple[int, int], int]
    products: list[int]
    inner_ids: list[int]
    last_ids: list[int]
    word_end: str
    lookahead: int
    pieces: str
    folds: bool
    decodes_to_spellings: bool
    memo: dict[str, bytes] = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        with open(path, encoding="utf-8") as file:
            return cls.of(json.load(file))

    @classmethod
    def of(cls, tokenizer: dict) -> "Vocabulary":
        """Parse a tokenizer config. Raise ``ValueError`` if it has steps the streaming encoder does not support."""
        model = tokenizer["model"]
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError("only plain byte-pair models are supported")
        token_to_id = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        special_tokens = {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }
        merges = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        ]
        id_to_token = {
            token_id: token
            for token, token_id in (token_to_id | special_tokens).items()
        }
        alphabet = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        split_pattern, normalize = _parse_preprocessing(tokenizer)
        return cls(
            spellings=[id_to_token[token_id] for token_id in range(len(id_to_token))],
            specials=special_tokens,
            ranks={
                (token_to_id[left], token_to_id[right]): rank
                for rank, (left, right) in enumerate(merges)
            },
            products=[token_to_id[left + right] for left, right in merges],
            inner_ids=[token_to_id[char] for char in alphabet],
            last_ids=[token_to_id[char + word_suffix] for char in alphabet],
            word_end=word_suffix,
            lookahead=sufficient_lookahead(merges),
            pieces=split_pattern,
            folds=normalize,
            decodes_to_spellings=tokenizer["decoder"] is None,
        )

    def token_bytes(self) -> list[bytes]:
        """Return the decoded bytes for each token ID. The end-of-word suffix decodes to a space."""

        def decode_token(token: str) -> bytes:
            stem = token.removesuffix(self.word_end)
            return bytes(_CHAR_TO_BYTE[char] for char in stem) + b" " * (stem != token)

        return [
            token.encode() if token in self.specials else decode_token(token)
            for token in self.spellings
        ]


def sufficient_lookahead(merges: Sequence[tuple[str, str]]) -> int:
    """Return an upper bound on the trailing bytes whose tokenization can change when more text is appended.

    Changes propagate leftward from the end: if a ``right`` token may still change, so may the merge of the
    ``left`` token before it. Merges apply in rank order and each propagates a change at most once, so a single
    pass finds the longest dependency chain (cf. Berglund and van der Merwe 2023).
    """
    lookahead: Counter[str] = Counter()
    used_tokens: set[str] = set()
    for left, right in merges:
        if left + right in used_tokens:
            raise ValueError(
                f"{left + right!r} is used by a merge before the one that makes it"
            )
        used_tokens.update((left, right))
        lookahead[left] = max(lookahead[left], lookahead[right] + len(left))
        lookahead[left + right] = max(lookahead[left + right], lookahead[left])
    return max(lookahead.values(), default=0)


def _parse_preprocessing(tokenizer: dict) -> tuple[str, bool]:
    """Return the pre-tokenization pattern and whether text is normalized and lowercased before splitting."""
    normalizer = tokenizer["normalizer"] or {}
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    if (
        not normalizer
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer.get("add_prefix_space")
    ):
        return KEEP_WHITESPACE_PATTERN, False
    steps = [
        (step["type"], step.get("pattern"))
        for step in pre_tokenizer.get("pretokenizers", ())
    ]
    drop_whitespace_steps = [
        ("Split", {"Regex": DROP_WHITESPACE_PATTERN}),
        ("ByteLevel", None),
    ]
    if (
        normalizer.get("normalizers") == _LOWERCASE_NORMALIZERS
        and steps == drop_whitespace_steps
    ):
        return DROP_WHITESPACE_PATTERN, True
    raise ValueError("this way of normalising and cutting text is not supported")


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``tiktoken`` rank file, where each line holds a Base64-encoded token and its ID."""
    with open(path, "rb") as file:
        return {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }
