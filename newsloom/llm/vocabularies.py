"""Load public tokenizer vocabularies and encode text with their native libraries."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from newsloom.llm.arrays import flatten
from newsloom.llm.words import CACHE_BYTES, WordCache, find_token_boundaries

# Byte-level BPE pre-tokenization pattern: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_FILE_BYTES = 64 * 2**20
# tiktoken's built-in splitter overflows its stack on a million consecutive whitespace characters.
_MAX_TIKTOKEN_TEXT_LENGTH = 100_000
_REPLACEMENT_CHARACTER = "�"
# Covers every type of boundary at which text is split.
_PROBE_TEXT = "It's one, two.  Three,4 e.g. 5.\nSix \n\n é  (seven)...\n"

Encode = Callable[[list[str]], Iterable[list[int]]]


def read_vocabulary(file: str) -> bytes:
    """Read a vocabulary file after checking that it is small enough to broadcast.

    A bare file name is resolved against the directory in the TOKENIZER_DIR environment variable.
    """
    path = (
        Path(file) if os.path.dirname(file) else Path(os.environ["TOKENIZER_DIR"], file)
    )
    if path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} is larger than the {MAX_FILE_BYTES} bytes that a vocabulary may have."
        )
    return path.read_bytes()


def parse_ranks(contents: bytes) -> dict[bytes, int]:
    """Parse a .tiktoken file into a token-to-rank mapping."""
    lines = (line.split() for line in contents.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def parse_tokenizer(contents: bytes) -> tokenizers.Tokenizer:
    """Load a .json tokenizer without truncation or padding. Parallelism defaults to off, as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(contents)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def make_regex_splitter(
    pattern: str,
) -> Callable[[str], list[tuple[str, tuple[int, int]]]]:
    """Build a function that returns ``pattern`` matches and their spans, using the tokenizers library's Unicode tables."""
    return tokenizers.pre_tokenizers.Split(
        tokenizers.Regex(pattern), "removed", invert=True
    ).pre_tokenize_str


def _load_json_tokenizer(contents: bytes) -> tuple[Encode, Encode, str, list[str]]:
    tokenizer = parse_tokenizer(contents)

    def encode(texts: list[str]) -> Iterator[list[int]]:
        for batch in batched(texts, 1024):
            yield from (
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    list(batch), add_special_tokens=False
                )
            )

    all_ids = [[token_id] for token_id in range(tokenizer.get_vocab_size())]
    return (
        encode,
        encode,
        "",
        tokenizer.decode_batch(all_ids, skip_special_tokens=False),
    )


def _load_tiktoken(contents: bytes) -> tuple[Encode, Encode, str, list[str]]:
    ranks = parse_ranks(contents)
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    get_piece_encoding = cache(
        lambda: tiktoken.Encoding(
            "piece", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}
        )
    )
    split = make_regex_splitter(SPLIT_PATTERN)

    def encode(texts: list[str]) -> Iterator[list[int]]:
        for text in texts:
            if len(text) <= _MAX_TIKTOKEN_TEXT_LENGTH:
                yield encoding.encode_ordinary(text)
            else:
                yield [
                    token_id
                    for piece, _ in split(text)
                    for token_id in get_piece_encoding().encode_ordinary(piece)
                ]

    decoded_tokens = {
        rank: token.decode(errors="replace") for token, rank in ranks.items()
    }
    return (
        encode,
        encode,
        "",
        [decoded_tokens.get(rank, "") for rank in range(encoding.n_vocab)],
    )


def _load_sentencepiece(contents: bytes) -> tuple[Encode, Encode, str, list[str]]:
    model = sentencepiece.SentencePieceProcessor(model_proto=contents, num_threads=1)
    n_placeholder_tokens = len(model.encode("a"))

    def encode_parts(parts: list[str]) -> list[list[int]]:
        """Encode text parts. SentencePiece prepends a space, so parts without one get a placeholder prefix."""
        space_flags = [len(part) > 1 and part[0] == " " for part in parts]
        encoded = model.encode(
            [
                part[1:] if has_space else "a" + part
                for part, has_space in zip(parts, space_flags)
            ]
        )
        return [
            ids if has_space else ids[n_placeholder_tokens:]
            for ids, has_space in zip(encoded, space_flags)
        ]

    decoded_tokens = [
        (
            _decode_byte_piece(piece)
            if model.is_byte(token_id)
            else piece.replace("▁", " ")
        )
        for token_id, piece in enumerate(
            model.id_to_piece(list(range(model.get_piece_size())))
        )
    ]
    decoded_tokens[model.unk_id()] = _REPLACEMENT_CHARACTER
    return model.encode, encode_parts, " ", decoded_tokens


def _decode_byte_piece(piece: str) -> str:
    return bytes([int(piece.strip("<>"), 16)]).decode(errors="replace")


# Each loader returns (full-text encoder, part encoder, prefix for the first part, decoded tokens by id).
_TOKENIZER_LOADERS = {
    ".json": _load_json_tokenizer,
    ".tiktoken": _load_tiktoken,
    ".model": _load_sentencepiece,
}


class CachedTokenEncoder:
    """Encodes text to the same token ids as the vocabulary's native library, without BOS or EOS tokens.

    Each distinct word is encoded once. Falls back to full-text encoding if any token spans a word
    boundary or if word-by-word encoding gives a different result on a probe text.
    """

    def __init__(self, file: str, contents: bytes, cache_bytes: int = CACHE_BYTES):
        encode_texts, encode_parts, self._lead, decoded_tokens = _TOKENIZER_LOADERS[
            Path(file).suffix
        ](contents)
        self.is_byte_fallback = np.array(
            [_REPLACEMENT_CHARACTER in token for token in decoded_tokens]
        )
        typecode = "H" if len(decoded_tokens) <= 2**16 else "i"
        self._cache = WordCache(
            _make_packed_encoder(encode_parts, typecode), typecode, capacity=cache_bytes
        )
        data, offsets = flatten(pa.array(decoded_tokens))
        spans_words = not np.isin(find_token_boundaries(data, offsets), offsets).all()
        self.by_word = not spans_words and [
            self.encode(pa.array([_PROBE_TEXT]))[0].tolist()
        ] == [*encode_texts([_PROBE_TEXT])]
        if not self.by_word:
            self._cache = WordCache(
                _make_packed_encoder(encode_texts, typecode),
                typecode,
                False,
                cache_bytes,
            )
            self._lead = ""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets."""
        if self._lead:
            texts = pc.if_else(
                pc.equal(texts, ""),
                texts,
                pc.binary_replace_slice(texts, 0, 0, self._lead),
            )
        return self._cache.apply(texts)


def _make_packed_encoder(
    encode: Encode, typecode: str
) -> Callable[[list[str]], list[bytes]]:
    return lambda texts: [array(typecode, ids).tobytes() for ids in encode(texts)]
