"""Byte-level BPE encoding and decoding of whole texts using a tokenization automaton."""

import json
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import Column
from pyspark.sql import functions as F

from editpulse.llm.batches import (
    get_list_lengths,
    build_list_array,
    iter_string_batches,
    decode_strings,
)
from editpulse.llm.merge_automaton import MergeAutomaton

# Maximum number of words in each task's LRU cache of token ids.
WORD_CACHE_SIZE = 2**17

# Byte-level vocabularies map visible Latin-1 bytes to themselves, and the rest to U+0100 onward.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_TO_LATIN = dict(enumerate(_NON_PRINTABLE_BYTES, start=256))

# On Latin-script words these normalizers only change the case, matching Python's str.lower().
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_NON_LATIN_PATTERN = regex.compile(r"[^\x00-ɏ‐-‧]")


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_TO_LATIN).encode("latin-1")


def _check_supported(settings: dict) -> None:
    model = settings["model"]
    unsupported_options = [
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in settings["added_tokens"]:
        unsupported_options += [
            token[key] for key in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    is_byte_level = model["type"] == "BPE" and "ByteLevel" in json.dumps(
        settings["pre_tokenizer"]
    )
    decoder_type = (settings["decoder"] or {}).get("type")
    if (
        not is_byte_level
        or decoder_type not in (None, "ByteLevel")
        or any(unsupported_options)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")


class BpeTokenizer:
    """A BPE tokenizer compiled once from ``tokenizer.json`` and serialized with its tasks.

    Output matches the ``tokenizers`` library without added special tokens, truncation or padding.
    The library is only used for normalization and pre-tokenization; the automaton does the rest.
    """

    def __init__(self, path: str | Path):
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(settings)
        model = settings["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._special = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }

        token_specs = {}
        for token, token_id in vocab.items():
            stem = token.removesuffix(suffix)
            if token not in self._special:
                token_specs[token_id] = (
                    _token_to_bytes(stem),
                    stem == token,
                    token.endswith(suffix),
                )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._automaton = MergeAutomaton(token_specs, merges)

        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special).items()
        }
        id_to_bytes = {
            token_id: token.encode() for token_id, token in id_to_token.items()
        }
        if settings["decoder"]:
            id_to_bytes |= {
                token_id: token_bytes
                for token_id, (token_bytes, _, _) in token_specs.items()
            }
        self._labels = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)]
        )
        self._settings = settings | {"model": model | {"vocab": {}, "merges": []}}

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, treating null as empty and recognizing special tokens."""

        @F.arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self._encoded(batches)

        return bpe_encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens. Null and unknown ids are skipped.

        If the tokenizer has no decoder, the raw token strings are joined with spaces.
        """

        @F.arrow_udf("string")
        def bpe_decode(batch: pa.Array) -> pa.Array:
            return self._decoded(batch.fill_null([]))

        return bpe_decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one pass, returning a struct of ``ids`` and ``decoded``."""

        @F.arrow_udf("ids array<int>, decoded string")
        def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in self._encoded(batches):
                yield pa.StructArray.from_arrays(
                    [ids, self._decoded(ids)], ["ids", "decoded"]
                )

        return bpe_round_trip(text)

    def _word_splitter(self) -> Callable[[str], list[str]]:
        tokenizer = tokenizers.Tokenizer.from_str(json.dumps(self._settings))
        normalizer = tokenizer.normalizer
        pre_tokenizer = tokenizer.pre_tokenizer
        config = (self._settings["normalizer"] or {}) | self._settings["pre_tokenizer"]
        pipeline = (config.get("normalizers"), config.get("pretokenizers"))
        pattern = regex.compile(_WORD_PATTERN)

        def split_with_library(text: str) -> list[str]:
            normalized = normalizer.normalize_str(text) if normalizer else text
            return [
                _token_to_bytes(word).decode()
                for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
            ]

        def split_with_regex(text: str) -> list[str]:
            if not _NON_LATIN_PATTERN.search(text):
                return pattern.findall(text.lower())
            if " " not in text:
                return split_with_library(text)
            return [
                word
                for segment in text.split(" ")
                for word in split_with_regex(segment)
            ]

        return (
            split_with_regex
            if pipeline == (_LOWERCASE_NORMALIZERS, _WORD_PRE_TOKENIZERS)
            else split_with_library
        )

    def _encoded(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        split_words = self._word_splitter()
        encode_bytes = self._automaton.encode
        longest_first = sorted(self._special, key=len, reverse=True)
        special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        @lru_cache(WORD_CACHE_SIZE)
        def encode_word(word: str) -> bytes:
            return array("i", encode_bytes(word.encode())).tobytes()

        def encode_text(text: str) -> bytes:
            packed_ids = []
            for segment in special_pattern.split(text):
                if segment in self._special:
                    packed_ids.append(array("i", [self._special[segment]]))
                else:
                    packed_ids += map(encode_word, split_words(segment))
            return b"".join(packed_ids)

        for texts in iter_string_batches(batches):
            encoded = [np.frombuffer(encode_text(text), np.int32) for text in texts]
            yield build_list_array(
                np.concatenate(encoded), np.fromiter(map(len, encoded), np.int64)
            )

    def _decoded(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = pc.list_flatten(ids)
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._labels))
        )
        tokens = self._labels.take(pc.if_else(in_range, flat_ids, None))
        lengths = get_list_lengths(ids)
        if tokens.null_count:
            row_indices = (
                pc.list_parent_indices(ids).filter(tokens.is_valid()).to_numpy()
            )
            tokens = tokens.drop_null()
            lengths = np.bincount(row_indices, minlength=len(ids))
        separator = b"" if self._settings["decoder"] else b" "
        return pa.array(
            decode_strings(
                pc.binary_join(build_list_array(tokens, lengths), separator)
            ),
            pa.string(),
        )
