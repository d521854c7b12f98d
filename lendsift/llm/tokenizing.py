"""Encode and decode text with a byte-level BPE tokenizer file from the ``tokenizers`` library.

Each task deduplicates the words in its texts and applies BPE merges using a trie (see ``merges``),
so no shuffle is needed. Only normalisation and pre-tokenization are delegated to ``tokenizers``,
because they depend on its Unicode tables. Token ids are packed into one binary value per text as
little-endian unsigned 32-bit integers, the format that training data loaders read.
"""

import json
import re
from collections.abc import Iterator
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendsift.llm.columns import text_or_empty
from lendsift.llm.merges import ID_BYTES, MergeTable, code_points, pack_id
from lendsift.llm.tasks import limit_arrow_batch_size

IDS = "ids"
DECODED = "decoded"

# A task clears its cache of encoded segments once it exceeds this size.
MAX_REMEMBERED_BYTES = 16 << 20

# Fast path: words made of these Latin letters are mapped letter by letter, without Unicode tables.
_PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x130)]))
)
_PLAIN_WORD = rf"\A ?[{_PLAIN_LETTERS}]+\z"
# A tokenizer file is rejected if segmenting this text first changes how it is pre-tokenized.
_PROBE_TEXT = f"It's  12 o'clock ,\n\n  said she.\n\nSo... \t«Ça va ?» a1 2b, {_PLAIN_LETTERS}!  end "

# Prefix that distinguishes special tokens from words; a space is never a byte-level symbol.
_SPECIAL_MARK = " "

_IS_BLANK = 1
_IS_VISIBLE = 2
_IS_LETTER = 4
_IS_STOP = 8
_BYTE_CLASSES = bytes(
    _IS_BLANK * (byte in b" \n")
    + _IS_VISIBLE * (0x20 < byte < 0x7F)
    + _IS_LETTER * bytes([byte]).isalpha()
    + _IS_STOP * (byte in b"!#$%&*,.:;?")
    for byte in range(256)
)


class Tokenizer:
    """A byte-level BPE tokenizer built from a file's vocabulary, merges and pre-tokenizer."""

    def __init__(self, config: dict[str, Any]):
        _check_supported(config)
        model = config["model"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable.of(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._splitter = _WordSplitter(config, special_ids)
        self._tokens = {
            id_: token for token, id_ in (model["vocab"] | special_ids).items()
        }
        self._restores_bytes = config["decoder"] is not None

    @classmethod
    def from_file(cls, path: str | Path) -> "Tokenizer":
        """Load a local tokenizer file; executors receive the state they need with their tasks."""
        return cls(json.loads(Path(path).read_bytes()))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode ``text`` into an ``ids`` column, without adding tokens, truncating or padding.

        Special tokens that appear in the text map to their ids. Null and empty texts produce no
        ids, and there is no limit on text or word length. Merges of equal rank apply leftmost
        first. All rows are preserved, including duplicates, and empty input returns no rows. Other
        columns pass through, but an existing ``ids`` column is overwritten.
        """
        splitter, merges = self._splitter, self._merges

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _encode_batches(batches, splitter, merges)

        ids = F.arrow_udf(encode_batches, "binary")(text_or_empty())
        return limit_arrow_batch_size(docs).withColumn(IDS, ids)

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a ``decoded`` text column, including special tokens.

        A byte-level decoder restores the original bytes, replacing invalid UTF-8 with U+FFFD.
        Without a decoder, the raw vocabulary tokens are joined with spaces. Null ids decode to an
        empty string, and out-of-vocabulary ids are skipped. Rows and other columns are preserved
        as in ``encode``.
        """
        to_bytes = _token_to_bytes if self._restores_bytes else str.encode
        # Unused ids map to null. An extra trailing null covers all ids beyond the vocabulary.
        tokens = map(self._tokens.get, range(max(self._tokens) + 2))
        id_to_bytes = pa.array(
            [token and to_bytes(token) for token in tokens], pa.binary()
        )
        separator = b"" if self._restores_bytes else b" "

        def decode_batch(packed_ids: pa.Array) -> pa.Array:
            offsets, data = _buffers(packed_ids)
            ids = np.minimum(data.view("<u4"), len(id_to_bytes) - 1)
            token_bytes = id_to_bytes.take(ids)
            n_valid = np.cumulative_sum(
                np.asarray(token_bytes.is_valid()), include_initial=True
            )
            texts = pa.ListArray.from_arrays(
                n_valid[offsets // ID_BYTES], token_bytes.drop_null()
            )
            return pc.binary_join(texts, separator)

        decoded = F.arrow_udf(decode_batch, "binary")(F.coalesce(IDS, F.lit(b"")))
        return limit_arrow_batch_size(df).withColumn(
            DECODED, F.make_valid_utf8(decoded.cast("string"))
        )


def n_tokens(ids: Column | str = IDS) -> Column:
    return (F.length(ids) / ID_BYTES).cast("bigint")


class _WordSplitter:
    """Pre-tokenizes text into words of byte-level symbols and prefixed special tokens."""

    def __init__(self, config: dict[str, Any], special_ids: dict[str, int]):
        overrides = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        pipeline = tokenizers.Tokenizer.from_str(json.dumps(config | overrides))
        self._normalizer = pipeline.normalizer or tokenizers.normalizers.Sequence([])
        self._pre_tokenizer = pipeline.pre_tokenizer
        self._special_words = pa.array(
            [_SPECIAL_MARK + text for text in special_ids], pa.string()
        )
        self._special_ids = pa.array(map(pack_id, special_ids.values()), pa.binary())
        longest_first = sorted(special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        symbol_map = {
            ord(letter): "".join(self.split(letter)) for letter in _PLAIN_LETTERS
        }
        symbol_map[ord(" ")] = "".join(self.split(" a")).removesuffix("a")
        self._spellings = pa.array(
            map(symbol_map.get, range(max(symbol_map) + 1)), pa.string()
        )

        probe = _PROBE_TEXT + "".join(special_ids)
        segments, _ = _split_segments(pa.array([probe]))
        if self.split_all(segments).flatten().to_pylist() != self.split(probe):
            raise ValueError(
                "the tokenizer's words must be runs of letters, digits or symbols"
            )

    def split(self, text: str) -> list[str]:
        words = []
        for index, part in enumerate(self._special.split(text)):
            if index % 2:
                words.append(_SPECIAL_MARK + part)
            else:
                normalised = self._normalizer.normalize_str(part)
                words += [
                    word for word, _ in self._pre_tokenizer.pre_tokenize_str(normalised)
                ]
        return words

    def split_all(self, segments: pa.Array) -> pa.ListArray:
        is_plain = np.asarray(pc.match_substring_regex(segments, _PLAIN_WORD))
        fallback_words = map(
            self.split, segments.filter(~is_plain).to_numpy(zero_copy_only=False)
        )
        plain_words = self._spelled(segments.filter(is_plain))
        words = pa.concat_arrays(
            [pa.array(fallback_words, plain_words.type), plain_words]
        )
        return words.take(is_plain.argsort(kind="stable").argsort())

    def special_ids(self, words: pa.Array) -> pa.Array:
        """Return the packed id for each special token, and null for all other words."""
        return self._special_ids.take(pc.index_in(words, self._special_words))

    def _spelled(self, plain_segments: pa.Array) -> pa.ListArray:
        letters, offsets = code_points(plain_segments)
        words = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._spellings.take(letters)), ""
        )
        return pa.ListArray.from_arrays(np.arange(len(offsets)), words)


def _encode_batches(
    batches: Iterator[pa.Array], splitter: _WordSplitter, merges: MergeTable
) -> Iterator[pa.Array]:
    empty_cache = pa.array([], pa.large_string()), pa.array([], pa.binary())
    cached_segments, cached_ids = empty_cache
    for texts in batches:
        if cached_segments.nbytes + cached_ids.nbytes > MAX_REMEMBERED_BYTES:
            cached_segments, cached_ids = empty_cache
        segments, text_offsets = _split_segments(texts)
        # Dictionary indices are assigned in order of appearance, so cached segments keep theirs.
        dict_array = pa.concat_arrays([cached_segments, segments]).dictionary_encode()
        n_cached = len(cached_segments)
        new_ids = _encode_segments(dict_array.dictionary[n_cached:], splitter, merges)
        cached_segments = dict_array.dictionary
        cached_ids = pa.concat_arrays([cached_ids, new_ids])
        yield _concat_ids(cached_ids.take(dict_array.indices[n_cached:]), text_offsets)


def _encode_segments(
    segments: pa.Array, splitter: _WordSplitter, merges: MergeTable
) -> pa.Array:
    words = splitter.split_all(segments)
    dict_array = words.flatten().dictionary_encode()
    special_ids = splitter.special_ids(dict_array.dictionary)
    ordinary_ids = merges.encode_words(
        dict_array.dictionary.filter(special_ids.is_null())
    )
    ids = pc.replace_with_mask(special_ids, special_ids.is_null(), ordinary_ids)
    return _concat_ids(ids.take(dict_array.indices), words.offsets)


def _concat_ids(ids: pa.Array, offsets: np.ndarray | pa.Array) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, ids), b"")


def _split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at safe word boundaries; return the segments and each text's offset into them.

    A boundary falls before a space or newline adjacent to a visible ASCII character, or between an
    ASCII letter and a punctuation mark. Most segments are a single word.
    """
    offsets, data = _buffers(texts)
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    before = classes[:-2]
    current = classes[1:-1]
    after = classes[2:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (current & _IS_BLANK > 0) & ((before | after) & _IS_VISIBLE > 0)
    is_boundary[1:-2] |= (current & _IS_STOP > 0) & (before & _IS_LETTER > 0)
    # Don't split before a text's last byte, since its lookahead byte belongs to the next text.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, *map(pa.py_buffer, (boundaries, data))
    )
    return segments, np.searchsorted(boundaries, offsets)


def _buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and data buffer of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _build_symbol_to_byte() -> dict[str, int]:
    """Map byte-level symbols to bytes; space and non-printable bytes use code points from 256."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    printable = {chr(byte): byte for byte in range(256) if byte not in remapped}
    return printable | {chr(256 + index): byte for index, byte in enumerate(remapped)}


_SYMBOL_TO_BYTE = _build_symbol_to_byte()


def _token_to_bytes(token: str) -> bytes:
    if all(symbol in _SYMBOL_TO_BYTE for symbol in token):
        return bytes(map(_SYMBOL_TO_BYTE.get, token))
    return token.encode()


def _check_supported(config: dict[str, Any]) -> None:
    """Raise ``ValueError`` for options that would make the output differ from ``tokenizers``."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    decoder = config["decoder"]
    suffixes = {"", model.get("end_of_word_suffix") or ""}
    matching_options = ("single_word", "lstrip", "rstrip")
    requirements = {
        "a BPE model": model["type"] == "BPE",
        "byte-level words": last_step.get("type") == "ByteLevel",
        "no added prefix space": not last_step.get("add_prefix_space"),
        "a token for every byte": all(
            symbol + suffix in model["vocab"]
            for symbol in _SYMBOL_TO_BYTE
            for suffix in suffixes
        ),
        "plain merges": not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ),
        "special tokens that match literally and have no space": not any(
            " " in token["content"]
            or any(token[name] for name in matching_options)
            or (token["normalized"] and config["normalizer"])
            for token in config["added_tokens"]
        ),
        "a byte-level decoder or none": decoder is None
        or decoder["type"] == "ByteLevel",
    }
    if missing := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the tokenizer file must have {', '.join(missing)}")
