"""Batch byte-pair encoding (BPE) using a depth-first traversal of a trie of words.

A word's encoding is the encoding of a shorter prefix followed by one token, so it is fully
determined by the last token of each prefix. That token is the same for all words sharing the
prefix, so it is computed once per trie node.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_BYTES = 4


@dataclass(frozen=True)
class Trie:
    """Array-backed trie: node symbols and depths in depth-first order, and each word's path."""

    symbols: np.ndarray
    depths: np.ndarray
    paths: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, lengths: np.ndarray) -> "Trie":
        """Build a trie from sorted words, given as concatenated ``symbols`` and word ``lengths``.

        Each word reuses the prefix it shares with the previous word and adds nodes for the rest.
        """
        indices = np.arange(len(symbols), dtype=lengths.dtype)
        starts = (lengths.cumsum(dtype=lengths.dtype) - lengths).repeat(lengths)
        depths = indices - starts
        prev_lengths = np.insert(lengths, 0, 0)[:-1].repeat(lengths)
        is_mismatch = (depths >= prev_lengths) | (
            symbols != symbols[indices - prev_lengths]
        )
        is_new = np.maximum.accumulate(np.where(is_mismatch, indices, -1)) >= starts

        # A symbol in a shared prefix maps to the most recently added node at its depth.
        by_depth = depths.astype(np.min_scalar_type(lengths.max(initial=0))).argsort(
            kind="stable"
        )
        is_new_by_depth = is_new[by_depth]
        nodes = is_new.cumsum(dtype=indices.dtype)[by_depth[is_new_by_depth]] - 1
        paths = np.empty_like(indices)
        paths[by_depth] = nodes[is_new_by_depth.cumsum(dtype=indices.dtype) - 1]
        return cls(symbols[is_new], depths[is_new], paths)


@dataclass(frozen=True)
class MergeTable:
    """A BPE model with tokens indexed by rank, the order in which merges create them.

    ``inner_symbols`` and ``last_symbols`` map a code point to its word-internal and word-final
    token. As merges are applied, a text's trailing token grows from a single symbol into its final
    form. ``growth`` lists these stages for each final token. A stage holds its candidate merges,
    keyed by right neighbour, and the rank of the merge that ends the stage.
    """

    inner_symbols: np.ndarray
    last_symbols: np.ndarray
    n_symbols: np.ndarray
    growth: list[tuple[tuple[dict[int, int], float], ...]]
    ids: np.ndarray

    @classmethod
    def of(
        cls,
        vocab: Mapping[str, int],
        merges: Iterable[Sequence[str]],
        word_suffix: str = "",
    ) -> "MergeTable":
        """Build the table from a vocabulary, merges in rank order and the end-of-word suffix."""
        alphabet = [token for token in vocab if len(token) == 1]
        ranks = {}
        inner_symbols, last_symbols = np.zeros((2, ord(max(alphabet)) + 1), np.int32)
        for symbol in alphabet:
            inner_symbols[ord(symbol)] = ranks.setdefault(symbol, len(ranks))
            last_symbols[ord(symbol)] = ranks.setdefault(
                symbol + word_suffix, len(ranks)
            )
        n_symbols = [1] * len(ranks)
        growth = [(({}, math.inf),) for _ in ranks]
        for left, right in merges:
            if left not in ranks or right not in ranks or left + right in ranks:
                raise ValueError(
                    f"{left!r} + {right!r} must make a new token of two earlier ones"
                )
            merged = ranks[left + right] = len(ranks)
            left, right = ranks[left], ranks[right]
            left_candidates, _ = growth[left][-1]
            left_candidates[right] = merged
            *earlier_stages, (right_candidates, _) = growth[right]
            growth.append((*earlier_stages, (right_candidates, merged), ({}, math.inf)))
            n_symbols.append(n_symbols[left] + n_symbols[right])
        return cls(
            inner_symbols=inner_symbols,
            last_symbols=last_symbols,
            n_symbols=np.array(n_symbols, np.int32),
            growth=[tuple(stage for stage in stages if stage[0]) for stages in growth],
            ids=np.array([vocab[token] for token in ranks], "<u4"),
        )

    def encode_words(self, words: pa.StringArray) -> pa.BinaryArray:
        """Encode non-empty words of byte-level symbols as packed token ids."""
        order = pc.sort_indices(words).to_numpy()
        chars, word_offsets = code_points(words.take(order))
        symbols = self.inner_symbols[chars]
        word_ends = word_offsets[1:] - 1
        symbols[word_ends] = self.last_symbols[chars[word_ends]]

        trie = Trie.of(symbols, np.diff(word_offsets))
        last_tokens = np.fromiter(self._walk(trie), np.int32)[trie.paths]
        token_ends = _token_ends(self.n_symbols[last_tokens], word_ends)
        offsets = np.append(0, token_ends.searchsorted(word_ends, "right")) * ID_BYTES
        buffers = map(
            pa.py_buffer, (offsets.astype(np.int32), self.ids[last_tokens[token_ends]])
        )
        packed = pa.Array.from_buffers(pa.binary(), len(words), [None, *buffers])
        return packed.take(order.argsort())

    def _walk(self, trie: Trie) -> Iterator[int]:
        """Yield the last token of each node's prefix, computed from those of its ancestors.

        A new token merges with the earliest stage of its left neighbour that has a matching merge
        ranked before the end of that stage. This repeats with the merged token's left neighbour.
        """
        growth = self.growth
        n_symbols = self.n_symbols.tolist()
        path = [0] * (trie.depths.max(initial=0) + 1)
        for token, depth in zip(memoryview(trie.symbols), memoryview(trie.depths)):
            while (left_depth := depth - n_symbols[token]) >= 0:
                for candidates, end_rank in growth[path[left_depth]]:
                    if token in candidates and candidates[token] < end_rank:
                        token = candidates[token]
                        break
                else:
                    break
            path[depth] = token
            yield token


def pack_id(token_id: int) -> bytes:
    """Serialise a token id as a little-endian unsigned 32-bit integer."""
    return token_id.to_bytes(ID_BYTES, "little")


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offsets that delimit each text."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.string())), ""
    )
    offsets = np.cumulative_sum(
        pc.utf8_length(texts), dtype=np.int32, include_initial=True
    )
    return np.frombuffer(joined[0].as_py().encode("utf-32-le"), "<u4"), offsets


def _token_ends(token_lengths: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
    """Find token end positions by backtracking from each word end over each prefix's last token.

    Uses pointer doubling, so a word of a million tokens takes twenty passes.
    """
    # A word's first token points to the previous word's end, wrapping around for the first word.
    prev_end = np.arange(len(token_lengths), dtype=token_lengths.dtype) - token_lengths
    is_visited = np.zeros(len(prev_end), bool)
    visited = word_ends
    is_visited[visited] = True
    while not is_visited[prev_end[visited]].all():
        is_visited[prev_end[visited]] = True
        visited = np.flatnonzero(is_visited)
        prev_end = prev_end[prev_end]
    return visited
