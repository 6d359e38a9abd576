"""Byte-level BPE encoding and decoding with a given table of merge ranks.

Each match of the split pattern (a piece) is merged independently. A segment tree over its byte positions stores the
merge rank of each active token and its successor. Ties are broken by position, so the root is always the leftmost
lowest-rank pair, and a merge updates three leaves. A piece of n bytes therefore takes O(n log n) in the worst case.
"""

import base64
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from fieldclock.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    iter_chunk_slices,
    to_python_strings,
    flatten_text_bytes,
)
from fieldclock.llm.documents import with_derived_columns
from fieldclock.llm.shipping import broadcast_model

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_VOCABULARY_BYTES = 32 * 2**20

# Code points that became letters or digits after Unicode 16. tiktoken still treats them as symbols.
_RECENT_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_RECENT_UNICODE_PATTERN = regex.compile(
    "["
    + regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _RECENT_UNICODE_RANGES
    )
    + "]"
)

_NO_MERGE = 2**31 - 1
_NO_PAIR = _NO_MERGE << 32
_POSITION_MASK = 2**32 - 1
# Pieces are deduplicated within chunks of this size, so each distinct piece is merged once per chunk.
_CHUNK_BYTES = 2 * 2**20
# Below this many trees, sequential updates are faster than vectorized ones.
_MIN_VECTORIZED_TREES = 8


class Vocabulary:
    """A mapping from byte strings to merge ranks, which also serve as token ids. Must include all 256 single bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        if sum(map(len, ranks)) + 8 * max(ranks.values()) > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"The vocabulary is sent to every executor and may not pass {MAX_VOCABULARY_BYTES} bytes."
            )
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._pattern = regex.compile(pattern)
        self._tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._merges = {
            ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]]: rank
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        }
        self._pairs, self._pair_ranks = np.array(
            [*sorted(self._merges.items()), (_NO_PAIR, _NO_MERGE)]
        ).T.copy()
        self._byte_pair_ranks = self._ranks_of(
            self._byte_ids[:, None], self._byte_ids[None, :]
        )

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a ``.tiktoken`` file, which has one base64 token and its rank per line."""
        lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        has_recent_unicode = pc.match_substring_regex(
            texts, _RECENT_UNICODE_PATTERN.pattern
        ).to_pylist()
        matches = [
            pa.array(parts, pa.string())
            for parts in map(self._split, to_python_strings(texts), has_recent_unicode)
        ]
        pieces = pa.concat_arrays(matches).cast(pa.binary()).dictionary_encode()
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[
                lengths_to_offsets([len(parts) for parts in matches])
            ],
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(
                pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
            ),
            flat_ids,
            None,
        )
        tokens = to_list_array(
            self._tokens.take(valid_ids),
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy()),
        )
        return pc.if_else(ids.is_valid(), pc.binary_join(tokens, b""), None)

    def _split(self, text: str, has_recent_unicode: bool | None) -> list[str]:
        """Pre-tokenize ``text``, treating letters and digits added after Unicode 16 as symbols."""
        if not has_recent_unicode:
            return self._pattern.findall(text)
        masked = _RECENT_UNICODE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Look up pieces that are already tokens, and merge the rest in groups of equal tree height."""
        piece_ids = pc.index_in(pieces, value_set=self._tokens).fill_null(-1).to_numpy()
        heights = np.ceil(
            np.log2(np.maximum(pc.binary_length(pieces).to_numpy(), 2))
        ).astype(int)
        group_indices = [np.flatnonzero(piece_ids >= 0)]
        encoded = [
            to_list_array(
                piece_ids[group_indices[0]], np.arange(len(group_indices[0]) + 1)
            )
        ]
        for height in np.unique(heights[piece_ids < 0]).tolist():
            group_indices.append(np.flatnonzero((heights == height) & (piece_ids < 0)))
            group = pieces.take(group_indices[-1])
            if len(group) >= _MIN_VECTORIZED_TREES:
                encoded += [
                    self._merge_in_step(group[chunk], height)
                    for chunk in iter_chunk_slices(group, 2**16 + (8 << height))
                ]
            else:
                merged = [self._merge(piece, height) for piece in group.to_pylist()]
                encoded.append(pa.array(merged, pa.list_(pa.int32())))
        return pa.concat_arrays(encoded).take(np.argsort(np.concatenate(group_indices)))

    def _merge(self, piece: bytes, height: int) -> list[int]:
        """Apply BPE merges to one piece. Position ``width`` is the no-neighbour sentinel; -1 marks a removed token."""
        width = 1 << height
        ids, tree, prev_pos, next_pos = (
            array[0].tolist() for array in self._plant(pa.array([piece]), height)
        )

        def update_tree(position: int) -> None:
            rank = self._merges.get(
                ids[position] << 32 | ids[next_pos[position]], _NO_MERGE
            )
            node = width + position
            tree[node] = rank << 32 | position
            while (node := node >> 1) and tree[node] != (
                child_min := min(tree[2 * node], tree[2 * node + 1])
            ):
                tree[node] = child_min

        while tree[1] < _NO_PAIR:
            left = tree[1] & _POSITION_MASK
            right = next_pos[left]
            ids[left], ids[right] = tree[1] >> 32, -1
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for position in (right, left, prev_pos[left]):
                update_tree(position)
        return [token for token in ids if token >= 0]

    def _merge_in_step(self, pieces: pa.BinaryArray, height: int) -> pa.ListArray:
        """Vectorized :meth:`_merge`: each iteration applies the next merge to every unfinished piece."""
        width = 1 << height
        ids, tree, prev_pos, next_pos = self._plant(pieces, height)
        flat_tree = tree.reshape(-1)
        rows = np.arange(len(pieces))
        while len(rows := rows[tree[rows, 1] < _NO_PAIR]):
            best_pair = tree[rows, 1]
            left = best_pair & _POSITION_MASK
            right = next_pos[rows, left]
            successor = next_pos[rows, right]
            ids[rows, left], ids[rows, right] = best_pair >> 32, -1
            next_pos[rows, left], prev_pos[rows, successor] = successor, left

            dirty = np.stack([left, prev_pos[rows, left]])
            tree[rows, width + dirty] = (
                self._ranks_of(ids[rows, dirty], ids[rows, next_pos[rows, dirty]]) << 32
                | dirty
            )
            tree[rows, width + right] = _NO_PAIR
            tree_offsets = rows * 2 * width
            node = width + np.vstack([dirty, right])
            for _ in range(height):
                child, node = tree_offsets + node, node >> 1
                flat_tree[tree_offsets + node] = np.minimum(
                    flat_tree[child], flat_tree[child ^ 1]
                )
        return to_list_array(
            ids[ids >= 0].astype(np.int32), lengths_to_offsets((ids >= 0).sum(axis=1))
        )

    def _plant(self, pieces: pa.BinaryArray, height: int) -> tuple[np.ndarray, ...]:
        """Build the initial byte token ids, segment trees and previous/next pointers, with one row per piece."""
        width, (data, offsets) = 1 << height, flatten_text_bytes(pieces)
        positions = np.arange(width + 1)
        valid_mask = positions < np.diff(offsets)[:, None]
        padded = np.zeros(valid_mask.shape, np.uint8)
        padded[valid_mask] = data
        ranks = np.where(
            valid_mask[:, 1:],
            self._byte_pair_ranks[padded[:, :-1], padded[:, 1:]],
            _NO_MERGE,
        )
        tree = np.zeros((len(pieces), 2 * width), np.int64)
        tree[:, width:] = ranks << 32 | positions[:-1]
        for level in reversed(range(height)):
            children = tree[:, 2 << level : 4 << level]
            tree[:, 1 << level : 2 << level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        prev_pos, next_pos = (
            np.tile(np.clip(positions + step, 0, width), (len(pieces), 1))
            for step in (-1, 1)
        )
        return (
            np.where(valid_mask, self._byte_ids[padded], -1),
            tree,
            prev_pos,
            next_pos,
        )

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_MERGE
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode the full ``text`` as ``token_ids``. Special tokens are plain text; null or empty text yields no ids."""

    def encode_batch(texts: pa.Array, vocab: Vocabulary) -> Iterator[pa.Array]:
        return (
            vocab.encode(texts[chunk])
            for chunk in iter_chunk_slices(texts, _CHUNK_BYTES)
        )

    return docs.withColumn(
        "token_ids", _apply(encode_batch, docs, "text", vocabulary, "array<int>")
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, null if the list is null or any id is null or unknown."""
    return df.withColumn(
        "decoded", _apply(_decode_chunks, df, "token_ids", vocabulary, "binary")
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in a single Python UDF. Null text decodes to empty bytes."""

    def round_trip_batch(texts: pa.Array, vocab: Vocabulary) -> Iterator[pa.Array]:
        for chunk in iter_chunk_slices(texts, _CHUNK_BYTES):
            ids = vocab.encode(texts[chunk])
            yield pa.StructArray.from_arrays(
                [ids, vocab.decode(ids)], ["token_ids", "decoded"]
            )

    result = _apply(
        round_trip_batch,
        docs,
        "text",
        vocabulary,
        "token_ids array<int>, decoded binary",
    )
    return with_derived_columns(
        docs,
        result,
        lambda struct: {"token_ids": struct.token_ids, "decoded": struct.decoded},
    )


def _decode_chunks(ids: pa.Array, vocabulary: Vocabulary) -> Iterator[pa.Array]:
    yield vocabulary.decode(ids)


def _apply(
    transform: Callable,
    df: DataFrame,
    column: str,
    vocabulary: Vocabulary,
    result_type: str,
) -> Column:
    broadcast_vocab = broadcast_model(df.sparkSession, vocabulary)

    @arrow_udf(result_type)
    def byte_bpe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from transform(batch, broadcast_vocab.value)

    return byte_bpe(column)
