"""An array-backed byte-level BPE vocabulary with boundary detection and fragment merging."""

import heapq
import json
import sys
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Suffixes that the byte-level pre-tokenizer keeps attached to a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_NO_MERGE = np.iinfo(np.int32).max
_SHORT_FRAGMENT_BYTES = 64


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for token bytes by id, merges by rank, and byte pairs that force a boundary."""

    tokens: list[bytes]
    special_ids: dict[bytes, int]
    byte_ids: np.ndarray
    merged_ids: np.ndarray
    sorted_pairs: np.ndarray
    pair_ranks: np.ndarray
    forced_cuts: np.ndarray
    character_classes: np.ndarray

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a byte-level BPE file in `tokenizers` format; other types raise `ValueError`."""
        config = json.loads(Path(path).read_text("utf-8"))
        _check_supported(config)
        ids = config["model"]["vocab"]
        char_to_byte = _unicode_to_bytes()
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        tokens = {token_id: token for token, token_id in special_ids.items()}
        tokens |= {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in ids.items()
            if token_id not in tokens
        }
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        pairs = np.array([ids[left] << 32 | ids[right] for left, right in merges])
        byte_bigrams = {
            t[i] << 8 | t[i + 1] for t in tokens.values() for i in range(len(t) - 1)
        }
        return cls(
            tokens=[tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
            special_ids=special_ids,
            byte_ids=np.array(
                [ids[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
            ),
            merged_ids=np.array([ids[left + right] for left, right in merges]),
            sorted_pairs=np.append(np.sort(pairs), np.iinfo(np.int64).max),
            pair_ranks=np.append(np.argsort(pairs), _NO_MERGE),
            forced_cuts=~np.isin(np.arange(1 << 16), list(byte_bigrams)),
            character_classes=_character_classes(),
        )

    def is_forced_cut(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent byte pairs that do not occur in any token."""
        return self.forced_cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])

    def is_space(self, character: str) -> bool:
        """Return whether the pre-tokenizer treats `character` as whitespace."""
        return self.character_classes[ord(character)] == _SPACE

    def word_starts(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Return the byte-level pre-tokenizer's split offsets for texts delimited by `text_bounds`.

        Splits occur between character classes: letter, number, whitespace and other. The last
        whitespace character before a word is split off, and attached to that word if it is a
        space. Contraction suffixes stay intact.
        """
        offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        code_points = np.frombuffer(
            (data.tobytes().decode() + "\0\0").encode("utf-32-le"), "<u4"
        )
        classes = self.character_classes.take(code_points)
        is_text_bound = np.zeros(len(code_points), bool)
        is_text_bound[np.searchsorted(offsets, text_bounds)] = True
        is_split = is_text_bound.copy()
        is_split[1:] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
        is_split[:-1] |= (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_text_bound[1:]
        )
        apostrophes = np.flatnonzero(is_split & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for i, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + i] == ord(letter))
                    & ~is_text_bound[matches + i]
                ]
            is_split[matches + 1], is_split[matches + 1 + len(suffix)] = False, True
        return offsets[is_split[:-1]]

    def merge(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Encode fragments between `bounds`; return the token id starting at each byte, or -1."""
        ids = self.byte_ids.take(data)
        lengths = np.diff(bounds)
        is_short = lengths <= _SHORT_FRAGMENT_BYTES
        self._merge_in_step(
            ids, np.flatnonzero(np.repeat(is_short, lengths)), lengths[is_short]
        )
        for start, end in zip(
            bounds[:-1][~is_short], bounds[1:][~is_short], strict=True
        ):
            ids[start:end] = self._merge_by_heap(ids[start:end])
        return ids

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = self.sorted_pairs.searchsorted(pairs)
        return np.where(
            self.sorted_pairs[indices] == pairs, self.pair_ranks[indices], _NO_MERGE
        )

    def _merge_in_step(
        self, ids: np.ndarray, active: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Repeatedly merge the leftmost lowest-rank pair of every active fragment, in place."""
        ranks = self._ranks(ids[active], ids[np.roll(active, -1)])
        while len(active):
            ends = np.cumsum(lengths)
            ranks[ends - 1] = _NO_MERGE
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(active)), ends - lengths
            )
            can_merge = best >> 32 != _NO_MERGE
            merge_pos = best[can_merge] & 0xFFFFFFFF
            ids[active[merge_pos]], ids[active[merge_pos + 1]] = (
                self.merged_ids[ranks[merge_pos]],
                -1,
            )
            prev_ids, merged_ids, next_ids = (
                ids[active.take(merge_pos + n, mode="wrap")] for n in (-1, 0, 2)
            )
            ranks[merge_pos - 1] = self._ranks(prev_ids, merged_ids)
            ranks[merge_pos] = self._ranks(merged_ids, next_ids)
            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[merge_pos + 1] = False
            active, ranks, lengths = (
                active[keep_mask],
                ranks[keep_mask],
                lengths[can_merge] - 1,
            )

    def _merge_by_heap(self, fragment: np.ndarray) -> list[int]:
        """Apply BPE merges to one long fragment in O(n log n) time using a min-heap."""
        ids = [*fragment.tolist(), -1]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids) - 1))
        ranks = self._ranks(fragment[:-1], fragment[1:]).tolist()
        heap = [(rank, pos, ids[pos], ids[pos + 1]) for pos, rank in enumerate(ranks)]
        heapq.heapify(heap)
        while heap and heap[0][0] != _NO_MERGE:
            rank, pos, left, right = heapq.heappop(heap)
            if ids[pos] != left or ids[next_pos[pos]] != right:
                continue
            ids[pos], ids[next_pos[pos]] = int(self.merged_ids[rank]), -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left_pos, right_pos in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                pair = ids[left_pos], ids[right_pos]
                heapq.heappush(heap, (int(self._ranks(*pair)), left_pos, *pair))
        return ids[:-1]


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type", "BPE"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(name) for name in unsupported_options)
        or any(
            token.get(name)
            for token in config["added_tokens"]
            for name in unsupported_flags
        )
    ):
        raise ValueError("Only plain byte-level BPE without a normalizer is supported")


def _unicode_to_bytes() -> dict[str, int]:
    """Map the file's alphabet to bytes: visible Latin-1 is unchanged, the rest starts at U+0100."""
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {
        chr(256 + remapped.index(byte) if byte in remapped else byte): byte
        for byte in range(256)
    }


@cache
def _character_classes() -> np.ndarray:
    """Classify every code point using the Unicode version that `tokenizers` was built with."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        members = Replace(Regex(pattern), "").normalize_str(all_chars)
        classes[np.frombuffer(members.encode("utf-32-le"), "<u4")] = char_class
    return classes
