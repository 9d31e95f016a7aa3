"""Split a range of string ids that only supports forward cursor pagination.

No id format or distribution is assumed. Fetching one id after a synthetic cursor shows whether any
ids follow it. One binary search finds the common prefix of the ids in a range, and a second finds
the largest character after that prefix. The range is split at the midpoint of that character span.
"""

import sys
from bisect import bisect_left
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

# Returns the first id after a cursor, or None if exhausted. A None cursor starts at the beginning.
NextId = Callable[[str | None], str | None]

_MAX_CHAR = chr(sys.maxunicode)
_SURROGATES = range(0xD800, 0xE000)


class IdRange(NamedTuple):
    """The ids from `after_id` (exclusive) to `until_id` (inclusive); None means unbounded."""

    after_id: str | None = None
    until_id: str | None = None

    def first(self, next_id: NextId, cursor: str | None) -> str | None:
        """Return the first id in this range after `cursor`, or None if there is none."""
        candidate = next_id(cursor)
        return (
            candidate
            if None in (candidate, self.until_id) or candidate <= self.until_id
            else None
        )

    def split(self, next_id: NextId, pieces: int) -> list["IdRange"]:
        """Bisect the range breadth-first into at most `pieces` non-empty subranges."""
        if self.first(next_id, self.after_id) is None:
            return []
        singletons, pending = [], deque([self])
        while pending and len(singletons) + len(pending) < pieces:
            subrange = pending.popleft()
            if (split_point := subrange._middle(next_id)) is None:
                singletons.append(subrange)
            else:
                pending += [
                    IdRange(subrange.after_id, split_point),
                    IdRange(split_point, subrange.until_id),
                ]
        return [*singletons, *pending]

    def _middle(self, next_id: NextId) -> str | None:
        """Return a split point with ids on both sides, or None if there are fewer than two ids."""

        def is_upper_bound(prefix: str) -> bool:
            return self.first(next_id, max(prefix + _MAX_CHAR, first_id)) is None

        first_id = self.first(next_id, self.after_id)
        if first_id is None or self.first(next_id, first_id) is None:
            return None
        prefix_len = bisect_left(
            range(len(first_id)),
            True,
            key=lambda n: not is_upper_bound(first_id[: n + 1]),
        )
        common_prefix = first_id[:prefix_len]
        low = ord(first_id[prefix_len : prefix_len + 1] or "\0")
        search_width = 16
        while (
            not is_upper_bound(common_prefix + _safe_chr(low + search_width))
            and low + search_width < sys.maxunicode
        ):
            search_width *= 16
        code_points = range(low, low + search_width)
        span = bisect_left(
            code_points,
            True,
            key=lambda code_point: is_upper_bound(
                common_prefix + _safe_chr(code_point)
            ),
        )
        split_prefix = common_prefix + _safe_chr(low + max(span - 1, 0) // 2)
        return (
            first_id
            if is_upper_bound(split_prefix)
            else max(split_prefix + _MAX_CHAR, first_id)
        )


def _safe_chr(code_point: int) -> str:
    return chr(
        _SURROGATES[0] - 1
        if code_point in _SURROGATES
        else min(code_point, sys.maxunicode)
    )
