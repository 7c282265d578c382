"""Runs of windows: neighbouring windows of a text that share their smallest gram.

Every window of a fixed length holds the same number of shorter grams. The gram with the smallest
hash, the first of equals, depends on the window's content alone. So equal windows, wherever they
stand, have the same smallest gram at the same place, and looking for repeats can start from one row
for each run of windows instead of one for each window.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from benchmarq.llm.words import RollingHash, windows_inside

PLACE_BITS = 24


class Runs(NamedTuple):
    """starts: the first window's first item. sizes: windows in the run. grams, bodies: hashes of the
    shared gram and of all items that the run's windows cover. places: from the first window's start to
    the gram's."""

    starts: np.ndarray
    sizes: np.ndarray
    grams: np.ndarray
    bodies: np.ndarray
    places: np.ndarray


def runs(hashes: RollingHash, bounds: np.ndarray, window: int, steps: int) -> Runs:
    """The runs of all windows within one text each. A window holds 2**steps grams."""
    gram = window - (1 << steps) + 1
    starts = windows_inside(bounds, window)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Runs(none, none, none, none, none)
    low = np.uint64(PLACE_BITS)
    held = hashes.windows(gram)
    if len(held) >> PLACE_BITS:
        return _long(hashes, bounds, window, steps)
    least = (held >> low << low) | np.arange(len(held), dtype=np.uint64)
    for k in range(steps):
        least = np.minimum(least[: -(1 << k)], least[1 << k :])
    least = least[starts]
    first = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (starts[1:] != starts[:-1] + 1)])
    sizes = np.diff(np.r_[first, len(starts)])
    at, place = starts[first], (least[first] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    bodies = hashes.of(at, at + sizes + window - 1)
    return Runs(at, sizes, held[place].view(np.int64), (bodies ^ sizes.astype(np.uint64)).view(np.int64), place - at)


def _long(hashes: RollingHash, bounds: np.ndarray, window: int, steps: int) -> Runs:
    """Texts too long for one pass, in overlapping parts; a run that a part's end cuts becomes two."""
    reach, parts = (1 << PLACE_BITS) - 1, []
    for low, high in zip(bounds[:-1], bounds[1:]):
        for at in range(low, max(low + 1, high - window + 1), reach - window):
            part = RollingHash.__new__(RollingHash)
            stop = min(at + reach - 1, high)
            part.sums, part.down = hashes.sums[at : stop + 1], hashes.down
            # the sums keep the powers of their place in the whole, which the shift takes out again
            part.sums = (part.sums - part.sums[0]) * hashes.down[at]
            found = runs(part, np.array([0, stop - at]), window, steps)
            parts.append(found._replace(starts=found.starts + at))
    return Runs(*(np.concatenate(x) for x in zip(*parts)))
