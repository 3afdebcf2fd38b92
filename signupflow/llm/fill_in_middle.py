"""Fill-in-middle training texts: a text is cut in three and its middle moved to the end.

Cuts are drawn over units (characters, words, lines), while a text is cut at characters. An
indexable skip list leads from one to the other: every link of its express lanes carries how
many units and how many characters it passes, so going down the lanes by the sum of unit
widths ends exactly at the unit asked for, with its character offset known. The lowest lane is
the text itself, which keeps the list at a small part of the text's size.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Units by name: a pattern matched from left to right, or None for single characters.
UNITS = {"character": None, "word": r"\s*\S+", "line": r"[^\n]*\n|[^\n]+"}
#: Links of a lane that one link of the lane above passes.
FAN = 64
#: Units measured at once.
BLOCK = FAN * 1024


@dataclass(frozen=True)
class Markers:
    """What stands before the prefix, the suffix and the middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __iter__(self) -> Iterator[str]:
        return iter((self.prefix, self.suffix, self.middle))


class UnitIndex:
    """Indexable skip list over the units of a text.

    Characters after the last match belong to the last unit; a text without any match is one unit.
    """

    def __init__(self, text: str, pattern: regex.Pattern | None):
        self.text, self.pattern = text, pattern
        units, characters = [], []
        for widths in self._widths():
            starts = np.arange(0, len(widths), FAN)
            characters.append(np.add.reduceat(widths, starts))
            units.append(np.diff(np.append(starts, len(widths))))
        self.lanes = [(np.concatenate(units), np.concatenate(characters))] if units else []
        self.size = int(self.lanes[0][0].sum()) if units else 0
        while self.lanes and len(self.lanes[-1][0]) > FAN:
            starts = np.arange(0, len(self.lanes[-1][0]), FAN)
            self.lanes.append(tuple(np.add.reduceat(lane, starts) for lane in self.lanes[-1]))

    def _widths(self) -> Iterator[np.ndarray]:
        """Characters of every unit, in blocks."""
        if self.pattern is None:
            for at in range(0, len(self.text), BLOCK):
                yield np.ones(min(BLOCK, len(self.text) - at), np.int64)
            return
        ends, last = (m.end() for m in self.pattern.finditer(self.text)), 0
        block = list(islice(ends, BLOCK))
        while block or last < len(self.text):
            following = list(islice(ends, BLOCK))
            if not following:
                block = [*block[:-1], len(self.text)]
            yield np.diff([last, *block])
            last, block = block[-1], following

    def offset(self, rank: int) -> int:
        """Number of characters in the first `rank` units."""
        if rank >= self.size:
            return len(self.text)
        node = passed = at = 0
        for units, characters in reversed(self.lanes):
            node *= FAN
            while passed + units[node] <= rank:
                passed += int(units[node])
                at += int(characters[node])
                node += 1
        if self.pattern is None:
            return at + rank - passed
        for match in islice(self.pattern.finditer(self.text, at), rank - passed):
            at = match.end()
        return at


def draws(seed: int, key: object) -> list[int]:
    """Four whole numbers below 2**32 that depend on seed and key alone."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def fill_in_middle(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    unit: str = "character",
    seed: int = 1,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    markers: Markers = Markers(),
) -> DataFrame:
    """`key`, n (units), form, prefix_chars, middle_chars and output of every row.

    The form is `psm` (prefix, suffix, middle), `spm` (suffix, prefix, middle) or `plain`, the
    text as it is: for `plain_percent` of all rows, for empty texts and for those holding a
    marker, which could not be rebuilt. Of the others, `suffix_first_percent` are `spm`. Both
    cuts are drawn evenly over the places between units from `seed` and the key, so a row
    always gets the same form, and rows with equal keys draw alike. A NULL text counts as
    empty; other columns are left out. `restored` gives the texts back.
    """
    pattern = UNITS[unit]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = pattern and regex.compile(pattern)
        for whole in batches:
            for batch in (whole.slice(at, 256) for at in range(0, whole.num_rows, 256)):
                rows = [_rewritten(k.as_py(), t.as_py() or "", compiled) for k, t in zip(*batch.columns)]
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[key, "n", "form", "prefix_chars", "middle_chars", "output"])

    def _rewritten(name: object, whole: str, compiled: regex.Pattern | None) -> tuple:
        index = UnitIndex(whole, compiled)
        first, second, shape, order = draws(seed, name)
        if not whole or shape % 100 >= 100 - plain_percent or any(m in whole for m in markers):
            return index.size, "plain", None, None, whole
        low, high = sorted(index.offset(d % (index.size + 1)) for d in (first, second))
        prefix, middle, suffix = markers.prefix + whole[:low], markers.middle + whole[low:high], markers.suffix + whole[high:]
        form, parts = ("spm", (suffix, prefix, middle)) if order % 100 < suffix_first_percent else ("psm", (prefix, suffix, middle))
        return index.size, form, low, high - low, "".join(parts)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(scan, f"`{key}` {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(form: Column, output: Column, markers: Markers = Markers()) -> Column:
    """The text that `fill_in_middle` rewrote, rebuilt from the form and the output alone."""
    parts = F.split(output, "|".join(map(re.escape, markers)))
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
