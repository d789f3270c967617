"""Column expressions on words, lines and runs of words; all run inside the JVM.

White space is ``[\\x20\\x09-\\x0D]`` and a word is a run of anything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def window_hashes(runs: str, length: int) -> Column:
    """Hashes of runs of ``2 * length`` words, from the column that holds those of all runs
    of ``length`` words: each run is joined with the one that follows it. Give the result a
    name before the next step; Spark would repeat nested steps for each element."""
    left = F.greatest(F.size(runs) - length, F.lit(0))
    pairs = F.zip_with(runs, F.slice(runs, length + 1, left), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
    return F.slice(pairs, 1, left)
