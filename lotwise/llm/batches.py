"""Working on Arrow batches in small steps.

Spark hands a Python task up to 10,000 rows at once.  With long texts, a result
for all of them would need several times their memory, so functions that are
mapped over texts take a few hundred rows at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

ROWS = 512


def slices(batches: Iterable[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
