"""Alignment of bisulfite reads with insertions and deletions, in a band around proposed starts.

The dynamic programme runs over many reads of one length together.  A
converted base costs nothing, a mismatch 1 and each inserted or deleted base 2.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# How far a read's bases may drift from the proposed start, on either side.
BAND = 8
GAP_COST = 2
CELLS_AT_ONCE = 1 << 23


def banded_costs(reads: np.ndarray, windows: np.ndarray, c2t: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least costs by bases read, read and diagonal; and where the next base differs from the genome.

    ``reads`` holds a read in each row, and ``windows`` the genome from BAND
    bases before its proposed start to BAND bases behind its end.
    """
    count, length = reads.shape
    steps = GAP_COST * np.arange(2 * BAND + 1)
    costs = np.zeros((length + 1, count, 2 * BAND + 1), np.int32)
    differs = np.zeros((length, count, 2 * BAND + 1), bool)
    source, target = np.where(c2t, ord("C"), ord("G"))[:, None], np.where(c2t, ord("T"), ord("A"))
    for i in range(length):
        genome, base = windows[:, i : i + 2 * BAND + 1], reads[:, i, None]
        converted = (genome == source) & (reads[:, i] == target)[:, None]
        differs[i] = (genome != base) & ~converted
        cost = costs[i] + differs[i]
        cost[:, :-1] = np.minimum(cost[:, :-1], costs[i][:, 1:] + GAP_COST)  # an inserted base stays on its place of the genome
        costs[i + 1] = np.minimum.accumulate(cost - steps, axis=1) + steps  # deleted bases
    return costs, differs


def traced(costs: np.ndarray, differs: np.ndarray) -> tuple[int, str]:
    """First diagonal and operations (M, I, D) of one read's cheapest alignment, with gaps as far left as they can be."""
    at, diagonal, edits = len(costs) - 1, int(costs[-1].argmin()), []
    while at:
        cost = costs[at, diagonal]
        if cost == costs[at - 1, diagonal] + differs[at - 1, diagonal]:
            edits.append("M")
            at -= 1
        elif diagonal < 2 * BAND and cost == costs[at - 1, diagonal + 1] + GAP_COST:
            edits.append("I")
            diagonal, at = diagonal + 1, at - 1
        else:
            edits.append("D")
            diagonal -= 1
    return diagonal, "".join(reversed(edits))


def align(reads: list[bytes], windows: list[bytes], missing: list[int], c2t: list[bool], max_mismatch_share: float):
    """``(number, first diagonal, operations, mismatches and gap bases)`` of all acceptable reads.

    ``missing`` tells how many bases before a window the contig lacks.
    """
    order = sorted(range(len(reads)), key=lambda i: len(reads[i]))
    for length, same in groupby(order, key=lambda i: len(reads[i])):
        same = list(same)
        at_once = max(1, CELLS_AT_ONCE // ((length + 1) * (2 * BAND + 1)))
        for part in (same[i : i + at_once] for i in range(0, len(same), at_once)):
            padded = [(b"-" * missing[i] + windows[i]).ljust(length + 2 * BAND, b"-") for i in part]
            costs, differs = banded_costs(np.frombuffer(b"".join(reads[i] for i in part), np.uint8).reshape(len(part), length),
                                 np.frombuffer(b"".join(padded), np.uint8).reshape(len(part), -1), np.array([c2t[i] for i in part]))
            least = costs[-1].min(axis=1)
            for j in np.flatnonzero(least <= length * max_mismatch_share).tolist():
                diagonal, edits = traced(costs[:, j], differs[:, j])
                yield part[j], diagonal, edits, int(least[j]) - (GAP_COST - 1) * (len(edits) - edits.count("M"))


def placed_with_gaps(proposed: DataFrame, read_key: list[str], max_mismatch_share: float) -> DataFrame:
    """Acceptable alignments of proposed placements: ``read_key``, chrom, start_pos, end_pos, cigar and mismatches.

    ``proposed`` has ``start_pos``, ``seq`` and the genome's bases ``reference``
    from ``window_start`` on.  Starts that lead to one alignment give one row.
    """
    kept = [*read_key, "chrom"]
    types = {f.name: f.dataType.simpleString() for f in proposed.schema}
    schema = ", ".join([*(f"{c} {types[c]}" for c in kept), "start_pos long, end_pos long, cigar string, mismatches int"])

    def run(batches):
        for batch in batches:
            starts = [start - BAND for start in batch.column("start_pos").to_pylist()]
            missing = [first - start for first, start in zip(batch.column("window_start").to_pylist(), starts)]
            reads, windows = ([text.encode() for text in batch.column(c).to_pylist()] for c in ("seq", "reference"))
            rows, found = [], []
            for i, diagonal, edits, mismatches in align(reads, windows, missing, [c == "C2T" for c in batch.column("conversion").to_pylist()], max_mismatch_share):
                start = starts[i] + diagonal
                cigar = "".join(f"{len(list(same))}{op}" for op, same in groupby(edits))
                rows.append(i)
                found.append((start, start + len(edits) - edits.count("I"), cigar, mismatches))
            columns = zip(*found) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(rows, pa.int64())) for c in kept), *(pa.array(v, t) for v, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.int32())))],
                names=[*kept, "start_pos", "end_pos", "cigar", "mismatches"])

    columns = [*kept, "start_pos", "window_start", "seq", "reference"]
    return proposed.select(*columns).mapInArrow(run, schema).distinct()
