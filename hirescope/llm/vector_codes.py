"""Compressing vectors to one byte per part, with exact integer codebooks.

Vectors are cut into parts, and every part is stored as the number of the
nearest entry of its position's codebook. To learn the codebooks and to assign
the parts, most distances need never be computed: parts are sorted along a
Hilbert curve and packed into flat blocks, each with the box around its parts
and their sum. Distances between box and entries leave a short list of entries
that can be the nearest of any part inside. A block with one such entry is
assigned whole, by its sum; the others compare their parts with the short list
only. All arithmetic is on integers, so every machine finds the same codes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope.llm.storage import written

SCALE = 256
# Scaled components stop here, so that sums of squares fit in 64 bits.
LARGEST = 1 << 26
# Parts in a block, and vectors that are sorted together.
BLOCK_PARTS = 32
PACK_VECTORS = 8192
# Length of a Hilbert key.
KEY_BITS = 62

PACKED = "order array<int>, points array<int>, low array<int>, high array<int>, sums array<long>"


def is_complete(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def scaled(vector: Column, width: int) -> Column:
    """Components as integers, floor(256 x), padded with zeros to ``width``."""
    whole = F.transform(vector, lambda x: F.floor(
        F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x.cast("double") * SCALE))).cast("int"))
    return F.concat(whole, F.array_repeat(F.lit(0), F.lit(width) - F.size(vector)))


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Place of each point (a row of integers) on a Hilbert curve through the box around all of them."""
    points = points[:, :KEY_BITS].astype(np.int64)
    n, d = points.shape
    bits = max(1, min(10, KEY_BITS // max(1, d)))
    low = points.min()
    x = (points - low) * ((1 << bits) - 1) // max(1, int(points.max() - low))
    # From the coarsest halving of the cube to the finest: turn each subcube to how the curve enters it.
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i in range(d):
            upper = (x[:, i] >> level & 1).astype(bool)
            swap = np.where(upper, 0, (x[:, 0] ^ x[:, i]) & below)
            x[:, i] ^= swap
            x[:, 0] ^= np.where(upper, below, swap)
    x = np.bitwise_xor.accumulate(x, axis=1)
    flips = np.zeros(n, np.int64)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[:, -1] >> level & 1, (1 << level) - 1, 0)
    x ^= flips[:, None]
    keys = np.zeros(n, np.int64)
    for level in range(bits - 1, -1, -1):
        for i in range(d):
            keys = keys << 1 | (x[:, i] >> level & 1)
    return keys


class Blocks:
    """The parts of up to ``PACK_VECTORS`` vectors at all positions, in blocks along a Hilbert curve.

    The last block of a position is filled up with copies of its last part,
    which count nowhere.
    """

    def __init__(self, parts: int, order: np.ndarray, points: np.ndarray, low: np.ndarray, high: np.ndarray,
                 sums: np.ndarray):
        self.order = order.reshape(parts, -1)
        self.n = self.order.shape[1]
        self.count = -(-self.n // BLOCK_PARTS)
        self.points = points.reshape(parts, self.count, BLOCK_PARTS, -1)
        self.low, self.high, self.sums = (a.reshape(parts, self.count, -1) for a in (low, high, sums))

    @classmethod
    def packed(cls, vectors: np.ndarray, parts: int) -> Blocks:
        n = len(vectors)
        cut = vectors.reshape(n, parts, -1).transpose(1, 0, 2)
        order = np.stack([np.argsort(hilbert_keys(own), kind="stable") for own in cut])
        fill = -n % BLOCK_PARTS
        filled = np.concatenate([order, np.repeat(order[:, -1:], fill, axis=1)], axis=1)
        points = np.take_along_axis(cut, filled[:, :, None], axis=1).reshape(parts, -1, BLOCK_PARTS, cut.shape[2])
        sums = points.sum(axis=2, dtype=np.int64)
        sums[:, -1] -= fill * points[:, -1, -1].astype(np.int64)
        return cls(parts, order.astype(np.int32), points, points.min(axis=2), points.max(axis=2), sums)

    def columns(self) -> list[np.ndarray]:
        return [a.ravel() for a in (self.order, self.points, self.low, self.high, self.sums)]

    def short_lists(self, part: int, entries: np.ndarray) -> np.ndarray:
        """For each block, which entries can be the nearest of a part in its box, ties included."""
        low, high = self.low[part][:, None].astype(np.int64), self.high[part][:, None].astype(np.int64)
        least = (np.maximum(np.maximum(low - entries, entries - high), 0) ** 2).sum(axis=-1)
        most = (np.maximum(np.abs(entries - low), np.abs(entries - high)) ** 2).sum(axis=-1)
        return least <= most.min(axis=1, keepdims=True)

    def nearest(self, part: int, entries: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry, the first of equals, and squared distance of every part in the blocks of ``listed``' rows.

        Blocks with equally many listed entries are compared in one step.
        """
        found = np.zeros((self.count, BLOCK_PARTS), np.int64)
        gaps = np.zeros((self.count, BLOCK_PARTS), np.int64)
        lengths = listed.sum(axis=1)
        for length in np.unique(lengths[lengths > 0]).tolist():
            blocks = np.flatnonzero(lengths == length)
            names = np.nonzero(listed[blocks])[1].reshape(-1, length)
            apart = self.points[part][blocks][:, :, None].astype(np.int64) - entries[names][:, None]
            squares = (apart ** 2).sum(axis=-1)
            best = squares.argmin(axis=-1)
            found[blocks] = np.take_along_axis(names, best, axis=1)
            gaps[blocks] = np.take_along_axis(squares, best[:, :, None], axis=2)[:, :, 0]
        return found, gaps

    def add_to(self, totals: np.ndarray, codebooks: np.ndarray) -> None:
        """Add the parts of every entry, and their number in the last column, to ``totals``."""
        sizes = np.full(self.count, BLOCK_PARTS)
        sizes[-1] -= -self.n % BLOCK_PARTS
        for part, entries in enumerate(codebooks):
            listed = self.short_lists(part, entries)
            whole = listed.sum(axis=1) == 1
            only = listed[whole].argmax(axis=1)
            np.add.at(totals[part], only, np.column_stack([self.sums[part][whole], sizes[whole]]))
            found, _ = self.nearest(part, entries, listed & ~whole[:, None])
            mixed = (np.arange(BLOCK_PARTS) < sizes[:, None]) & ~whole[:, None]
            own = self.points[part][mixed]
            np.add.at(totals[part], found[mixed], np.column_stack([own, np.ones(len(own), np.int64)]))

    def codes(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry numbers of every vector, one per part, and its summed squared distance."""
        codes = np.zeros((self.n, len(codebooks)), np.uint8)
        errors = np.zeros(self.n, np.int64)
        for part, entries in enumerate(codebooks):
            found, gaps = self.nearest(part, entries, self.short_lists(part, entries))
            codes[self.order[part], part] = found.ravel()[:self.n]
            errors[self.order[part]] += gaps.ravel()[:self.n]
        return codes, errors


def _packed(rows: DataFrame, parts: int) -> DataFrame:
    """One row for each pack of vectors: their ``row`` structs, and their parts in blocks."""
    schema = T.StructType([T.StructField("row", T.ArrayType(rows.schema["row"].dataType)),
                           *T.StructType.fromDDL(PACKED).fields])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PACK_VECTORS):
                piece = batch.slice(start, PACK_VECTORS)
                n = piece.num_rows
                vectors = piece.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(n, -1)
                own = pa.concat_arrays([piece.column("row")])
                packed = [pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), own)]
                for column in Blocks.packed(vectors, parts).columns():
                    packed.append(pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), pa.array(column)))
                yield pa.RecordBatch.from_arrays(packed, names=schema.names)

    return written(rows.mapInArrow(pack, schema), "vector-blocks")


def _blocks(batch: pa.RecordBatch, parts: int) -> Iterator[tuple[pa.Array, Blocks]]:
    for i in range(batch.num_rows):
        row, *columns = (batch.column(c)[i].values for c in range(batch.num_columns))
        yield row, Blocks(parts, *(c.to_numpy() for c in columns))


def _refined(packs: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean of the parts nearest to it, rounded down; unused ones stay.

    What reaches the driver are the sums of the codebooks, whatever the number of vectors.
    """
    parts, entries, width = codebooks.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for _, blocks in _blocks(batch, parts):
                blocks.add_to(totals, codebooks)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals.ravel()[used])], names=["place", "total"])

    totals = np.zeros(parts * entries * (width + 1), np.int64)
    for place, total in packs.mapInArrow(summed, "place long, total long").groupBy("place").sum("total").collect():
        totals[place] = total
    totals = totals.reshape(parts, entries, width + 1)
    counts = totals[:, :, -1:]
    return np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), codebooks)


def compressed(rows: DataFrame, vector: str, vec_id: str, keep: Sequence[str] = ("*",), parts: int = 16,
               entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes of all complete vectors of ``rows``, and the codebooks (part, entry, component).

    Codebooks start as the parts of the vectors with the ``entries`` (up to
    256) smallest ids and are refined ``rounds`` times. Returns ``row`` (a
    struct of the columns ``keep``), ``code`` (one byte per part) and ``error``
    (squared distance to the entries, in units of 1/256).

    Vectors that are null, or hold a null or non-finite component, are left
    out. Shorter vectors than the longest one count as if zeros followed, as do
    lengths that the parts do not divide; components beyond 262,144 count as
    that. Repeated rows are coded alike. Without vectors there are no rows, and
    codebooks without entries.
    """
    complete = rows.where(is_complete(F.col(vector)))
    longest = complete.agg(F.max(F.size(vector))).first()[0] or 1
    width = -(-longest // parts) * parts
    whole = complete.select(F.struct(*keep).alias("row"), F.col(vec_id).alias("id"), scaled(F.col(vector), width).alias("vector"))
    first = whole.select("id", "vector").orderBy("id", "vector").limit(entries).collect()
    codebooks = np.array([r["vector"] for r in first], np.int64).reshape(len(first), parts, width // parts).transpose(1, 0, 2)
    packs = _packed(whole.select("row", "vector"), parts)
    for _ in range(rounds if first else 0):
        codebooks = _refined(packs, codebooks)
    schema = T.StructType([T.StructField("row", whole.schema["row"].dataType), T.StructField("code", T.BinaryType()),
                           T.StructField("error", T.LongType())])

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, blocks in _blocks(batch, parts):
                codes, errors = blocks.codes(codebooks)
                yield pa.RecordBatch.from_arrays(
                    [row, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors)], names=schema.names)

    return packs.mapInArrow(coded, schema), codebooks
