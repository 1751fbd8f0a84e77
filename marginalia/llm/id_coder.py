"""Compress token ids: predictions of order 0 to 2 are mixed and drive a range coder.

A frame holds the ids of a run of documents, cut into blocks of BLOCK ids. Each block
starts with an empty model and has a checksum, so damage stays within it. One more
checksum covers the header and tables before the blocks. All blocks of a frame are coded
side by side, one id of each at a time, with numpy.

For each id, the ids that last followed the same one and the same two ids are the
predictions of order 1 and 2; how often they hold sets their weights in the mixture. The
rest of the mixture is order 0, the frequencies of ids in the frame.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TIDS\x02"
HEADER = struct.Struct("<5sIQIIB")
CHECKSUM = struct.Struct("<I")
BLOCK = 1024
#: Slots of each context table of a block.
SLOTS = 256
WEIGHT_BITS, ORDER0_BITS = 16, 20
TOTAL_BITS = WEIGHT_BITS + ORDER0_BITS
HIT, MISS = 31_000, 200
_LOW48 = np.uint64((1 << 48) - 1)
_16, _48 = np.uint64(16), np.uint64(48)


class _Model:
    """Predictions and their weights, for all blocks at once. Ids are kept plus one; 0 is no id yet."""

    def __init__(self, blocks: int, dtype):
        self.rows = np.arange(blocks, dtype=np.int64) * SLOTS
        self.after_one = np.zeros(blocks * SLOTS, dtype)
        self.after_two = np.zeros(blocks * SLOTS, dtype)
        self.last = np.zeros(blocks, np.int64)
        self.at_one = self.at_two = self.rows
        self.weight_one = np.full(blocks, 2000, np.int64)
        self.weight_two = np.full(blocks, 2000, np.int64)

    def predict(self) -> None:
        """Set the predicted ids and the shares of order 2 and 1; a missing prediction has no share."""
        self.one, self.two = self.after_one[self.at_one], self.after_two[self.at_two]
        self.share_two = self.weight_two * (self.two > 0)
        self.share_one = self.weight_one * ((self.one > 0) & (self.one != self.two))

    def update(self, ids: np.ndarray) -> None:
        known = ids + 1
        self.weight_two += (np.where(self.two == known, HIT, MISS) - self.weight_two) >> 4
        self.weight_one += (np.where(self.one == known, HIT, MISS) - self.weight_one) >> 4
        self.after_one[self.at_one] = known
        self.after_two[self.at_two] = known
        self.at_one = self.rows + (known * 0x9E37 >> 7) % SLOTS
        self.at_two = self.rows + ((known * 0x9E37 >> 5) + self.last * 0x6A5 >> 2) % SLOTS
        self.last = known


def _narrow(low: np.ndarray, range_: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
    range_ >>= np.uint64(TOTAL_BITS)
    low += range_ * start
    range_ *= size


def _settled(low: np.ndarray, range_: np.ndarray) -> np.ndarray:
    """Blocks whose range is so small that their top 16 bits are final; a range across a boundary is cut at it."""
    lanes = np.flatnonzero(range_ <= _LOW48)
    if len(lanes):
        room = _LOW48 - (low[lanes] & _LOW48) + np.uint64(1)
        range_[lanes] = np.minimum(range_[lanes], room)
    return lanes


def _order0(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids that occur and their frequencies, at least 1 each, with 2**ORDER0_BITS in all."""
    counts = np.bincount(ids)
    present = np.flatnonzero(counts)
    share = np.maximum(1, counts[present] * ((1 << ORDER0_BITS) - len(present)) // len(ids))
    share[np.argmax(share)] += (1 << ORDER0_BITS) - share.sum()
    return present, share


def _with_checksum(front: bytes) -> bytes:
    return CHECKSUM.pack(zlib.crc32(front)) + front


def encode_frame(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """A frame of ``ids``, the ids of the documents ``doc_ids`` one after another."""
    dtype = np.uint16 if ids.max(initial=0) < 65_535 else np.uint32
    head = HEADER.pack(MAGIC, len(doc_ids), len(ids), 0, 0, np.dtype(dtype).itemsize)
    tables = [np.asarray(doc_ids, "<i8").tobytes(), np.asarray(lengths, "<u4").tobytes()]
    if not len(ids):
        return _with_checksum(b"".join([head, *tables]))
    present, share = _order0(ids)
    start0, size0 = np.zeros(present[-1] + 1, np.int64), np.zeros(present[-1] + 1, np.int64)
    start0[present], size0[present] = np.cumsum(share) - share, share

    blocks = -(-len(ids) // BLOCK)
    padded = np.full(blocks * BLOCK, ids[-1], np.int64)
    padded[: len(ids)] = ids
    columns = np.ascontiguousarray(padded.reshape(blocks, BLOCK).T)
    model = _Model(blocks, dtype)
    low, range_ = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    room = BLOCK * 3 + 1
    out, used = np.zeros(blocks * room, "<u2"), np.arange(blocks) * room

    for now in columns:
        model.predict()
        known, rest = now + 1, (1 << WEIGHT_BITS) - model.share_two - model.share_one
        by_two = model.two == known
        by_one = (model.one == known) & ~by_two
        start = np.where(by_two, 0, np.where(by_one, model.share_two << ORDER0_BITS, ((model.share_two + model.share_one) << ORDER0_BITS) + rest * start0[now]))
        size = np.where(by_two, model.share_two << ORDER0_BITS, np.where(by_one, model.share_one << ORDER0_BITS, rest * size0[now]))
        _narrow(low, range_, start.view(np.uint64), size.view(np.uint64))
        while len(lanes := _settled(low, range_)):
            out[used[lanes]] = low[lanes] >> _48
            used[lanes] += 1
            low[lanes] <<= _16
            range_[lanes] <<= _16
        model.update(now)
    out[used] = (low + _LOW48) >> _48  # a value within the last range
    used += 1 - np.arange(blocks) * room

    parts = [out[i * room : i * room + n].tobytes() for i, n in enumerate(used.tolist())]
    sums = np.fromiter(map(zlib.crc32, parts), "<u4", blocks)
    head = HEADER.pack(MAGIC, len(doc_ids), len(ids), blocks, len(present), np.dtype(dtype).itemsize)
    tables += [x.astype("<u4").tobytes() for x in (present, share, used, sums)]
    return b"".join([_with_checksum(b"".join([head, *tables])), *parts])


def decode_frame(frame: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """doc_ids, lengths and ids of a frame. Raises ValueError if the frame or a block is damaged."""
    magic, documents, count, blocks, distinct, width = HEADER.unpack_from(frame, CHECKSUM.size)
    if magic != MAGIC:
        raise ValueError("not a frame of token ids")
    at = CHECKSUM.size + HEADER.size
    if CHECKSUM.unpack_from(frame)[0] != zlib.crc32(frame[CHECKSUM.size : at + 12 * documents + 8 * (distinct + blocks)]):
        raise ValueError("the header or tables of a frame are damaged")

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(frame, kind, n, at)
        at += found.nbytes
        return found

    doc_ids, lengths = take("<i8", documents), take("<u4", documents)
    if not count:
        return doc_ids, lengths, np.empty(0, np.uint32)
    present, share, used, sums = (take("<u4", n).astype(np.int64) for n in (distinct, distinct, blocks, blocks))
    ends = at + np.cumsum(used) * 2
    words = np.zeros((blocks, used.max() + 4), np.uint64)  # past its end a block reads zeros
    for i, (end, n, expected) in enumerate(zip(ends.tolist(), used.tolist(), sums.tolist(), strict=True)):
        part = frame[end - 2 * n : end]
        if zlib.crc32(part) != expected:
            raise ValueError(f"block {i} is damaged")
        words[i, :n] = np.frombuffer(part, "<u2")
    row = words.shape[1]
    code = words[:, 0] << _48 | words[:, 1] << np.uint64(32) | words[:, 2] << _16 | words[:, 3]
    words, read = words.ravel(), np.arange(blocks) * row + 4

    start0, slot = np.cumsum(share) - share, np.repeat(np.arange(distinct), share)
    model = _Model(blocks, np.uint16 if width == 2 else np.uint32)
    low, range_ = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    columns = np.empty((BLOCK, blocks), np.uint32)
    last = len(words) - 1
    for step in range(BLOCK):
        model.predict()
        two, one = model.share_two << ORDER0_BITS, model.share_one << ORDER0_BITS
        rest = (1 << WEIGHT_BITS) - model.share_two - model.share_one
        value = ((code - low) // (range_ >> np.uint64(TOTAL_BITS))).view(np.int64)
        by_two, by_one = value < two, value < two + one
        which = slot[np.minimum(np.maximum(value - two - one, 0) // rest, (1 << ORDER0_BITS) - 1)]
        now = np.where(by_two, model.two.astype(np.int64) - 1, np.where(by_one, model.one.astype(np.int64) - 1, present[which]))
        start = np.where(by_two, 0, np.where(by_one, two, two + one + rest * start0[which]))
        size = np.where(by_two, two, np.where(by_one, one, rest * share[which]))
        _narrow(low, range_, start.view(np.uint64), size.view(np.uint64))
        while len(lanes := _settled(low, range_)):
            code[lanes] = code[lanes] << _16 | words[np.minimum(read[lanes], last)]
            read[lanes] += 1
            low[lanes] <<= _16
            range_[lanes] <<= _16
        model.update(now)
        columns[step] = now
    return doc_ids, lengths, columns.T.ravel()[:count]
