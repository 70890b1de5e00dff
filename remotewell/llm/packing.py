"""Packing tokenised documents into fixed-length training sequences.

Documents are cut at full windows; what remains of each is packed by
Karmarkar-Karp multiway differencing.  Every remainder starts as a partial
partition of its own.  The two partial partitions with the largest imbalance
are merged again and again, the fullest windows of one onto the emptiest of the
other, until one partition with near-equal windows is left.  If its fullest
window exceeds the capacity, the window count rises and the block is packed
anew.  Each task packs its own documents in blocks, so no token is shuffled and
the memory of a task is that of one block, however large the table or one of
its documents' groups is.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from remotewell.llm.common import key_and_text, pieces
from remotewell.llm.tokens import encoder

WINDOW = 2048
#: Token count of a block of remainders that is packed together.
BLOCK_TOKENS = 1 << 18
#: Longest piece of a remainder, as a part of the capacity.  Windows of a few large pieces can't
#: be made equal; with many pieces each they come within a few tokens of each other.
PIECE_SHARE = 8

def difference(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window (0 to ``windows`` - 1) of each size, by multiway differencing."""
    count = len(sizes)
    children: list[tuple[np.ndarray, np.ndarray, int]] = []
    made = count
    heap = [(-int(s), i, np.array([s]), np.array([i])) for i, s in enumerate(sizes.tolist())]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tie, a, own), (_, _, b, other) = heapq.heappop(heap), heapq.heappop(heap)
        shared = max(0, len(a) + len(b) - windows)
        if shared:
            # The emptiest windows of one take the fullest of the other.
            left, right = own[len(a) - shared:], other[:shared][::-1]
            children.append((left, right, made))
            sums = np.concatenate([a[:len(a) - shared], a[len(a) - shared:] + b[:shared][::-1], b[shared:]])
            nodes = np.concatenate([own[:len(a) - shared], np.arange(made, made + shared), other[shared:]])
            made += shared
        else:
            sums, nodes = np.concatenate([a, b]), np.concatenate([own, other])
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        spread = sums[0] - (sums[-1] if len(sums) == windows else 0)
        heapq.heappush(heap, (-int(spread), tie, sums, nodes[order]))
    window = np.zeros(made, np.int64)
    if heap:
        window[heap[0][3]] = np.arange(len(heap[0][3]))
    for left, right, first in reversed(children):
        window[left] = window[right] = window[first:first + len(left)]
    return window[:count]


def fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Windows of near-equal sums, none above ``capacity``; every size must fit alone."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = difference(sizes, windows)
        fullest = int(np.bincount(window, sizes, windows).max(initial=0))
        if fullest <= capacity:
            return window
        windows += max(1, windows // 200)


def cut(lengths: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, start, length) of the pieces of at most ``longest`` tokens each document is cut into."""
    pieces = -(-lengths // longest)
    doc = np.repeat(np.arange(len(lengths)), pieces)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * longest
    return doc, start, np.minimum(longest, lengths[doc] - start)


def pack_block(lengths: np.ndarray, capacity: int = WINDOW) -> tuple[np.ndarray, ...]:
    """Pack documents of the given token counts.

    Returns (document, start, length, sequence, offset) of each piece, the
    sequences numbered from 0 without gaps.
    """
    rest = lengths % capacity
    whole = cut(lengths - rest, capacity)
    doc, start, size = cut(rest, max(1, capacity // PIECE_SHARE))
    window = fit(size, capacity)
    sequences = int(window.max(initial=-1)) + 1
    order = np.argsort(window, kind="stable")
    doc, start, size, window = doc[order], (start + (lengths - rest)[doc])[order], size[order], window[order]
    before = np.cumsum(size) - size
    first = np.searchsorted(window, window)
    offset = before - before[first] if len(window) else before
    return (np.concatenate([whole[0], doc]), np.concatenate([whole[1], start]), np.concatenate([whole[2], size]),
            np.concatenate([sequences + np.arange(len(whole[0])), window]),
            np.concatenate([np.zeros(len(whole[0]), np.int64), offset]))


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                   end_id: int = 1, capacity: int = WINDOW) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    One row per piece: the document's key as ``doc_id``, ``start`` (its tokens
    before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens`` (with the end id), ``sequence_id`` and ``offset`` in that
    sequence.  A null or empty text is a document of the end id alone.
    Repeated rows and null keys are packed like any other; other columns of
    ``docs`` are ignored; an empty table gives no rows.
    """
    rows = key_and_text(docs, key, text)
    kind = rows.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        sequences = TaskContext.get().partitionId() << 33
        keys, held, waiting = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal sequences
            doc, start, length, sequence, offset = pack_block(np.array([len(x) for x in held]), capacity)
            pieces = [held[d][s:s + n].astype("<u4").tobytes() for d, s, n in zip(doc, start, length)]
            out = pa.RecordBatch.from_pydict({
                "doc_id": pa.concat_arrays(keys).take(pa.array(doc)), "start": start, "length": length,
                "ids": pa.array(pieces, pa.binary()), "doc_tokens": np.array([len(held[d]) for d in doc], np.int64),
                "sequence_id": sequences + sequence, "offset": offset})
            sequences += int(sequence.max()) + 1
            keys.clear()
            held.clear()
            return out

        for part in pieces(batches, 256):
            ids = [np.append(x, np.uint32(end_id)) for x in encode(part["text"].to_pylist())]
            keys.append(part["doc_id"])
            held.extend(ids)
            waiting += sum(map(len, ids))
            if waiting >= BLOCK_TOKENS:
                yield packed()
                waiting = 0
        if held:
            yield packed()
        encode.forget()

    return rows.mapInArrow(pack, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, "
                                 "sequence_id long, offset long")
