"""All ways to cut texts into the pieces of a fixed public vocabulary, for many texts at once.

Texts are UTF-8 bytes with one space in front. No piece has certain neighbouring bytes, so a text falls
apart into short units there, and the same units return all the time. A ``Lattice`` holds each distinct
unit of its texts once, with every piece that fits at every place.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SPACE = "▁"  # how vocabulary files write a space


class Vocabulary:
    """The pieces of a SentencePiece model as bytes. Bytes that are no piece themselves count as their fallback piece."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        plain, fallback = {}, {}
        for i in range(model.get_piece_size()):
            if model.is_byte(i):
                fallback[bytes([int(model.id_to_piece(i)[3:-1], 16)])] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                plain[model.id_to_piece(i).replace(SPACE, " ").encode()] = i
        self.size = model.get_piece_size()
        self.fallback = sorted(fallback.values())
        self.ids = {**fallback, **plain}
        self.pieces = dict(zip([*fallback.values(), *plain.values()], [*fallback, *plain]))

    @cached_property
    def joined(self) -> np.ndarray:
        """For each pair of bytes, 256 * first + second, whether any piece has them side by side."""
        pairs = np.zeros(1 << 16, dtype=bool)
        pairs[[a << 8 | b for piece in self.ids for a, b in zip(piece, piece[1:])]] = True
        return pairs

    @cached_property
    def spelled(self) -> pa.Array:
        """The bytes of each piece by its id, null for control pieces."""
        return pa.array([self.pieces.get(i) for i in range(self.size)], pa.large_binary())

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """The node that each byte leads to from each node, or 0, and the piece id of each node or -1.

        The root is 0. Nodes that lead on come first, so the table has rows for them alone and one of zeros.
        """
        heads = {piece[:end] for piece in self.ids for end in range(len(piece))}
        nodes = {start: i for i, start in enumerate([*sorted(heads), None, *sorted(self.ids.keys() - heads)])}
        leads = np.zeros((len(heads) + 1, 256), dtype=np.int32)
        for start, node in nodes.items():
            if start:
                leads[nodes[start[:-1]], start[-1]] = node
        return leads, np.array([self.ids.get(start, -1) for start in nodes])


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of the byte ranges, alike wherever a range stands."""
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data), BASE)]))
    inverse = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data), BASE_INVERSE)]))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1])])
    return (sums[ends] - sums[starts]) * inverse[starts]


def distinct_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One range of each distinct content, and for every range the number of its content.

    Ranges with equal hashes are compared byte by byte: some patterns of two letters have equal hashes for any base.
    """
    _, sample, unit = np.unique(range_hashes(data, starts, ends), return_index=True, return_inverse=True)
    size, model = ends - starts, sample[unit]
    # The first eight bytes are compared as one number, which settles most ranges.
    words = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(8, dtype=np.uint8)), 8)
    lead = words[starts].view("<u8")[:, 0] << (8 * (8 - np.minimum(size, 8))).astype(np.uint64)
    alike = (size == size[model]) & (lead == lead[model])
    copies = np.flatnonzero(alike & (size > 8) & (model != np.arange(len(starts))))
    for length in np.unique(size[copies]):
        own = copies[size[copies] == length]
        for part in np.array_split(own, len(own) * length // 4_000_000 + 1):
            windows = np.lib.stride_tricks.sliding_window_view(data, length)
            alike[part] = (windows[starts[part]] == windows[starts[model[part]]]).all(axis=1)
    if alike.all():
        return sample, unit
    numbers: dict[bytes, int] = {}
    unit = np.array([numbers.setdefault(data[a:b].tobytes(), len(numbers)) for a, b in zip(starts, ends)])
    return np.unique(unit, return_index=True)[1], unit


class Lattice:
    """The distinct units of ``texts`` and the edges between their places.

    ``unit`` and ``text`` give the distinct unit and the text of every unit in order. Unit u covers
    places ``first[u]`` to ``last[u]``, its end included. Edge e puts ``piece[e]`` from ``start[e]`` to ``end[e]``;
    edges are sorted by start.
    """

    def __init__(self, texts: list[str | None], vocabulary: Vocabulary):
        encoded = [b" " + t.encode() if t else b"" for t in texts]
        data = np.frombuffer(b"".join(encoded), dtype=np.uint8)
        sizes = np.array([len(t) for t in encoded], dtype=np.int64)
        cut = np.ones(len(data) + 1, dtype=bool)
        cut[1:-1] = ~vocabulary.joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
        cut[np.cumsum(sizes)] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        self.text = np.repeat(np.arange(len(texts)), sizes)[starts]
        sample, self.unit = distinct_ranges(data, starts, ends)

        size = (ends - starts)[sample]
        self.last = np.cumsum(size + 1) - 1
        self.first = self.last - size
        self.left = np.repeat(self.last, size + 1) - np.arange(int((size + 1).sum()))  # bytes from each place to its unit's end
        place = np.flatnonzero(self.left)
        own = np.zeros(len(self.left), dtype=np.uint8)
        own[place] = data[place + np.repeat(starts[sample] - self.first, size)]

        leads, pieces = vocabulary.trie
        found, node, length = [], np.zeros(len(place), dtype=np.int64), 0
        while len(place):
            node = leads[np.minimum(node, len(leads) - 1), own[place + length]]
            fits = node > 0
            place, node = place[fits], node[fits]
            length += 1
            whole = pieces[node] >= 0
            found.append((place[whole], np.full(int(whole.sum()), length), pieces[node[whole]]))
            more = self.left[place] > length
            place, node = place[more], node[more]
        start, length, piece = [np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in zip(*found)] or [np.zeros(0, dtype=np.int64)] * 3
        order = np.argsort(start, kind="stable")
        self.start, self.piece = start[order], piece[order]
        self.end = self.start + length[order]

    def _sweep(self, score: np.ndarray, into: np.ndarray, out_of: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Log sums over all paths between each place and the place of depth 0 in its unit."""
        total = np.full((len(self.left), *score.shape[1:]), -np.inf)
        total[depth == 0] = 0
        levels = depth[into]
        order = np.argsort(into, kind="stable") if (into[1:] < into[:-1]).any() else np.arange(len(into))
        # Small numbers are sorted in linear time.
        order = order[np.argsort(levels[order].astype(np.min_scalar_type(levels.max(initial=0))), kind="stable")]
        level, place = levels[order], into[order]
        heads = np.flatnonzero(np.diff(place, prepend=-1))  # the first edge of each place
        bounds = np.searchsorted(level[heads], np.arange(1, level[-1] + 2 if len(level) else 1))
        for a, b in zip(bounds[:-1], bounds[1:]):
            if a == b:
                continue
            first = heads[a]
            edge = order[first:heads[b] if b < len(heads) else None]
            starts = heads[a:b] - first
            ways = score[edge] + total[out_of[edge]]
            most = np.maximum.reduceat(ways, starts)
            counts = np.diff(starts, append=len(edge))
            total[place[heads[a:b]]] = most + np.log(np.add.reduceat(np.exp(ways - np.repeat(most, counts, axis=0)), starts))
        return total

    def rest(self, score: np.ndarray) -> np.ndarray:
        """For edge scores (one column for each model, or none), the log sum over all ways from each place to its unit's end."""
        return self._sweep(score, self.start, self.end, self.left)

    def so_far(self, score: np.ndarray) -> np.ndarray:
        """The log sum over all ways from its unit's start to each place."""
        size = self.last - self.first
        return self._sweep(score, self.end, self.start, np.repeat(size, size + 1) - self.left)
