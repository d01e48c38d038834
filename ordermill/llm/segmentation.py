"""Sample segmentations of texts into SentencePiece pieces, without replacement, and decode them.

All ways to cut a text into pieces form a lattice whose paths have
probabilities.  Adding Gumbel noise to the log-probabilities and taking the
``k`` largest gives ``k`` distinct paths drawn without replacement.  The noise
need not be drawn for every path: that of a set of paths has a known maximum,
so a search can follow the best set (A-star) and draw the noise of its parts as
it divides them.  Each step gives one path and the sets that it leaves beside it.

No piece has a space after another character, so the lattice of a text is a chain
of small lattices, one for each word with all spaces before it.  Those of a
batch's distinct words are built together, and the search runs over all its texts
at once as NumPy arrays.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.tables import lists, release_memory, struct_array
from ordermill.llm.text_arrays import BASE, BASE_INVERSE, BYTE_VALUE, power_table, mixed, slices, utf8

SPACE = "▁"
#: Log-probability of each byte of a character that no piece has.
BYTE_COST = -12.0
#: The 20 bits of a hash that are looked at first are left after this shift.
FIRST_BITS = np.uint64(44)
#: Text that is searched at a time; words that repeat in it are built once.
BATCH_BYTES = 300_000
SAMPLES = "array<struct<ids:array<int>,log_probability:double,log_inclusion:double>>"


@dataclass
class Pieces:
    """The pieces of a model file, as bytes with plain spaces, in order of their ids."""

    texts: list[bytes]
    usable: list[int]
    first_byte: int

    @staticmethod
    def read(path: str) -> Pieces:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(len(names))]
        texts = [b"" if s else n.replace(SPACE, " ").encode() for n, s in zip(names, special)]
        first = names.index("<0x00>")
        for b in range(256):
            texts[first + b] = bytes([b])
        usable = [i for i, s in enumerate(special) if not s and b" " not in texts[i].lstrip(b" ")]
        return Pieces(texts, usable, first)

    @cached_property
    def table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted hashes of the pieces, with their ids and log-probabilities.

        The order of a byte-pair vocabulary is by frequency, which is taken to fall with the rank (Zipf's law).
        The hashes end with one above all others.
        """
        ids = np.array(self.usable)
        sizes = np.array([len(self.texts[i]) for i in self.usable])
        keys = _hashes(*self._joined, np.cumsum(sizes) - sizes, sizes)
        cost = -np.log(np.arange(len(ids)) + 2.7)
        cost -= np.log(np.exp(cost).sum())
        order = np.argsort(keys)
        return np.append(keys[order], np.uint64(2**64 - 1)), ids[order], cost[order]

    @cached_property
    def place(self) -> np.ndarray:
        """For each value of the first bits of a hash, the first key in the table that has it or a higher one."""
        values = np.arange(2**20, dtype=np.uint64) << FIRST_BITS
        return np.searchsorted(self.table[0][:-1], values).astype(np.int32)

    @cached_property
    def begins(self) -> np.ndarray:
        """For each value of the first bits of a hash, whether a piece begins with a string that has it."""
        sizes = np.array([len(self.texts[i]) for i in self.usable])
        starts = np.cumsum(sizes) - sizes
        out = np.zeros(2**20, dtype=bool)
        for length in range(1, self.longest + 1):
            out[_hashes(*self._joined, starts[sizes >= length], length) >> FIRST_BITS] = True
        return out

    @cached_property
    def longest(self) -> int:
        return max(len(self.texts[i]) for i in self.usable)

    @cached_property
    def _joined(self) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b"".join(self.texts[i] for i in self.usable), np.uint8)
        return _prefix_sums(data), power_table(BASE_INVERSE, len(data) + 1)


def _hashes(sums: np.ndarray, inverse: np.ndarray, at: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Hashes of the strings of this length that start at ``at`` in the data with these prefix sums."""
    return (sums[at + length] - sums[at]) * inverse[at]


def _prefix_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUE[data] * power_table(BASE, len(data)), out=sums[1:])
    return sums


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i]``, ``starts[i] + 1``, ... for each ``i``, ``counts[i]`` of them, one after another."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


class Lattice:
    """Pieces that fit at each byte of ``data``, which consists of words one after another.

    Edges are sorted by the byte where they start; ``first[i] : first[i + 1]``
    are those of byte ``i``.  ``log_p`` is the log-probability of an edge among
    those of its byte, given that the word is then cut by chance.
    """

    def __init__(self, data: np.ndarray, end: np.ndarray, pieces: Pieces):
        n = len(data)
        keys, ids, costs = pieces.table
        sums, inverse = _prefix_sums(data), power_table(BASE_INVERSE, n + 1)
        left = end - np.arange(n)
        lead = (data & 0xC0) != 0x80
        found = []
        at, known = np.flatnonzero(lead), np.zeros(n, dtype=bool)
        char = np.ones(n, dtype=np.int64)
        char[data >= 0xC0], char[data >= 0xE0], char[data >= 0xF0] = 2, 3, 4
        for length in range(1, pieces.longest + 1):
            at = at[left[at] >= length]
            h = _hashes(sums, inverse, at, length)
            going = np.flatnonzero(pieces.begins[h >> FIRST_BITS])  # no longer piece can start elsewhere
            at, h = at[going], h[going]
            place = pieces.place[h >> FIRST_BITS]
            low = np.flatnonzero(keys[place] < h)
            while len(low):
                place[low] += 1
                low = low[keys[place[low]] < h[low]]
            hit = np.flatnonzero(keys[place] == h)
            start, place = at[hit], place[hit]
            known[start[char[start] == length]] = True
            found.append((start, start + length, ids[place], costs[place]))
        other = np.flatnonzero(lead & ~known)  # characters without a piece are spelled out in bytes
        found.append((other, np.minimum(other + char[other], end[other]), np.full(len(other), -1), BYTE_COST * char[other]))
        counts = np.bincount(np.concatenate([f[0] for f in found]), minlength=n)
        self.first = np.concatenate(([0], np.cumsum(counts)))
        self.start = np.repeat(np.arange(n), counts)
        self.stop, self.piece, cost = (np.empty(len(self.start), dtype=kind) for kind in (np.int64, np.int64, np.float64))
        free = self.first[:-1].copy()
        for start, stop, piece, value in reversed(found):  # long pieces first: they are the likely ones
            place = free[start]
            self.stop[place], self.piece[place], cost[place] = stop, piece, value
            free[start] = place + 1
        self.end = end

        # From the ends of the words backwards: the total probability of all ways to cut the rest.
        rest = np.zeros(n + 1)
        after = np.where(self.stop == np.repeat(end, counts), n, self.stop)  # nothing is left after a word
        nodes = np.flatnonzero(lead)
        far = left[nodes].astype(np.min_scalar_type(int(left.max()) if n else 0))
        order = np.argsort(far, kind="stable")
        nodes, levels = nodes[order], np.flatnonzero(np.diff(far[order], prepend=0, append=0))
        edges = _ranges(self.first[nodes], counts[nodes])
        then, value = after[edges], cost[edges]
        bounds = np.concatenate(([0], np.cumsum(counts[nodes])))
        for low, high in zip(levels[:-1].tolist(), levels[1:].tolist()):
            part = slice(bounds[low], bounds[high])
            rest[nodes[low:high]] = np.logaddexp.reduceat(value[part] + rest[then[part]], bounds[low:high] - bounds[low])
        self.log_p = np.minimum(0.0, cost + rest[after] - np.repeat(rest[:-1], counts))
        share = np.cumsum(np.exp(self.log_p))
        before = np.concatenate(([0.0], share))[self.first[:-1]]
        self.reach = self.start + np.minimum(1.0, share - np.repeat(before, counts))
        self.reach[self.first[1:][lead] - 1] = np.flatnonzero(lead) + 1.0

    def walk(self, at: np.ndarray, until: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cut each stretch from ``at`` to ``until`` by chance: edges one after another, and their number in each stretch."""
        steps, going, counts, step = [], np.flatnonzero(at < until), np.zeros(len(at), dtype=np.int64), 0
        at = at.copy()
        while len(going):
            step += 1
            wanted = at[going] + _uniform(seeds[going] + np.uint64(step))
            edge = self.first[at[going]]
            short = np.flatnonzero(self.reach[edge] <= wanted)
            while len(short):
                edge[short] += 1
                short = short[self.reach[edge[short]] <= wanted[short]]
            steps.append((going, edge))
            counts[going] += 1
            at[going] = self.stop[edge]
            going = going[at[going] < until[going]]
        offset, edges = np.cumsum(counts) - counts, np.empty(counts.sum(), dtype=np.int64)
        for k, (who, edge) in enumerate(steps):
            edges[offset[who] + k] = edge
        return edges, counts


def _uniform(seeds: np.ndarray) -> np.ndarray:
    """Numbers above 0 and below 1 that depend on the seeds alone."""
    return ((mixed(seeds * np.uint64(BASE)) >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52


def _below(location: np.ndarray, bound: float | np.ndarray, u: np.ndarray) -> np.ndarray:
    """Gumbel noise around ``location`` given that it is below ``bound``."""
    return location - np.log(np.exp(np.minimum(location - bound, 700)) - np.log(u))


class _Search:
    """The A-star search over one text: the paths found so far and the best sets of paths left beside them."""

    def __init__(self, seed: int):
        self.seed, self.paths, self.sets = np.uint64(seed), [], []

    def branch(self, lattice: Lattice) -> tuple[np.ndarray, float] | None:
        """Take the best set: the edges up to and with the one that leaves the old path, and the value."""
        if not self.sets:
            return None
        minus, number, place, taken = heapq.heappop(self.sets)
        edges = self.paths[number][0]
        node = lattice.start[edges[place]]
        options = [e for e in range(lattice.first[node], lattice.first[node + 1]) if e not in taken]
        p = np.exp(lattice.log_p[options])
        mark = np.array([self.seed + np.uint64(len(self.paths) << 40) + np.uint64((place << 8) + len(taken))])
        chosen = options[min(len(options) - 1, int(np.searchsorted(np.cumsum(p), _uniform(mark)[0] * p.sum(), "right")))]
        if len(options) > 1:
            others = p.sum() - np.exp(lattice.log_p[chosen])
            if others > 0:
                location = lattice.log_p[edges[:place]].sum() + np.log(others)
                value = _below(location, -minus, _uniform(mark + np.uint64(1 << 38))[0])
                heapq.heappush(self.sets, (-value, number, place, (*taken, chosen)))
        return np.append(edges[:place], chosen), -minus


def _add_paths(lattice: Lattice, searches: list[_Search], paths: list[np.ndarray], fresh: np.ndarray, values: np.ndarray, number: int, most: int) -> None:
    """Keep path ``number`` of each search, whose edges from ``fresh`` on are new, and the ``most`` best sets that leave it there."""
    edges = np.concatenate(paths)
    ends = np.cumsum([len(p) for p in paths])
    starts = np.concatenate(([0], ends[:-1]))
    log_p = lattice.log_p[edges]
    before = np.empty(len(edges))
    for search, path, low, high in zip(searches, paths, starts.tolist(), ends.tolist()):
        part = log_p[low:high]
        part.cumsum(out=before[low:high])
        search.paths.append((path, float(part.sum())))
    news = ends - starts - fresh
    bounds = np.concatenate(([0], np.cumsum(news)))
    places = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - fresh, news)
    new = places + np.repeat(starts, news)
    with np.errstate(divide="ignore"):
        beside = before[new] - log_p[new] + np.log(-np.expm1(log_p[new]))
    marks = np.repeat(np.array([s.seed for s in searches]), news) + places.astype(np.uint64) + np.uint64(((number + 1) << 40) + (1 << 39))
    minus = -_below(beside, np.repeat(values, news), _uniform(marks))
    for search, path, first, low, high in zip(searches, paths, fresh.tolist(), bounds[:-1].tolist(), bounds[1:].tolist()):
        part = minus[low:high]
        for k in part.argpartition(most)[:most].tolist() if high - low > most else range(high - low):
            if part[k] < np.inf:
                heapq.heappush(search.sets, (part[k], number, first + k, (int(path[first + k]),)))


def sample_segmentations(texts: pa.Array, seeds: np.ndarray, pieces: Pieces, k: int) -> pa.Array:
    """For each text, up to ``k`` distinct samples: piece ids, log-probability and log of the chance to be included."""
    data, bounds = utf8(texts)
    full = np.flatnonzero(np.diff(bounds) > 0)
    if not len(full):
        return _sample_arrays(np.zeros(0), np.zeros(0, dtype=np.int64), np.zeros(0), np.zeros(0), np.zeros(len(texts), dtype=np.int64))
    # A space before each text, as the model has it; then every word starts with its spaces.
    data = np.insert(data, bounds[full], ord(" "))
    begins = bounds[full] + np.arange(len(full))
    space = data == ord(" ")
    opens = space & ~np.append(False, space[:-1])
    opens[begins] = True
    start = np.flatnonzero(opens)
    end = np.append(start[1:], len(data))
    sums = _prefix_sums(data)
    key = mixed((sums[end] - sums[start]) * power_table(BASE_INVERSE, len(data) + 1)[start])
    _, sample, word = np.unique(key, return_index=True, return_inverse=True)
    sizes = (end - start)[sample]
    offset = np.cumsum(sizes) - sizes
    joined = data[_ranges(start[sample], sizes)]
    lattice = Lattice(joined, np.repeat(offset + sizes, sizes), pieces)

    first_word = np.append(np.searchsorted(start, begins), len(start))
    searches = [_Search(int(s)) for s in seeds[full]]
    places = np.arange(len(start)) - np.repeat(first_word[:-1], np.diff(first_word))
    word_seeds = np.repeat(seeds[full], np.diff(first_word)) + (places.astype(np.uint64) << np.uint64(24))
    edges, counts = lattice.walk(offset[word], (offset + sizes)[word], word_seeds)
    ends = np.concatenate(([0], np.cumsum(counts)))[first_word].tolist()
    roots = -np.log(-np.log(_uniform(seeds[full] + np.uint64(7))))
    paths = [edges[low:high] for low, high in zip(ends[:-1], ends[1:])]
    _add_paths(lattice, searches, paths, np.zeros(len(full), dtype=np.int64), roots, 0, k)
    for number in range(1, k):
        branches = [(i, *found) for i, search in enumerate(searches) if (found := search.branch(lattice))]
        if not branches:
            break
        who, heads, values = (list(x) for x in zip(*branches))
        # Where each head ends: after so many words, or within the next one.
        fresh = np.array([len(head) for head in heads])
        stop = lattice.stop[np.concatenate(heads)]
        done = np.add.reduceat(stop == lattice.end[stop - 1], np.cumsum(fresh) - fresh, dtype=np.int64)
        stop = stop[np.cumsum(fresh) - 1]
        who = np.array(who)
        left = first_word[who + 1] - first_word[who] - done
        later = word[_ranges(first_word[who] + done, left)]
        begin, finish = offset[later], (offset + sizes)[later]
        within = np.flatnonzero(stop < lattice.end[stop - 1])
        begin[(np.cumsum(left) - left)[within]] = stop[within]
        marks = np.repeat(seeds[full[who]], left) + (_ranges(np.zeros_like(left), left).astype(np.uint64) << np.uint64(24)) + np.uint64(number << 16)
        edges, counts = lattice.walk(begin, finish, marks)
        ends = np.concatenate(([0], np.cumsum(counts)))[np.concatenate(([0], np.cumsum(left)))].tolist()
        paths = [np.concatenate((head, edges[low:high])) for head, low, high in zip(heads, ends[:-1], ends[1:])]
        _add_paths(lattice, [searches[i] for i in who.tolist()], paths, fresh, np.array(values), number, k - number)

    each = [path for search in searches for path in search.paths]
    found = np.zeros(len(texts), dtype=np.int64)
    found[full] = [len(search.paths) for search in searches]
    bounds = np.repeat([-search.sets[0][0] if search.sets else -np.inf for search in searches], found[full])
    log_p = np.array([p for _, p in each])
    over = log_p - bounds
    included = np.where(over > -30, np.log(-np.expm1(-np.exp(np.clip(over, -30, 700)))), over)
    ids, counts = _ids(lattice, np.concatenate([e for e, _ in each]), np.array([len(e) for e, _ in each]), joined, pieces)
    return _sample_arrays(ids, counts, log_p, included, found)


def _ids(lattice: Lattice, edges: np.ndarray, counts: np.ndarray, data: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of paths one after another, with characters that no piece has as bytes, and their number in each path."""
    ids = lattice.piece[edges]
    spelled = np.flatnonzero(ids < 0)
    start = lattice.start[edges[spelled]]
    sizes = np.ones(len(ids), dtype=np.int64)
    sizes[spelled] = lattice.stop[edges[spelled]] - start
    ends = np.cumsum(sizes)
    out = np.repeat(ids, sizes)
    out[_ranges((ends - sizes)[spelled], sizes[spelled])] = pieces.first_byte + data[_ranges(start, sizes[spelled])].astype(np.int64)
    return out, np.diff(ends[np.cumsum(counts) - 1], prepend=0)


def _sample_arrays(ids: np.ndarray, counts: np.ndarray, log_p: np.ndarray, included: np.ndarray, found: np.ndarray) -> pa.Array:
    columns = {"ids": lists(pa.array(ids.astype(np.int32)), counts), "log_probability": pa.array(log_p), "log_inclusion": pa.array(included)}
    return lists(struct_array(**columns), found)


def sampled_pieces(spark: SparkSession, text: Column, key: Column, model_path: str, k: int = 2, seed: int = 0) -> Column:
    """Array of ``ids, log_probability, log_inclusion``: up to ``k`` distinct segmentations of the whole text.

    They are drawn without replacement, each as probable as the product of its
    pieces; ``log_inclusion`` is the logarithm of the chance that a sample of
    this size has it.  A text with fewer segmentations gives all it has; a null
    or empty one has none.  Equal values of ``key`` and ``seed`` give equal
    samples of a text.
    """
    shared = spark.sparkContext.broadcast(Pieces.read(model_path))

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, seeds in batches:
            numbers = seeds.to_numpy(zero_copy_only=False).view(np.uint64)
            for at, part in slices(texts, BATCH_BYTES):
                yield sample_segmentations(part, numbers[at : at + len(part)], shared.value, k)
        release_memory()

    return F.arrow_udf(run, SAMPLES)(text, F.xxhash64(F.lit(seed), key))


def decoded(pieces: Pieces, ids: list[int]) -> str:
    """The text that was cut into these pieces."""
    return b"".join(map(pieces.texts.__getitem__, ids))[1:].decode()


def decoded_text(spark: SparkSession, ids: Column, model_path: str) -> Column:
    """The text that was cut into the pieces ``ids``: empty for no pieces, null for null."""
    shared = spark.sparkContext.broadcast(Pieces.read(model_path).texts)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        texts = pa.array(shared.value, pa.binary())
        for batch in batches:
            yield _joined_texts(batch, texts)

    return F.arrow_udf(run, "string")(ids)


def _joined_texts(batch: pa.ListArray, texts: pa.BinaryArray) -> pa.Array:
    """The texts of each list of numbers in one piece, without the space that stands before every text."""
    found = texts.take(batch.flatten())
    ends = np.frombuffer(found.buffers()[1], np.int32, len(found) + 1, found.offset * 4)
    counts = pc.fill_null(pc.list_value_length(batch), 0).to_numpy()
    offsets = ends[np.concatenate(([0], np.cumsum(counts)))]
    data = np.frombuffer(found.buffers()[2] or b"", np.uint8)[: ends[-1]]
    filled = counts > 0
    data = np.delete(data, np.concatenate((np.arange(ends[0]), offsets[:-1][filled])))
    offsets = offsets - ends[0] - np.concatenate(([0], np.cumsum(filled)))
    whole = pa.StringArray.from_buffers(len(batch), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))
    return pc.if_else(batch.is_valid(), whole, None)
