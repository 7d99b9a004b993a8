"""Sampled segmentations of texts into pieces of a SentencePiece vocabulary.

All ways to cut a text into pieces form a lattice. Each document gets its k
segmentations of largest perturbed probability (Gumbel top-k): a sample without
replacement. Backward sums over the lattice tell what every unfinished path can
still reach, so an A* search finds them in order: it follows the best path to the
end, files the paths that branch off it under their perturbed bounds, and
goes on with the best of these. Random numbers depend on the document's id only.

A space after another sign begins a new word and no piece spans two, so the lattice
of a text is the chain of its words' lattices, which are built once for each distinct
word. Further spaces belong to the word they lead to: some pieces hold several.
"""

from __future__ import annotations

import zlib
from collections.abc import Generator, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from netspend.llm.common import free_memory, slices

SPACE = "▁"
#: A piece of rank r in the vocabulary has a probability in proportion to 1 / (r + FLATTEN).
FLATTEN = 10
#: Text whose lattices are built at once; they take some 300 times as much.
TEXT_BYTES = 256 << 10
#: Beginnings of pieces are looked up by so many bits of their hash first.
BUCKET_BITS = 18
_BASE, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class Vocabulary:
    def __init__(self, model: bytes):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = self.model.get_piece_size()
        self.bytes = np.array([self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        special = set(self.bytes.tolist())
        normal = [i for i in range(self.size)
                  if i not in special and not (self.model.is_control(i) or self.model.is_unknown(i))]
        weight = 1 / (np.arange(len(normal) + 1) + FLATTEN)
        order = sorted(normal, key=lambda i: -self.model.get_score(i))
        self.log_prob = np.zeros(self.size)
        self.log_prob[order] = np.log(weight[:-1] / weight.sum())
        self.byte_log_prob = float(np.log(weight[-1] / weight.sum()))
        pieces, starts = {}, set()
        for i in normal:
            h = 0
            for sign in self.model.id_to_piece(i):
                h = (h * int(_BASE) + ord(sign) + 1) % 2 ** 64
                starts.add(h)
            pieces[h] = i
        hashes = np.array(list(starts), np.uint64)
        keys = hashes * _SPREAD
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.uint64(2 ** 64 - 1))
        self.piece_at = np.array([pieces.get(h, -1) for h in hashes[order].tolist()] + [-1], np.int32)
        self.bucket = np.searchsorted(self.keys, np.arange(1 << BUCKET_BITS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS))

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether a piece begins with the signs of each hash, and the piece that these are or -1."""
        keys = hashes * _SPREAD
        place = self.bucket[keys >> np.uint64(64 - BUCKET_BITS)]
        below = np.flatnonzero(self.keys[place] < keys)
        while len(below):
            place[below] += 1
            below = below[self.keys[place[below]] < keys[below]]
        known = self.keys[place] == keys
        return known, np.where(known, self.piece_at[place], -1)


@lru_cache(maxsize=1)
def vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


class Lattice:
    """Edges of the lattices of ``words``, by the node they leave. Node
    ``first[w]`` begins word w. Piece numbers from ``size`` on stand for single
    characters outside the vocabulary, which are written as bytes."""

    def __init__(self, words: list[str], vocab: Vocabulary):
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        lengths = np.array([len(w) for w in words])
        word = np.repeat(np.arange(len(words)), lengths)
        ends = np.cumsum(lengths)
        left = np.repeat(ends, lengths) - np.arange(len(codes))
        self.first = ends - lengths + np.arange(len(words))
        at, hashed, step, found = np.arange(len(codes)), np.zeros(len(codes), np.uint64), 0, []
        single = np.zeros(len(codes), bool)
        while len(at):
            hashed = hashed * _BASE + (codes[at + step] + 1).astype(np.uint64)
            step += 1
            known, piece = vocab.look_up(hashed)
            hit = np.flatnonzero(piece >= 0)
            start, piece = at[hit], piece[hit]
            found.append((start, np.full(len(hit), step), piece, vocab.log_prob[piece]))
            if step == 1:
                single[start] = True
            on = np.flatnonzero(known & (left[at] > step))
            at, hashed = at[on], hashed[on]
        other = np.flatnonzero(~single)
        signs = codes[other]
        n_bytes = 1 + (signs > 0x7F) + (signs > 0x7FF) + (signs > 0xFFFF)
        found.append((other, np.ones(len(other), int), vocab.size + signs, vocab.byte_log_prob * n_bytes))
        start, size, piece, log_prob = (np.concatenate(x) for x in zip(*found))
        source, remaining = start + word[start], left[start]
        order = np.argsort(source, kind="stable")
        source, target, log_prob, self.piece, remaining = (
            x[order] for x in (source, source + size, log_prob, piece, remaining))
        # the last characters of words come first: what follows them is known
        order = np.argsort(remaining.astype(np.uint16) if remaining.max() < 1 << 16 else remaining, kind="stable")
        reach = np.zeros(len(codes) + len(words))
        cuts = np.concatenate([[0], np.cumsum(np.bincount(remaining))])
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            edges = order[a:b]
            nodes = source[edges]
            value = log_prob[edges] + reach[target[edges]]
            begins = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))
            top = np.maximum.reduceat(value, begins)
            spread = np.exp(value - np.repeat(top, np.diff(np.append(begins, b - a))))
            reach[nodes[begins]] = top + np.log(np.add.reduceat(spread, begins))
        self.source, self.target, self.piece = (x.astype(np.int32) for x in (source, target, self.piece))
        self.share = log_prob + reach[target] - reach[source]
        self.begin = np.searchsorted(source, np.arange(len(reach) + 1)).astype(np.int32)
        self.final = self.begin[:-1] == self.begin[1:]
        chance = np.exp(self.share)
        total = np.cumsum(chance)
        before = np.concatenate([[0], total])
        #: The share of the edges before each one that leave the same node.
        self.before = before[:-1] - before[self.begin[source]]
        with np.errstate(divide="ignore"):
            self.others = np.log(np.maximum(1 - chance, 0))
        self.others[self.share > -1e-12] = -np.inf

    def walk(self, texts: list[np.ndarray], randoms: list[np.random.Generator]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For the nodes of each text: edges from each to the end of its word, drawn by
        probability, and the number of the node. Each text has its own random numbers."""
        sizes = np.array([len(t) for t in texts])
        nodes = np.concatenate(texts)
        owner, number, steps = np.repeat(np.arange(len(texts)), sizes), np.arange(len(nodes)), []
        length = np.zeros(len(nodes), np.int64)
        while len(nodes):
            drawn = np.concatenate([r.random(n) for r, n in zip(randoms, np.bincount(owner, minlength=len(texts)).tolist())])
            edge = self.begin[nodes + 1] - 1  # the longest piece, which is the likeliest
            over = np.flatnonzero(self.before[edge] > drawn)
            while len(over):
                edge[over] -= 1
                over = over[self.before[edge[over]] > drawn[over]]
            steps.append((number, edge))
            length[number] += 1
            nodes = self.target[edge]
            on = np.flatnonzero(~self.final[nodes])
            nodes, number, owner = nodes[on], number[on], owner[on]
        ends = np.concatenate([[0], np.cumsum(length)])
        edges = np.empty(ends[-1], np.int32)
        for step, (number, edge) in enumerate(steps):
            edges[ends[number] + step] = edge
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        return [(edges[ends[a]:ends[b]], np.repeat(np.arange(b - a), length[a:b])) for a, b in zip(bounds, bounds[1:])]

    def sample(self, words: np.ndarray, k: int, random: np.random.Generator) -> list[tuple[np.ndarray, float, float]]:
        """Up to k different paths through ``words``: edges, log probability and
        log probability of being among the sample."""
        return self.samples([words], k, [random])[0]

    def samples(self, texts: list[np.ndarray], k: int, randoms: list[np.random.Generator]) -> list[list[tuple]]:
        """``sample`` for several texts, whose searches advance together."""
        searches = [self._search(self.first[words], k, random) for words, random in zip(texts, randoms)]
        wanted, out = {i: next(search) for i, search in enumerate(searches)}, [[] for _ in texts]
        while wanted:
            walked = self.walk(list(wanted.values()), [randoms[i] for i in wanted])
            going, wanted = wanted, {}
            for i, found in zip(going, walked):
                try:
                    wanted[i] = searches[i].send(found)
                except StopIteration as end:
                    out[i] = end.value
        return out

    def _search(self, nodes: np.ndarray, k: int, random: np.random.Generator) -> Generator[np.ndarray, tuple, list[tuple]]:
        """The search in one text. It yields the nodes to walk from and is sent the walk."""
        paths: list[tuple] = []

        def file(edges: np.ndarray, numbers: np.ndarray, since: int, used: list[int], value: float) -> None:
            """Keep a path, with the perturbed bounds of all that leave it from step ``since`` on."""
            share = self.share[edges]
            mass = (np.cumsum(share) - share)[since:]
            rest = self.others[edges[since:]]
            with np.errstate(divide="ignore"):
                if used:
                    rest[0] = np.log(max(0.0, 1 - np.exp(self.share[used]).sum()))
                    if len(used) == self.begin[self.source[edges[since]] + 1] - self.begin[self.source[edges[since]]]:
                        rest[0] = -np.inf
                mass += rest
                bounds = mass - np.log(np.exp(np.minimum(mass - value, 700)) + random.exponential(size=len(share))[since:])
            bounds[~np.isfinite(mass)] = -np.inf
            paths.append((edges, numbers, since, used, bounds, float(share.sum())))

        edges, numbers = yield nodes
        file(edges, numbers, 0, [], random.gumbel())
        while True:
            best = max(range(len(paths)), key=lambda i: paths[i][4].max(initial=-np.inf))
            edges, numbers, since, used, bounds, _ = paths[best]
            limit = bounds.max(initial=-np.inf)
            if len(paths) == k or limit == -np.inf:
                break
            step = int(bounds.argmax())
            bounds[step] = -np.inf
            step += since
            taken = [*used] if used and step == since else [int(edges[step])]
            node = self.source[edges[step]]
            choice = np.array([e for e in range(self.begin[node], self.begin[node + 1]) if e not in taken])
            chance = np.exp(self.share[choice] - self.share[choice].max())
            new = int(random.choice(choice, p=chance / chance.sum()))
            ahead = self.target[new:new + 1]
            ahead = ahead[~self.final[ahead]]
            tail, tail_numbers = yield np.concatenate([ahead, nodes[numbers[step] + 1:]])
            file(np.concatenate([edges[:step], [new], tail]),
                 np.concatenate([numbers[:step + 1], tail_numbers + numbers[step] + 1 - len(ahead)]),
                 step, [*taken, new], limit)
        with np.errstate(over="ignore", divide="ignore"):
            return [(p[0], p[5], 0.0 if limit == -np.inf else
                     p[5] - limit if p[5] - limit < -30 else float(np.log(-np.expm1(-np.exp(p[5] - limit)))))
                    for p in paths]


def spaced_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words with all spaces before them, the number of each word of
    ``texts`` among these, and where each text begins and ends."""
    parts = pc.split_pattern(texts, " ")
    distinct = parts.values.dictionary_encode()
    plain, codes, bounds = distinct.dictionary.to_numpy(zero_copy_only=False).tolist(), distinct.indices.to_numpy(), parts.offsets.to_numpy()
    words = [SPACE + w for w in plain]
    # an empty part is a space that another one follows, unless it ends its text
    closes = codes != (plain.index("") if "" in plain else -1)
    closes[bounds[1:] - 1] = True
    ends = np.flatnonzero(closes)
    codes, more = codes[ends].astype(np.int64), np.diff(ends, prepend=-1) - 1
    wide = np.flatnonzero(more)
    keys, number = np.unique(more[wide] * len(plain) + codes[wide], return_inverse=True)
    codes[wide] = len(plain) + number
    words += [SPACE * (k // len(plain)) + words[k % len(plain)] for k in keys.tolist()]
    return words, codes, np.concatenate([[0], np.cumsum(closes)])[bounds]


def sample_segmentations(docs: DataFrame, model: bytes, k: int, seed: int = 0) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``), up to k different
    segmentations: ``sample`` from 1, piece ``ids``, ``log_prob``,
    ``log_inclusion``, the log probability of being drawn, and ``text_crc32``,
    by which a decoded text can be checked.

    NULL and empty texts have the empty segmentation alone. Rows that repeat a
    doc_id and text get the same samples; rows without doc_id share one seed.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(shared.value)
        for batch in slices(batches, 1, TEXT_BYTES):
            texts = pc.fill_null(batch.column(1), "")
            words, codes, bounds = spaced_words(texts)
            lattice, keys = Lattice(words, vocab), batch.column(0).to_pylist()
            filled = pc.greater(pc.binary_length(texts), 0).to_pylist()
            found = lattice.samples(
                [codes[a:b] if full else codes[:0] for full, a, b in zip(filled, bounds, bounds[1:])], k,
                [np.random.Generator(np.random.SFC64([seed, (key or 0) & (2 ** 64 - 1), key is None])) for key in keys])
            checks = [zlib.crc32(text.as_buffer() or b"") for text in texts]
            rows = [(key, i + 1, edges, p, q, check) for key, check, paths in zip(keys, checks, found)
                    for i, (edges, p, q) in enumerate(paths)]
            keys, places, edges, probs, inclusions, checks = zip(*rows)
            ids, ends = _ids(lattice.piece[np.concatenate(edges)], np.cumsum([0, *map(len, edges)]), vocab)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(places, pa.int32()),
                 pa.ListArray.from_arrays(ends.astype(np.int32), ids), pa.array(probs, pa.float64()),
                 pa.array(inclusions, pa.float64()), pa.array(checks, pa.int64())],
                ["doc_id", "sample", "ids", "log_prob", "log_inclusion", "text_crc32"])
            del lattice, rows, found, edges, ids
        free_memory()

    return docs.select("doc_id", "text").mapInArrow(
        sampled, "doc_id long, sample int, ids array<int>, log_prob double, log_inclusion double, text_crc32 long")


def _ids(pieces: np.ndarray, ends: np.ndarray, vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Vocabulary ids, with other characters spelled in byte pieces, and where each row ends in them."""
    other = np.flatnonzero(pieces >= vocab.size)
    if not len(other):
        return pieces, ends
    signs, sign = np.unique(pieces[other] - vocab.size, return_inverse=True)
    spelled = [vocab.bytes[list(chr(c).encode())] for c in signs.tolist()]
    sizes = np.array([len(x) for x in spelled])
    width = np.ones(len(pieces), np.int64)
    width[other] = sizes[sign]
    begins = np.concatenate([[0], np.cumsum(width)])
    ids, n = np.repeat(pieces, width), sizes[sign]
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    ids[np.repeat(begins[other], n) + within] = np.concatenate(spelled)[np.repeat((np.cumsum(sizes) - sizes)[sign], n) + within]
    return ids, begins[ends]


def decode(rows: DataFrame, model: bytes) -> DataFrame:
    """``rows`` with the ``text`` that their ``ids`` spell. NULL ids spell an empty text."""
    rows = rows.drop("text")
    shared, at = rows.sparkSession.sparkContext.broadcast(model), rows.columns.index("ids")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = vocabulary(shared.value).model
        for batch in slices(batches, at, 1 << 20):
            ids = batch.column(at)
            counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
            pieces, ends = ids.flatten().to_numpy().tolist(), np.cumsum(counts).tolist()
            texts = [model.decode(pieces[a:b]) for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])
        free_memory()

    return rows.mapInArrow(decoded, T.StructType([*rows.schema.fields, T.StructField("text", T.StringType())]))
