"""The best segmentations of texts into the pieces of a SentencePiece model.

A text's segmentations are the paths through the lattice of pieces that match
it, a path's score is the sum of its pieces' scores, and a character without a
piece becomes its bytes at a penalty. A forward Viterbi pass finds the best
score up to every position. These scores tell a search from the end exactly
what is still to be gained, so A* meets complete paths in order of score.

No piece reaches across certain places, such as the one before a space. The
lattice falls apart there: each distinct part is searched once, and the best
segmentations of a whole text change its best one where that costs least.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.texts import id_and_text, slices

SPACE = "▁"
# Parts of a text: cut before spaces, around line ends and between a letter and a full stop or comma.
PART = re.compile(r"\n| *[^ \n]*[A-Za-zÀ-ɏ](?=[.,])| *[^ \n]+| +")
CROSSING = re.compile(f"[^{SPACE}]{SPACE}|\n|[A-Za-zÀ-ɏ][.,]")
# Distinct parts whose segmentations a worker remembers; when full, it starts anew.
REMEMBERED_PARTS = 200_000
NONE = -1e300


class Segmenter:
    """N-best segmentation with the pieces of one model file."""

    def __init__(self, path: str, n_best: int):
        from ahocorasick import Automaton
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        pieces = {model.id_to_piece(i): (i, model.get_score(i)) for i in plain}
        if any(CROSSING.search(p) for p in pieces):
            raise ValueError(f"{path} has pieces that reach across the places where texts are cut")
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        if len(self.byte_ids) < 256:
            raise ValueError(f"{path} has no pieces for single bytes")
        # a beginning of a longer piece has an entry too, so that a search knows when to stop
        self.pieces = {p[:n]: None for p in pieces for n in range(1, len(p))} | pieces
        self.penalty = min(s for _, s in pieces.values() if s > -1e6) - 10
        self.singles = {p for p in pieces if len(p) == 1}
        self.matches = Automaton()
        for p, (i, score) in pieces.items():
            self.matches.add_word(p, (len(p), score, i.to_bytes(4, "little")))
        self.matches.make_automaton()
        self.n_best = n_best
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.names: list[str] = []
        self.best: list[tuple[float, float, bytes]] = []

    def _edges(self, text: str, i: int) -> list[tuple[int, float, tuple[int, ...]]]:
        """The pieces that start at ``i``: where each ends, its score and ids."""
        pieces, found = self.pieces, []
        for j in range(i + 1, len(text) + 1):
            piece = pieces.get(text[i:j], 0)
            if piece == 0:
                break
            if piece:
                found.append((j, piece[1], (piece[0],)))
        if not found or found[0][0] > i + 1:
            found.append((i + 1, self.penalty, self._bytes(text[i])))
        return found

    def _bytes(self, character: str) -> tuple[int, ...]:
        return tuple(self.byte_ids[b] for b in character.encode())

    def forward(self, text: str) -> tuple[list[float], list[float], list]:
        """The best and the second best score up to each position of a part,
        and the last edge of the best path there."""
        n = len(text)
        best, second, last = [0.0] + [NONE] * n, [NONE] * (n + 1), [None] * (n + 1)
        if self.singles.issuperset(text):
            # all pieces in the text by where they end, so that what ends earlier is complete
            for end, (size, score, piece) in self.matches.iter(text):
                end += 1
                start = end - size
                value = best[start] + score
                if value > best[end]:
                    below = second[start] + score
                    second[end] = best[end] if best[end] > below else below
                    best[end], last[end] = value, (start, piece)
                elif value > second[end]:
                    second[end] = value
            return best, second, last
        for start in range(n):
            for end, score, ids in self._edges(text, start):
                value = best[start] + score
                if value > best[end]:
                    second[end] = max(best[end], second[start] + score)
                    best[end], last[end] = value, (start, b"".join(i.to_bytes(4, "little") for i in ids))
                elif value > second[end]:
                    second[end] = value
        return best, second, last

    def viterbi(self, text: str) -> tuple[float, float, bytes]:
        """A part's best segmentation: its score, what the next one costs, and
        its ids at four bytes each."""
        best, second, last = self.forward(text)
        path, at = [], len(text)
        while at:
            at, piece = last[at]
            path.append(piece)
        return best[-1], best[-1] - second[-1] if second[-1] > NONE / 2 else float("inf"), b"".join(path[::-1])

    @lru_cache(1 << 14)
    def segment(self, text: str) -> list[tuple[float, tuple[int, ...]]]:
        """The best segmentations of one part, as score and ids, best first."""
        best, _, last = self.forward(text)
        into: list[list] = [[] for _ in best]
        for i in range(len(text)):
            for j, score, ids in self._edges(text, i):
                into[j].append((i, score, ids))
        # of equal paths the one that the forward pass took comes first
        found, queue, made = [], [(-best[-1], 0, len(text), 0.0, ())], 0
        while queue and len(found) < self.n_best:
            _, _, at, gained, path = heappop(queue)
            if not at:
                ids = []
                while path:
                    ids += path[0]
                    path = path[1]
                found.append((gained, tuple(ids)))
                continue
            for i, score, ids in into[at]:
                made += 1
                heappush(queue, (-(best[i] + score + gained), 0 if last[at][0] == i else made, i, score + gained, (ids, path)))
        return found

    def parts(self, texts: list[str]) -> list[list[int]]:
        """The remembered parts that make up each text; a space is put before it."""
        cut = [PART.findall(" " + t) if t else [] for t in texts]
        if len(self.known) > REMEMBERED_PARTS:
            self._forget()
        for part in set(chain.from_iterable(cut)).difference(self.known):
            self.known[part] = len(self.names)
            self.names.append(part)
            self.best.append(self.viterbi(part.replace(" ", SPACE)))
        return [list(map(self.known.__getitem__, parts)) for parts in cut]

    def others(self, parts: np.ndarray, costs: np.ndarray, ends: np.ndarray) -> list[dict]:
        """The next best segmentations of a text: what each costs, and the
        stretches of the best one's ids that it replaces."""
        few = self.n_best - 1
        # the n-th best differs from the best in fewer than n parts, which are among those cheapest to change
        cheapest = np.argpartition(costs, few)[:few] if len(costs) > few else np.arange(len(costs))
        options = []
        for p in sorted(cheapest[np.isfinite(costs[cheapest])].tolist()):
            top, _, raw = self.best[parts[p]]
            ids = tuple(np.frombuffer(raw, "<u4").tolist())
            edit = {"start": int(ends[p]) - len(ids), "replaced": len(ids)}
            changes = [(top - score, edit | {"ids": list(new)}) for score, new in self.segment(self.names[parts[p]].replace(" ", SPACE)) if new != ids]
            options.append([(0.0, None), *changes[:few]])
        ways = sorted(((sum(c for c, _ in way), [e for _, e in way if e]) for way in product(*options)), key=lambda w: (w[0], len(w[1])))
        return [{"cost": cost, "edits": edits} for cost, edits in ways if edits][:few]


@lru_cache(maxsize=2)
def segmenter(path: str, n_best: int) -> Segmenter:
    """A model's segmenter, kept for the life of a Python worker."""
    return Segmenter(path, n_best)


OTHERS = "array<struct<cost: double, edits: array<struct<start: int, replaced: int, ids: array<int>>>>>"
_OTHERS = pa.list_(pa.struct([("cost", pa.float64()), ("edits", pa.list_(pa.struct(
    [("start", pa.int32()), ("replaced", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))


def encode(docs: DataFrame, model: str, n_best: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score, n_tokens, token_ids, others`` of every row of ``docs``.

    ``token_ids`` (little-endian unsigned 32-bit integers) is the best
    segmentation and ``score`` its score; ``others`` are the next best, up to
    ``n_best`` in all, each as its cost against the best and the stretches of
    ids that it replaces. Among equal scores the order is fixed by the model.
    A null or empty text has no ids and no others. Repeated rows are encoded
    each; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=2 << 20):
            cutter, rows = segmenter(model, n_best), []
            texts = cutter.parts(batch.column("text").to_pylist())
            used = np.unique(np.fromiter(chain.from_iterable(texts), np.int64))
            place = np.zeros(len(cutter.best), np.int64)
            place[used] = np.arange(len(used))
            best = [cutter.best[p] for p in used.tolist()]
            scores, costs = np.array([s for s, _, _ in best]), np.array([c for _, c, _ in best])
            raw = [ids for _, _, ids in best]
            sizes = np.fromiter(map(len, raw), np.int64, len(raw)) // 4
            for parts in texts:
                at = place[parts] if parts else np.zeros(0, np.int64)
                ends = np.cumsum(sizes[at])
                rows.append((float(scores[at].sum()), int(ends[-1]) if parts else 0, b"".join(map(raw.__getitem__, at.tolist())),
                             cutter.others(np.array(parts), costs[at], ends) if parts and n_best > 1 else []))
            kinds = pa.float64(), pa.int64(), pa.binary(), _OTHERS
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                ["id", "score", "n_tokens", "token_ids", "others"])

    return id_and_text(docs, id_col, text_col).mapInArrow(
        run, f"id bigint, score double, n_tokens bigint, token_ids binary, others {OTHERS}")


@lru_cache(maxsize=2)
def _spelled(path: str) -> list[bytes]:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i)
            else model.id_to_piece(i).replace(SPACE, " ").encode() for i in range(model.get_piece_size())]


def decoder(model: str):
    """Column function from token ids, as ``encode`` gives them, to the text."""

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        spell = _spelled(model).__getitem__
        texts = [b"".join(map(spell, np.frombuffer(i.as_py() or b"", "<u4").tolist()))[1:] for i in ids]
        return pa.array(texts, pa.binary()).cast(pa.string())

    return decoded
