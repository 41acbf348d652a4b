"""Token counts of whole texts under a sentencepiece BPE model.

Texts are cut into pre-tokens at white space, which no piece of such a model crosses. New
pre-tokens of a batch are held together as ragged arrays of symbols, and in each round every
one of them merges its best pair; the symbols that survive are its tokens. Each worker
remembers the counts of the pre-tokens it has met.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
#: Distinct pre-tokens that a worker remembers before it starts afresh.
REMEMBERED = 300_000
#: Texts that are split at a time.
CHUNK = 1000
NEVER = np.iinfo(np.int32).max


class PieceCounter:
    """Counts what the sentencepiece library's ``encode`` returns, without begin or end pieces."""

    def __init__(self, path: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            proto.ParseFromString(file.read())
        rule = proto.normalizer_spec
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = {p.piece: (i, p.score) for i, p in enumerate(proto.pieces) if p.type == p.NORMAL}
        if (proto.trainer_spec.model_type != proto.trainer_spec.BPE or rule.precompiled_charsmap or not rule.add_dummy_prefix
                or rule.remove_extra_whitespaces or not any(map(model.is_byte, range(len(proto.pieces))))
                or any(SPACE in p.lstrip(SPACE) or p.startswith(SPACE * 2) and p.strip(SPACE) for p in plain)):
            raise ValueError(f"{path} is not a BPE model with byte fallback whose pieces stay within words")
        scores = sorted({-score for _, score in plain.values()})
        order = {score: rank for rank, score in enumerate(scores)}
        pairs = {}
        for piece, (merged, score) in plain.items():
            for cut in range(1, len(piece)):
                a, b = plain.get(piece[:cut]), plain.get(piece[cut:])
                if a and b:
                    pairs[(a[0] << 32) | b[0]] = (order[-score], merged)
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks, self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int32).reshape(-1, 2).T
        self.symbols = np.full(0x110000, -1, np.int64)
        for piece, (i, _) in plain.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        spaces = [p for p in plain if not p.strip(SPACE)]
        self.widest = max(map(len, spaces), default=1)
        #: Runs of white space share one rank, so there the leftmost pair goes first.
        self.shared = {order[-plain[p][1]] for p in spaces if len(p) > 1}
        self.known: dict[str, int | None] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair and the symbol it merges into."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        good = (self.keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(good, self.ranks[at], NEVER), self.merged[at]

    def merge(self, words: list[str]) -> np.ndarray:
        """Symbols left in each non-empty word after all merges."""
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        symbols = self.symbols[points]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        # A character outside the vocabulary falls back to its UTF-8 bytes.
        extra = np.where(symbols < 0, (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF), 0)
        counts = np.add.reduceat(extra, np.cumsum(lengths) - lengths)
        active = np.arange(len(words))
        ranks = merged = None
        while len(active):
            starts = np.cumsum(lengths) - lengths
            if ranks is None:
                ranks, merged = self.rank(symbols, np.append(symbols[1:], -1))
                ranks[starts + lengths - 1] = NEVER
            best = np.minimum.reduceat(ranks, starts)
            done = best == NEVER
            if done.any():
                counts[active[done]] += lengths[done]
                keep = np.repeat(~done, lengths)
                symbols, ranks, merged = symbols[keep], ranks[keep], merged[keep]
                active, lengths, best = active[~done], lengths[~done], best[~done]
                if not len(active):
                    break
                starts = np.cumsum(lengths) - lengths
            owner = np.repeat(np.arange(len(active)), lengths)
            hit = np.flatnonzero(ranks == best[owner])
            # In a chain of overlapping pairs every second one merges, from the left.
            first = np.r_[True, np.diff(hit) != 1]
            chain = np.arange(len(hit)) - np.flatnonzero(first)[np.cumsum(first) - 1]
            take = chain % 2 == 0
            for rank in self.shared:
                leftmost = np.r_[True, np.diff(owner[hit]) != 0]
                take &= (best[owner[hit]] != rank) | leftmost
            hit = hit[take]
            symbols[hit] = merged[hit]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            lengths = lengths - np.bincount(owner[hit], minlength=len(active))
            at = np.cumsum(keep)[hit] - 1
            symbols, ranks, merged = symbols[keep], ranks[keep], merged[keep]
            starts = np.cumsum(lengths) - lengths
            last = np.zeros(len(symbols), bool)
            last[starts + lengths - 1] = True
            changed = np.unique(np.r_[at, at[at > 0] - 1])
            ranks[changed], merged[changed] = self.rank(symbols[changed], symbols[np.minimum(changed + 1, len(symbols) - 1)])
            ranks[last] = NEVER
        return counts

    def pretokens(self, text: str) -> list[str]:
        """Words of a text with the white space before them; long runs of it are cut where pieces end."""
        out = []
        for run, word in re.findall(f"({SPACE}*)([^{SPACE}]*)", (SPACE + text).replace(" ", SPACE)):
            while len(run) > self.widest:
                out.append(run[:self.widest])
                run = run[self.widest:]
            if run or word:
                out.append(run + word)
        return out

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; an empty one has none."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = [text.split(" ") for text in texts]
        new = list(set().union(*split) - self.known.keys())
        odd = [w for w in new if not w or SPACE in w]
        self.known.update(dict.fromkeys(odd))
        new = [w for w in new if w and SPACE not in w]
        if new:
            self.known.update(zip(new, self.merge([SPACE + w for w in new]).tolist()))
        look, out = self.known.__getitem__, []
        for text, words in zip(texts, split):
            try:
                out.append(sum(map(look, words)))
            except TypeError:  # a run of white space
                out.append(int(self.merge(self.pretokens(text)).sum()) if text else 0)
        return out


@functools.cache
def counter(path: str) -> PieceCounter:
    return PieceCounter(path)


def count_tokens(documents: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """Per row: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    ``documents`` has doc_id and text; other columns are ignored. ``model`` is the path of a
    sentencepiece BPE model that every worker can read. Null and empty texts have no tokens,
    repeated rows are counted each, and an empty table gives an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(model).count
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                texts = [t or "" for t in part.column("text").to_pylist()]
                tokens = np.array(count(texts), np.int64)
                sizes = pa.array([len(t.encode()) for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), sizes, pa.array(tokens), pa.array(tokens > limit)],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
