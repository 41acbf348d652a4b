"""Token ids of whole texts, encoding each distinct word once per worker."""

from __future__ import annotations

import functools
import json

import numpy as np

#: Distinct words that a worker remembers before it starts afresh.
REMEMBERED = 300_000


class WordIds:
    """Ids of whole texts by a byte-level BPE ``.json`` file of the tokenizers library.

    The split pattern of such a file starts a new piece at every space that follows a visible
    character, so the text between two such spaces has the same ids wherever it stands. New
    words of a batch are encoded in one call by tiktoken, which gives the same ids from the
    same merges several times faster; special strings keep their ids.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        splitter = model["pre_tokenizer"] or {}
        if splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or model.get("normalizer"):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        # In these files, visible bytes stand for themselves and the others, in order, for 256 upward.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in set(visible)]
        byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): rank for token, rank in model["model"]["vocab"].items()
                 if token not in special}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.starts = np.zeros(max([*ranks.values(), *special.values()]) + 1, bool)
        self.starts[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True
        self.remembered = remembered
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()

    def learn(self, words: list[str]) -> None:
        """Encode words that follow a space. They hold no other space, so each begins where a token does.

        A word that is empty or ends in white space has no ids of its own: the split pattern
        looks past its end.
        """
        self.known.update((w, None) for w in words if not w or w[-1].isspace())
        words = [w for w in words if w and not w[-1].isspace()]
        ids = np.frombuffer(self.encode("".join([" " + w for w in words])), "<u4")
        cuts = (np.flatnonzero(self.starts[ids]) * 4).tolist()
        joined = ids.tobytes()
        self.known.update(zip(words, map(joined.__getitem__, map(slice, cuts, [*cuts[1:], len(joined)]))))

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        if len(self.known) > self.remembered:
            self.known.clear()
        split = [text.split(" ") for text in texts]
        new = set().union(*split) - self.known.keys()
        if new:
            self.learn(list(new))
        look, out = self.known.__getitem__, []
        for text, (first, *words) in zip(texts, split):
            try:
                if not first or first[-1].isspace():
                    raise TypeError
                out.append(self.encode(first) + b"".join(map(look, words)))
            except TypeError:  # a word without ids of its own
                out.append(self.encode(text))
        return out


#: How byte-level BPE files of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.cache
def word_ids(path: str) -> WordIds:
    return WordIds(path)
