"""SentencePiece encoding and decoding with a streaming Viterbi search.

The best segmentation of a text is the path of pieces with the highest sum of
scores. The search keeps only the last positions, as many as the longest piece
has characters. As soon as every path that is still open runs through one
boundary, the ids before it are final.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import sentencepiece
from pyspark.sql import DataFrame

from .texts import Work, map_texts

SPACE = "▁"
REMEMBERED = 400_000
NEVER = float("-inf")
# A character without a piece: a node of the prefix tree like the others, of one character.
SINGLE = ({}, -1, NEVER, 1)


@dataclass
class Pieces:
    """A vocabulary: the ids and scores of its pieces, and the ids of single bytes."""

    ids: dict[str, tuple[int, float]]
    bytes_: list[int]
    texts: list[bytes]
    prefix: bool = True
    longest: int = field(init=False)
    byte_score: float = field(init=False)
    tree: dict = field(init=False)
    parts: re.Pattern = field(init=False)

    def __post_init__(self):
        self.longest = max(map(len, self.ids), default=1)
        # Each node: the nodes behind it, the piece that ends there (or -1), its score and its length.
        self.tree = {}
        for piece, (i, score) in sorted(self.ids.items(), key=lambda x: len(x[0])):
            nodes = self.tree
            for char in piece[:-1]:
                nodes = nodes.setdefault(char, ({}, -1, NEVER, 0))[0]
            nodes[piece[-1]] = {}, i, score, len(piece)
        # Texts can be cut where no piece goes on: around line ends that no piece has, and before
        # spaces if pieces have them only at their start. Equal parts are then searched once.
        ends = "".join(c for c in "\n\r\t" if not any(c in p for p in self.ids))
        words = f"{SPACE}*[^{SPACE}{ends}]+|{SPACE}+" if not any(SPACE in p.lstrip(SPACE) for p in self.ids) \
            else f"[^{ends}]+" if ends else "(?s:.+)"
        self.parts = re.compile(f"{words}|[{ends}]" if ends else words)
        # Bytes only stand in for characters that no piece has.
        self.byte_score = 2 * min((s for _, s in self.ids.values() if s > -1e8), default=0.0) - 10
        self.words: dict[str, tuple[int, ...]] = {}

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Read a SentencePiece model with byte pieces; texts are taken as they are, with a space put before them."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        usual = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
                                          or model.is_unused(i))]
        ids = {model.id_to_piece(i): (i, model.get_score(i)) for i in usual}
        bytes_ = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(model.is_byte, bytes_)):
            raise ValueError("the vocabulary has no pieces for single bytes")
        texts = [b""] * len(every)
        for piece, (i, _) in ids.items():
            texts[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(bytes_):
            texts[i] = bytes([b])
        return cls(ids, bytes_, texts)

    def search(self, text: str) -> list[int]:
        """The ids of the best path through ``text``; ties go to the later, shorter piece.

        ``best`` and ``last`` hold the score and the last piece of the best path
        to each position since ``begin``, the last boundary that is final.
        """
        final: list[int] = []
        begin, reach, size, window = 0, 0, len(text), 64 * self.longest
        due = window
        best, last = self._fresh(size, 0)
        for at in range(size):
            here = at - begin
            if here >= self.longest and reach <= at or at > due:
                # No piece spans this boundary, or the paths to all open positions have met before it.
                meet = here if reach <= at else self._meeting(best, last, here)
                final += self._path(last, meet, text, begin)
                begin, here = begin + meet, here - meet
                old, pieces = best[meet:meet + here + self.longest], last[meet:meet + here + self.longest]
                best, last = self._fresh(size - begin, here)
                best[:len(old)], last[:len(old)] = old, pieces
                due = at + window
            score, nodes, end = best[here], self.tree, here
            for char in text[at:at + self.longest]:
                if char not in nodes:
                    break
                node = nodes[char]
                nodes = node[0]
                end += 1
                if score + node[2] >= best[end]:
                    best[end], last[end] = score + node[2], node
            if begin + end > reach:
                reach = begin + end
            if text[at] not in self.ids:
                more = score + len(text[at].encode("utf-8", "replace")) * self.byte_score
                reach = max(reach, at + 1)
                if more >= best[here + 1]:
                    best[here + 1], last[here + 1] = more, SINGLE
        return final + self._path(last, size - begin, text, begin)

    def _fresh(self, left: int, kept: int) -> tuple[list[float], list[tuple]]:
        """Room for ``kept`` positions and those up to the next final boundary, ``left`` at most."""
        room = min(left, kept + 66 * self.longest)
        return [0.0] + [NEVER] * room, [SINGLE] * (room + 1)

    def _path(self, last: list[tuple], end: int, text: str, begin: int) -> list[int]:
        """The ids of the best path from ``begin`` to ``end`` characters behind it."""
        ids = []
        while end > 0:
            node = last[end]
            if node[1] >= 0:
                ids.append(node[1])
            else:
                ids += [self.bytes_[b] for b in reversed(text[begin + end - 1].encode("utf-8", "replace"))]
            end -= node[3]
        return ids[::-1]

    @staticmethod
    def _meeting(best: list[float], last: list[tuple], here: int) -> int:
        """The last boundary that the best paths to all open positions share."""
        ends = {i for i in range(here, len(best)) if best[i] > NEVER}
        while len(ends) > 1:
            end = max(ends)
            ends.remove(end)
            ends.add(end - last[end][3])
        return ends.pop()

    def encode(self, text: str | None) -> list[int]:
        if not text:
            return []
        ids: list[int] = []
        known = self.words
        for part in self.parts.findall((" " * self.prefix + text).replace(" ", SPACE)):
            got = known.get(part)
            if got is None:
                got = tuple(self.search(part))
                if len(part) <= 32:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[part] = got
            ids += got
        return ids

    def decode(self, ids: list[int] | None) -> str:
        data = b"".join(map(self.texts.__getitem__, ids or []))
        return data[self.prefix and data[:1] == b" ":].decode("utf-8", "replace")


def encode_texts(docs: DataFrame, pieces: Pieces, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, ``n_tokens`` and ``exact`` added.

    ``exact`` tells whether decoding the ids gives the text back; a text that
    itself has the character that stands for a space decodes to a space there.
    Null and empty texts have no ids; a null text is not exact.
    A column that has the name of a new one is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(pieces)

    def start() -> Work:
        own = sent.value

        def work(texts: list[str | None]) -> list[list]:
            ids = [own.encode(t) for t in texts]
            return [ids, [len(i) for i in ids], [own.decode(i) == t for i, t in zip(ids, texts)]]

        return work

    return map_texts(docs, text, "ids array<int>, n_tokens long, exact boolean", start)
