"""Segmentation of words into the pieces of a SentencePiece vocabulary.

A vocabulary of merged pairs orders its pieces by rank and gives no
probabilities; pieces get log-probabilities by Zipf's law on that rank. A word
comes with the spaces before it, which pieces hold as ``▁``. A character that
no piece covers, such as a line feed, is written as byte pieces.

Best segmentations maximise the sum of log-probabilities. Forward scores
``best[i]`` (the best segmentation of the first i characters) serve twice: for
token counts they are worked out once per shared prefix of all words, and for
alternatives they tell a backward search exactly what remains.
"""

from __future__ import annotations

import math
from bisect import insort
from dataclasses import dataclass

MARK = "▁"
#: Log-probability that a byte piece has below the rarest piece.
BYTE_PENALTY = 10.0


@dataclass(frozen=True)
class Pieces:
    """Id and log-probability of every piece text, the ids of the 256 byte pieces, and every id's bytes.

    ``known`` also has the endings of all pieces, with None where an ending is no
    piece itself: what is missing there can't become a piece by going further left.
    """

    known: dict[str, tuple[int, float] | None]
    byte_ids: list[int]
    byte_score: float
    contents: dict[int, bytes]

    @classmethod
    def build(cls, texts: dict[int, str], byte_ids: list[int]) -> Pieces:
        """``texts`` are the normal pieces by id, in order of rank."""
        total = math.log(sum(1 / (rank + 1) for rank in range(len(texts))))
        texts = {i: text.replace(MARK, " ") for i, text in texts.items()}
        known = {text: (i, -math.log(rank + 1) - total) for rank, (i, text) in enumerate(texts.items())}
        contents = {i: text.encode() for i, text in texts.items()}
        contents.update({i: bytes([b]) for b, i in enumerate(byte_ids)})
        rarest = min((score for _, score in known.values()), default=0.0)
        endings = dict.fromkeys(text[k:] for text in texts.values() for k in range(1, len(text)))
        return cls(endings | known, byte_ids, rarest - BYTE_PENALTY, contents)

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Read a model file with byte pieces."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        texts, byte_ids = {}, []
        for i in range(model.get_piece_size()):
            if model.is_byte(i):
                byte_ids.append(i)
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                texts[i] = model.id_to_piece(i)
        return cls.build(texts, byte_ids)

    def in_bytes(self, text: str, end: int) -> tuple[int, tuple[int, ...], float]:
        """The character before ``end`` as byte pieces: its start, their ids and log-probability."""
        octets = text[end - 1].encode("utf-8", "surrogatepass")
        return end - 1, tuple(self.byte_ids[b] for b in octets), len(octets) * self.byte_score

    def decode(self, ids: list[int]) -> str:
        """The text that ``ids`` stand for, without the space that is put before every text."""
        return b"".join(map(self.contents.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


class Forward:
    """Scores of every prefix of a text: its best and second-best segmentation, the best one's size and last piece."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces, self.text = pieces, ""
        self.best, self.second, self.counts, self.last = [0.0], [-math.inf], [0], [(0, ())]

    def move_to(self, text: str) -> None:
        """Go on to another text; what both begin with keeps its scores."""
        shared, most = 0, min(len(text), len(self.text))
        while shared < most and text[shared] == self.text[shared]:
            shared += 1
        best, second, counts, last = self.best, self.second, self.counts, self.last
        for scores in (best, second, counts, last):
            del scores[shared + 1 :]
        known, self.text = self.pieces.known, text
        for end in range(shared + 1, len(text) + 1):
            top = runner_up = -math.inf
            n, final = 0, (0, ())
            for start in range(end - 1, -1, -1):
                part = text[start:end]
                if part not in known:
                    break
                piece = known[part]
                if piece is not None:
                    score = best[start] + piece[1]
                    if score > top:
                        runner_up = max(top, runner_up)
                        top, n, final = score, counts[start] + 1, (start, piece[:1])
                    elif score > runner_up:
                        runner_up = score
                    if (score := second[start] + piece[1]) > runner_up:
                        runner_up = score
            if known.get(text[end - 1]) is None:
                start, part, score = self.pieces.in_bytes(text, end)
                if best[start] + score > top:
                    runner_up = max(top, runner_up)
                    top, n, final = best[start] + score, counts[start] + len(part), (start, part)
                else:
                    runner_up = max(runner_up, best[start] + score)
                runner_up = max(runner_up, second[start] + score)
            best.append(top)
            second.append(runner_up)
            counts.append(n)
            last.append(final)

    def ids(self) -> list[int]:
        """The piece ids of the whole text's best segmentation."""
        parts, end = [], len(self.text)
        while end:
            end, part = self.last[end]
            parts.append(part)
        return [i for part in reversed(parts) for i in part]


def trie_order(words: list[str]) -> list[tuple[str, int]]:
    """Words with their places, in the depth-first order of the trie that holds them all.

    Moving a :class:`Forward` along it scores every node of the trie once.
    """
    return sorted((word, place) for place, word in enumerate(words))


def count_tokens(words: list[str], pieces: Pieces) -> list[int]:
    """The number of pieces in the best segmentation of every word: the count at its last node in the trie."""
    forward, result = Forward(pieces), [0] * len(words)
    for text, place in trie_order(words):
        forward.move_to(text)
        result[place] = forward.counts[-1]
    return result


def best_segmentations(words: list[str], pieces: Pieces) -> list[tuple[list[int], float, float]]:
    """For every word: the best segmentation's ids, its log-probability and that of the second best."""
    forward: Forward = Forward(pieces)
    result: list = [None] * len(words)
    for text, place in trie_order(words):
        forward.move_to(text)
        result[place] = forward.ids(), forward.best[-1], forward.second[-1]
    return result


def _edges(text: str, end: int, pieces: Pieces) -> list[tuple[int, tuple[int, ...], float]]:
    """The last pieces that the first ``end`` characters can have: start, ids and log-probability."""
    edges, known = [], pieces.known
    for start in range(end - 1, -1, -1):
        part = text[start:end]
        if part not in known:
            break
        if (piece := known[part]) is not None:
            edges.append((start, piece[:1], piece[1]))
    if known.get(text[end - 1]) is None:
        edges.append(pieces.in_bytes(text, end))
    return edges


def n_best(word: str, n: int, pieces: Pieces) -> list[tuple[float, list[int]]]:
    """The ``n`` best segmentations of a word, best first: log-probability and piece ids.

    A-star search runs backwards from the word's end. What a partial
    segmentation still lacks is the forward score of its first position exactly,
    so complete segmentations leave the queue in order of their scores. Each
    entry of the queue stands for at least one segmentation of its own with the
    score it promises, so no more entries are kept than results are missing.
    """
    lattice, best = [], [0.0]
    for end in range(1, len(word) + 1):
        lattice.append(_edges(word, end, pieces))
        best.append(max(best[start] + score for start, _, score in lattice[-1]))
    queue, found, pushed = [(-best[-1], 0, len(word), 0.0, None)], [], 0
    while queue and len(found) < n:
        _, _, end, score, path = queue.pop(0)
        if not end:
            ids: list[int] = []
            while path:
                part, path = path
                ids.extend(part)
            found.append((score, ids))
            continue
        missing = n - len(found)
        for start, part, piece_score in lattice[end - 1]:
            promise = -(score + piece_score + best[start])
            if len(queue) < missing or promise < queue[-1][0]:
                pushed -= 1
                insort(queue, (promise, pushed, start, score + piece_score, (part, path)))
                del queue[missing:]
    return found
