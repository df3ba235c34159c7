"""Token ids of whole texts under a byte-level BPE vocabulary file."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

KEPT_PIECES = 400_000    # pieces whose ids a worker remembers
LONGEST_KEPT = 50        # characters of a piece that is worth remembering
AT_ONCE = 1 << 22        # characters of text cut into pieces together
#: What an ASCII byte is to the vocabulary's splitter; its white space leaves out four control characters.
OTHER, BLANK, LETTER, DIGIT, SIGN = range(5)
KINDS = np.array([BLANK if chr(b) in " \t\n\v\f\r" else LETTER if chr(b).isalpha() else DIGIT if chr(b).isdigit() else SIGN
                  for b in range(128)] + [OTHER] * 128, np.uint8)
#: The last three bytes of white space beyond ASCII; only two count where the character has two.
WIDE_BLANKS = [int.from_bytes(c.encode()) for c in
               "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))]


def vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The vocabulary file's text, sent to the executors.

    ``path`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.  Such files take a few MB.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _byte_letters() -> dict[int, str]:
    """The character that a byte-level vocabulary writes for each byte: itself if printable, else the next free one."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def piece_starts(text: np.ndarray) -> np.ndarray:
    """Flag the bytes of a UTF-8 text before which the vocabulary's splitter surely cuts.

    It never joins a word to the white space after it, nor ASCII letters, digits
    and signs to each other, but for an apostrophe and the letters after it.  A
    single line break is on its own.  Other white space stays with what follows,
    as its cut depends on that.
    """
    kinds = KINDS[text]
    cut = np.zeros(len(text), bool)
    before, here = kinds[:-1], kinds[1:]
    blank = here == BLANK
    cut[1:] = (before != here) & (before > BLANK) & (here != OTHER) & (blank | (text[:-1] != ord("'")))
    wide = np.nonzero(blank & (before == OTHER))[0]  # the last bytes of characters beyond ASCII
    last = [text[np.maximum(wide - back, 0)].astype(np.int64) << 8 * back for back in range(3)]
    cut[wide + 1] = ~np.isin(last[0] + last[1], WIDE_BLANKS) & ~np.isin(sum(last), WIDE_BLANKS)
    lines = np.nonzero(text[1:-1] == ord("\n"))[0] + 1
    cut[lines + 1] |= cut[lines] & (kinds[lines + 1] > BLANK)
    return cut


class Encoder(dict):
    """Encodes texts piece by piece, remembering the ids of pieces seen before.

    A text's ids are those of its pieces in a row, see :func:`piece_starts`.  Many
    texts are cut together and each of their different pieces is looked up once;
    most are repeats, which makes this several times faster than encoding each
    text anew.
    """

    def __init__(self, vocabulary_json: str):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.tokenize = self.tokenizer.model.tokenize
        self.letters = _byte_letters()

    def encode(self, text: str) -> bytes:
        """The text's ids as unsigned 32-bit integers in this machine's byte order."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text in turn, as :meth:`encode` gives them; None is empty."""
        held, size = [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= AT_ONCE:
                yield from self._encode_together(held)
                held, size = [], 0
        yield from self._encode_together(held)

    def _encode_together(self, texts: list[str]) -> list[bytes]:
        raw = [t.encode() for t in texts]
        ends = np.cumsum([0, *map(len, raw)])
        joined = b"".join(raw)
        if not joined:
            return raw
        cut = piece_starts(np.frombuffer(joined, np.uint8))
        for text, (start, end) in zip(texts, pairwise(ends.tolist())):
            if any(s in text for s in self.special):
                cut[start:end] = False
        cut[ends[:-1][np.diff(ends) > 0]] = True
        starts = np.append(np.nonzero(cut)[0], len(joined))
        pieces = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(joined)).dictionary_encode()
        different = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = pa.array([self[piece] for piece in different], pa.large_binary())
        ids = known.take(pieces.indices)
        places = np.frombuffer(ids.buffers()[1], np.int64)[np.searchsorted(starts, ends)].tolist()
        data = memoryview(ids.buffers()[2])
        return [bytes(data[a:b]) for a, b in pairwise(places)]

    def __missing__(self, piece: str) -> bytes:
        word = piece[1:] if piece[0] == " " else piece
        if word.isalpha() or word.isascii() and word.isdigit():
            spelled = (piece.replace(" ", self.letters[32]) if piece.isascii()
                       else piece.encode().decode("latin-1").translate(self.letters))
            ids = array("I", [t.id for t in self.tokenize(spelled)]).tobytes()
        elif piece[-1] in ".,;:" and piece[-2:-1].isalpha():
            ids = self[piece[:-1]] + self[piece[-1]]
        elif piece[0] == "\n" and piece[1:].isalpha():
            ids = self["\n"] + self[piece[1:]]
        else:
            ids = self._whole(piece)
        if len(self) < KEPT_PIECES and len(piece) <= LONGEST_KEPT:
            self[piece] = ids
        return ids

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


_encoders: dict[int, Encoder] = {}


def encoder(vocabulary: Broadcast) -> Encoder:
    """This worker's encoder for a broadcast vocabulary; one is kept."""
    key = hash(vocabulary.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(vocabulary.value)
    return _encoders[key]
