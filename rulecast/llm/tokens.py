"""Token ids of whole texts, with a memo of words already encoded.

A byte-level vocabulary never joins characters across the start of a blank run, so a
text's ids are those of its pieces (a blank run and the word after it) in order.
Each distinct piece goes through the tokenizer once per Python worker; a text is
then a walk through the memo, several times as fast as encoding it anew.
"""

from __future__ import annotations

import os
import re
from functools import cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

BYTE_BPE = "byte_bpe_50k.json"
#: Pieces that one worker keeps; others are encoded whenever they occur.
MEMO_PIECES = 1_500_000
#: Blank as the vocabulary's split pattern has it: Python's \\s without four control characters.
_PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids. The names of special
    tokens inside a text are ordinary text."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        self.memo: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        pieces = [_PIECE.findall(t) if t else [] for t in texts]
        missing = list(set(chain.from_iterable(pieces)).difference(self.memo))
        encoded = self.tokenizer.encode_batch_fast(missing, add_special_tokens=False)
        new = {p: np.array(e.ids, "<u4").tobytes() for p, e in zip(missing, encoded)}
        known = self.memo
        if len(known) + len(new) <= MEMO_PIECES:
            known.update(new)
            return [b"".join(map(known.__getitem__, p)) for p in pieces]
        return [b"".join([known[x] if x in known else new[x] for x in p]) for p in pieces]


@cache
def encoder(tokenizer: str = BYTE_BPE) -> Encoder:
    """The worker's encoder for a tokenizer file: a path, or a file's name in the
    folder that TOKENIZER_DIR names on the worker's machine."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share out the cores
    return Encoder(tokenizer if os.path.isabs(tokenizer) else os.path.join(os.environ["TOKENIZER_DIR"], tokenizer))


#: Widths in bits that plain numbers have: their bytes are packed as they are.
_PLAIN = {8: "<u1", 16: "<u2", 32: "<u4"}


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Ids side by side in ``bits`` bits each: eight ids fill ``bits`` whole bytes."""
    if bits in _PLAIN:
        return ids.astype(_PLAIN[bits]).tobytes() + bytes(-len(ids) % 8 * bits // 8)
    lanes = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    lanes.reshape(-1)[:len(ids)] = ids
    out = np.zeros((len(lanes), bits), np.uint8)
    for j in range(8):
        byte, shift = divmod(j * bits, 8)
        lane = lanes[:, j] << np.uint64(shift)
        for k in range((bits + shift + 7) // 8):
            out[:, byte + k] |= (lane >> np.uint64(8 * k)).astype(np.uint8)
    return out.tobytes()


def unpack_bits(packed: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` of pack_bits' output; reads only the bytes that hold them."""
    if bits in _PLAIN:
        return np.frombuffer(packed, _PLAIN[bits])[start:end].astype("<u4")
    first = start // 8
    data = np.frombuffer(packed, np.uint8)[first * bits:-(-end // 8) * bits].reshape(-1, bits)
    out = np.empty((len(data), 8), "<u4")
    for j in range(8):
        byte, shift = divmod(j * bits, 8)
        lane = np.zeros(len(data), np.uint64)
        for k in range((bits + shift + 7) // 8):
            lane |= data[:, byte + k].astype(np.uint64) << np.uint64(8 * k)
        out[:, j] = (lane >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.reshape(-1)[start - first * 8:end - first * 8]
