"""A plain-Python decoder of event logs, written independently of the Spark one, for tests."""

from __future__ import annotations

import re

from vaultline.specs import (ADDRESS, BYTES32, CAP_ARRAY, INT64, STRING, UINT256, EventShape)

_TOPIC = re.compile(r"0[xX][0-9a-fA-F]{64}")
_DATA = re.compile(r"0[xX][0-9a-fA-F]*")
LIMIT = 10**38 - 1


def _small(word: str):
    if len(word) < 64:
        return None
    v = int(word, 16)
    return v if v < 2**63 else None


def decode(shape: EventShape, topics: list, data: str):
    """Payload values in output-column order, or None when the log does not decode."""
    n_idx = len(shape.indexed)
    if len(topics) < 1 + n_idx:
        return None
    if not all(_TOPIC.fullmatch(topics[i] or "") for i in range(1, n_idx + 1)):
        return None
    if not _DATA.fullmatch(data):
        return None
    h = data[2:].lower()
    nb = len(h) // 2
    words = shape.words
    if nb < 32 * len(words):
        return None
    out: list = []
    items = None
    t = 1
    for f in shape.fields:
        if f.indexed:
            w = topics[t].lower()[2:]
            t += 1
        else:
            j = [x.name for x in words].index(f.name)
            w = h[64 * j:64 * j + 64]
        if f.kind == ADDRESS:
            out.append("0x" + w[24:])
        elif f.kind == BYTES32:
            out.append("0x" + w)
        elif f.kind == UINT256:
            v = int(w, 16)
            out.append(v if v <= LIMIT else None)
        elif f.kind == INT64:
            out.append(_small(w))
        elif f.kind == STRING:
            off = _small(w)
            if off is None or off > nb - 32:
                return None
            length = _small(h[2 * off:2 * off + 64])
            if length is None or length > nb - 32 - off:
                return None
            raw = bytes.fromhex(h[2 * off + 64:2 * off + 64 + 2 * length])
            try:
                out.append(raw.decode("utf-8"))
            except UnicodeDecodeError:
                out.append(None)
        elif f.kind == CAP_ARRAY:
            off = _small(w)
            if off is None or off > nb - 32:
                return None
            n = _small(h[2 * off:2 * off + 64])
            if n is None or n > (nb - 32 - off) // 96:
                return None
            items = []
            for i in range(n):
                at = 2 * (off + 32 + 96 * i)
                wid, win, wout = h[at:at + 64], h[at + 64:at + 128], h[at + 128:at + 192]
                vin, vout = int(win, 16), int(wout, 16)
                items.append((i, "0x" + wid, vin if vin <= LIMIT else None, vout if vout <= LIMIT else None))
            out.append("__items__")
    if items is None:
        return [out]
    pos = out.index("__items__")
    if not items:
        return [out[:pos] + [None, None, None, None] + out[pos + 1:]]
    return [out[:pos] + list(item) + out[pos + 1:] for item in items]
