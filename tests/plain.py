"""Unoptimized reference implementations for testing logic that SQL cannot express."""

from __future__ import annotations

import struct
from collections.abc import Hashable, Iterable

import numpy as np


def md4(text: str) -> str:
    """Compute the MD4 hex digest (RFC 1320) step by step using Python integers."""
    message = text.encode()
    message += (
        b"\x80"
        + b"\0" * ((55 - len(message)) % 64)
        + struct.pack("<Q", 8 * len(message))
    )
    state = list(
        struct.unpack("<4I", bytes.fromhex("0123456789abcdeffedcba9876543210"))
    )
    for words in struct.iter_unpack("<16I", message):
        a, b, c, d = state
        for step in range(48):
            n = step % 16
            if step < 16:
                value = (b & c | ~b & d) + words[n]
                shift = (3, 7, 11, 19)[n % 4]
            elif step < 32:
                value = (b & c | b & d | c & d) + words[n % 4 * 4 + n // 4] + 0x5A827999
                shift = (3, 5, 9, 13)[n % 4]
            else:
                value = (b ^ c ^ d) + words[int(f"{n:04b}"[::-1], 2)] + 0x6ED9EBA1
                shift = (3, 9, 11, 15)[n % 4]
            value = (a + value) % 2**32
            a, b, c, d = d, (value << shift | value >> 32 - shift) % 2**32, b, c
        state = [(old + new) % 2**32 for old, new in zip(state, (a, b, c, d))]
    return struct.pack("<4I", *state).hex()


def parse_csv_fields(line: str) -> list[str | None] | None:
    """Parse a CSV line character by character. Return its fields, or None if the quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += "" if character == '"' else character
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "bare"
    return None if state == "quoted" else [field or None for field in fields]


def find_components(edges: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    """Return the connected components of an edge list, ignoring self-loops."""
    components: set[frozenset] = set()
    for edge in map(frozenset, edges):
        if len(edge) == 2:
            overlapping = {component for component in components if component & edge}
            components = components - overlapping | {edge.union(*overlapping)}
    return components


def area_under_roc(positives: Iterable[float], negatives: Iterable[float]) -> float:
    """Return ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    differences = np.subtract.outer(
        np.fromiter(positives, float), np.fromiter(negatives, float)
    )
    return (np.sign(differences).mean() + 1) / 2
