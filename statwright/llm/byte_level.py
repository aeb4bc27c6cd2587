"""The alphabet that byte-level tokenizer files spell bytes with."""

from __future__ import annotations

_SHOWN = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]

#: Bytes that print stand for themselves, the others in order for the characters from 256 on.
BYTE_OF = {chr(b): b for b in _SHOWN} | {
    chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in _SHOWN)}


def token_bytes(token: str) -> bytes:
    """The bytes that a token of such a file stands for."""
    return bytes(map(BYTE_OF.__getitem__, token))
