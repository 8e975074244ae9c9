"""Pure-Python reference implementations of the hash functions used by the corpus operators."""

import struct

GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def mix(value: int) -> int:
    """Apply the SplitMix64 finalizer."""
    value %= 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def fingerprint(word: str) -> int:
    data = word.encode()
    salts = {offset: -offset or len(data) for offset in range(0, len(data), 8)}
    chunks = (
        int.from_bytes(data[n : n + 8], "little") + salts[n] * GOLDEN_GAMMA
        for n in salts
    )
    return sum(map(mix, chunks)) % 2**64


def murmur3_hash(data: bytes, seed: int = 42) -> int:
    """Compute Spark's ``hash``, unsigned: MurmurHash3 with each trailing byte as a signed word."""

    def rotate_left(value: int, bits: int) -> int:
        value %= 2**32
        return (value << bits | value >> 32 - bits) % 2**32

    num_blocks, state = len(data) // 4, seed
    for word in struct.unpack(f"<{num_blocks}i{len(data) % 4}b", data):
        state = (
            rotate_left(state ^ rotate_left(word * 0xCC9E2D51, 15) * 0x1B873593, 13) * 5
            + 0xE6546B64
        )
    state = (state ^ len(data)) % 2**32
    state = (state ^ state >> 16) * 0x85EBCA6B % 2**32
    state = (state ^ state >> 13) * 0xC2B2AE35 % 2**32
    return state ^ state >> 16


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63
