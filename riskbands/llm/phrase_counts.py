"""Count word sequences without loss in counting quotient filters.

A sequence of word numbers is packed into unsigned integers, which an
invertible permutation scrambles.  The top bits of the first are the quotient:
they name the part of the filter that a sequence belongs to, and aren't stored
again.  What remains is kept whole beside its counter, in order and in as few
bytes as it needs, so counts are exact and the sequence can be recovered.

Each task fills a filter from the texts that it reads and sends its parts on;
parts with the same quotient are merged.  Permuted sequences spread evenly
whatever the words are, and a very common one is a single entry per filter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

U = np.uint64
ODD = 0x9E3779B97F4A7C15
PER_LIMB = 2  # word numbers packed into one integer


def limb_widths(size: int, bits: int) -> list[int]:
    """Bits of each integer that holds part of a sequence of ``size`` numbers of ``bits`` bits."""
    return [bits * min(PER_LIMB, size - i) for i in range(0, size, PER_LIMB)]


def _mask(width: int) -> np.uint64:
    return U((1 << width) - 1)


def _stir(x: np.ndarray, width: int) -> np.ndarray:
    """A permutation of the numbers of ``width`` bits."""
    for _ in range(2):
        x = (x * U(ODD)) & _mask(width)
        x = x ^ (x >> U((width + 1) // 2))
    return x


def _unstir(x: np.ndarray, width: int) -> np.ndarray:
    inverse = U(pow(ODD, -1, 1 << width))
    for _ in range(2):
        x = x ^ (x >> U((width + 1) // 2))
        x = (x * inverse) & _mask(width)
    return x


def _spread(x: np.ndarray, width: int) -> np.ndarray:
    """Any number as one of ``width`` bits, to be mixed into another."""
    return (_stir(x, 64) >> U(20)) & _mask(width)


def permute(numbers: list[np.ndarray], bits: int) -> list[np.ndarray]:
    """Scramble sequences, given as one array per place; ``recover`` undoes it."""
    widths, limbs = limb_widths(len(numbers), bits), []
    for i, width in enumerate(widths):
        limb = numbers[PER_LIMB * i]
        for other in numbers[PER_LIMB * i + 1:PER_LIMB * (i + 1)]:
            limb = (limb << U(bits)) | other
        limbs.append(_stir(limb ^ _spread(limbs[-1], width) if i else limb, width))
    if len(limbs) > 1:
        limbs[0] = _stir(limbs[0] ^ _spread(limbs[-1], widths[0]), widths[0])
    return limbs


def recover(limbs: list[np.ndarray], size: int, bits: int) -> list[np.ndarray]:
    """The sequences that ``permute`` scrambled."""
    widths, limbs, numbers = limb_widths(size, bits), list(limbs), []
    if len(limbs) > 1:
        limbs[0] = _unstir(limbs[0], widths[0]) ^ _spread(limbs[-1], widths[0])
    for i, width in enumerate(widths):
        limb = _unstir(limbs[i], width)
        if i:
            limb = limb ^ _spread(limbs[i - 1], width)
        held = width // bits
        numbers += [(limb >> U(bits * (held - 1 - j))) & _mask(bits) for j in range(held)]
    return numbers


def _narrow(x: np.ndarray, width: int) -> np.ndarray:
    return x.astype(next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if width <= 8 * np.dtype(t).itemsize))


def summed(limbs: list[np.ndarray], counts: np.ndarray | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct entries in order, and the sum of the counts of each (1 each if none are given)."""
    order = np.argsort(limbs[0]) if len(limbs) == 1 else np.lexsort(limbs[::-1])
    limbs = [x[order] for x in limbs]
    first = np.ones(len(order), dtype=bool)
    first[1:] = np.logical_or.reduce([x[1:] != x[:-1] for x in limbs])
    starts = np.flatnonzero(first)
    totals = np.diff(starts, append=len(order)) if counts is None else np.add.reduceat(counts[order], starts)
    return [x[starts] for x in limbs], totals.astype(np.int64)


def filter_parts(limbs: list[np.ndarray], widths: list[int], quotient_bits: int) -> Iterator[tuple[int, int, bytes]]:
    """``quotient, entries, body`` of each part of a filter of all given entries; ``quotient_bits`` of the first width at most."""
    if not len(limbs[0]):
        return
    limbs, counts = summed(limbs)
    rest = widths[0] - quotient_bits
    quotients = limbs[0] >> U(rest)
    limbs = [_narrow(limbs[0] & _mask(rest), rest), *[_narrow(x, w) for x, w in zip(limbs[1:], widths[1:])]]
    counts = counts.astype(np.uint32)
    starts = np.flatnonzero(np.diff(quotients.astype(np.int64), prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(quotients)]):
        yield int(quotients[start]), int(end - start), b"".join(x[start:end].tobytes() for x in (*limbs, counts))


def merge_parts(quotient: int, parts: Iterator[tuple[int, bytes]], widths: list[int], quotient_bits: int) -> tuple[list[np.ndarray], np.ndarray]:
    """All entries of the parts ``entries, body`` with one quotient, whole again, and their counts."""
    rest = widths[0] - quotient_bits
    kinds = [_narrow(np.empty(0), w).dtype for w in (rest, *widths[1:])] + [np.dtype(np.uint32)]
    columns = [[] for _ in kinds]
    for entries, body in parts:
        at = 0
        for column, kind in zip(columns, kinds):
            column.append(np.frombuffer(body, kind, entries, at))
            at += entries * kind.itemsize
    *limbs, counts = [np.concatenate(c) for c in columns]
    limbs = [x.astype(U) for x in limbs]
    limbs[0] |= U(quotient << rest)
    return summed(limbs, counts.astype(np.int64))


def marks(numbers: list[np.ndarray]) -> np.ndarray:
    """A 62-bit hash of each sequence."""
    mark = np.full(len(numbers[0]), len(numbers), dtype=U)
    for x in numbers:
        mark = _stir(mark ^ x, 64) + U(ODD)
    return (mark >> U(2)).astype(np.int64)
