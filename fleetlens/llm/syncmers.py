"""Document fingerprints from closed syncmers: anchors that depend on nothing but their own words.

A text is read as a sequence of units: runs of Latin letters, digits and signs, and single
characters of other scripts. Of every ``RUN`` consecutive units, the inner pairs are compared by
hash; the run is an anchor when its smallest pair lies at either edge. Whether a run is chosen
depends on its own units alone, so a passage has the same anchors wherever it stands, and two
texts can be matched place by place. A fingerprint keeps the anchors with the smallest hashes.

All steps are column expressions. Both ends of a text are padded, so that short texts have anchors
too. Null counts as empty; empty texts are like each other and like nothing else. Equal texts have
equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to 16 Latin characters and signs in a row, or one other character that is no space.
UNIT = r"[!-~À-ɏ]{1,16}|[^\s!-~À-ɏ]"
RUN = 5  # units in a run; its inner pairs start at its first four units
KEPT = 64  # anchors in a fingerprint
_PLACE_BITS = 31


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out only once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _hashes(anchors: Column) -> Column:
    return F.transform(anchors, lambda a: F.shiftright(a, _PLACE_BITS))


def anchors(text: Column) -> Column:
    """All anchors of a text, as numbers: 32 bits of hash, then 31 bits of place, counted in units."""
    padding = F.array_repeat(F.lit(""), RUN - 1)

    def chosen(units: Column, pairs: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(units) - RUN), lambda i: (
            F.least(F.get(pairs, i), F.get(pairs, i + 3)) <= F.least(F.get(pairs, i + 1), F.get(pairs, i + 2))))
        return F.transform(starts, lambda i: F.shiftleft(F.shiftrightunsigned(
            F.xxhash64(F.get(pairs, i), F.get(pairs, i + 2), F.get(units, i + 4)), 32), _PLACE_BITS).bitwiseOR(i.cast("long")))

    units = F.concat(padding, F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(UNIT), F.lit(0)), padding)
    return _let(units, lambda u: _let(F.transform(u, lambda unit, i: F.xxhash64(unit, F.get(u, i + 1))),
                                      lambda pairs: chosen(u, pairs)))


def fingerprint(text: Column) -> Column:
    """The ``KEPT`` anchors with the smallest hashes, each hash once, at its first place."""
    return _let(F.sort_array(anchors(text)), lambda found: F.slice(F.filter(found, lambda a, i: (
        (i == 0) | (F.shiftright(a, _PLACE_BITS) != F.shiftright(F.get(found, i - 1), _PLACE_BITS)))), 1, KEPT))


def written(fingerprint: Column) -> Column:
    """A fingerprint as text: 16 hexadecimal digits for each anchor."""
    return F.array_join(F.transform(fingerprint, lambda a: F.lpad(F.hex(a), 16, "0")), "")


def likeness(left: Column, right: Column) -> Column:
    """The estimated part of their anchors that two texts share, from 0 to 1.

    Among the smallest hashes of both, those held by both tell how much the texts overlap.
    """
    def shared(a: Column, b: Column) -> Column:
        smallest = F.slice(F.sort_array(F.array_union(a, b)), 1, KEPT)
        return _let(smallest, lambda s: F.size(F.array_intersect(F.array_intersect(s, a), b)) / F.size(s))

    overlap = _let(_hashes(left), lambda a: _let(_hashes(right), lambda b: shared(a, b)))
    return _let(overlap, lambda o: 2 * o / (1 + o))


def matches(left: Column, right: Column) -> Column:
    """Where two texts agree: ``left, right`` places of each anchor that both fingerprints hold."""
    place = lambda a: a.bitwiseAND((1 << _PLACE_BITS) - 1).cast("int")
    return F.flatten(F.transform(left, lambda a: F.transform(
        F.filter(right, lambda b: F.shiftright(a, _PLACE_BITS) == F.shiftright(b, _PLACE_BITS)),
        lambda b: F.struct(place(a).alias("left"), place(b).alias("right")))))
