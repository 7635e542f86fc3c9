"""Homomorphic fingerprints of a text's multiset of paragraphs, as column expressions.

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of those vectors, with each lane taken
modulo a power of two (the lattice hash of Bellare and Micciancio, 1997). Fingerprints are therefore independent of
paragraph order, and a paragraph can be added or removed without reading the rest. The vector has two parts:

- 16 lanes modulo 2^32 hold the paragraph's SHA-512. They distinguish different multisets, barring a deliberate attack.
- 128 lanes modulo 2^16 hold random signs. Their inner products estimate how many paragraphs two texts share.

A paragraph is a non-empty line delimited by line feeds, and every occurrence counts. Null and empty texts have no
paragraphs, so their fingerprint is all zeros. Texts are never truncated. Each fingerprint is computed within its
own row, without a shuffle, and does not depend on other rows or columns.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    bit_get,
    coalesce,
    concat,
    conv,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from linkrank.llm.expressions import bind_once

DIGEST_LANES, DIGEST_BITS = 16, 32
SIGN_LANES, SIGN_BITS = 128, 16


def fingerprint(text: Column | str) -> Column:
    """Compute a text's fingerprint as an array of integer lanes."""
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")
    return _mask_lanes(bind_once(paragraphs, _lane_sums))


def update_fingerprint(
    lanes: Column, inserted: Column | str, deleted: Column | str
) -> Column:
    """Update a fingerprint by adding the paragraphs in ``inserted`` and subtracting those in ``deleted``."""
    delta = zip_with(
        fingerprint(inserted),
        fingerprint(deleted),
        lambda added, removed: added - removed,
    )
    return merge_fingerprints(lanes, delta)


def merge_fingerprints(left: Column, right: Column) -> Column:
    """Return the fingerprint of the combined paragraphs of two texts."""
    return _mask_lanes(zip_with(left, right, lambda x, y: x + y))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' paragraphs to within about 0.05; equal fingerprints give 1."""
    total_size = _inner_product(left, left) + _inner_product(right, right)
    estimate = bind_once(
        _inner_product(left, right),
        lambda intersection: try_divide(intersection, total_size - intersection),
    )
    return when(left == right, 1.0).otherwise(greatest(estimate, lit(0.0)))


def fingerprint_to_hex(lanes: Column) -> Column:
    """Encode a fingerprint as a fixed-length lowercase hex string."""
    widths = DIGEST_BITS // 4, SIGN_BITS // 4
    hex_lanes = transform(
        lanes, lambda lane, i: lpad(F.hex(lane), _select_by_lane_type(i, *widths), "0")
    )
    return lower(array_join(hex_lanes, ""))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, replacing any existing column of that name."""
    return docs.withColumn("fingerprint", fingerprint("text"))


def _lane_sums(paragraphs: Column) -> Column:
    def sum_lanes(
        hashes: Column, n_lanes: int, extract_lane: Callable[[Column, Column], Column]
    ) -> Column:
        def sum_lane(bound_hashes: Column, lane_index: Column) -> Column:
            return aggregate(
                bound_hashes,
                lit(0).cast("bigint"),
                lambda acc, x: acc + extract_lane(x, lane_index),
            )

        lane_indices = sequence(lit(0), lit(n_lanes - 1))
        return bind_once(
            hashes,
            lambda bound_hashes: transform(
                lane_indices, lambda i: sum_lane(bound_hashes, i)
            ),
        )

    def extract_digest_lane(digest: Column, lane_index: Column) -> Column:
        hex_width = DIGEST_BITS // 4
        return conv(
            substring(digest, lane_index * hex_width + 1, hex_width), 16, 10
        ).cast("bigint")

    def sum_signs(seed: int) -> Column:
        bit_counts = sum_lanes(
            transform(paragraphs, lambda paragraph: xxhash64(lit(seed), paragraph)),
            64,
            bit_get,
        )
        return transform(bit_counts, lambda count: 2 * count - size(paragraphs))

    digests = transform(paragraphs, lambda paragraph: sha2(paragraph, 512))
    return concat(
        sum_lanes(digests, DIGEST_LANES, extract_digest_lane),
        *map(sum_signs, range(SIGN_LANES // 64))
    )


def _inner_product(left: Column, right: Column) -> Column:
    def to_signed(lane: Column) -> Column:
        sign_bit = 1 << (SIGN_BITS - 1)
        return lane.bitwiseXOR(sign_bit) - sign_bit

    sign_lanes = (
        F.slice(lanes, DIGEST_LANES + 1, SIGN_LANES) for lanes in (left, right)
    )
    products = zip_with(*sign_lanes, lambda x, y: to_signed(x) * to_signed(y))
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _mask_lanes(lanes: Column) -> Column:
    return transform(
        lanes,
        lambda lane, i: lane.bitwiseAND(
            _select_by_lane_type(i, 2**DIGEST_BITS - 1, 2**SIGN_BITS - 1)
        ),
    )


def _select_by_lane_type(
    lane_index: Column, digest_value: int, sign_value: int
) -> Column:
    return when(lane_index < DIGEST_LANES, digest_value).otherwise(sign_value)
