import hashlib
import struct

import pytest
from pyspark.sql.functions import col

from linkrank.llm.fingerprints import (
    fingerprint_to_hex,
    merge_fingerprints,
    fingerprint,
    fingerprint_documents,
    estimate_jaccard,
    update_fingerprint,
)
from tests.frames import make_df
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs_df, make_text


def make_paragraphs(seeds):
    return "\n".join(make_text(seed, 12) for seed in seeds)


def evaluate(spark, expression, rows):
    schema = ", ".join(f"{name} string" for name in "abcd"[: len(rows[0])])
    return [row[0] for row in make_df(spark, rows, schema).select(expression).collect()]


def test_digest_lanes_are_sums_of_paragraph_hashes(spark):
    rows = [*EDGE_CASE_ROWS, (1, make_paragraphs(range(5000)))]
    result = (
        fingerprint_documents(make_docs_df(spark, rows))
        .withColumn("hex", fingerprint_to_hex(col("fingerprint")))
        .collect()
    )
    assert len(result) == len(rows)
    for row in result:
        lines = filter(None, (row.text or "").encode().split(b"\n"))
        vectors = [
            struct.unpack(">16I", hashlib.sha512(line).digest()) for line in lines
        ]
        assert row.fingerprint[:16] == [
            sum(vector[lane] for vector in vectors) % 2**32 for lane in range(16)
        ]
        assert row.hex == struct.pack(">16I128H", *row.fingerprint).hex()
        assert any(row.fingerprint) == bool(row.text)
    assert fingerprint_documents(make_docs_df(spark, [])).collect() == []


def test_equality_ignores_order_but_not_counts(spark):
    pairs = [
        ("x\ny\nx", "y\nx\n\nx\n"),
        (None, ""),
        ("x\ny", "x\ny\nx"),
        ("x\ny", "xy"),
        ("x\n" * 2**16, ""),
    ]
    assert evaluate(spark, fingerprint("a") == fingerprint("b"), pairs) == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_incremental_updates_match_full_recomputation(spark):
    edits = [
        ("x\ny\nz", "u\nv", "y", "x\nu\nv\nz"),
        ("x", None, "x", ""),
        (None, "x\nx", "", "x\nx"),
    ]
    assert all(
        evaluate(
            spark,
            update_fingerprint(fingerprint("a"), "b", "c") == fingerprint("d"),
            edits,
        )
    )
    assert all(
        evaluate(
            spark,
            merge_fingerprints(fingerprint("a"), fingerprint("b")) == fingerprint("c"),
            [("x", "y", "y\nx")],
        )
    )


def test_jaccard_estimate_matches_paragraph_overlap(spark):
    shifts = [0, 2, 10, 20, 40]
    pairs = [
        (make_paragraphs(range(40)), make_paragraphs(range(shift, shift + 40)))
        for shift in shifts
    ]
    pairs += [("", None), ("", "x")]
    *estimates, both_empty, one_empty = evaluate(
        spark, estimate_jaccard(fingerprint("a"), fingerprint("b")), pairs
    )
    assert estimates == pytest.approx(
        [(40 - shift) / (40 + shift) for shift in shifts], abs=0.15
    )
    assert (estimates[0], both_empty, one_empty) == (1, 1, 0)
