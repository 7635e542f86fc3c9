from itertools import pairwise

import numpy as np

from linkrank.llm.chunk_dedup import (
    GEAR,
    GEAR_SHIFT,
    find_chunk_boundaries,
    gear_hashes,
    remove_repeated_chunks,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_packed_texts,
    make_docs_df,
    to_sorted_tuples,
    make_text,
)


def split_chunks(text):
    return [
        text.encode()[start:end]
        for start, end in pairwise(find_chunk_boundaries(to_packed_texts([text]), 16))
    ]


def dedup_sequentially(rows):
    """Scan chunks in corpus order and drop runs of duplicate chunks that total at least 128 bytes."""
    seen = set()
    for doc_id, text in sorted(rows):
        output, duplicate_run = b"", b""
        for chunk in [*split_chunks(text), b""]:
            if chunk in seen:
                duplicate_run += chunk
            else:
                output = (
                    output
                    + (duplicate_run if len(duplicate_run) < 128 else b"")
                    + chunk
                )
                duplicate_run = b""
            seen |= {chunk} - {b""}
        yield doc_id, output.decode()


def test_gear_hash_matches_recurrence():
    data = make_text("gear", 30).encode()
    state = 0
    expected = []
    for byte in data:
        state = ((state << GEAR_SHIFT) + int(GEAR[byte])) % 2**32
        expected.append(state)
    assert list(gear_hashes(np.frombuffer(data, np.uint8))) == expected


def test_insertion_changes_only_nearby_chunks():
    text = make_text("shift", 1000)
    before = split_chunks(text)
    after = split_chunks(f"{text[:777]}inserted{text[777:]}")
    assert 25 < np.mean([len(chunk) for chunk in before]) < 45
    assert 1 <= len(set(before) - set(after)) <= 3


def test_chunk_boundaries_align_with_characters_and_ignore_adjacent_texts():
    cjk_text = "".join(chr(0x4E00 + i * i % 997) for i in range(500))
    assert len(split_chunks(cjk_text)) > 20
    assert "".join(chunk.decode() for chunk in split_chunks(cjk_text)) == cjk_text
    batch_boundaries = find_chunk_boundaries(
        to_packed_texts(["abc", cjk_text, "def"]), 16
    )
    assert set(find_chunk_boundaries(to_packed_texts([cjk_text]), 16) + 3) == {
        pos for pos in batch_boundaries if 3 <= pos <= 1503
    }


def test_removes_only_later_occurrences_of_duplicate_passages(spark):
    passages = [make_text(f"passage {i}", 51) for i in range(60)]
    phrase = make_text("a common phrase", 15)
    rows = [
        (
            doc_id,
            f"{make_text(doc_id, 40)} {passages[doc_id % 60]} {make_text(doc_id + 1000, 40)}",
        )
        for doc_id in range(180)
    ]
    rows += [
        (doc_id, f"{make_text(doc_id, 60)} {phrase} {make_text(doc_id + 1000, 60)}")
        for doc_id in range(200, 230)
    ]
    result = remove_repeated_chunks(make_docs_df(spark, rows).repartition(4)).collect()
    assert to_sorted_tuples(row[:2] for row in result) == to_sorted_tuples(
        dedup_sequentially(rows)
    )
    for row in result:
        original = dict(rows)[row.doc_id]
        assert row.n_bytes - row.n_removed == len(row.text.encode())
        if 60 <= row.doc_id < 180:
            assert row.text.startswith(make_text(row.doc_id, 40)) and row.text.endswith(
                make_text(row.doc_id + 1000, 40)
            )
            assert len(row.removed_spans) == 1 and row.n_removed >= 128
        else:
            assert row.text == original


def test_handles_edge_case_rows(spark):
    result = remove_repeated_chunks(
        make_docs_df(spark, EDGE_CASE_ROWS), carry=["score", "n_bytes"]
    ).collect()
    [duplicate_doc] = [row for row in result if row.doc_id == 9011]
    [repeated_char_doc] = [row for row in result if row.doc_id == 9006]
    assert (duplicate_doc.text, duplicate_doc.score, duplicate_doc.n_removed) == (
        "",
        "clash",
        duplicate_doc.n_bytes,
    )
    assert 0 < len(repeated_char_doc.text) < 50
    unchanged_rows = [row for row in EDGE_CASE_ROWS if row[0] not in (9006, 9011)]
    assert to_sorted_tuples(
        row[:2] for row in result if not row.n_removed
    ) == to_sorted_tuples(unchanged_rows)


def test_handles_empty_input(spark):
    assert remove_repeated_chunks(make_docs_df(spark, [])).collect() == []
