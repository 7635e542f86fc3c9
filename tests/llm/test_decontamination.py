import pytest

from linkrank.llm.decontamination import to_question_answer_pairs, find_leaks
from tests.frames import make_df, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    to_sorted_tuples,
    make_text,
    with_clashing_columns,
    words,
)

QUESTION = make_text("question", 30)
ANSWER = make_text("answer", 15)
ITEMS = [
    (1, QUESTION, ANSWER),
    (1, QUESTION, ANSWER),
    (2, make_text("long question", 400), "yes"),
    (3, make_text("short", 6), None),
    (4, "too short", ""),
    (5, None, None),
    (6, "東京は日本の首都ですか、それとも京都ですか", "東京です"),
    (None, make_text("nameless", 20), "no"),
    *(
        (item_id, make_text(f"other {item_id}", 25), make_text(f"reply {item_id}", 5))
        for item_id in range(10, 60)
    ),
]


def within(passage, n_prefix_words=100):
    return f"{make_text('before', n_prefix_words)} {passage} {make_text('after', 100)}"


def make_items_df(spark, items):
    return with_clashing_columns(
        make_df(spark, items, "item_id bigint, question string, answer string")
    )


TEXTS_AND_LEAKS = [
    *(
        (within(f"{QUESTION} {ANSWER}", n_prefix_words), [1])
        for n_prefix_words in range(0, 200, 7)
    ),
    (within(f"{QUESTION} {ANSWER}".upper().replace(" ", "” —\n")), [1]),
    (within(QUESTION), [1]),
    (within(ANSWER), [1]),
    (
        within(
            " ".join(
                [*words("question", 30)[:14], "changed", *words("question", 30)[15:]]
            )
        ),
        [1],
    ),
    (within(make_text("long question", 400)), [2]),
    (within(" ".join(words("long question", 400)[100:190])), [2]),
    (f"{make_text('short', 6)} {within(QUESTION, 50_000)}", [1, 3]),
    ("問題。東京は日本の首都ですか、それとも京都ですか。答え", [6]),
    (make_text("nameless", 20), [None]),
    (within(make_text("question", 10)), []),
    (within(" ".join(sorted(QUESTION.split() + ANSWER.split()))), []),
    (within("too short"), []),
    (within("yes"), []),
]


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 5000])
def test_detects_leaks_at_any_offset_without_false_positives(spark, max_index_bytes):
    docs_df = make_docs_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(TEXTS_AND_LEAKS)]
    )
    result = sorted(
        find_leaks(
            docs_df, make_items_df(spark, ITEMS), max_index_bytes=max_index_bytes
        ).collect()
    )
    assert [[leak.item_id for leak in row.leaks] for row in result] == [
        leaks for _, leaks in TEXTS_AND_LEAKS
    ]
    assert result[0].leaks[0] == pytest.approx((1, 1.0, 1.0, 1.0))
    assert [row.leaks[0][2:] for row in result[30:33]] == [
        (1.0, 0.0),
        (0.0, 1.0),
        (29 / 30, 0.0),
    ]


@pytest.mark.parametrize(
    ("rows", "items"), [(EDGE_CASE_ROWS, ITEMS), (EDGE_CASE_ROWS, []), ([], ITEMS)]
)
def test_edge_case_input_has_no_leaks(spark, rows, items):
    leaks_df = find_leaks(
        make_docs_df(spark, rows),
        make_items_df(spark, items),
        carry=["doc_id", "leaks"],
    )
    assert to_sorted_tuples(leaks_df.collect()) == to_sorted_tuples(
        (doc_id, []) for doc_id, _ in rows
    )


def test_splits_plain_text_items_at_two_thirds(spark):
    benchmark_df = make_df(
        spark, [(1, "a b\nc d e f"), (2, ""), (3, None)], "item_id bigint, text string"
    )
    assert collect_sorted_tuples(to_question_answer_pairs(benchmark_df)) == [
        (1, "a b c d", "e f"),
        (2, "", ""),
        (3, None, None),
    ]
