"""Tests for the corpus queries and pipeline, run on the sample tables."""

import hashlib
import zlib

import duckdb
import pytest

import corpus_pipeline
from linkrank.llm import queries, queries_sql
from linkrank.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    make_text,
    read_rows,
    with_clashing_columns,
    write_corpus,
)
from tests.llm.test_bpe import tokenizers
from tests.llm.test_suffix_dedup import brute_force_dedup


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def read_texts_by_id(data_dir):
    return {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}


def near_duplicates_match_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        expected = conn.sql(queries_sql.NEAR_DUPLICATES).fetchall()
    assert to_sorted_tuples(
        queries.near_duplicates(spark, data_dir).collect()
    ) == to_sorted_tuples(expected)


def repeated_strings_match_brute_force(spark, data_dir):
    rows = brute_force_dedup(list(read_texts_by_id(data_dir).items()), 200)
    expected = [
        (*counts, len(spans), sha256(kept_bytes)) for *counts, spans, kept_bytes in rows
    ]
    assert to_sorted_tuples(
        queries.repeated_string_removal(spark, data_dir).collect()
    ) == to_sorted_tuples(expected)


def no_long_passage_is_left_in_two_documents(spark, data_dir):
    doc_id_by_hash = {}
    for row in queries.repeated_passage_removal(spark, data_dir).collect():
        tokens = row.text.split(" ")
        for i in range(len(tokens) - 50):
            assert (
                doc_id_by_hash.setdefault(hash(tuple(tokens[i : i + 51])), row.doc_id)
                == row.doc_id
            )


def leaks_are_the_copied_items(spark, data_dir):
    benchmark_items = [
        row["text"].casefold() for row in read_rows(data_dir, "benchmark")
    ]
    expected = {
        doc_id: sum(item in text.casefold() for item in benchmark_items)
        for doc_id, text in read_texts_by_id(data_dir).items()
    }
    assert {
        row.doc_id: row.n_leaks
        for row in queries.benchmark_leaks(spark, data_dir).collect()
    } == expected


def tokens_match_tiktoken(spark, data_dir):
    texts = read_texts_by_id(data_dir)
    reference_tokenizer = tokenizers()[1]
    for doc_id, *actual in queries.token_round_trip(spark, data_dir).collect():
        token_ids = reference_tokenizer(text := texts.pop(doc_id))
        assert actual == [
            len(token_ids),
            sha256(" ".join(map(str, token_ids)).encode()),
            sha256(text.encode()),
        ]
    assert not texts


def held_out_accuracy(predictions_df, data_dir, label_col):
    labels = {row["doc_id"]: row[label_col] for row in read_rows(data_dir, "labels")}
    rows = predictions_df.collect()
    held_out = {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1
        for doc_id in read_texts_by_id(data_dir)
    }
    assert {row.doc_id: row.held_out for row in rows} == held_out
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    return sum(is_correct) / len(is_correct)


def toxicity_is_learned(spark, data_dir):
    assert (
        held_out_accuracy(queries.toxicity_scores(spark, data_dir), data_dir, "toxic")
        > 0.95
    )


def quality_is_learned(spark, data_dir):
    assert (
        held_out_accuracy(queries.quality_scores(spark, data_dir), data_dir, "quality")
        > 0.97
    )


def urls_are_judged_in_one_scan(spark, data_dir):
    result_df = queries.url_verdicts(spark, data_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Exchange", "Python", "Arrow", "html")
    )
    pages = read_rows(data_dir, "pages")
    assert sorted(row.page_id for row in result_df.collect()) == sorted(
        row["page_id"] for row in pages
    )


@pytest.mark.parametrize(
    "check",
    [
        urls_are_judged_in_one_scan,
        near_duplicates_match_sql,
        repeated_strings_match_brute_force,
        no_long_passage_is_left_in_two_documents,
        leaks_are_the_copied_items,
        tokens_match_tiktoken,
        toxicity_is_learned,
        quality_is_learned,
    ],
)
def test_query(in_parallel, medium_tables, check):
    in_parallel(lambda session, check: check(session, medium_tables))


def stages_remove_what_was_planted(spark, folder):
    shared_passage = make_text("shared passage", 70)
    benchmark_item = make_text("benchmark item", 30)
    texts = {
        doc_id: make_text(doc_id, 150) + " grumk zlork" * (doc_id % 4 == 0)
        for doc_id in range(120)
    }
    texts |= {
        201: texts[1],
        202: f"{texts[2]} and more",
        205: f"{make_text(205, 90)} {benchmark_item}",
    }
    texts |= {
        doc_id: f"{make_text(doc_id, 90)} {shared_passage}" for doc_id in (203, 204)
    }
    rows = [
        (doc_id, text, None, "web", len(text or ""))
        for doc_id, text in [*texts.items(), *EDGE_CASE_ROWS]
    ]
    labels = [(doc_id, None, int(doc_id % 4 == 0)) for doc_id in range(100)]
    data_dir = write_corpus(
        folder,
        documents=rows,
        labels=labels,
        benchmark=[(1, benchmark_item), (2, None)],
    )
    tokens = corpus_pipeline.run(spark, data_dir, f"{folder}/out").collect()

    remaining_ids = {row[0] for row in rows}
    dropped_ids_by_stage = [set(range(0, 120, 4)), {201, 202, 9011}, set(), {205}]
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage, strict=False
    ):
        stage_df = spark.read.parquet(f"{folder}/out/{name}")
        docs, remaining_ids = stage_df.collect(), remaining_ids - dropped_ids
        assert stage_df.dtypes == read_corpus_table(spark, data_dir, "documents").dtypes
        assert {row.doc_id for row in docs} == remaining_ids
    assert [row.doc_id for row in docs if shared_passage in (row.text or "")] == [203]
    assert [row.doc_id for row in docs].count(9008) == 1
    assert all(row.n_chars == len(row.text or "") for row in docs)
    expected = [(row.doc_id, tokenizers()[1](row.text or ""), True) for row in docs]
    assert to_sorted_tuples(
        (row.doc_id, row.token_ids, row.decodes_back) for row in tokens
    ) == to_sorted_tuples(expected)


def stages_take_no_rows_and_clashing_columns(spark, folder):
    data_dir = write_corpus(folder)
    docs_df = with_clashing_columns(read_corpus_table(spark, data_dir, "documents"))
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, data_dir)
        assert result_df.collect() == []
        assert name == "tokenization" or result_df.columns == list(DOCUMENT_COLUMNS)


@pytest.mark.parametrize(
    "check", [stages_remove_what_was_planted, stages_take_no_rows_and_clashing_columns]
)
def test_pipeline(in_parallel, tmp_path_factory, check):
    in_parallel(
        lambda session, check: check(
            session, tmp_path_factory.mktemp(check.__name__[:5])
        )
    )
