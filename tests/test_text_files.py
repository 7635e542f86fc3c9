"""Tests for reading dumps from text files and writing reports. The malformed lines are synthetic."""

import gzip
import zlib

import pyarrow.parquet as pq
import pytest

from linkrank import cli
from linkrank.jobs import __main__ as job_runner
from linkrank.jobs import dump_checks, dump_conversion, dump_ranking, files, files_sql
from linkrank.operators import report
from linkrank.operators.dumps import normalize_lines
from linkrank.session import scoped_settings
from linkrank.sources.dump import (
    MalformedLinkError,
    get_leading_lines,
    parse_lines,
    read_links,
    read_titles,
)
from linkrank.sources.sinks import write_ranking
from linkrank.sources.tables import SCHEMAS
from linkrank.sources.text import read_lines
from tests.compare import assert_matches_sql
from tests.frames import make_df, links_in, read_text_lines, collect_sorted_tuples

VALID_LINES = {
    "1: 2 3": (1, [2, 3]),
    " 1 :2\t 3 ": (1, [2, 3]),
    "\f1\v:\v2": (1, [2]),
    "5": (5, []),
    "5: ": (5, []),
    "1::2": (1, []),
    "1: 2 2 1": (1, [2, 2, 1]),
    "1: 2: x, y": (1, [2]),
    "+1: 007 -2": (1, [7, -2]),
    "-9223372036854775808: 0009223372036854775807": (-(2**63), [2**63 - 1]),
    "1:" + " 7" * 50_000: (1, [7] * 50_000),
}
INVALID_LINES_BY_REASON = {
    "blank": [None, "", " \t"],
    "bad_source": [
        ":",
        ": 1",
        "a: 1",
        "1 2: 3",
        "1.0: 2",
        "\x011: 2",
        "\u0661: 2",
        "9223372036854775808: x",
    ],
    "bad_destination": [
        "1: 2,3",
        "1: 2.0",
        "1: 2L",
        "1: +",
        "1: 1-2",
        "1: 2\u00a03",
        "1: 9223372036854775808",
    ],
}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def write_files(directory, contents):
    directory.mkdir()
    for name, content in contents.items():
        (directory / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(directory)


@pytest.fixture
def tiny_dump(tmp_path):
    links_path = write_files(
        tmp_path / "link_files", {"links.txt": "1: 2 3\nsrc: dst\r\n2: 3\n3: 1\n"}
    )
    return links_path, write_files(
        tmp_path / "title_files", {"titles.txt": "Oak\nAsh, tall\nElm"}
    )


@pytest.fixture
def sample_dump(tmp_path, small_tables):
    def export_as_text(table):
        contents = {}
        for row in sorted(
            tuple(row.values())
            for row in pq.read_table(f"{small_tables}/{table}.parquet").to_pylist()
        ):
            contents[row[0]] = contents.get(row[0], "") + row[2] + "\n"
        return write_files(tmp_path / table, contents)

    return export_as_text("link_lines"), export_as_text("title_lines")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_valid_lines_and_flags_malformed_lines(spark, ansi):
    expected_faults = {
        text: fault
        for fault, texts in INVALID_LINES_BY_REASON.items()
        for text in texts
    }
    with scoped_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        lines_df = make_df(
            spark,
            [(text,) for text in [*VALID_LINES, *expected_faults]],
            "line_text string",
        )
        rows = parse_lines(lines_df.repartition(2)).collect()
    assert {
        row.line_text: (row.src, row.dsts) for row in rows if not row.fault
    } == VALID_LINES
    assert {row.line_text: row.fault for row in rows if row.fault} == expected_faults


def test_read_titles_preserves_blank_and_padded_lines(spark, tmp_path):
    titles_path = write_files(
        tmp_path / "titles",
        {"b.txt.gz": gzip.compress(b"D\n"), "a.txt": "A\r\n\r\n B \nC", "c": ""},
    )
    assert collect_sorted_tuples(read_titles(spark, titles_path)) == [
        (1, "A"),
        (2, ""),
        (3, " B "),
        (4, "C"),
        (5, "D"),
    ]


def test_read_lines_tracks_offsets_and_line_numbers_across_files_and_splits(
    spark, tmp_path
):
    contents = {"a b+c.txt": b"", "a.txt": b"\xef\xbb\xbf", "b.txt": b""}
    expected = []
    for line_no in range(1, 5_001):
        name = "a b+c.txt" if line_no < 300 else "a.txt" if line_no < 4_000 else "b.txt"
        expected.append((name, len(contents[name]), line_no, f"é{line_no}"))
        contents[name] += f"é{line_no}".encode() + (b"\r\n", b"\n", b"\r")[line_no % 3]
    with scoped_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 3_001,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        assert (
            collect_sorted_tuples(
                read_lines(spark, write_files(tmp_path / "text", contents))
            )
            == expected
        )


@pytest.mark.parametrize("lookahead", [3, 6, 100])
def test_preview_skips_malformed_lines(spark, lookahead):
    rows = [
        ("b", 0, "+07: 1 1"),
        ("a", 9, "9"),
        ("c", 0, "1: 2"),
        ("c", 5, "2"),
        *(("a", offset, "x") for offset in range(3)),
    ]
    link_lines_df = make_df(spark, rows, SCHEMAS["link_lines"])
    preview_df = report.preview_links(get_leading_lines(link_lines_df, 2, lookahead), 2)
    assert collect_sorted_tuples(preview_df) == [
        (1, "PageID 9 links: []"),
        (2, "PageID 7 links: [1, 1]"),
    ]


def test_reports_match_sql(spark, small_tables, sample_dump, tmp_path):
    reports_df = files.write_reports(spark, *sample_dump, str(tmp_path))
    assert_matches_sql(reports_df, files_sql.RANK_REPORT, small_tables)
    for variant in files.VARIANTS:
        expected_lines = [
            row.report_line
            for row in sorted(reports_df.collect())
            if row.variant == variant
        ]
        assert read_text_lines(tmp_path / f"top10{variant}") == expected_lines


def test_variant_reports_can_be_written_separately(
    spark, small_tables, sample_dump, tmp_path
):
    for variant, sql in {
        "ideal": files_sql.IDEAL_TOP_TEN,
        "taxation": files_sql.TAXATION_TOP_TEN,
    }.items():
        report_df = files.write_reports(spark, *sample_dump, str(tmp_path), [variant])
        assert_matches_sql(report_df.drop("variant"), sql, small_tables)


def test_loaded_tables_match_sql(spark, small_tables, sample_dump, tmp_path):
    links_path, titles_path = sample_dump
    assert_matches_sql(
        read_lines(spark, links_path), files_sql.READ_LINES, small_tables
    )
    assert_matches_sql(
        files.load_links(spark, links_path, str(tmp_path)),
        files_sql.READ_LINKS,
        small_tables,
    )
    assert_matches_sql(
        files.load_titles(spark, titles_path, str(tmp_path)),
        files_sql.READ_TITLES,
        small_tables,
    )


def test_malformed_lines_are_quarantined(spark, tiny_dump, tmp_path):
    links_df = files.load_links(spark, tiny_dump[0], str(tmp_path))
    assert collect_sorted_tuples(links_df.select("byte_offset", "src")) == [
        (0, 1),
        (17, 2),
        (22, 3),
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "malformed_lines")).drop("run")
    assert collect_sorted_tuples(quarantined_df) == [
        ("links.txt", 7, "src: dst", "bad_source")
    ]


def test_strict_mode_fails_before_writing(spark, tiny_dump, tmp_path, capsys):
    output_dir = tmp_path / "output"
    with pytest.raises(MalformedLinkError, match="links.txt, byte 7: bad_source"):
        files.load_links(spark, tiny_dump[0], str(output_dir), strict=True)
    assert cli.main([*tiny_dump, "--output", str(output_dir), "--strict"]) == 1
    assert "bad_source" in capsys.readouterr().err
    assert not output_dir.exists()


def test_command_line_options(spark, tiny_dump, tmp_path):
    assert (
        cli.main(
            [
                *tiny_dump,
                "--output",
                str(tmp_path),
                "--iterations",
                "1",
                "--damping",
                "0",
                "--top",
                "2",
            ]
        )
        == 0
    )
    assert read_text_lines(tmp_path / "top2ideal") == ["(Elm, 0.5)", f"(Oak, {1 / 3})"]
    assert read_text_lines(tmp_path / "top2taxation") == [
        f"(Oak, {1 / 3})",
        f"(Ash, tall, {1 / 3})",
    ]


@pytest.mark.parametrize("arguments", [[], ["links.txt"]])
def test_missing_paths_print_usage(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code == 1
    assert "usage:" in capsys.readouterr().err


def test_invalid_arguments_fail_before_writing(spark, tiny_dump, tmp_path):
    output_args = ["--output", str(tmp_path / "output")]
    assert cli.main([*tiny_dump, *output_args, "--damping", "85"]) == 1
    assert cli.main([str(tmp_path / "missing.txt"), tiny_dump[1], *output_args]) == 1
    assert not (tmp_path / "output").exists()


def test_table_jobs_run_from_the_command_line(spark, awkward_tables, tmp_path, capsys):
    job_runner.main(["validate_link_files", awkward_tables, str(tmp_path)])
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() == 2
    assert spark.read.parquet(str(tmp_path / "malformed_lines")).count() == 10


def test_imported_files_are_readable_by_downstream_jobs(spark, tmp_path, capsys):
    links_path = write_files(
        tmp_path / "link_files",
        {"b.txt": "3: 1", "a.txt": "1: 2 3\r\rbad\r\n2: 3\n", "c.txt": ""},
    )
    titles_path = write_files(tmp_path / "title_files", {"t.txt": "Oak\rÄsh\nElm\r"})
    data_dir = str(tmp_path / "tables")
    job_runner.main(["import_dump_files", links_path, f"{titles_path}/t.txt", data_dir])

    def checksum(*lines):
        return sum(zlib.crc32(line.encode()) for line in lines)

    assert collect_sorted_tuples(
        spark.read.parquet(capsys.readouterr().out.strip())
    ) == [
        ("links", "a.txt", 4, 1, 13, checksum("1: 2 3", "", "bad", "2: 3")),
        ("links", "b.txt", 1, 5, 0, checksum("3: 1")),
        ("titles", "t.txt", 3, 1, 9, checksum("Oak", "Äsh", "Elm")),
    ]
    assert (
        dump_checks.preview_links(spark, data_dir).first().preview
        == "PageID 1 links: [2, 3]"
    )
    validation_df = dump_checks.validate_link_files(spark, data_dir)
    assert collect_sorted_tuples(
        validation_df.select("file_name", "first_bad_offset")
    ) == [("a.txt", 7), ("b.txt", None)]
    assert (
        dump_ranking.full_ranking_export(spark, data_dir)
        .filter("place = 1")
        .first()
        .title
        == "Elm"
    )
    with pytest.raises(FileExistsError):
        files.import_dump_files(spark, links_path, titles_path, data_dir)


def test_existing_report_is_not_overwritten(spark, tiny_dump, tmp_path):
    write_files(tmp_path / "top10taxation", {"part-0": "earlier\n"})
    with pytest.raises(FileExistsError):
        files.write_reports(spark, *tiny_dump, str(tmp_path))
    assert read_text_lines(tmp_path / "top10taxation") == ["earlier"]
    assert not (tmp_path / "top10ideal").exists()


def test_empty_link_file_produces_empty_reports(spark, tiny_dump, tmp_path):
    links_path = write_files(tmp_path / "no_links", {"links.txt": ""})
    assert files.write_reports(
        spark, links_path, tiny_dump[1], str(tmp_path), iterations=2, strict=True
    ).isEmpty()
    for report_dir in (tmp_path / "top10ideal", tmp_path / "top10taxation"):
        assert report_dir.is_dir() and read_text_lines(report_dir) == []


def test_report_order_and_number_format(spark, tmp_path):
    ranks_df = make_df(
        spark,
        [(4, 0.001 + 1e-15), (3, 0.001), (2, 1e-4), (1, 9.0)],
        "page_id bigint, page_rank double",
    )
    titles_df = make_df(
        spark,
        [(1, None), (2, "a, b"), (3, ""), (4, "d")],
        "page_id bigint, title string",
    )
    write_ranking(report.top_titled(ranks_df, titles_df), str(tmp_path / "best"))
    assert read_text_lines(tmp_path / "best") == [
        "(, 0.001)",
        "(d, 0.001000000000001)",
        "(a, b, 1.0E-4)",
    ]


def test_full_ranking_is_sorted_across_files(spark, small_tables, tmp_path):
    with scoped_settings(spark, NO_COALESCE_CONF):
        ranking_df = dump_ranking.full_ranking_export(
            spark, small_tables, str(tmp_path)
        )
    assert len(list(tmp_path.glob("full_ranking/part-*"))) > 1
    expected = collect_sorted_tuples(
        report.format_ranking(ranking_df).select("place", "report_line")
    )
    assert list(enumerate(read_text_lines(tmp_path / "full_ranking"), 1)) == expected
    with pytest.raises(FileExistsError):
        dump_ranking.full_ranking_export(spark, small_tables, str(tmp_path))


def test_normalization_is_idempotent(spark, awkward_tables, tmp_path):
    with scoped_settings(spark, NO_COALESCE_CONF):
        lines = collect_sorted_tuples(
            dump_conversion.normalize_link_dump(spark, awkward_tables, str(tmp_path))
        )
    assert read_text_lines(tmp_path / "normalized_links") == [text for _, text in lines]
    assert (
        collect_sorted_tuples(
            normalize_lines(read_links(spark, str(tmp_path / "normalized_links")))
        )
        == lines
    )


def test_dump_export_round_trip_preserves_graph(spark, awkward_tables, tmp_path):
    with scoped_settings(spark, NO_COALESCE_CONF):
        pages_df = dump_conversion.export_link_dump(
            spark, awkward_tables, str(tmp_path)
        )
    assert collect_sorted_tuples(
        read_titles(spark, str(tmp_path / "titles"))
    ) == collect_sorted_tuples(pages_df.select("dump_id", "title"))
    page_id_by_dump_id = dict(pages_df.select("dump_id", "page_id").collect())
    lines = read_links(spark, str(tmp_path / "links")).collect()
    links = [
        (page_id_by_dump_id[line.src], page_id_by_dump_id[dst])
        for line in lines
        for dst in line.dsts
    ]
    assert sorted(links) == sorted(links_in(awkward_tables))
    with pytest.raises(FileExistsError):
        dump_conversion.export_link_dump(spark, awkward_tables, str(tmp_path))
