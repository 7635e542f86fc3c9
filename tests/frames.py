"""Helpers for building small DataFrames and collecting results as plain Python values."""

from pathlib import Path

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.compare import run_sql


def make_df(spark, rows, schema):
    """Create a DataFrame via Arrow, so that jobs reading it avoid Python worker startup."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_links_df(spark, links):
    return make_df(spark, links, "src bigint, dst bigint")


def make_lines_df(spark, lines):
    return make_df(spark, lines, "src bigint, dsts array<bigint>")


def collect_dicts(df):
    return [row.asDict() for row in df.collect()]


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()))


def links_in(data_dir):
    table = run_sql("SELECT src, dst FROM page_links WHERE dst IS NOT NULL", data_dir)
    return [(row["src"], row["dst"]) for row in table.to_pylist()]


def read_text_lines(directory):
    """Read the lines of all part files in ``directory``, in file name order."""
    part_files = sorted(Path(directory).glob("part-*"))
    return [
        line
        for path in part_files
        for line in path.read_bytes().decode().split("\n")[:-1]
    ]
