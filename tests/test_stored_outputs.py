"""Tests that job side outputs support their intended read patterns."""

from linkrank.jobs import dump_conversion
from tests.frames import collect_sorted_tuples


def test_backlink_lookup_uses_predicate_pushdown(
    spark, awkward_tables, tmp_path, capsys
):
    dump_conversion.backlink_index(spark, awkward_tables, str(tmp_path))
    lookup = spark.read.parquet(f"{tmp_path}/backlinks").filter("dst = 52")
    lookup.explain("formatted")
    assert "EqualTo(dst,52)" in capsys.readouterr().out
    assert collect_sorted_tuples(lookup) == [(52, 1, [4, 55], 2)]
