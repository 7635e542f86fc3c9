"""Small test corpora. All words, insults, chats and addresses in these tests are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkrank.llm.batches import pack_texts
from linkrank.llm.tables import SCHEMAS
from tests.frames import make_df

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "to",
    "sa",
    "vu",
    "ne",
    "di",
    "por",
    "ä",
    "ño",
    "be",
    "chi",
    "ul",
    "ga",
]

# Output and intermediate column names used by the operators.
CLASHING_COLUMN_NAMES = (
    "score evidence attention leaks label draw token_ids decoded n_bytes n_removed removed_spans kept_bytes bytes "
    "text_hash carried starts ends start digest trigger component_id kept n_shingles bands hub group count "
    "host path rule verdict block_probability fingerprint part time step version"
).split()


def words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_text(seed, n_words):
    return " ".join(words(seed, n_words))


# Nulls, empty and very long texts, a duplicate row, a duplicate id and identical texts with different ids.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (9004, "x"),
    (9005, make_text("long", 120_000)),
    (9006, "z" * 300_000),
    (9007, "日本語のテキスト 😀 \x00 İß"),
    (9008, make_text("twice", 80)),
    (9008, make_text("twice", 80)),
    (9009, make_text("one id", 80)),
    (9009, make_text("two texts", 80)),
    (None, make_text("no id", 80)),
    (None, None),
    (-9010, make_text("tie", 80)),
    (9011, make_text("tie", 80)),
]


def with_clashing_columns(df):
    return df.withColumns(
        {name: lit("clash") for name in CLASHING_COLUMN_NAMES if name not in df.columns}
    )


def make_docs_df(spark, rows):
    return with_clashing_columns(make_df(spark, rows, "doc_id bigint, text string"))


def make_labels_df(spark, rows):
    return make_df(spark, rows, "doc_id bigint, label int")


def to_packed_texts(texts):
    return pack_texts([(text or "").encode() for text in texts])


def to_sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)


def write_corpus(data_dir, **tables):
    for name, schema in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(schema))
        records = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
