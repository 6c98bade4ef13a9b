"""Small test corpora. All words, offensive terms and vectors here are synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ka lo mi ren tu sa vo el ni dor pa zu é ñe".split()

# Synthetic edge cases that have caused tokeniser failures.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n",
    "a",
    "It's  we'll,'re  don't.'s 12,345.6",
    "tabs\tand\n\nlines \n x  y    z　  w ",
    "é ́ ΟΔΟΣ İstanbul ǅ 梦 \U0001f99c\U000e0001 ▁ ▁▁x \x00\x02 \x01 �",
    "a<|endoftext|>b <|startoftext|> <s> </s><unk> <0x41>",
    " " * 70 + "x" + "=" * 300 + " " + "abc" * 400,
]

# Column names the operators use internally. Extra input columns with these names must not
# affect the results.
CONFLICTING_COLUMN_NAMES = (
    "label score ids start end length source data spans key row chunk shard text_key copy name"
    " value point copies lists group size _ payload component"
).split()


def table(spark, rows, schema):
    """Create a DataFrame from tuples, adding extra columns to test for name collisions."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
    extra_columns = [
        f"'extra' AS `{name}`"
        for name in CONFLICTING_COLUMN_NAMES
        if name not in struct_type.names
    ]
    return df.selectExpr("*", *extra_columns).coalesce(3)


def documents(spark, rows):
    return table(spark, rows, "doc_id long, text string")


def embeddings(spark, rows):
    return table(spark, rows, "vec_id long, embedding array<double>, label int")


def labels(spark, rows):
    return table(spark, rows, "doc_id long, label int")


def words(random: Random, count: int) -> list[str]:
    return [
        "".join(random.choices(SYLLABLES, k=random.randint(1, 3))) for _ in range(count)
    ]


def prose(random: Random, count: int) -> str:
    sentences = (
        " ".join(words(random, random.randint(5, 15))) for _ in range(count // 10 + 1)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_edge_case_corpus(long_words=30_000):
    """Build rows with edge-case texts, a very long text, null and duplicate IDs and a duplicate row."""
    random = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(random, 80) for _ in range(20)),
        prose(random, long_words),
    ]
    rows = [(7 * index - 20, text) for index, text in enumerate(texts)]
    return [
        *rows,
        (None, prose(random, 60)),
        (rows[-2][0], prose(random, 60)),
        rows[-3],
    ]
