"""Odd documents for the operator tests, all made up."""

from pyspark.sql import DataFrame, SparkSession

PASSAGE = " ".join(f"passage{i} of" for i in range(40)) + "."

DOCUMENTS = [
    (1, "A plain text. With two sentences!", "en", "a"),
    (2, None, "en", "a"),
    (3, "", None, "a"),
    (4, " \n\t ", "en", None),
    (5, "same text\nsame text\n" * 3, "en", "a"),
    (5, "same text\nsame text\n" * 3, "en", "a"),
    (6, "Ünïcödé  wörds with odd  \n\n blanks 你好。 \U0001f600", "de", "b"),
    (7, "one two three " * 3000, "en", "a"),
    (8, "x" * 20000, "en", "a"),
    (9, PASSAGE, "en", "a"),
    (10, "Before it. " + PASSAGE + " After it.", "en", "b"),
    (11, "Elsewhere " + PASSAGE.upper(), "en", "b"),
    (None, "A row without an id.", "en", "a"),
    (None, None, None, None),
    (12, "Home | News | Sport | Weather | Contact\n*** BUY!! *** NOW!! ***", "en", "a"),
    (13, "<|endoftext|> is plain text here , and \t tabs\r\nare too", "en", "a"),
]
SCHEMA = "doc_id bigint, text string, lang string, source string"


def documents(spark: SparkSession, rows=DOCUMENTS) -> DataFrame:
    """The rows with extra columns named like the operators' own results."""
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return df.selectExpr("*", "1 AS n_words", "'x' AS kept", "2 AS component_id", "3 AS start", "4 AS shard")


def as_tables(df: DataFrame, folder, **more: DataFrame) -> str:
    """Write tables into a data folder for the jobs to read."""
    for name, table in {"documents": df, **more}.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
