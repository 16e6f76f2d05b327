"""Small corpora and expected results for testing the corpus operators."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from questlens import llm

# Synthetic texts: empty or blank values, irregular whitespace, mixed scripts, control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\x0b\x0c",
    "a",
    "  two   Words \n",
    "Ünï çödé 日本語のテキスト 🙂🙂 e\u0301 ﬁ",
    "nul\x00inside and\u00a0no-break\u2003space \x85 next\x1f unit",
    "it's 1,234.50 <|endoftext|> <s> </s> <0x41> \n <|endoftext|>",
    " " * 41 + "indented" + "=" * 77 + " " * 3,
]


def split_words(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered_words(text):
    """Split text into words, lowercasing only A-Z."""
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def prose(n_words, seed, vocabulary=5000, letters="abcdefghiklmnoprstu"):
    """Generate synthetic text of `n_words` random words."""
    rng = random.Random(seed)

    def make_word(word_id):
        word = ""
        while word_id:
            word_id, letter_index = divmod(word_id, len(letters))
            word += letters[letter_index]
        return word

    return " ".join(make_word(rng.randrange(vocabulary) + 400) for _ in range(n_words))


def make_df(spark, rows, schema):
    """Create a small DataFrame with at most three partitions."""
    names = [column.split()[0] for column in schema.split(", ")]
    columns = {name: [row[index] for row in rows] for index, name in enumerate(names)}
    return spark.createDataFrame(pa.table(columns), schema).coalesce(3)


def documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, list(enumerate(texts)), "doc_id long, text string")


def collect_by_key(df, key="doc_id"):
    """Collect rows into a dict indexed by the `key` column."""
    return {row[key]: row for row in df.toArrow().to_pylist()}


def read_table_rows(data_dir, table="documents"):
    """Read all rows of a Parquet table as dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql_file(name, data_dir, table):
    """Run one of the package's SQL files against a table in DuckDB."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        statement = (
            Path(llm.__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
        )
        return connection.sql(statement).to_arrow_table()


def uses_python_workers(df):
    """Return whether the DataFrame's physical plan uses Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))
