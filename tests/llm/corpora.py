"""Small test corpora. All texts are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from waybill.sources.tables import get_table_path

Document = tuple[int | None, str | None]

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at wh sh ly ing".split(),
    "de": "sch ung keit ber ein lich tz pf ä ö ü ß ge zu".split(),
    "es": "ción ado ll rr ñ os as que ja ez mi bo ue ó".split(),
    "ru": "сто про ние ост ова ать при ель ско что".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One two",
    "12 34 -- 56",
    "a a a a",
    "ÉCOLE École école İstanbul K ſ",
    "no break em\u0085next line \x1c\x00 end",
    "😀 𝔘𝔫𝔦 é ́ 漢字かな 😀",
    "\n\nwindows line one\r\nwindows line one\r\n\n",
    "it's <|endoftext|>  twice  <|endoftext|>, they'll.. #$%&*|<>",
    "x" * 30_000,
]


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    """Generate ``num_words`` synthetic words from the syllables of ``language``."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def make_edge_case_corpus() -> list[Document]:
    """Return the edge-case texts, one very long text and some ordinary ones, with random ids."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *(generate_text(seed, 20 * seed) for seed in range(1, 12)),
    ]
    ids = random.Random(0).sample(range(-20, 200), len(texts))
    return list(zip(ids, texts))


def create_docs_df(
    spark: SparkSession, docs: list[Document], **extra_columns: list
) -> DataFrame:
    """Create a DataFrame from ``docs`` and any ``extra_columns``."""
    return spark.createDataFrame(_table(docs, extra_columns))


def write_corpus(
    data_dir, docs: list[Document], items: list[str | None] = (), **extra_columns: list
) -> str:
    """Write ``docs`` and the benchmark ``items`` as Parquet in ``data_dir`` and return its path."""
    extra_columns = {"lang": pa.array(["en"] * len(docs), pa.string()), **extra_columns}
    pq.write_table(_table(docs, extra_columns), get_table_path(data_dir, "documents"))
    benchmark = _table(list(enumerate(items)), {}).rename_columns(["item_id", "text"])
    pq.write_table(benchmark, get_table_path(data_dir, "benchmark"))
    return str(data_dir)


def read_table_rows(data_dir: str, table: str = "documents") -> list[dict]:
    """Read a table in ``data_dir`` as a list of dictionaries."""
    return pq.read_table(get_table_path(data_dir, table)).to_pylist()


def by_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dictionary keyed by ``doc_id``, which must be unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row.pop("doc_id"): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _table(docs: list[Document], extra_columns: dict) -> pa.Table:
    ids = pa.array([doc_id for doc_id, _ in docs], pa.int64())
    texts = pa.array([text for _, text in docs], pa.string())
    return pa.table({"doc_id": ids, "text": texts, **extra_columns})
