"""From raw documents to packed training sequences.

Five stages, in order: keep texts in a known language, keep one document of each
group of near-duplicates, drop documents with benchmark passages, blank out
personal data, and pack what is left into sequences.  Every stage reads what the
one before it has written, so a failed run loses at most one stage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlab.llm.benchmark_leaks import find_leaks
from screenlab.llm.languages import UNKNOWN, identify_languages
from screenlab.llm.near_copies import find_near_copies
from screenlab.llm.packing import VOCABULARY, pack
from screenlab.llm.pair_merges import vocabulary_path
from screenlab.llm.personal_data import redact_texts
from screenlab.llm.texts import stored
from screenlab.sources.tables import read_table

LEAST_LANGUAGE_SHARE = 0.5
# Texts that share this much of their passages are copies for training.
LEAST_COPY_PERCENT = 80
ROWS_A_FILE = 1 << 40


def with_keys(docs: DataFrame) -> DataFrame:
    """``row_key`` and ``row``: a number for every row, as ids may be missing or repeated,
    and all of its columns.

    The number comes from the row's file and its place there, so it stays the same when
    rows are read again.  Rows that do not come from files are written first.
    """
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")
    try:
        placed = docs.select(row, "_metadata.file_path", "_metadata.row_index")
    except AnalysisException:
        return stored(docs.select(F.monotonically_increasing_id().alias("row_key"), row), "rows")
    files = sorted(found.file_path for found in placed.select("file_path").distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(enumerate(files)), "file long, file_path string")
    return placed.join(F.broadcast(numbers), "file_path").select((F.col("file") * ROWS_A_FILE + F.col("row_index")).alias("row_key"), "row")


def texts_of(rows: DataFrame) -> DataFrame:
    """The texts with the row's key in place of the document's id."""
    return rows.select(F.col("row_key").alias("doc_id"), "row.text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a language or without a main one; null and empty texts have none."""
    rows = with_keys(docs)
    found = identify_languages(texts_of(rows), docs)
    unclear = found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < LEAST_LANGUAGE_SHARE))
    return rows.join(unclear.select(F.col("doc_id").alias("row_key")), "row_key", "left_anti").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, and one row of it.
    Texts without words are only copies if their ids are equal, too."""
    rows = with_keys(docs)
    found = find_near_copies(texts_of(rows), LEAST_COPY_PERCENT).select(F.col("doc_id").alias("row_key"), "n_shingles", "component_id")
    has_words = F.coalesce(F.col("row.text").rlike(r"[^ \t\n\r\x0B\f]"), F.lit(False))
    ids = rows.select("row_key", F.col("row.doc_id").alias("id"), F.when(~has_words, F.struct("row.doc_id", "row.text")).alias("blank"))
    firsts = (ids.join(found, "row_key").groupBy(F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("component"), "blank")
              .agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row_key")).alias("first")))
    return rows.join(firsts.select("first.row_key"), "row_key", "left_semi").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark; null and empty texts stay."""
    rows = with_keys(docs)
    leaks = find_leaks(texts_of(rows), read_table(spark, folder, "benchmark")).select(F.col("doc_id").alias("row_key"))
    return rows.join(leaks, "row_key", "left_anti").select("row.*")


def blank_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by the name of its kind, and correct ``n_chars`` where there is one."""
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != "text"]).alias("row")
    changed = redact_texts(docs.select("text", F.length("text").alias("length_before"), row))
    length = F.length("text").cast("long")
    columns = {name: F.col(f"row.`{name}`") for name in docs.columns if name != "text"} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(length != F.col("length_before"), length).otherwise(columns["n_chars"])
    return changed.select(*[columns[name].alias(name) for name in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all tokens into training sequences."""
    return pack(docs, vocabulary_path(VOCABULARY))


STAGES = [
    ("languages", keep_known_languages),
    ("near_copies", keep_one_of_each),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", blank_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"stage-{name}")
    return docs
