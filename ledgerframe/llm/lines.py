"""Line deduplication: drops lines that many documents share, such as menus and notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.texts import WHITESPACE, ascii_lower, documents, whole_text

# Two 64-bit hashes stand for a line or a row, so that chance equality stays out of reach
# even among trillions of lines.
LINE_HASH = ["line_a", "line_b"]
ROW_HASH = ["row_a", "row_b"]


def _hashes(names: list[str], *cols: Column) -> list[Column]:
    return [F.xxhash64(F.lit(seed), *cols).alias(name) for seed, name in enumerate(names)]


def line_keys(text: Column) -> Column:
    """The lines' comparison keys: white space stripped at both ends, A-Z in lower case."""
    return F.transform(F.split(text, "\n", -1), lambda x: ascii_lower(F.btrim(x, F.lit(WHITESPACE))))


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 1, min_docs: int = 10) -> DataFrame:
    """Removes every line whose key occurs in at least ``min_docs`` documents.

    Returns one row per input row: the id, ``text`` (the lines left, in order),
    ``n_lines`` (before removal) and ``n_dropped``. Other columns are not carried.

    A null text counts as empty, which is one empty line. Keys shorter than ``min_chars``
    are always kept. A line repeated within a document counts once for it; repeated rows
    count as documents of their own and get equal results. An empty table gives no rows.

    Only hashes are shuffled to count lines, and counts are combined before the shuffle,
    so a line that a third of all documents carry costs no more than any other. The texts
    move once, to meet their line flags.
    """
    rows = docs.select(F.col(id_col).alias("id"), whole_text(F.col(text_col)).alias("body"))
    rows = rows.select("id", "body", *_hashes(ROW_HASH, F.col("id"), F.col("body")))

    common = (rows.select(F.explode(F.array_distinct(line_keys(F.col("body")))).alias("key"))
              .where(F.char_length("key") >= min_chars)
              .select(*_hashes(LINE_HASH, F.col("key")))
              .groupBy(*LINE_HASH).agg(F.count("*").alias("n_docs"))
              .where(F.col("n_docs") >= min_docs)
              .select(*LINE_HASH, F.lit(True).alias("common")))

    flags = (rows.select(*ROW_HASH, F.posexplode(line_keys(F.col("body"))).alias("pos", "key"))
             .select(*ROW_HASH, "pos", *_hashes(LINE_HASH, F.col("key")))
             .join(common, LINE_HASH, "left")
             .groupBy(*ROW_HASH)
             .agg(F.sort_array(F.collect_set(F.struct("pos", F.col("common").isNotNull().alias("drop"))))
                  .alias("flags"), F.max("common").alias("touched"))
             .where("touched").select(*ROW_HASH, "flags"))

    lines = F.split("body", "\n", -1)
    kept = F.zip_with(lines, F.col("flags.drop"), lambda line, drop: F.when(~drop, line))
    n_dropped = F.size(F.filter("flags.drop", lambda drop: drop))
    return (rows.join(flags, ROW_HASH, "left")
            .select(F.col("id").alias(id_col),
                    F.when(F.col("flags").isNull(), F.col("body"))
                    .otherwise(F.array_join(kept, "\n")).alias("text"),
                    F.size(lines).cast("long").alias("n_lines"),
                    F.when(F.col("flags").isNull(), 0).otherwise(n_dropped).cast("long").alias("n_dropped")))


def documents_without_common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's line counts and the digest of the text that line deduplication leaves."""
    return (drop_common_lines(documents(spark, sf_dir))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))
