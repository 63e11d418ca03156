"""Word counts over the stored text lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import whitespace_tokens, word_tokens
from keyflow.operators.relational import top_k_per_group
from keyflow.session import new_output_path
from keyflow.sources.tables import read_table


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "word_lines")


def word_counts(lines: DataFrame, line_col: str = "line", keys: tuple[str, ...] = ()) -> DataFrame:
    """Lower-cased ASCII word counts (optionally per ``keys``), with map-side combining."""
    words = lines.select(*keys, F.explode(word_tokens(line_col)).alias("word"))
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))


def batch_word_count(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Count lower-cased ASCII words over all lines and write the counts as a table; returns that table.

    ``target`` must be a new folder (a fresh one under the checkpoint root by default).
    """
    target = target or new_output_path(spark, "batch_word_count")
    word_counts(_lines(spark, base_dir)).write.parquet(target)
    return spark.read.parquet(target)


BATCH_WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (
  SELECT lower(unnest(regexp_extract_all(line, '[A-Za-z0-9_]+'))) AS word FROM word_lines
) GROUP BY word
"""


# Grouped sum over the named view of (word, frequency) rows.
WORD_FREQUENCY_STATEMENT = "SELECT word AS word, sum(frequency) AS frequency FROM {view} GROUP BY word"


def word_frequency_sql(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Register (word, frequency) rows as a named view and sum frequency per word with SQL."""
    view = f"word_frequency_{uuid.uuid4().hex[:8]}"
    rows.select("word", "frequency").createOrReplaceTempView(view)
    return spark.sql(WORD_FREQUENCY_STATEMENT.format(view=view))


def sql_word_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grouped SQL sum over a view of (word, frequency) rows made from the lines; tokens keep their case."""
    rows = _lines(spark, base_dir).select(
        F.explode(word_tokens("line", lower=False)).alias("word"), F.lit(1).cast("bigint").alias("frequency")
    )
    return word_frequency_sql(spark, rows)


SQL_WORD_FREQUENCY_SQL = """
SELECT word, count(*) AS frequency FROM (
  SELECT unnest(regexp_extract_all(line, '[A-Za-z0-9_]+')) AS word FROM word_lines
) GROUP BY word
"""


def top_words_per_channel(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent lower-cased words in each channel."""
    counts = word_counts(_lines(spark, base_dir), keys=("channel",))
    top = top_k_per_group(counts, ["channel"], [F.desc("count"), F.asc("word")], k)
    return top.select("channel", F.col("rank").cast("int"), "word", "count")


TOP_WORDS_PER_CHANNEL_SQL = """
SELECT channel, CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT channel, word, count, row_number() OVER (PARTITION BY channel ORDER BY count DESC, word) AS rank FROM (
    SELECT channel, word, count(*) AS count FROM (
      SELECT channel, lower(unnest(regexp_extract_all(line, '[A-Za-z0-9_]+'))) AS word FROM word_lines
    ) GROUP BY ALL
  )
) WHERE rank <= 10
"""


def sliding_counts(lines: DataFrame, time_col: str = "arrival_ts", size: str = "5 seconds", slide: str = "1 second") -> DataFrame:
    """Whitespace-token counts per sliding window of ``time_col`` (works on batch and streaming input)."""
    tokens = lines.select(F.col(time_col), F.explode(whitespace_tokens("line")).alias("word"))
    return (
        tokens.groupBy("word", F.window(time_col, size, slide).alias("w"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select("word", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count")
    )


def sliding_word_count_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch form of the sliding word count, for checking the stream."""
    return sliding_counts(_lines(spark, base_dir))


SLIDING_WORD_COUNT_SQL = r"""
WITH t AS (
  SELECT arrival_ts,
         unnest(CASE WHEN regexp_matches(line, '^\s+$') THEN []::VARCHAR[]
                     ELSE string_split_regex(regexp_replace(line, '\s+$', ''), '\s') END) AS word
  FROM word_lines
), s AS (
  SELECT word, time_bucket(INTERVAL 1 SECOND, arrival_ts) - to_seconds(k) AS window_start
  FROM t, range(5) r(k)
)
SELECT word, window_start, window_start + INTERVAL 5 SECOND AS window_end, count(*) AS count FROM s GROUP BY ALL
"""
