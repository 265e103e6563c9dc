"""Raw CSV landing files, stored one physical line per row.

Each ``file_id`` is one CSV file: line 1 is its header, the others data
lines.  Parsing runs entirely in Spark expressions: a line is split on the
commas that lie outside double quotes, each field is unquoted (a doubled
quote stands for one), and the needed columns are picked by their exact
header name.  The header of each file is joined back to its lines; that
join broadcasts the headers only when their number is proven small, else
both sides shuffle on ``file_id`` and adaptive execution splits a very
large file's partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.text import MISSING_TOKENS
from paylens.operators.cleaning import CORE_COLUMNS
from paylens.operators.joins import small_side

# A comma and the field after it: quoted stretches may hold commas.  Nothing is
# ever tried twice, so the time is proportional to the length of the line.
_FIELD = r',((?:[^",]++|"[^"]*+")*+)'


def split_fields(line: Column) -> Column:
    """array<string> of the raw (still quoted) fields of one CSV line.

    A line cut short inside a quoted field gets its quote closed, so the
    cut field keeps what it holds.
    """
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    closed = F.when(quotes % 2 == 1, F.concat(line, F.lit('"'))).otherwise(line)
    return F.regexp_extract_all(F.concat(F.lit(","), closed), F.lit(_FIELD), F.lit(1))


def unquote(field: Column) -> Column:
    """Field content: outer quotes removed and doubled quotes undone."""
    quoted = (F.char_length(field) > 1) & field.startswith('"') & field.endswith('"')
    inner = F.substring(field, F.lit(2), F.char_length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def field_value(field: Column) -> Column:
    """Content of a field, or null when empty or a missing-value token."""
    content = unquote(field)
    return F.when(~content.isin(*MISSING_TOKENS), content)


@dataclass
class LandingScan:
    """Results of parsing landing files."""
    accepted: DataFrame        # file_id, line_no, the needed columns (text)
    rejected_files: DataFrame  # file_id, reason, missing
    rejected_lines: DataFrame  # file_id, line_no, line
    audit: DataFrame           # one row per file


def scan_landing(lines: DataFrame, columns: Sequence[str] = CORE_COLUMNS,
                 stage_path: str | None = None) -> LandingScan:
    """Parse landing lines into the needed ``columns`` by header name.

    A file whose header lacks a needed column is rejected whole.  Empty
    lines are skipped; a line with more fields than its header is
    rejected; one with fewer gets null for the missing trailing fields.
    Values stay as text, untrimmed, with missing tokens null.  With
    ``stage_path`` every data line is split and classified once, written
    there, and all results read that table.
    """
    columns = list(columns)
    headers = lines.where(F.col("line_no") == 1).select(
        "file_id", F.transform(split_fields(F.col("line")), unquote).alias("names"))
    needed = F.array(*[F.lit(c) for c in columns])
    header_info = headers.select(
        "file_id", F.size("names").alias("n_names"),
        F.filter(needed, lambda c: ~F.array_contains(F.col("names"), c)).alias("missing"),
        *[F.array_position("names", c).cast("int").alias(f"_at_{c}") for c in columns])

    files = lines.select("file_id").distinct()
    info = files.join(header_info, "file_id", "left").withColumn(
        "missing", F.coalesce(F.col("missing"), needed)).withColumn(
        "status", F.when(F.size("missing") == 0, F.lit("accepted")).otherwise(F.lit("missing_column")))

    data = lines.where(F.col("line_no") > 1)
    # One header row per file, each with its column list: a few hundred bytes.
    parsed = data.join(small_side(info, max_rows=200_000), "file_id", "inner").withColumn(
        "fields", F.when(F.col("line") != "", split_fields(F.col("line"))))
    nf = F.size("fields")
    parsed = parsed.withColumn(
        "kind", F.when(F.col("line") == "", F.lit("blank"))
        .when(F.col("n_names").isNotNull() & (nf > F.col("n_names")), F.lit("too_many"))
        .otherwise(F.lit("ok")))

    def pick(c: str) -> Column:
        at = F.col(f"_at_{c}")
        return F.when(at <= nf, field_value(F.try_element_at(F.col("fields"), at))).alias(c)

    good = (F.col("status") == "accepted") & (F.col("kind") == "ok")
    classified = parsed.select(
        "file_id", "line_no", "kind", "status",
        F.when(F.col("kind") == "too_many", F.col("line")).alias("line"),
        *[F.when(good, pick(c)).alias(c) for c in columns])
    if stage_path is not None:
        classified.write.mode("overwrite").parquet(stage_path)
        classified = lines.sparkSession.read.parquet(stage_path)
    accepted = classified.where(good).select("file_id", "line_no", *columns)
    rejected_lines = classified.where((F.col("status") == "accepted") & (F.col("kind") == "too_many")) \
        .select("file_id", "line_no", "line")
    rejected_files = info.where(F.col("status") != "accepted").select(
        "file_id", F.col("status").alias("reason"), "missing")

    per_file = classified.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("kind") == "blank").alias("blank_lines"),
        F.count_if(F.col("kind") == "too_many").alias("rejected_lines"),
        F.count_if(good).alias("accepted_lines"))
    audit = info.join(per_file, "file_id", "left").select(
        "file_id", "status", "missing",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("data_lines", "blank_lines", "rejected_lines", "accepted_lines")])
    return LandingScan(accepted, rejected_files, rejected_lines, audit)
