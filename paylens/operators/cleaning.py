"""Cleaning steps: normalise text, parse numbers, fence outliers, convert.

Each step is a DataFrame -> DataFrame function; ``clean_salaries`` chains
them into the standard load.  Steps skip a column the frame does not have,
so one preset serves narrow and wide inputs alike.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paylens.functions.numbers import parse_number, parse_whole_number
from paylens.functions.text import clean_text, null_missing
from paylens.operators.quantiles import approx_quantiles, exact_quantiles

log = logging.getLogger("paylens")

DEFAULT_RATE = 0.94
LOWER_Q, UPPER_Q, FENCE_K = 0.05, 0.95, 1.5

# Columns the standard load reads, and the wider answer columns.
CORE_COLUMNS = ("job_title", "salary_in_usd", "experience_level", "work_setting")
ANSWER_COLUMNS = ("work_year", "job_title", "job_category", "experience_level",
                  "employment_type", "salary", "salary_currency", "salary_in_usd",
                  "employee_residence", "work_setting", "company_location", "company_size")
# Text columns the load strips and lower-cases; work_setting is kept as read.
LOAD_TEXT_COLUMNS = ("job_title", "job_category", "experience_level", "employment_type",
                     "company_location", "company_size")
# The alternative preset, which also cleans work_setting.
PRESET_TEXT_COLUMNS = ("job_title", "job_category", "experience_level", "work_setting")
NUMERIC_COLUMNS = ("salary", "salary_in_usd")
REQUIRED_COLUMNS = ("job_title", "salary_in_usd", "salary_in_eur")
CLEAN_COLUMNS = ("job_title", "salary_in_usd", "experience_level", "work_setting", "salary_in_eur")


def null_missing_tokens(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn missing-value tokens into null in the string columns."""
    names = columns if columns is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: null_missing(c) for c in names if c in df.columns})


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case column names; two names that collide raise."""
    names = [c.lower() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"lower-cased column names collide: {df.columns}")
    return df.toDF(*names)


def clean_text_columns(df: DataFrame, columns: Sequence[str] = LOAD_TEXT_COLUMNS) -> DataFrame:
    """Strip and lower-case whichever of ``columns`` the frame has."""
    return df.withColumns({c: clean_text(c) for c in columns if c in df.columns})


def clean_dataframe(df: DataFrame) -> DataFrame:
    """The alternative preset: title, category, level and work setting."""
    return clean_text_columns(df, PRESET_TEXT_COLUMNS)


def coerce_numeric(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Parse text amounts into doubles; junk becomes null."""
    return df.withColumns({c: parse_number(c) for c in columns if c in df.columns})


def coerce_year(df: DataFrame, column: str = "work_year") -> DataFrame:
    """Parse the work year into a nullable bigint; a fraction fails the job."""
    if column not in df.columns:
        return df
    return df.withColumn(column, parse_whole_number(column, column))


@dataclass(frozen=True)
class Fence:
    """Keep values in [lower, upper]; built from two percentiles."""
    column: str
    p_low: float | None
    p_high: float | None
    rows: int | None = None
    non_null: int | None = None

    @property
    def spread(self) -> float | None:
        return None if self.p_low is None else self.p_high - self.p_low

    def bounds(self, k: float = FENCE_K) -> tuple[float | None, float | None]:
        if self.p_low is None:
            return None, None
        d = self.p_high - self.p_low
        return self.p_low - k * d, self.p_high + k * d


def outlier_fence(df: DataFrame, column: str = "salary_in_usd", lower: float = LOWER_Q,
                  upper: float = UPPER_Q, exact: bool = True, accuracy: int = 10_000) -> Fence:
    """Percentiles of the non-null ``column`` that define the fence.

    ``exact=True`` interpolates linearly between order statistics;
    ``exact=False`` uses Spark's approximate percentile (rank error at most
    n / accuracy), one pass and no ranking.
    """
    if exact:
        (lo, hi), rows, n = exact_quantiles(df, column, [lower, upper], with_counts=True)
        return Fence(column, lo, hi, rows, n)
    lo, hi = approx_quantiles(df, column, [lower, upper], accuracy)
    return Fence(column, lo, hi)


def filter_outliers(df: DataFrame, fence: Fence, k: float = FENCE_K) -> DataFrame:
    """Keep rows inside the fence, both ends included; nulls are dropped."""
    lo, hi = fence.bounds(k)
    if lo is None:
        return df.where(F.lit(False))
    return df.where(F.col(fence.column).between(F.lit(lo), F.lit(hi)))


def fence_column(df: DataFrame, column: str, lower: float = LOWER_Q, upper: float = UPPER_Q,
                 k: float = FENCE_K, exact: bool = True) -> tuple[DataFrame, Fence]:
    """Compute the fence on ``column`` and apply it."""
    fence = outlier_fence(df, column, lower, upper, exact)
    return filter_outliers(df, fence, k), fence


def convert_currency(df: DataFrame, rate=DEFAULT_RATE, source: str = "salary_in_usd",
                     target: str = "salary_in_eur") -> DataFrame:
    """Add ``target = source * rate``, unrounded.

    ``rate`` is a number or a Column (for instance a per-row rate).
    """
    r = rate if not isinstance(rate, (int, float)) else F.lit(float(rate))
    return df.withColumn(target, F.col(source) * r)


def drop_missing(df: DataFrame, subset: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows missing any of ``subset``; empty strings are not missing."""
    return df.dropna(subset=[c for c in subset if c in df.columns])


def stage(df: DataFrame, path: str | None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back (no-op without a path).

    Multi-pass steps (percentile fences) then read stored, typed columns
    instead of re-parsing text, and the plan's lineage is cut.
    """
    return stage_counted(df, path)[0]


def stage_counted(df: DataFrame, path: str | None, count: Sequence[str] = ()) -> tuple[DataFrame, dict | None]:
    """``stage``, also returning counts observed during the write.

    The counts are ``rows`` and the non-null count of each column in
    ``count``; observing them costs no extra pass.  Without a path nothing
    is written and the counts are None.
    """
    if path is None:
        return df, None
    obs = Observation("staged")
    metrics = [F.count(F.lit(1)).alias("rows")] + [F.count(c).alias(c) for c in count]
    df.observe(obs, *metrics).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path), obs.get


def prepare_answers(df: DataFrame, text_columns: Sequence[str] = LOAD_TEXT_COLUMNS,
                    numeric_columns: Sequence[str] = ("salary_in_usd",)) -> DataFrame:
    """Missing tokens to null, text normalised and amounts parsed; no rows dropped."""
    return coerce_numeric(clean_text_columns(null_missing_tokens(df), text_columns), numeric_columns)


def prepare_staged(frame: DataFrame, stage_path: str | None,
                   text_columns: Sequence[str] = LOAD_TEXT_COLUMNS,
                   numeric_columns: Sequence[str] = ("salary_in_usd",)) -> DataFrame:
    """``prepare_answers``, written once to ``stage_path`` when one is given.
    """
    return prepare_counted(frame, stage_path, text_columns, numeric_columns)[0]


def prepare_counted(frame: DataFrame, stage_path: str | None,
                    text_columns: Sequence[str] = LOAD_TEXT_COLUMNS,
                    numeric_columns: Sequence[str] = ("salary_in_usd",)) -> tuple[DataFrame, dict | None]:
    """``prepare_staged`` plus the row and non-null amount counts of the staging write."""
    if stage_path is None:
        return prepare_answers(frame, text_columns, numeric_columns), None
    return stage_counted(prepare_answers(frame, text_columns, numeric_columns), stage_path,
                         numeric_columns)


def clean_salaries(raw: DataFrame, rate=DEFAULT_RATE, lower: float = LOWER_Q,
                   upper: float = UPPER_Q, k: float = FENCE_K, exact: bool = True,
                   keep: Sequence[str] = (), stage_path: str | None = None) -> DataFrame:
    """The standard load: raw answers -> five-column euro salary table.

    ``raw`` must hold job_title, salary_in_usd, experience_level and
    work_setting as text (a missing one raises).  Missing tokens become
    null, title and level are normalised, the dollar amount is parsed and
    fenced at [p05 - 1.5d, p95 + 1.5d] (d = p95 - p05, percentiles over all
    rows), converted at ``rate`` and untitled rows dropped.  ``keep`` names
    extra columns (ids, times) to carry through untouched.  With
    ``stage_path`` the prepared rows are written there once and the fence
    passes read the stored amounts.
    """
    frame = raw.select(*keep, *CORE_COLUMNS)
    prepared = prepare_staged(frame, stage_path)
    fenced, fence = fence_column(prepared, "salary_in_usd", lower, upper, k, exact)
    if fence.rows is not None:
        log.info("rows before cleaning: %s; fence %s", fence.rows, fence.bounds(k))
    converted = convert_currency(fenced, rate)
    return drop_missing(converted).select(*keep, *CLEAN_COLUMNS)


def clean_salaries_wide(raw: DataFrame, rate=DEFAULT_RATE, lower: float = LOWER_Q,
                        upper: float = UPPER_Q, k: float = FENCE_K,
                        keep: Sequence[str] = (), stage_path: str | None = None) -> DataFrame:
    """The load over every answer column.

    The local-currency ``salary`` is fenced first over all rows; the dollar
    fence is then computed over the surviving rows only.  The work year of
    every row is parsed to a whole number while rows are prepared, so with
    ``stage_path`` a fraction fails every job over these rows, also those
    that never read the year.
    """
    frame = coerce_year(raw.select(*keep, *ANSWER_COLUMNS))
    prepared = prepare_staged(frame, stage_path, LOAD_TEXT_COLUMNS, NUMERIC_COLUMNS)
    after_salary, _ = fence_column(prepared, "salary", lower, upper, k)
    after_usd, _ = fence_column(after_salary, "salary_in_usd", lower, upper, k)
    return drop_missing(convert_currency(after_usd, rate)).select(*keep, *ANSWER_COLUMNS, "salary_in_eur")
