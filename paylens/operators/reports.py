"""Pay reports over the cleaned salary table.

All reports aggregate ``salary_in_eur`` with one partial and one final
aggregate per key; amounts are rounded at the end (2 decimals, halves away
from zero).  Ordering columns are explicit and ties are broken on the key,
so results are repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.labels import FRENCH_SETTING_LABELS, map_labels
from paylens.functions.money import money, round_whole, share_percent, show_amount
from paylens.functions.text import WHITESPACE
from paylens.operators.quantiles import grouped_exact_quantiles

AMOUNT = "salary_in_eur"
# Words before a job title that name its seniority.
SENIORITY_PREFIXES = ("senior", "lead", "junior")
# Career order of the cleaned experience levels; anything else ranks 5.
LEVEL_ORDER = ("entry", "mid", "senior", "executive")
# Levels that get their own mean column in the per-setting report.
SETTING_LEVELS = (("senior", "moy_senior"), ("mid", "moy_mid"), ("entry", "moy_entry"))


def level_rank(c: Column | str, order: Sequence[str] = LEVEL_ORDER) -> Column:
    """1-based position of the level in ``order``; others (and null) rank last."""
    c = F.col(c) if isinstance(c, str) else c
    out = F.when(c == order[0], 1)
    for i, v in enumerate(order[1:], start=2):
        out = out.when(c == v, i)
    return out.otherwise(len(order) + 1).cast("int")


def _numbered(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k(grouped: DataFrame, key: str, value: str, k: int = 10) -> DataFrame:
    """The k rows with the highest ``value``, ties to the smaller ``key``.

    Planned as a distributed top-k (each task keeps its own k); only the k
    survivors are numbered 1..k in ``position``.
    """
    order = [F.col(value).desc_nulls_last(), F.col(key).asc_nulls_first()]
    return _numbered(grouped.orderBy(*order).limit(k), order)


def salary_by_title(clean: DataFrame, k: int = 10) -> DataFrame:
    """Best-paid titles: position, job_title, avg_salary_eur, total."""
    grouped = clean.groupBy("job_title").agg(
        money(F.avg(AMOUNT)).alias("avg_salary_eur"), F.count(F.lit(1)).alias("total"))
    return top_k(grouped, "job_title", "avg_salary_eur", k).select(
        "position", "job_title", "avg_salary_eur", "total")


def _spread_stats(value: str = AMOUNT) -> list[Column]:
    return [money(F.avg(value)).alias("salaire_moyen"), money(F.min(value)).alias("salaire_min"),
            money(F.max(value)).alias("salaire_max"), money(F.stddev_samp(value)).alias("ecart_type"),
            F.count(F.lit(1)).alias("nombre_postes")]


def salary_by_experience(clean: DataFrame, order: Sequence[str] = LEVEL_ORDER) -> DataFrame:
    """Mean, min, max, sample stddev and count per level, in career order."""
    out = clean.groupBy("experience_level").agg(*_spread_stats()).withColumn(
        "sort_rank", level_rank("experience_level", order))
    return out.orderBy("sort_rank", F.col("experience_level").asc_nulls_last()).select(
        "experience_level", "salaire_moyen", "salaire_min", "salaire_max", "ecart_type",
        "nombre_postes", "sort_rank")


def title_families(clean: DataFrame, prefixes: Sequence[str] = SENIORITY_PREFIXES) -> DataFrame:
    """Euro pay per title without its leading seniority words, and the titles each group holds.

    A prefix only goes when another word follows it, so 'senior' stays a title.
    """
    leading = f"^(({'|'.join(prefixes)})[{WHITESPACE}]+)+"
    return (clean.groupBy(F.regexp_replace("job_title", leading, "").alias("base_title"))
            .agg(F.array_sort(F.collect_set("job_title")).alias("titles"), F.count(F.lit(1)).alias("count"),
                 money(F.avg(AMOUNT)).alias("avg_salary_eur"), money(F.min(AMOUNT)).alias("min_salary_eur"),
                 money(F.max(AMOUNT)).alias("max_salary_eur")))


def pay_bands(clean: DataFrame, keys: Sequence[str] = ("job_title", "experience_level"),
              percents: Sequence[int] = (10, 25, 50, 75, 90)) -> DataFrame:
    """Rows and exact pay percentiles per group, named p10, p25 and so on."""
    found = grouped_exact_quantiles(clean, keys, AMOUNT, [p / 100 for p in percents])
    return found.select(*keys, F.col("n").alias("count"), *(
        F.col(f"q{i}").alias(f"p{p}") for i, p in enumerate(percents)))


def setting_stats(clean: DataFrame, levels=SETTING_LEVELS) -> DataFrame:
    """Per stored work setting: the spread statistics, per-level means and share."""
    level_means = [money(F.avg(F.when(F.col("experience_level") == lv, F.col(AMOUNT)))).alias(name)
                   for lv, name in levels]
    grouped = clean.groupBy("work_setting").agg(*_spread_stats(), *level_means)
    # The grouped rows are one per distinct setting, so the total over all
    # of them is a small single-task window.
    total = F.sum("nombre_postes").over(Window.partitionBy())
    return grouped.withColumn("pourcentage_postes", share_percent("nombre_postes", total))


_SETTING_COLUMNS = ("salaire_moyen", "salaire_min", "salaire_max", "ecart_type", "nombre_postes",
                    "moy_senior", "moy_mid", "moy_entry", "pourcentage_postes")


def salary_by_work_setting(clean: DataFrame, labels: dict[str, str] = FRENCH_SETTING_LABELS) -> DataFrame:
    """Per-setting report with built-in labels, best paid first.

    Grouping is on the stored value; the label comes after, so each
    unknown spelling keeps its own row with a null label.
    """
    stats = setting_stats(clean).withColumn("mode_travail", map_labels("work_setting", labels))
    return stats.orderBy(F.col("salaire_moyen").desc_nulls_last(),
                         F.col("work_setting").asc_nulls_first()).select(
        "mode_travail", *_SETTING_COLUMNS)


def salary_by_work_setting_localised(clean: DataFrame, labelled_settings: DataFrame) -> DataFrame:
    """Per-setting report with labels from a dictionary lookup.

    ``labelled_settings`` maps each stored ``work_setting`` to ``label``
    (see ``lookups.translate_labels``); it is joined to the grouped rows.
    """
    stats = setting_stats(clean)
    labelled = stats.join(labelled_settings.select("work_setting", F.col("label").alias("mode_travail")),
                          stats["work_setting"].eqNullSafe(labelled_settings["work_setting"]), "left") \
        .drop(labelled_settings["work_setting"])
    return labelled.orderBy(F.col("salaire_moyen").desc_nulls_last(),
                            F.col("work_setting").asc_nulls_first()).select(
        "work_setting", "mode_travail", *_SETTING_COLUMNS)


def experience_summary(clean: DataFrame) -> DataFrame:
    """Whole-euro mean and count per level, best paid first."""
    out = clean.groupBy("experience_level").agg(
        round_whole(F.avg(AMOUNT)).alias("avg_salary"), F.count(F.lit(1)).alias("count"))
    return out.orderBy(F.col("avg_salary").desc_nulls_last(),
                       F.col("experience_level").asc_nulls_first())


def work_setting_distribution(clean: DataFrame) -> DataFrame:
    """Count and whole-euro mean per stored work setting."""
    return clean.groupBy("work_setting").agg(
        F.count(F.lit(1)).alias("count"), round_whole(F.avg(AMOUNT)).alias("avg_salary"))


def top_titles_per_setting(clean: DataFrame, k: int = 10) -> DataFrame:
    """Top-k titles within each stored work setting.

    The rank filter lets Spark keep only k rows per setting in each task
    before the window's shuffle.
    """
    grouped = clean.groupBy("work_setting", "job_title").agg(
        money(F.avg(AMOUNT)).alias("avg_salary_eur"), F.count(F.lit(1)).alias("total"))
    w = Window.partitionBy("work_setting").orderBy(F.col("avg_salary_eur").desc_nulls_last(),
                                                   F.col("job_title").asc_nulls_first())
    return grouped.withColumn("position", F.row_number().over(w).cast("int")) \
        .where(F.col("position") <= k) \
        .select("work_setting", "position", "job_title", "avg_salary_eur", "total")


def level_setting_matrix(clean: DataFrame) -> DataFrame:
    """Count and mean for every (stored setting, level) pair that occurs."""
    return clean.groupBy("work_setting", "experience_level").agg(
        F.count(F.lit(1)).alias("count"), money(F.avg(AMOUNT)).alias("avg_salary_eur"))


def group_stats(df: DataFrame, keys: Sequence[str], value: str = AMOUNT,
                stats: Sequence[str] = ("avg", "min", "max", "stddev", "count")) -> DataFrame:
    """Unrounded statistics of ``value`` per key combination; null keys form groups.

    ``stats`` picks from avg, min, max, stddev (sample) and count (rows).
    """
    make = {"avg": F.avg, "min": F.min, "max": F.max, "stddev": F.stddev_samp,
            "count": lambda c: F.count(F.lit(1))}
    return df.groupBy(*keys).agg(*[make[s](value).alias(s) for s in stats])


def pay_by(clean: DataFrame, keys: Sequence[str], best_first: bool = False) -> DataFrame:
    """Count, mean, min and max euro pay per key combination."""
    out = clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"), money(F.avg(AMOUNT)).alias("avg_salary_eur"),
        money(F.min(AMOUNT)).alias("min_salary_eur"), money(F.max(AMOUNT)).alias("max_salary_eur"))
    if best_first:
        out = out.orderBy(F.col("avg_salary_eur").desc_nulls_last(),
                          *[F.col(k).asc_nulls_first() for k in keys])
    return out


def level_mix(clean: DataFrame, by: str = "work_year") -> DataFrame:
    """Share of each experience level within each value of ``by``.

    count is the rows of the (by, level) pair; share_pct is 100 * count /
    rows of that ``by`` value, rounded to 2 decimals (exact integer math).
    The per-``by`` totals come from a window over the grouped pairs.
    """
    pairs = clean.groupBy(by, "experience_level").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy(by))
    return pairs.withColumn("share_pct", share_percent("count", total))


# Display ---------------------------------------------------------------------

def _range(lo: str, hi: str) -> Column:
    return F.concat(show_amount(lo), F.lit(" - "), show_amount(hi))


def format_title_report(by_title: DataFrame) -> DataFrame:
    """'📊 title:  48566€ (Nombre de postes: 3)' per report row."""
    line = F.concat(F.lit("📊 "), F.col("job_title"), F.lit(": "), show_amount("avg_salary_eur"),
                    F.lit(" (Nombre de postes: "), F.col("total").cast("string"), F.lit(")"))
    return by_title.select("position", line.alias("line")).orderBy("position")


def format_experience_report(by_level: DataFrame) -> DataFrame:
    """Display fields of the per-level report."""
    return by_level.select(
        F.upper("experience_level").alias("niveau"), show_amount("salaire_moyen").alias("salaire_moyen"),
        _range("salaire_min", "salaire_max").alias("fourchette"),
        show_amount("ecart_type").alias("ecart_type"), "nombre_postes", "sort_rank")


def format_setting_report(by_setting: DataFrame) -> DataFrame:
    """Display fields of the per-setting report; null or zero level means are left out."""
    postes = F.concat(F.col("nombre_postes").cast("string"), F.lit(" ("),
                      F.col("pourcentage_postes").cast("string"), F.lit("% du total)"))
    per_level = F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull() & (F.col(c) != 0), F.concat(F.lit(f"{name} : "), show_amount(c)))
        for name, c in (("Senior", "moy_senior"), ("Mid", "moy_mid"), ("Entry", "moy_entry"))]))
    return by_setting.select(
        "mode_travail", show_amount("salaire_moyen").alias("salaire_moyen"),
        _range("salaire_min", "salaire_max").alias("fourchette"),
        show_amount("ecart_type").alias("ecart_type"), postes.alias("postes"),
        per_level.alias("par_niveau"))
