"""The indicator mart: submitted sheet lines to monthly and quarterly facts, history and notes.

Companies submit sheet lines with a taxpayer number and a value typed as
text. A line resolves to an organization by its taxpayer number (surrounding
white space removed); its value is read as an optional '-', digits
optionally grouped in threes by blanks or no-break spaces, and an optional
',' or '.' decimal part of one or two digits. Unresolved lines and unreadable
values are quarantined with a reason. Per (organization, sheet, line,
period) the latest accepted submission is the fact; earlier accepted ones
form the change history.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.text import trim_white
from tallyspark.operators.joins import bounded
from tallyspark.operators.layout import write_interleaved
from tallyspark.operators.ordering import latest_per_key, with_position
from tallyspark.sources.catalog import create_table
from tallyspark.sources.tables import conform, read_table
from tallyspark.sources.workspace import job_folder

FACT_KEY = ["organization_id", "sheet_code", "line_code", "period_end"]
MONTHLY_SHEETS = ("F-M01", "F-M02")
QUARTERLY_SHEETS = ("F-Q01",)
NOTE_SHEET = "NOTE"

# Group separators accepted inside numbers: blank, no-break space, narrow no-break space.
_GROUP = r"[ \u00A0\u202F]"
VALUE_PATTERN = rf"^-?([0-9]+|[0-9]{{1,3}}({_GROUP}[0-9]{{3}})+)([.,][0-9]{{1,2}})?$"

FACT_COLUMNS = (
    "organization_id bigint, sheet_code string, line_code string, period_end date, periodicity string, "
    "indicator_value decimal(18,2), submitted_at timestamp_ntz, submission_line_id bigint"
)


def indicator_value(text: Column) -> Column:
    """The number typed in ``text`` as decimal(18,2); NULL for empty text, '-' or unreadable text."""
    v = trim_white(text)
    cleaned = F.replace(F.regexp_replace(v, _GROUP, ""), F.lit(","), F.lit("."))
    return F.when(v.rlike(VALUE_PATTERN), cleaned.try_cast("decimal(18,2)"))


def _is_blank_value(text: Column) -> Column:
    v = trim_white(text)
    return F.coalesce(v.isin("", "-"), F.lit(True))


def periodicity(sheet: Column) -> Column:
    return F.when(sheet.isin(*MONTHLY_SHEETS), F.lit("month")).when(sheet.isin(*QUARTERLY_SHEETS), F.lit("quarter"))


def _organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    orgs = read_table(spark, data_dir, "organizations").select(
        "organization_id", F.col("taxpayer_number").alias("tax_key"), "short_name", "taxpayer_number"
    )
    return bounded(orgs)


def checked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-note line with its organization, parsed value and rejection reason (NULL if accepted)."""
    subs = read_table(spark, data_dir, "indicator_submissions").where(F.col("sheet_code") != NOTE_SHEET)
    orgs = _organizations(spark, data_dir).select("organization_id", "tax_key")
    lines = subs.withColumn("tax_key", trim_white(F.col("taxpayer_number"))).join(orgs, "tax_key", "left")
    value = indicator_value(F.col("value_text"))
    blank = _is_blank_value(F.col("value_text"))
    reason = F.when(F.col("organization_id").isNull(), F.lit("unknown_organization")).when(
        ~blank & value.isNull(), F.lit("bad_value")
    )
    return lines.withColumns({"indicator_value": F.when(~blank, value), "reason": reason})


def accepted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return checked_lines(spark, data_dir).where(F.col("reason").isNull())


def indicator_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest accepted line per (organization, sheet, line, period): a struct max, partially aggregated."""
    latest = latest_per_key(
        accepted_lines(spark, data_dir),
        FACT_KEY,
        ["submitted_at", "submission_line_id"],
        ["indicator_value"],
    )
    return conform(latest.withColumn("periodicity", periodicity(F.col("sheet_code"))), FACT_COLUMNS)


def indicator_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine rejected lines, write the monthly and quarterly fact tables, return both facts.

    The facts are computed once and written partitioned by periodicity:
    ``facts/periodicity=month`` is the monthly table and
    ``facts/periodicity=quarter`` the quarterly one, each readable alone.
    """
    path = out_dir or job_folder(spark, "indicator_load")
    checked_lines(spark, data_dir).where(F.col("reason").isNotNull()).select(
        "submission_line_id", "reason"
    ).write.parquet(f"{path}/rejected")
    facts = indicator_facts(spark, data_dir)
    facts.write.partitionBy("periodicity").parquet(f"{path}/facts")
    back = spark.read.parquet(f"{path}/facts")
    return conform(back, FACT_COLUMNS)


_TRIM = r"'^[\s\x{A0}\x{2007}\x{202F}]+|[\s\x{A0}\x{2007}\x{202F}]+$'"
ACCEPTED_LINES_SQL = rf"""
WITH s AS (
  SELECT s.*, o.organization_id, regexp_replace(s.value_text, {_TRIM}, '', 'g') AS v
  FROM indicator_submissions s LEFT JOIN organizations o
    ON o.taxpayer_number = regexp_replace(s.taxpayer_number, {_TRIM}, '', 'g')
  WHERE s.sheet_code <> 'NOTE'),
p AS (
  SELECT *, CASE WHEN v IN ('', '-') THEN NULL
                 ELSE TRY_CAST(replace(regexp_replace(v, '[ \x{{A0}}\x{{202F}}]', '', 'g'), ',', '.') AS DECIMAL(18,2))
            END AS val,
         v IN ('', '-') OR regexp_full_match(v, '-?([0-9]+|[0-9]{{1,3}}([ \x{{A0}}\x{{202F}}][0-9]{{3}})+)([.,][0-9]{{1,2}})?')
           AS ok
  FROM s WHERE organization_id IS NOT NULL),
accepted AS (SELECT * FROM p WHERE ok),
facts AS (
  SELECT organization_id, sheet_code, line_code, period_end,
         CASE WHEN sheet_code IN ('F-M01', 'F-M02') THEN 'month' WHEN sheet_code = 'F-Q01' THEN 'quarter' END AS periodicity,
         val AS indicator_value, submitted_at, submission_line_id
  FROM (SELECT *, row_number() OVER (PARTITION BY organization_id, sheet_code, line_code, period_end
                                     ORDER BY submitted_at DESC, submission_line_id DESC) AS rn FROM accepted)
  WHERE rn = 1)
"""

INDICATOR_LOAD_SQL = ACCEPTED_LINES_SQL + "SELECT * FROM facts"


def indicator_change_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append every restatement (a later accepted line with a different value) to the change history.

    Lines are ordered within their fact key, which holds only the few
    submissions of one organization's sheet line for one period.
    """
    path = out_dir or job_folder(spark, "indicator_change_history")
    w = Window.partitionBy(*FACT_KEY).orderBy("submitted_at", "submission_line_id")
    lines = accepted_lines(spark, data_dir).select(
        *FACT_KEY, "indicator_value", "submitted_at", "submitted_by", "submission_line_id"
    )
    stepped = lines.withColumns(
        {
            "value_before": F.lag("indicator_value").over(w),
            "value_before_at": F.lag("submitted_at").over(w),
            "n": F.row_number().over(w),
        }
    )
    changes = stepped.where((F.col("n") > 1) & ~F.col("value_before").eqNullSafe(F.col("indicator_value"))).select(
        *FACT_KEY,
        "value_before",
        F.col("indicator_value").alias("value_after"),
        "value_before_at",
        F.col("submitted_at").alias("changed_at"),
        F.col("submitted_by").alias("changed_by"),
        "submission_line_id",
    )
    spec = (
        "organization_id bigint, sheet_code string, line_code string, period_end date, value_before decimal(18,2), "
        "value_after decimal(18,2), value_before_at timestamp_ntz, changed_at timestamp_ntz, changed_by bigint, "
        "submission_line_id bigint"
    )
    conform(changes, spec).write.mode("append").parquet(f"{path}/history")
    return conform(spark.read.schema(spec).parquet(f"{path}/history"), spec)


INDICATOR_CHANGE_HISTORY_SQL = ACCEPTED_LINES_SQL + """
SELECT organization_id, sheet_code, line_code, period_end, value_before, value_after, value_before_at, changed_at,
       changed_by, submission_line_id FROM (
  SELECT organization_id, sheet_code, line_code, period_end,
         lag(val) OVER w AS value_before, val AS value_after, lag(submitted_at) OVER w AS value_before_at,
         submitted_at AS changed_at, submitted_by AS changed_by, submission_line_id, row_number() OVER w AS n
  FROM accepted
  WINDOW w AS (PARTITION BY organization_id, sheet_code, line_code, period_end ORDER BY submitted_at, submission_line_id))
WHERE n > 1 AND value_before IS DISTINCT FROM value_after
"""


def _monthly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicator_facts(spark, data_dir).where(F.col("periodicity") == "month")


def indicator_cumulative_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date value per organization, monthly sheet line and month (NULLs skipped)."""
    facts = _monthly_facts(spark, data_dir)
    w = Window.partitionBy("organization_id", "sheet_code", "line_code", F.year("period_end")).orderBy("period_end")
    out = facts.withColumn("cumulative_value", F.sum("indicator_value").over(w))
    return conform(
        out,
        "organization_id bigint, sheet_code string, line_code string, period_end date, indicator_value decimal(18,2), "
        "cumulative_value decimal(28,2)",
    )


INDICATOR_CUMULATIVE_MONTHLY_SQL = ACCEPTED_LINES_SQL + """
SELECT organization_id, sheet_code, line_code, period_end, indicator_value,
       sum(indicator_value) OVER (PARTITION BY organization_id, sheet_code, line_code, year(period_end)
                                  ORDER BY period_end) AS cumulative_value
FROM facts WHERE periodicity = 'month'
"""


def indicator_cumulative_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter totals of monthly facts and their year-to-date sums per organization and sheet line."""
    facts = _monthly_facts(spark, data_dir)
    keys = ["organization_id", "sheet_code", "line_code"]
    q = facts.groupBy(*keys, F.year("period_end").alias("year"), F.quarter("period_end").alias("quarter")).agg(
        F.sum("indicator_value").alias("quarter_value"), F.count(F.lit(1)).alias("months_reported")
    )
    w = Window.partitionBy(*keys, "year").orderBy("quarter")
    out = q.withColumn("cumulative_value", F.sum("quarter_value").over(w))
    return conform(
        out,
        "organization_id bigint, sheet_code string, line_code string, year int, quarter int, "
        "quarter_value decimal(28,2), months_reported bigint, cumulative_value decimal(38,2)",
    )


INDICATOR_CUMULATIVE_QUARTERLY_SQL = ACCEPTED_LINES_SQL + """
, q AS (
  SELECT organization_id, sheet_code, line_code, year(period_end) AS year, quarter(period_end) AS quarter,
         sum(indicator_value) AS quarter_value, count(*) AS months_reported
  FROM facts WHERE periodicity = 'month' GROUP BY 1, 2, 3, 4, 5)
SELECT *, sum(quarter_value) OVER (PARTITION BY organization_id, sheet_code, line_code, year ORDER BY quarter)
       AS cumulative_value
FROM q
"""


NOTES_COLUMNS = (
    "organization_id bigint, taxpayer_number string, short_name string, period_end date, note_text string, "
    "submitted_at timestamp_ntz"
)


def indicator_notes_consolidate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All organizations' dated text notes in one table, the latest per organization and period."""
    path = out_dir or job_folder(spark, "indicator_notes_consolidate")
    notes = read_table(spark, data_dir, "indicator_submissions").where(F.col("sheet_code") == NOTE_SHEET)
    orgs = _organizations(spark, data_dir)
    resolved = notes.withColumn("tax_key", trim_white(F.col("taxpayer_number"))).drop("taxpayer_number").join(
        orgs, "tax_key"
    )
    latest = latest_per_key(
        resolved,
        ["organization_id", "period_end"],
        ["submitted_at", "submission_line_id"],
        ["value_text", "taxpayer_number", "short_name"],
    ).withColumnRenamed("value_text", "note_text")
    conform(latest, NOTES_COLUMNS).write.parquet(path)
    return conform(spark.read.schema(NOTES_COLUMNS).parquet(path), NOTES_COLUMNS)


INDICATOR_NOTES_CONSOLIDATE_SQL = rf"""
SELECT organization_id, taxpayer_number, short_name, period_end, note_text, submitted_at FROM (
  SELECT o.organization_id, o.taxpayer_number, o.short_name, s.period_end, s.value_text AS note_text, s.submitted_at,
         row_number() OVER (PARTITION BY o.organization_id, s.period_end
                            ORDER BY s.submitted_at DESC, s.submission_line_id DESC) AS rn
  FROM indicator_submissions s JOIN organizations o
    ON o.taxpayer_number = regexp_replace(s.taxpayer_number, {_TRIM}, '', 'g')
  WHERE s.sheet_code = 'NOTE')
WHERE rn = 1
"""


def month_ends(year: int) -> list[dt.date]:
    return [dt.date(year, m, calendar.monthrange(year, m)[1]) for m in range(1, 13)]


DEFAULT_LOOKUP = [("F-M01", "010", d) for d in month_ends(2023)]
LOOKUP_COLUMNS = "organization_id bigint, sheet_code string, line_code string, period_end date, indicator_value decimal(18,2)"


def indicator_point_lookup(
    spark: SparkSession,
    data_dir: str,
    triples: Sequence[tuple[str, str, dt.date]] = DEFAULT_LOOKUP,
    out_dir: str | None = None,
) -> DataFrame:
    """Store the facts clustered by sheet, line and period, then fetch every organization's value
    for the requested (sheet, line, period) triples.

    The store interleaves the three columns, so the lookup's IN filters skip files and row
    groups by their min/max statistics, whichever of the columns a caller filters on; an exact
    semi-join on the triples follows. A triple that very many organizations report is split
    by organization.
    """
    path = out_dir or job_folder(spark, "indicator_point_lookup")
    facts = indicator_facts(spark, data_dir)
    write_interleaved(facts, ["sheet_code", "line_code", "period_end"], path, spread="organization_id")
    stored = spark.read.schema(FACT_COLUMNS).parquet(path)
    wanted = spark.createDataFrame(list(triples), "sheet_code string, line_code string, period_end date")
    sheets = sorted({t[0] for t in triples})
    lines = sorted({t[1] for t in triples})
    periods = sorted({t[2] for t in triples})
    hits = stored.where(
        F.col("sheet_code").isin(sheets) & F.col("line_code").isin(lines) & F.col("period_end").isin(periods)
    ).join(F.broadcast(wanted), ["sheet_code", "line_code", "period_end"], "left_semi")
    return conform(hits, LOOKUP_COLUMNS)


INDICATOR_POINT_LOOKUP_SQL = ACCEPTED_LINES_SQL + """
SELECT organization_id, sheet_code, line_code, period_end, indicator_value FROM facts
WHERE sheet_code = 'F-M01' AND line_code = '010' AND year(period_end) = 2023
  AND period_end = last_day(period_end)
"""


def _stored_facts(spark: SparkSession, data_dir: str, job: str, out_dir: str | None) -> DataFrame:
    """The facts written once and read back, for jobs that need them several times."""
    path = f"{out_dir or job_folder(spark, job)}/facts"
    indicator_facts(spark, data_dir).write.parquet(path)
    return spark.read.schema(FACT_COLUMNS).parquet(path)


MISSING_COLUMNS = "organization_id bigint, short_name string, sheet_code string, line_code string, period_end date, reason string"


def indicator_missing_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines that organizations owe: every line of a sheet they report, for every period from their start on,
    that was never accepted ('missing') or has no value ('empty').

    An organization starts on a sheet with the first period that it reported completely,
    or with its earliest one if none is complete, so a stray line under a mistyped taxpayer
    number of another organization starts nothing early. A sheet's lines and periods are
    those that occur in its facts: a short list each, set by the form and the calendar.
    """
    facts = _stored_facts(spark, data_dir, "indicator_missing_lines", out_dir)
    sheets = facts.groupBy("sheet_code").agg(F.collect_set("line_code").alias("lines"), F.collect_set("period_end").alias("periods"))
    sheets = F.broadcast(sheets)
    reported = facts.groupBy("organization_id", "sheet_code", "period_end").agg(F.count(F.lit(1)).alias("n")).join(sheets, "sheet_code")
    complete = F.when(F.col("n") == F.size("lines"), F.col("period_end"))
    starts = reported.groupBy("organization_id", "sheet_code").agg(F.coalesce(F.min(complete), F.min("period_end")).alias("start"))
    due = starts.join(sheets, "sheet_code").select(
        "organization_id",
        "sheet_code",
        "lines",
        F.explode(F.filter("periods", lambda p: p >= F.col("start"))).alias("period_end"),
    )
    expected = due.select("organization_id", "sheet_code", F.explode("lines").alias("line_code"), "period_end")
    found = facts.select(*FACT_KEY, F.lit(True).alias("found"), "indicator_value")
    owed = expected.join(found, FACT_KEY, "left").where(F.col("indicator_value").isNull())
    owed = owed.withColumn("reason", F.when(F.col("found"), F.lit("empty")).otherwise(F.lit("missing")))
    names = _organizations(spark, data_dir).select("organization_id", "short_name")
    return conform(owed.join(names, "organization_id"), MISSING_COLUMNS)


INDICATOR_MISSING_LINES_SQL = ACCEPTED_LINES_SQL + """
, lines AS (SELECT DISTINCT sheet_code, line_code FROM facts),
periods AS (SELECT DISTINCT sheet_code, period_end FROM facts),
reported AS (SELECT organization_id, sheet_code, period_end, count(*) AS n FROM facts GROUP BY ALL),
starts AS (
  SELECT organization_id, r.sheet_code,
         coalesce(min(period_end) FILTER (WHERE n = (SELECT count(*) FROM lines l WHERE l.sheet_code = r.sheet_code)),
                  min(period_end)) AS start
  FROM reported r GROUP BY 1, 2)
SELECT o.organization_id, o.short_name, s.sheet_code, l.line_code, p.period_end,
       CASE WHEN f.organization_id IS NULL THEN 'missing' ELSE 'empty' END AS reason
FROM starts s JOIN lines l USING (sheet_code) JOIN periods p ON p.sheet_code = s.sheet_code AND p.period_end >= s.start
JOIN organizations o ON o.organization_id = s.organization_id
LEFT JOIN facts f ON f.organization_id = s.organization_id AND f.sheet_code = s.sheet_code AND f.line_code = l.line_code
                 AND f.period_end = p.period_end
WHERE f.indicator_value IS NULL
"""


def indicator_industry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every indicator's total by industry, region and month, and its change against the same month a year earlier.

    A month without a total a year before, or with none at all then, has no change.
    """
    places = bounded(read_table(spark, data_dir, "organizations").select("organization_id", "industry", "region"))
    facts = indicator_facts(spark, data_dir).where(F.col("indicator_value").isNotNull()).join(places, "organization_id")
    group = ["industry", "region", "sheet_code", "line_code"]
    # First one row per organization, so that counting organizations needs no set of them.
    month = [F.year("period_end").alias("year"), F.month("period_end").alias("month")]
    single = facts.groupBy(*group, *month, "organization_id").agg(F.sum("indicator_value").alias("value"))
    totals = single.groupBy(*group, "year", "month").agg(
        F.count(F.lit(1)).alias("organization_count"), F.sum("value").alias("total_value")
    )
    # One row per year in a partition of this window; a gap in the years leaves the frame empty.
    year_before = Window.partitionBy(*group, "month").orderBy("year").rangeBetween(-1, -1)
    out = totals.withColumn("prior_year_value", F.sum("total_value").over(year_before))
    return conform(
        out.withColumn("change_value", F.col("total_value") - F.col("prior_year_value")),
        "industry string, region string, sheet_code string, line_code string, year int, month int, organization_count bigint, "
        "total_value decimal(28,2), prior_year_value decimal(28,2), change_value decimal(28,2)",
    )


INDICATOR_INDUSTRY_SUMMARY_SQL = ACCEPTED_LINES_SQL + """
, t AS (
  SELECT industry, region, sheet_code, line_code, year(period_end) AS year, month(period_end) AS month,
         count(DISTINCT organization_id) AS organization_count, sum(indicator_value) AS total_value
  FROM facts JOIN organizations USING (organization_id) WHERE indicator_value IS NOT NULL GROUP BY ALL)
SELECT t.*, p.total_value AS prior_year_value, t.total_value - p.total_value AS change_value
FROM t LEFT JOIN t p ON p.industry = t.industry AND p.region = t.region AND p.sheet_code = t.sheet_code
                    AND p.line_code = t.line_code AND p.month = t.month AND p.year = t.year - 1
"""


LOOKUPS = ("legal_form", "government_body", "industry", "region")
DIRECTORY_COLUMNS = (
    "organization_id bigint, taxpayer_number string, full_name string, short_name string, "
    + ", ".join(f"{name}_id bigint" for name in LOOKUPS)
)


def create_directory(spark: SparkSession, data_dir: str, out_dir: str | None = None, database: str = "indicator_mart") -> DataFrame:
    """Create the organization directory and its four lookup tables anew, fill them, and return the directory with names.

    Each lookup numbers the distinct names of its column. Tables of an earlier run leave
    the catalog first; their files stay, so results read from them still work.
    """
    path = out_dir or job_folder(spark, "create_table")
    organizations = read_table(spark, data_dir, "organizations")
    directory = organizations
    for name in LOOKUPS:
        table = create_table(spark, name, f"{name}_id bigint, {name} string", f"{path}/{name}", database)
        names = organizations.select(name).where(F.col(name).isNotNull()).distinct()
        with_position(names, [F.col(name)], f"{name}_id").select(f"{name}_id", name).write.insertInto(table)
        directory = directory.join(bounded(spark.table(table)), name, "left")
    table = create_table(spark, "organization", DIRECTORY_COLUMNS, f"{path}/organization", database)
    conform(directory, DIRECTORY_COLUMNS).write.insertInto(table)
    resolved = spark.table(table)
    for name in LOOKUPS:
        resolved = resolved.join(bounded(spark.table(f"{database}.{name}")), f"{name}_id", "left")
    pairs = ", ".join(f"{name}_id bigint, {name} string" for name in LOOKUPS)
    return conform(resolved, f"organization_id bigint, taxpayer_number string, full_name string, short_name string, {pairs}")


def indicator_decline_runs(spark: SparkSession, data_dir: str, min_falls: int = 3) -> DataFrame:
    """Every unbroken run of at least ``min_falls`` periods in which an indicator of an organization kept falling.

    A window holds one indicator of one organization, so no more rows than there are periods.
    """
    month = F.year("period_end") * 12 + F.month("period_end")
    facts = (
        indicator_facts(spark, data_dir)
        .where("indicator_value is not null and periodicity is not null")
        .withColumn("period", F.when(F.col("periodicity") == "month", month).otherwise(F.floor((month - 1) / 3)))
    )
    series = FACT_KEY[:3]
    in_order = Window.partitionBy(*series).orderBy("period", "period_end")
    fell = (F.lag("period").over(in_order) == F.col("period") - 1) & (F.lag("indicator_value").over(in_order) > F.col("indicator_value"))
    # A fact that did not fall opens a run: the value that later ones fall from.
    runs = facts.withColumn("opens", F.when(fell, 0).otherwise(1)).withColumn("run", F.sum("opens").over(in_order))
    ends = F.struct("period_end", "indicator_value")
    out = (
        runs.groupBy(*series, "run")
        .agg((F.count(F.lit(1)) - 1).alias("falls"), F.min(ends).alias("start"), F.max(ends).alias("end"))
        .where(F.col("falls") >= max(1, min_falls))
        .select(
            *series,
            "falls",
            *[F.col(f"{at}.{c}").alias(f"{at}_{name}") for at in ("start", "end") for c, name in (("period_end", "period"), ("indicator_value", "value"))],
        )
    )
    return conform(
        out,
        "organization_id bigint, sheet_code string, line_code string, start_period date, end_period date, falls int, "
        "start_value decimal(18,2), end_value decimal(18,2)",
    )


INDICATOR_DECLINE_RUNS_SQL = ACCEPTED_LINES_SQL + """
, numbered AS (
  SELECT *, CASE periodicity WHEN 'month' THEN year(period_end) * 12 + month(period_end)
                             ELSE year(period_end) * 4 + quarter(period_end) END AS period
  FROM facts WHERE indicator_value IS NOT NULL AND periodicity IS NOT NULL),
falls AS (
  SELECT b.*, a.period_end AS from_period, a.indicator_value AS from_value,
         b.period - row_number() OVER (PARTITION BY b.organization_id, b.sheet_code, b.line_code ORDER BY b.period) AS island
  FROM numbered a JOIN numbered b
    ON a.organization_id = b.organization_id AND a.sheet_code = b.sheet_code AND a.line_code = b.line_code
   AND a.period = b.period - 1 AND a.indicator_value > b.indicator_value)
SELECT organization_id, sheet_code, line_code, min(from_period) AS start_period, max(period_end) AS end_period, count(*) AS falls,
       arg_min(from_value, period) AS start_value, arg_max(indicator_value, period) AS end_value
FROM falls GROUP BY organization_id, sheet_code, line_code, island HAVING count(*) >= 3
"""
