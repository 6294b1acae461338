"""Parsing and checking submitted report requests, as a Spark job over the request table.

A request is a list of command-line tokens ``--name=value`` in any order.
Only tokens starting with ``-`` count; each must split at ``=`` into a name
(the text after the leading one or two dashes) and a non-empty value, and a
later token overrides an earlier one of the same name. Every required name
must be present, the project must be a whole number as written, the goals a
comma list of whole numbers (trimmed, none of them -1), and the two days real
``yyyy-MM-dd`` dates, start before finish. Valid requests get a run name:
project, days, product and goals joined by ``;``.

Parsing is expressed with array and string functions, so it runs on the
executors however many requests arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names every request must carry.
REQUIRED_NAMES = (
    "projectID",
    "date_start",
    "date_finish",
    "target_numbers",
    "product_name",
    "source_platform",
    "flat_path",
    "output_path",
)

_WHOLE = r"^[+-]?[0-9]+$"
_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _value(name: str) -> Column:
    """The value of the last token carrying ``name``, or null."""
    return F.element_at(F.filter("_pairs", lambda p: p["name"] == F.lit(name)), -1)["value"]


def _comma_list(c: Column) -> Column:
    return F.transform(F.split(c, ","), lambda x: F.trim(x))


def _day(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t.rlike(_DAY), F.try_to_date(t, "yyyy-MM-dd"))


def parse_requests(requests: DataFrame) -> DataFrame:
    """One row per request with its checked parameters and, when invalid, the first error.

    Columns: request_id, valid, error, project_id, date_start, date_finish,
    goals, sources, product, run_name, tables, output_path, submitted_at.
    """
    options = F.filter("args", lambda t: t.startswith("-"))
    pairs = F.transform(
        options,
        lambda t: F.struct(
            F.regexp_extract(F.split(t, "=")[0], r"^-{1,2}(.*)$", 1).alias("name"),
            F.when(F.size(F.split(t, "=")) == 2, F.split(t, "=")[1]).alias("value"),
            F.size(F.split(t, "=")).alias("parts"),
        ),
    )
    df = requests.select("request_id", "submitted_at", pairs.alias("_pairs"))
    bad_token = F.exists("_pairs", lambda p: (p["parts"] != 2) | (p["value"] == F.lit("")))
    missing = F.filter(F.array(*[F.lit(n) for n in REQUIRED_NAMES]), lambda n: ~F.exists("_pairs", lambda p: p["name"] == n))

    project_text = _value("projectID")
    goal_texts = _comma_list(_value("target_numbers"))
    start = _day(_value("date_start"))
    finish = _day(_value("date_finish"))
    goals_ok = F.forall(goal_texts, lambda g: g.rlike(_WHOLE) & g.try_cast("bigint").isNotNull())
    goals = F.transform(goal_texts, lambda g: g.try_cast("bigint"))

    error = (
        F.when(bad_token, F.lit("a token does not split into a name and a non-empty value"))
        .when(F.size(missing) > 0, F.concat(F.lit("missing "), F.array_join(missing, ", ")))
        .when(~project_text.rlike(_WHOLE) | project_text.try_cast("bigint").isNull(), F.lit("projectID is not a whole number"))
        .when(~goals_ok, F.lit("target_numbers is not a comma list of whole numbers"))
        .when(F.array_contains(goals, F.lit(-1)), F.lit("goal -1 marks transit hits and cannot be a target"))
        .when(start.isNull(), F.lit("date_start is not a real yyyy-MM-dd day"))
        .when(finish.isNull(), F.lit("date_finish is not a real yyyy-MM-dd day"))
        .when(start >= finish, F.lit("date_start is not before date_finish"))
    )
    df = df.withColumn("error", error)
    valid = F.col("error").isNull()

    def ok(c: Column) -> Column:
        return F.when(valid, c)

    product_text = F.trim(_value("product_name"))
    project_id = project_text.try_cast("bigint")
    run_name = F.concat_ws(
        "_",
        project_id.cast("string"),
        F.trim(_value("date_start")),
        F.trim(_value("date_finish")),
        product_text,
        F.array_join(F.transform(goals, lambda g: g.cast("string")), ";"),
    )
    return df.select(
        "request_id",
        valid.alias("valid"),
        "error",
        ok(project_id).alias("project_id"),
        ok(start).alias("date_start"),
        ok(finish).alias("date_finish"),
        ok(goals).alias("goals"),
        ok(_comma_list(_value("source_platform"))).alias("sources"),
        ok(F.when(product_text != F.lit("null"), product_text)).alias("product"),
        ok(run_name).alias("run_name"),
        ok(_comma_list(_value("flat_path"))).alias("tables"),
        ok(F.trim(_value("output_path"))).alias("output_path"),
        "submitted_at",
    )


VALIDATION_COLUMNS = [
    "request_id", "valid", "error", "project_id", "date_start", "date_finish", "goals", "sources", "product", "run_name",
]


def validate_requests(requests: DataFrame) -> DataFrame:
    """The request check as a report: one row per request."""
    return parse_requests(requests).select(*VALIDATION_COLUMNS)
