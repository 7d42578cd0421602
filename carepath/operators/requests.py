"""Validation of raw scoring requests.

Each body is parsed once into a VARIANT with ``try_parse_json``; JSON types
are read with ``schema_of_variant``, so a number, a numeric string, a string
and JSON null are told apart without any Python in the row path. A body that
is not a JSON object is rejected for ``body``; otherwise each failing field is
named, in a fixed order, and a rejected request carries no features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.schemas import LAB_AVERAGES

REQUIRED = ("sex", "age", "length_of_stay_days")
FIELDS = ("sex", "age", "length_of_stay_days", *LAB_AVERAGES)

INTEGER_TEXT = r"^[0-9]+$"
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _is_number(t: Column) -> Column:
    return t.isin(*NUMERIC_TYPES) | t.startswith("DECIMAL")


def _number(x: str, t: Column) -> Column:
    """The field as a double when it is a JSON number or a numeric string, else NULL."""
    text = F.trim(F.expr(f"try_variant_get({x}, '$', 'string')"))
    from_text = F.when(text.rlike(NUMBER_TEXT), _text_as_double(x))
    return (F.when(_is_number(t), F.expr(f"try_variant_get({x}, '$', 'double')"))
            .when(t == "STRING", from_text))


def _text_as_double(x: str) -> Column:
    return F.expr(f"try_cast(trim(try_variant_get({x}, '$', 'string')) as double)")


def parse_requests(requests: DataFrame) -> DataFrame:
    """Typed fields and reasons for each request row (no deduplication)."""
    # The parser stops behind the first value. Only a body that is one whole value also parses inside
    # an object, and as the only element of an array.
    one_value = F.expr("""try_parse_json(concat('{"v":', body, '}')) is not null
        and try_variant_get(try_parse_json(concat('[', body, ']')), '$[0]', 'variant') is not null
        and try_variant_get(try_parse_json(concat('[', body, ']')), '$[1]', 'variant') is null""")
    parsed = requests.select("request_id", "received_ts", F.when(one_value, F.expr("try_parse_json(body)")).alias("_v"))
    parsed = parsed.select(
        "request_id", "received_ts",
        F.coalesce(F.expr("schema_of_variant(_v)").startswith("OBJECT"), F.lit(False)).alias("_obj"),
        *[F.expr(f"variant_get(_v, '$.{f}')").alias(f"_x_{f}") for f in FIELDS],
    )
    types = {f: F.expr(f"schema_of_variant(_x_{f})") for f in FIELDS}
    parsed = parsed.select("*", *[types[f].alias(f"_t_{f}") for f in FIELDS])

    t = {f: F.col(f"_t_{f}") for f in FIELDS}
    sex_ok = t["sex"] == "STRING"
    sex = F.expr("try_variant_get(_x_sex, '$', 'string')")

    age_text = F.expr("try_variant_get(_x_age, '$', 'string')")
    age_num = (F.when(_is_number(t["age"]), F.expr("try_variant_get(_x_age, '$', 'double')"))
               .when((t["age"] == "STRING") & age_text.rlike(INTEGER_TEXT), _text_as_double("_x_age")))
    age_ok = age_num.isNotNull() & (age_num == F.floor(age_num)) & age_num.between(0, 120)

    los = _number("_x_length_of_stay_days", t["length_of_stay_days"])
    los_ok = los.isNotNull()

    labs = {f: _number(f"_x_{f}", t[f]) for f in LAB_AVERAGES}
    lab_ok = {f: t[f].isNull() | (t[f] == "VOID") | labs[f].isNotNull() for f in LAB_AVERAGES}

    checks = [("sex", sex_ok), ("age", age_ok), ("length_of_stay_days", los_ok)]
    checks += [(f, lab_ok[f]) for f in LAB_AVERAGES]
    field_reasons = F.array_compact(F.array(*[
        F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in checks]))
    reasons = F.when(F.col("_obj"), field_reasons).otherwise(F.array(F.lit("body")))
    out = parsed.select(
        "request_id", "received_ts", reasons.alias("reasons"),
        sex.alias("_sex"), age_num.alias("_age"), los.alias("_los"),
        *[labs[f].alias(f"_{f}") for f in LAB_AVERAGES],
    )
    valid = F.size("reasons") == 0
    return out.select(
        "request_id", "received_ts", valid.alias("valid"), "reasons",
        F.when(valid, F.col("_sex")).alias("sex"),
        F.when(valid, F.col("_age").cast("int")).alias("age"),
        F.when(valid, F.col("_los")).alias("length_of_stay_days"),
        *[F.when(valid, F.col(f"_{f}")).alias(f) for f in LAB_AVERAGES],
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct ``request_id`` (redeliveries are exact copies) with features or reasons."""
    return parse_requests(requests.dropDuplicates(["request_id"]))


def daily_summary(scored: DataFrame) -> DataFrame:
    """Per UTC day of arrival: requests, valid requests, their share, mean score and high-risk share.

    ``scored`` holds one row per request with ``received_ts``, ``valid``, ``probability`` and ``label``;
    scores of requests that aren't valid don't count.
    """
    utc_day = F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("received_ts").cast("timestamp_ntz")))
    return scored.groupBy(utc_day.alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("valid").alias("valid_requests"),
        F.avg(F.when(F.col("valid"), F.col("probability"))).alias("mean_probability"),
        F.avg(F.when(F.col("valid"), F.col("label").cast("double"))).alias("high_risk_share"),
    ).select("day", "requests", "valid_requests",
             (F.col("valid_requests") / F.col("requests")).alias("valid_share"),
             "mean_probability", "high_risk_share")
