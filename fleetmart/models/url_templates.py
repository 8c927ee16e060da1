"""Learn route templates from raw URLs.

A path position is a parameter if many distinct values with the same pattern follow the same prefix.
The cardinality threshold depends on the pattern: a few numeric ids are enough, while a site may
have dozens of static words under one prefix. If rare values account for significant traffic, the
position becomes a single parameter across all patterns (e.g. user names with and without hyphens).
Otherwise they are treated as scanner probes and collapsed without affecting sibling routes. Each
iteration parameterises the first such position in every path, which pools the counts for later
positions, until the templates converge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    transform,
    trim,
    upper,
    when,
    xxhash64,
    zip_with,
)

from fleetmart.facts import request_count_aggs
from fleetmart.functions.numbers import round_for_comparison
from fleetmart.functions.text import url_path
from fleetmart.jobs import job
from fleetmart.layers.marts import request_availability
from fleetmart.operators.joins import lookup
from fleetmart.session import materialize
from fleetmart.sources.inputs import read_input
from fleetmart.storage.warehouse import Table, Warehouse

PATH_TEMPLATES = Table("model_url_templates")

_ID = "{id}"
_TOKEN = "{token}"
_SLUG = "{slug}"
_FILE = "{file}"
_NAME = "{name}"
_EXTENSION = r"(?<=.)\.[A-Za-z][A-Za-z0-9]{0,4}\z"

# Minimum cardinality of a parameter: for ids and tokens, for slugs and files, for plain words.
_MACHINE_VARIETY = 3
_TITLE_VARIETY = 12
_WORD_VARIETY = 50
# Thresholds on the share of a position's requests: minimum for a static route such as /users/me;
# cutoff for a rare value; cutoff for a possible probe; minimum for the long tail of rare values to
# count as real traffic.
_FIXED_SHARE = 0.25
_RARE_SHARE = 0.01
_PROBE_SHARE = 0.001
_TAIL_SHARE = 0.1


def learn_templates(requests: DataFrame) -> DataFrame:
    """Return one row per distinct path, with its ``template`` and request counts."""
    paths = materialize(
        requests.filter(col("url").isNotNull())
        .groupBy(url_path(col("url")).alias("path"))
        .agg(*request_count_aggs())
        .withColumn("template", _normalize_path(col("path")))
    )
    while True:
        templates = paths.groupBy("template").agg(F.sum("req_cnt").alias("requests"))
        generalized = materialize(_generalize_templates(templates))
        if generalized.isEmpty():
            return paths
        new_template = coalesce("wider", "template")
        updated = lookup(paths, generalized, ["template"]).withColumn(
            "template", new_template
        )
        paths = materialize(updated.drop("wider"))


def with_template(requests: DataFrame, paths: DataFrame) -> DataFrame:
    """Add each request's learned ``template``, falling back to the path itself if it is unseen."""
    with_path = requests.withColumn("path", url_path(col("url")))
    joined = lookup(with_path, paths.select("path", "template"), ["path"])
    return joined.withColumn("template", coalesce("template", "path")).drop("path")


def template_summary(paths: DataFrame) -> DataFrame:
    """Return the path count, an example path, traffic and availability for each template."""
    return (
        paths.groupBy("template")
        .agg(
            count("*").alias("path_cnt"),
            F.min("path").alias("example_path"),
            F.sum("req_cnt").alias("req_cnt"),
            F.sum("err5xx_cnt").alias("err5xx_cnt"),
        )
        .select("*", request_availability())
    )


@job
def url_template_mining(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    table: str = "nginx_access",
) -> DataFrame:
    """Learn route templates from raw URLs, store each path's template, and summarise by template.

    ``table`` may be any input table of requests, such as ``gateway_access``.
    """
    paths = learn_templates(read_input(spark, data_dir, table))
    return template_summary(
        Warehouse(spark, warehouse_dir).publish(PATH_TEMPLATES, paths)
    )


def _normalize_path(path: Column) -> Column:
    """Trim spaces, remove duplicate and trailing slashes, and lowercase all-uppercase paths."""
    cleaned = regexp_replace(regexp_replace(trim(path), "//+", "/"), r"(?<=.)/\z", "")
    return when(cleaned == upper(cleaned), lower(cleaned)).otherwise(cleaned)


def _generalize_templates(templates: DataFrame) -> DataFrame:
    """Return templates with a newly detected parameter, and their generalised form in ``wider``."""
    segments = _explode_segments(templates)
    counts = segments.groupBy("prefix", "shape", "segment").agg(
        F.sum("requests").alias("requests")
    )
    first_parameter = F.min(struct("place", "placeholder")).alias("first")
    new_segments = transform(
        split("template", "/"),
        lambda segment, position: when(
            position != col("first.place"), segment
        ).otherwise(col("first.placeholder")),
    )
    return (
        lookup(
            segments,
            _parameter_values(materialize(counts)),
            ["prefix", "segment"],
            "inner",
        )
        .groupBy("template")
        .agg(first_parameter)
        .select("template", array_join(new_segments, "/").alias("wider"))
    )


def _parameter_values(counts: DataFrame) -> DataFrame:
    """Return the ``placeholder`` for each prefix and ``segment`` classified as a parameter."""
    totals = counts.groupBy("prefix").agg(F.sum("requests").alias("total"))
    counts = lookup(counts, totals, ["prefix"]).filter(~col("segment").startswith("{"))
    pattern = col("shape")
    share = col("requests") / col("total")
    is_id_or_token = pattern.isin(_ID, _TOKEN)
    is_low_count = col("requests") <= 2
    min_cardinality = (
        when(is_id_or_token, _MACHINE_VARIETY)
        .when(pattern == _NAME, _WORD_VARIETY)
        .otherwise(_TITLE_VARIETY)
    )
    tail_share = F.sum(when(is_low_count | (share < _RARE_SHARE), share)).alias("tail")
    candidates = counts.groupBy("prefix", "shape").agg(
        count("*").alias("variety"), tail_share
    )
    candidates = candidates.filter(col("variety") >= min_cardinality)

    top_pattern = F.max(struct("variety", "shape"))["shape"]
    shared_placeholder = when(
        top_pattern.startswith(_FILE) & (count("*") > 1), _FILE
    ).otherwise(top_pattern)
    parameters = (
        candidates.filter(pattern != _ID)
        .groupBy("prefix")
        .agg(shared_placeholder.alias("main"), F.sum("tail").alias("all_tails"))
        .filter(round_for_comparison(col("all_tails")) >= _TAIL_SHARE)
    )
    is_high_cardinality = col("variety").isNotNull()
    is_numbered = (pattern != _NAME) & col("segment").rlike(r"\d")
    is_parameter = (
        when(is_high_cardinality & is_id_or_token, True)
        .when(
            col("main").isNull(),
            is_high_cardinality & (is_low_count | (share < _PROBE_SHARE)),
        )
        .when(is_high_cardinality, (share < _FIXED_SHARE) | is_numbered)
        .otherwise(share < _RARE_SHARE)
    )
    joined = lookup(
        lookup(counts, candidates, ["prefix", "shape"]), parameters, ["prefix"]
    )
    placeholder = coalesce("main", "shape").alias("placeholder")
    return joined.filter(is_parameter).select("prefix", "segment", placeholder)


def _explode_segments(templates: DataFrame) -> DataFrame:
    """Return one row per segment, with its pattern and a hash of its prefix.

    Ids and tokens in the prefix are masked by their pattern, so rare values don't fragment the
    groups for later segments.
    """

    def mask_identifier(segment: Column, pattern: Column) -> Column:
        return when(pattern.isin(_ID, _TOKEN), pattern).otherwise(segment)

    segment = col("segment")
    return (
        templates.withColumn("parts", split("template", "/"))
        .withColumn("shapes", transform("parts", _segment_pattern))
        .withColumn("outline", zip_with("parts", "shapes", mask_identifier))
        .select("*", posexplode("parts").alias("place", "segment"))
        .select(
            "template",
            "requests",
            "place",
            segment,
            get("shapes", "place").alias("shape"),
            xxhash64("place", F.slice("outline", 1, col("place"))).alias("prefix"),
        )
        .filter(segment != "")
    )


def _segment_pattern(segment: Column) -> Column:
    file_pattern = concat(lit(_FILE), regexp_extract(segment, _EXTENSION, 0))
    return (
        when(segment.rlike(r"\A\d+\z"), _ID)
        .when(segment.rlike(_EXTENSION), file_pattern)
        .when(
            segment.rlike(r"\A(?:[\p{XDigit}-]{8,}|(?=\D*\d)\p{Alnum}{12,})\z"), _TOKEN
        )
        .when(segment.rlike(r"[^-_][-_][^-_]"), _SLUG)
        .otherwise(_NAME)
    )
