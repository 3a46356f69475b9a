"""The four spec document providers, implemented as joins against service responses or the catalogue.

Every `resolve_` function preserves all input rows. A resolved row has the `document` as a JSON
string, tagged with its origin, along with its `model`, `source` and `key_count`. An unresolved row
has the failure reason in `problem`.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.enrichment.service import Service
from tillhouse.functions.jsontext import (
    elements,
    first_nonempty,
    parse_members,
    to_json_object,
    text_if_kind,
    with_tags,
)
from tillhouse.functions.text import has_content, search_term
from tillhouse.operators.columns import require_columns, with_computed_once
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.files import materialize

BRAND = "Kelvora"


def distinct_product_names(products: DataFrame) -> DataFrame:
    """Return the distinct non-null product names, so that variants share one lookup."""
    return products.select("product_name").dropna().distinct()


def tag_documents(df: DataFrame, tagged_members: Column) -> DataFrame:
    """Replace `found` with the JSON string and summary columns of `tagged_members`, a `parse_members` map."""
    document = F.col("_tagged")
    document_cols = {
        "model": document["model"]["text"],
        "source": document["source"]["text"],
        "key_count": F.array_size(F.map_keys(document)),
        "document": to_json_object(document),
    }
    return (
        with_computed_once(df, "_tagged", tagged_members)
        .withColumns(document_cols)
        .drop("found", "_tagged")
    )


def resolve_by_key(products: DataFrame, service: Service) -> DataFrame:
    """Look up each product by its `spec_key`.

    The service reports some errors in an HTTP 200 response, so the status in the body is checked too.
    """
    require_columns(products, "product_id", "product_name", "spec_key")
    key = F.col("spec_key")
    requests = products.select(
        "product_id", "product_name", F.when(has_content(key), key).alias("request_key")
    )
    status, body = F.col("http_status"), F.col("body")
    data = text_if_kind(body["data"], "object")
    response_error = (
        F.when(status.isNull(), "call failed")
        .when(status != 200, F.concat(F.lit("HTTP status "), status))
        .when(body.isNull(), "body is no JSON object")
        .when(
            ~text_if_kind(body["status"], "number").try_cast("double").eqNullSafe(200),
            "service error",
        )
        .when(data.isNull() | (data == "{}"), "no data")
    )
    responses = with_computed_once(
        service("by_key", requests), "body", parse_members(F.col("response_body"))
    )
    validated = responses.select(
        "request_key",
        status,
        F.when(response_error.isNull(), data).alias("found"),
        response_error.alias("problem"),
    )
    failure_reason = F.when(F.isnull("request_key"), "no spec key").when(
        F.isnull("found"), F.coalesce("problem", F.lit("no reply"))
    )
    outcomes = lookup_join(requests, validated, "request_key", "left").withColumn(
        "problem", failure_reason
    )
    tags = {"csv_product_name": F.col("product_name"), "source": F.lit("by_key")}
    return tag_documents(outcomes, with_tags(parse_members(F.col("found")), tags))


def resolve_by_name(
    names: DataFrame, catalogue: DataFrame, name_key: str = "csv_reference"
) -> DataFrame:
    """Look up each name in the in-house catalogue by exact match, adding it to the document under `name_key`."""
    entries = names.join(catalogue, "product_name", "left")
    parsed = with_computed_once(
        entries, "found", parse_members(F.col("raw_content"))
    ).drop("raw_content")
    tags = {name_key: F.col("product_name"), "source": F.lit("catalogue")}
    tagged = tag_documents(
        parsed, F.when(F.size("found") > 0, with_tags(F.col("found"), tags))
    )
    return tagged.withColumn(
        "problem", F.when(F.isnull("key_count"), "no usable entry")
    )


def resolve_by_hit_list(
    names: DataFrame,
    service: Service,
    brand: str = BRAND,
    fallback: str = "{}",
    name_key: str = "csv_reference",
) -> DataFrame:
    """Search a service that returns a list of hits, then fetch the first hit's details.

    The name is added to the document under `name_key`. If either step fails, the JSON object
    `fallback` is used and the row is flagged as a fallback.
    """

    def extract_first_hit(responses: DataFrame) -> DataFrame:
        hit = F.col("hit")
        parsed = with_computed_once(
            responses, "hit", _parse_first_object(F.col("response_body"))
        )
        return parsed.withColumn("detail_key", first_nonempty(hit["id"], hit["slug"]))

    name = F.col("product_name")
    terms = names.withColumn("search_term", search_term(name, brand, space="+"))
    hits = extract_first_hit(
        _fetch_successful_bodies(service, "list_search", terms, "search_term")
    )
    return _tag_or_fall_back(
        _with_details(terms, hits, service, "list_detail"),
        {name_key: name, "source_api": F.lit("list_search")},
        with_tags(
            _fallback_members(fallback),
            {"product_name": name, "source": F.lit("fallback")},
        ),
    )


def resolve_by_envelope(
    names: DataFrame, service: Service, brand: str = BRAND, fallback: str = "{}"
) -> DataFrame:
    """Search a service that wraps its hits in a status envelope, then fetch the first hit's details.

    If either step fails, the JSON object `fallback` is used and the row is flagged as a fallback.
    """

    def extract_first_hit(responses: DataFrame) -> DataFrame:
        body, product = F.col("body"), F.col("product")
        hit = _parse_first_object(text_if_kind(body["data"], "array"))
        return (
            with_computed_once(responses, "body", parse_members(F.col("response_body")))
            .where(body["status"]["text"] == "success")
            .transform(with_computed_once, "hit", hit)
            .transform(
                with_computed_once, "product", _parse_object(F.col("hit")["Product"])
            )
            .where(F.map_contains_key(product, "Model"))
            .withColumn("detail_key", product["id"]["text"])
        )

    name = F.col("product_name")
    terms = names.withColumn("search_term", search_term(name, brand))
    hits = extract_first_hit(
        _fetch_successful_bodies(service, "envelope_search", terms, "search_term")
    )
    name_tag = {"csv_product_name_reference": name}
    return _tag_or_fall_back(
        _with_details(terms, hits, service, "envelope_detail"),
        {**name_tag, "source": F.lit("envelope_search")},
        with_tags(
            _fallback_members(fallback), {**name_tag, "source": F.lit("fallback")}
        ),
    )


def _fallback_members(fallback: str) -> Column:
    if not isinstance(json.loads(fallback), dict):
        raise ValueError(f"The fallback must be a JSON object, not {fallback}")
    return parse_members(F.lit(fallback))


def _parse_object(value: Column) -> Column:
    return parse_members(text_if_kind(value, "object"))


def _parse_first_object(array_text: Column) -> Column:
    return F.get(F.transform(F.slice(elements(array_text), 1, 1), _parse_object), 0)


def _fetch_successful_bodies(
    service: Service, route: str, requests: DataFrame, key_col: str
) -> DataFrame:
    """Request each value of `key_col` and return the bodies of the HTTP 200 responses."""
    responses = service(route, requests.select(F.col(key_col).alias("request_key")))
    successful = responses.where(F.col("http_status") == 200)
    return successful.select(F.col("request_key").alias(key_col), "response_body")


def _with_details(
    terms: DataFrame, hits: DataFrame, service: Service, route: str
) -> DataFrame:
    """Add the `detail_key` of each term's hit, and the parsed detail response as `found`."""
    search_results = materialize(
        terms.join(hits.select("search_term", "detail_key"), "search_term", "left")
    )
    details = _fetch_successful_bodies(service, route, search_results, "detail_key")
    joined = lookup_join(search_results, details, "detail_key", "left")
    return with_computed_once(
        joined, "found", parse_members(F.col("response_body"))
    ).drop("response_body")


def _tag_or_fall_back(
    df: DataFrame, tags: Mapping[str, Column], fallback: Column
) -> DataFrame:
    failed = F.isnull("found")
    outcome_cols = {
        "problem": F.when(F.isnull("detail_key"), "no usable hit").when(
            failed, "no usable detail"
        ),
        "detail_key": F.when(~failed, F.col("detail_key")),
        "is_fallback": failed,
    }
    document = F.when(failed, fallback).otherwise(with_tags(F.col("found"), tags))
    return tag_documents(df.withColumns(outcome_cols), document)
