"""Reconstruct paginated API results from landed responses.

A *call* is all attempts to fetch one page, and a *list* is all pages that one endpoint returned for one parent.
A client would read a list page by page; here the same rules are expressed as aggregations, so a list of any
length is distributed across the cluster. Each response body is parsed once, map-side, and only the requested
typed fields are shuffled.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions import json_values as json
from milepost.operators.joins import null_safe_join, union_all
from milepost.session import json_parsing_settings
from milepost.sources.workspace import stage

LIST_KEY = ["fetch_date", "project_id", "endpoint", "parent_id"]
CALL_KEY = [*LIST_KEY, "page"]

# The fetcher makes up to three attempts per call and requests 100 items per page.
MAX_ATTEMPTS = 3
PAGE_SIZE = 100


@dataclass(frozen=True)
class ItemSchema:
    """Parsing rules for an item: read it as ``raw_type``, then ``convert`` it to a struct with ``id_json``."""

    raw_type: str
    convert: Callable[[str], str]


def typed_item_schema(fields: Mapping[str, str]) -> ItemSchema:
    """Build an item schema that reads the given snake_case columns from their camelCase JSON fields."""

    def convert(raw: str) -> str:
        return _item_struct(f"{raw}.id", json.typed_fields(raw, fields))

    return ItemSchema(json.raw_struct_type({"id": "json", **fields}), convert)


def variant_item_schema(**extractors: Callable[[str], str]) -> ItemSchema:
    """Build an item schema whose columns are each computed from the whole JSON value."""

    def convert(raw: str) -> str:
        columns = [f"{extract(raw)} AS {name}" for name, extract in extractors.items()]
        return _item_struct(f"try_variant_get({raw}, '$.id')", columns)

    return ItemSchema("variant", convert)


def summarise_call_outcomes(responses: DataFrame) -> DataFrame:
    """Return each call's success flag, its first successful response, and the number of failed attempts before it."""
    with json_parsing_settings(responses.sparkSession):
        attempts = stage(_parse_attempts(responses).drop("document").distinct())
    first_successes = (
        attempts.filter("succeeded")
        .groupBy(CALL_KEY)
        .agg(F.expr("min(struct(attempt, response_id)) AS winner"))
    )
    return (
        null_safe_join(attempts, first_successes, CALL_KEY, "left")
        .groupBy(*CALL_KEY, "winner")
        .agg(
            F.expr(
                "count_if(winner IS NULL OR struct(attempt, response_id) < winner) AS failed_attempts"
            )
        )
        .selectExpr(
            *CALL_KEY, "winner IS NOT NULL AS succeeded", "winner.*", "failed_attempts"
        )
    )


def parse_list_attempts(responses: DataFrame, item_schema: ItemSchema) -> DataFrame:
    """Parse list page responses into attempts whose ``result`` is the array of items.

    The JSON result may be the array itself or an object with the array under the endpoint's name. An object
    without that array parses as empty. Any other result is invalid and parses as null.
    """
    array_type = f"array<{item_schema.raw_type}>"
    raw_items = f"""coalesce(
        {json.at("document", "result", array_type)},
        try_variant_get(document, concat('{json.ROOT}.result.', endpoint), '{array_type}'),
        if({json.at("document", "result", "struct<id: variant>")} IS NOT NULL, array(), NULL))"""
    return _with_result(
        responses, f"transform({raw_items}, raw -> {item_schema.convert('raw')})"
    )


def parse_object_attempts(responses: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Parse single-record responses. ``result`` has the given fields, or is null if it is not a JSON object."""
    item_schema = typed_item_schema(fields)
    attempts = _with_result(
        responses, json.at("document", "result", item_schema.raw_type)
    )
    return attempts.withColumn(
        "result", F.expr(f"if(result IS NULL, NULL, {item_schema.convert('result')})")
    )


def get_first_successful_results(attempts: DataFrame) -> DataFrame:
    """Return one row per call with the ``result`` of its first successful attempt, or null if missing or invalid."""
    first_success = (
        "min_by(result, if(succeeded, struct(attempt, response_id), NULL)) AS result"
    )
    # The aggregation sorts by its grouping keys. Putting endpoint first clusters the staged output by
    # endpoint, so later reads of one endpoint can skip the others.
    calls = attempts.groupBy(
        "endpoint", *(key for key in CALL_KEY if key != "endpoint")
    )
    return calls.agg(F.expr(first_success)).select(*CALL_KEY, "result")


def stage_list_pages(attempts: DataFrame) -> DataFrame:
    """Stage the first successful result of each page, since the pagination logic reads them several times."""
    return stage(
        get_first_successful_results(attempts).selectExpr(
            "*", "array_size(result) AS item_count"
        )
    )


def find_stop_pages(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return each list's ``stop_page``, where pagination from page 1 ends, and its ``stop_reason``.

    The reasons, in order of precedence, are "missing", "failed", "empty", "repeated" (the page
    contains only items from earlier pages) and "short".
    """
    return _get_first_stops(_get_page_states(pages, page_size))


def get_list_status(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return :func:`find_stop_pages` plus ``items_read``, the item count up to and including the stop page."""
    return (
        null_safe_join(
            pages.select(*CALL_KEY, "item_count"),
            find_stop_pages(pages, page_size),
            LIST_KEY,
        )
        .groupBy(*LIST_KEY, "stop_page", "stop_reason")
        .agg(
            F.expr(
                "sum(if(page BETWEEN 1 AND stop_page, coalesce(item_count, 0), 0)) AS items_read"
            )
        )
    )


def extract_list_items(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return each list's items up to its stop page, keeping the first item per id and all items without an id.

    A list that stops on a failed page returns no rows, so partial results are not mistaken for complete ones.
    """
    # Most lists have a single page and can be deduplicated without a shuffle.
    single_page = pages.filter(f"page = 1 AND item_count < {page_size}").selectExpr(
        "*", "result.id_json AS ids"
    )
    single_page = _explode_items(single_page).filter(
        "item.id_json IS NULL OR array_position(ids, item.id_json) = slot + 1"
    )

    multi_page = pages.filter(_is_multi_page(page_size))
    states = _get_page_states(multi_page, page_size)
    valid_pages = null_safe_join(states, _get_first_stops(states), LIST_KEY).filter(
        "stop_reason != 'failed' AND (page < stop_page OR (page = stop_page AND reason = 'short'))"
    )
    multi_page = _explode_items(
        null_safe_join(multi_page, valid_pages.select(*CALL_KEY, "new_slots"), CALL_KEY)
    )
    multi_page = multi_page.filter("array_contains(new_slots, slot)")

    return union_all(
        *(
            items.selectExpr(*CALL_KEY, "slot + 1 AS position", "item.*")
            for items in (single_page, multi_page)
        )
    )


def _item_struct(item_id: str, columns: list[str]) -> str:
    return f"struct({', '.join([f'{json.as_json(item_id)} AS id_json', *columns])})"


def _parse_attempts(responses: DataFrame) -> DataFrame:
    attempts = responses.filter(f"attempt BETWEEN 1 AND {MAX_ATTEMPTS}")
    parsed = attempts.selectExpr(
        "*", f"if(http_code < 400, {json.parse('body')}, NULL) AS document"
    )
    success_flag = json.is_truthy(json.at("document", "isSuccess"))
    succeeded = f"{json.is_object_document('body', 'document')} AND coalesce({success_flag}, false) AS succeeded"
    return parsed.selectExpr(*CALL_KEY, "attempt", "response_id", succeeded, "document")


def _with_result(responses: DataFrame, result_expr: str) -> DataFrame:
    return _parse_attempts(responses).selectExpr(
        "* EXCEPT (document)", f"{result_expr} AS result"
    )


def _is_multi_page(page_size: int) -> str:
    """Build a SQL predicate for pages that may belong to a multi-page list."""
    return f"page > 1 OR (page = 1 AND item_count >= {page_size})"


def _explode_items(pages: DataFrame) -> DataFrame:
    return pages.selectExpr("* EXCEPT (result)", "posexplode(result) AS (slot, item)")


def _deduplicate_items(pages: DataFrame) -> DataFrame:
    """Return the page and array index of the first occurrence of each id in a list, and of every item without an id."""
    ids = pages.selectExpr(*CALL_KEY, "posexplode(result.id_json) AS (slot, id_json)")
    with_position = ids.selectExpr("*", "shiftleft(bigint(page), 32) + slot AS place")
    first_occurrences = with_position.groupBy(
        *LIST_KEY, "id_json", F.expr("if(id_json IS NULL, place, NULL)")
    ).agg(F.min("place").alias("place"))
    return first_occurrences.selectExpr(
        *LIST_KEY, "shiftright(place, 32) AS page", f"int(place % {2**32}) AS new_slot"
    )


def _get_page_states(pages: DataFrame, page_size: int) -> DataFrame:
    """Return every fetched or expected page with the indexes of its new items and its stop ``reason``, if any."""
    fetched_or_expected = "stack(3, bigint(page), true, item_count, page + 1L, false, NULL, 1L, false, NULL)"
    candidates = pages.selectExpr(
        *LIST_KEY, f"{fetched_or_expected} AS (page, fetched, item_count)"
    ).filter("page >= 1")
    states = (
        union_all(
            candidates, _deduplicate_items(pages.filter(_is_multi_page(page_size)))
        )
        .groupBy(CALL_KEY)
        .agg(
            F.expr("max(fetched) AS fetched"),
            F.expr("max(item_count) AS item_count"),
            F.expr("collect_list(new_slot) AS new_slots"),
        )
    )
    reason = f"""CASE WHEN NOT fetched THEN 'missing'
                      WHEN item_count IS NULL THEN 'failed'
                      WHEN item_count = 0 THEN 'empty'
                      WHEN page > 1 AND array_size(new_slots) = 0 THEN 'repeated'
                      WHEN item_count < {page_size} THEN 'short' END"""
    return states.selectExpr(*CALL_KEY, "new_slots", f"{reason} AS reason")


def _get_first_stops(states: DataFrame) -> DataFrame:
    stop_pages = states.groupBy(LIST_KEY).agg(
        F.expr("min(if(reason IS NULL, NULL, struct(page, reason))) AS stop")
    )
    return stop_pages.selectExpr(
        *LIST_KEY, "int(stop.page) AS stop_page", "stop.reason AS stop_reason"
    )
