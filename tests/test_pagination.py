"""Compare the pagination aggregations with a reference client that reads pages sequentially."""

import json
import random
from collections import Counter, defaultdict
from itertools import count

from milepost.operators import pagination
from tests.builders import row_multiset, by_key, make_df, make_response

PAGE_SIZE = 3

# Synthetic responses that a client must reject, several of them deliberately malformed.
FAILED_RESPONSES = [
    {"http_code": None, "body": None},
    {"http_code": None},
    {"http_code": 502},
    {"body": None},
    {"body": "<html>Bad gateway</html>"},
    {"body": '{"isSuccess":true,"result":[{"id":'},
    {"body": '{"isSuccess":true,"result":[]} and more'},
    {"body": '{"isSuccess":true,"result":[]}]'},
    {"body": '[{"isSuccess":true,"result":[]}]'},
    {"body": '{"issuccess":true,"result":[]}'},
    *(
        {"body": f'{{"isSuccess":{flag},"result":[]}}'}
        for flag in ("false", "null", "0", "0.00", "0e0", '""', "[]", "{}")
    ),
]


def random_page(rng):
    ids = [1, 2, 3, "1", 4, None, None]
    items = [
        {"id": rng.choice(ids), "size": rng.randrange(1000)}
        for _ in range(rng.choice([0, 1, 3, 3, 3, 3, 4]))
    ]
    if items and rng.random() < 0.1:
        items[0] = rng.choice([{}, None, "text"])
    return rng.choice(
        [
            *[items, {"contents": items}] * 8,
            {"other": items},
            {"contents": None},
            None,
            "text",
        ]
    )


def random_fetch(rng):
    """Yield random responses, each flagged with whether a client would accept it."""
    for run_id in range(400):
        for page in rng.sample(range(6), rng.choice([1, 5, 6, 6])):
            for attempt in rng.choice([[1], [1, 2], [1, 2, 3], [2, 2, 1], [1, 2, 4]]):
                failure = rng.choice(FAILED_RESPONSES) if rng.random() < 0.2 else {}
                response = make_response(
                    "contents",
                    random_page(rng),
                    parent_id=run_id,
                    page=page,
                    attempt=attempt,
                    **failure,
                )
                yield {**response, "accepted": not failure}


def group_responses_by_call(responses):
    calls = defaultdict(list)
    for response in sorted(
        responses, key=lambda response: (response["attempt"], response["response_id"])
    ):
        if response["attempt"] <= 3:
            calls[response["parent_id"], response["page"]].append(response)
    return calls


def simulate_client_pagination(calls, run_id):
    """Read a run's pages in order and return the stop page, stop reason, number of items read and deduplicated items."""
    deduplicated_items = []
    seen_ids = set()
    items_read = 0
    for page in count(1):
        if (run_id, page) not in calls:
            return page, "missing", items_read, deduplicated_items
        result = next(
            (
                json.loads(response["body"])["result"]
                for response in calls[run_id, page]
                if response["accepted"]
            ),
            None,
        )
        if not isinstance(result, list | dict):
            return page, "failed", items_read, []
        items = result if isinstance(result, list) else result.get("contents") or []
        items_read = items_read + len(items)
        previous_count = len(deduplicated_items)
        for position, item in enumerate(items, start=1):
            fields = item if isinstance(item, dict) else {}
            id_json = None if fields.get("id") is None else json.dumps(fields["id"])
            if id_json is None or id_json not in seen_ids:
                deduplicated_items.append(
                    (run_id, page, position, id_json, fields.get("size"))
                )
            seen_ids.add(id_json)
        stop_conditions = {
            "empty": not items,
            "repeated": len(deduplicated_items) == previous_count,
            "short": len(items) < PAGE_SIZE,
        }
        if any(stop_conditions.values()):
            return (
                page,
                next(reason for reason, is_met in stop_conditions.items() if is_met),
                items_read,
                deduplicated_items,
            )


def test_pagination_matches_reference_client(spark, like_a_cluster):
    responses = list(random_fetch(random.Random(5)))
    calls = group_responses_by_call(responses)
    expected = {
        run_id: simulate_client_pagination(calls, run_id) for run_id, _ in calls
    }
    assert {result[1] for result in expected.values() if result[0] > 2} == {
        "missing",
        "failed",
        "empty",
        "repeated",
        "short",
    }

    responses_df = make_df(spark, "api_responses", responses + responses[::7])
    pages_df = pagination.stage_list_pages(
        pagination.parse_list_attempts(
            responses_df, pagination.typed_item_schema({"size": "bigint"})
        )
    )
    status_df = pagination.get_list_status(pages_df, PAGE_SIZE).select(
        "parent_id", "stop_page", "stop_reason", "items_read"
    )
    assert by_key(status_df) == {
        run_id: result[:3] for run_id, result in expected.items()
    }
    items_df = pagination.extract_list_items(pages_df, PAGE_SIZE).select(
        "parent_id", "page", "position", "id_json", "size"
    )
    assert row_multiset(items_df) == Counter(
        item for result in expected.values() for item in result[3]
    )


def test_call_outcome_uses_first_success_within_three_attempts(spark):
    responses = list(random_fetch(random.Random(6)))
    expected = []
    for call, attempts in group_responses_by_call(responses).items():
        failure_count = next(
            (index for index, response in enumerate(attempts) if response["accepted"]),
            len(attempts),
        )
        first_success = attempts[failure_count] if failure_count < len(attempts) else {}
        expected.append(
            (
                *call,
                bool(first_success),
                first_success.get("attempt"),
                first_success.get("response_id"),
                failure_count,
            )
        )
    outcomes_df = pagination.summarise_call_outcomes(
        make_df(spark, "api_responses", responses + responses[::7])
    )
    assert row_multiset(
        outcomes_df.drop("fetch_date", "project_id", "endpoint")
    ) == Counter(expected)
