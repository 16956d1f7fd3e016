import json
from urllib.parse import parse_qsl, urlsplit

import pytest

from acequia.plans import staging
from acequia.plans.steps import ingest_steps
from acequia.schemas import API_COLUMNS
from acequia.sources.web_service import PagedService, http_get
from tests import brute_force
from tests.support import assert_rows_equal, load


def make_fake_service(log_path, record_count, failures=(), **options):
    """Build a fake API serving `record_count` records. A page fails once per occurrence of its offset in `failures`."""

    def transport(url, headers, timeout):
        query = dict(parse_qsl(urlsplit(url).query))
        line = json.dumps(query | headers) + "\n"
        with log_path.open("a") as log:
            log.write(line)
        offset = int(query["$offset"])
        if (attempts := log_path.read_text().count(line)) <= failures.count(offset):
            return [(None, None), (503, "busy"), (200, '[{"cut')][attempts % 3]
        names = range(offset, min(record_count, offset + int(query["$limit"])))
        return 200, json.dumps({"data": [{"Nombre": str(name)} for name in names]})

    return PagedService(
        "https://registry.example/rows",
        2,
        backoff_seconds=0,
        transport=transport,
        **options,
    )


def read_request_log(log_path):
    return [json.loads(line) for line in log_path.read_text().splitlines()]


def test_pagination_sends_all_options_and_stops_at_empty_page(warehouse, tmp_path):
    # Dummy token, not a real credential.
    service = make_fake_service(
        tmp_path / "log",
        4,
        select="a,b",
        where="a > 1",
        token="made-up",
        parallel_requests=1,
    )
    assert (
        staging.extract(warehouse, "stg_api", staging.LiveService(service)).count() == 4
    )
    base_request = {
        "$limit": "2",
        "$select": "a,b",
        "$where": "a > 1",
        "Accept": "application/json",
        "X-App-Token": "made-up",
    }
    assert read_request_log(tmp_path / "log") == [
        base_request | {"$offset": offset} for offset in "024"
    ]
    assert "made-up" not in repr(service)


def test_request_is_retried_three_times(warehouse, tmp_path):
    service = make_fake_service(
        tmp_path / "log", 21, failures=(6, 6, 6), parallel_requests=3
    )
    staged_df = staging.extract(warehouse, "stg_api", staging.LiveService(service))
    assert_rows_equal(
        staged_df.select("record_no", "nombre"), [(i + 1, str(i)) for i in range(21)]
    )


def test_pull_fails_when_retries_are_exhausted(warehouse, tmp_path):
    service = make_fake_service(
        tmp_path / "log", 21, failures=(6,) * 4, parallel_requests=3
    )
    assert staging.extract(warehouse, "stg_api", staging.LiveService(service)).isEmpty()
    assert_rows_equal(warehouse.read("stg_api_failed_pulls"), [(1, False, 6, 3, 6, 0)])


def test_required_service_failure_raises_and_preserves_staged_rows(warehouse, tmp_path):
    working = make_fake_service(tmp_path / "first", 3)
    failing = make_fake_service(tmp_path / "second", 9, failures=(2,) * 4)
    staged_df = staging.extract(
        warehouse, "stg_api", staging.LiveService(working, required=True)
    )
    with pytest.raises(staging.ServiceError):
        staging.extract(
            warehouse, "stg_api", staging.LiveService(failing, required=True)
        )
    assert warehouse.read("stg_api").count() == staged_df.count() == 3


def test_unconfigured_service_stages_empty_table(warehouse):
    staged_df = staging.extract(warehouse, "stg_api", staging.LiveService())
    assert (
        staged_df.columns == ["pull_id", "record_no", *API_COLUMNS]
        and staged_df.isEmpty()
    )


def test_http_get_returns_no_response_for_unreachable_url(tmp_path):
    assert http_get((tmp_path / "absent.json").as_uri(), {}, 1) == (None, None)


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_recorded_pulls_are_staged(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = brute_force.stage_pull_records(
        load(folder, "api_responses").to_pylist(), API_COLUMNS
    )
    assert_rows_equal(staging.extract_registry_api(spark, folder), expected)


def test_audit_reports_every_pull(spark, odd_tables, either_size):
    expected = [
        (
            pull_id,
            failed_offset is None,
            failed_offset,
            len(pages),
            sum(len(p) for _, p in pages),
            sum(n - 1 for n, _ in pages),
        )
        for pull_id, failed_offset, pages in brute_force.replay_pulls(
            load(odd_tables, "api_responses").to_pylist()
        )
    ]
    assert_rows_equal(staging.api_pull_audit(spark, odd_tables), expected)


def test_json_pages_to_rows_recovers_records_from_failed_pulls(spark, odd_tables):
    expected = []
    for response in load(odd_tables, "api_responses").to_pylist():
        records = brute_force.parse_page_records(
            response | {"attempt": 1, "http_status": 200, "page_limit": 1}
        )
        for position, record in enumerate(records or []):
            values = map(
                {brute_force.header(key): value for key, value in record.items()}.get,
                API_COLUMNS,
            )
            expected.append(
                (
                    response["pull_id"],
                    response["page_offset"],
                    response["attempt"],
                    position,
                    *values,
                )
            )
    assert_rows_equal(ingest_steps.json_pages_to_rows(spark, odd_tables), expected)
