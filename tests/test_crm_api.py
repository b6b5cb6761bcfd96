"""The CRM query data source, replaying landed replies of the API."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import urllib.parse

import pytest
from syncweave.sources.crm_api import CrmQueryError, CrmQuerySource, query_path, time_slices
from syncweave.sources.tables import read_table
from syncweave.spec import ORGANISATION

WINDOW = re.compile(r"LastModifiedDate > (\S+) AND LastModifiedDate <= (\S+)$")


@pytest.fixture(scope="module")
def landed(spark, data_dir, tmp_path_factory):
    folder = os.path.join(data_dir, "sf0.01")
    rows = read_table(spark, folder, "crm_api_pages").orderBy("fetched_at").collect()
    replies = {}
    for r in rows:
        replies.setdefault(r.request_url, [r.http_status, r.body])
    path = str(tmp_path_factory.mktemp("replay") / "replies.json")
    with open(path, "w", encoding="utf-8") as handle:
        json.dump(replies, handle)
    spark.dataSource.register(CrmQuerySource)
    return folder, rows, path


def _window(request_url: str) -> tuple[str, str]:
    query = urllib.parse.parse_qs(urllib.parse.urlparse(request_url).query)["q"][0]
    return WINDOW.search(query).groups()


def _read(spark, replay, entity, since, until):
    return (
        spark.read.format("crm_query")
        .option("entity", entity)
        .option("since", since)
        .option("until", until)
        .option("replay_file", replay)
        .load()
    )


def test_query_path_matches_the_landed_request(landed):
    _, rows, _ = landed
    first = next(r for r in rows if r.entity == "organisation" and "/query?" in r.request_url)
    since, until = _window(first.request_url)
    assert query_path(ORGANISATION, since, until) == first.request_url
    assert time_slices(dt.datetime.fromisoformat(since), dt.datetime.fromisoformat(until), 1) == [(since, until)]


def test_error_reply_fails_the_read_naming_its_code(spark, landed):
    _, rows, replay = landed
    error = next(r for r in rows if r.body.lstrip().startswith("["))
    code = json.loads(error.body)[0]["errorCode"]
    previous = next((r for r in rows if f'"nextRecordsUrl": "{error.request_url}"' in r.body), None)
    first = error if "/query?" in error.request_url else previous
    if first is None or "/query?" not in first.request_url:
        pytest.skip("the landed error reply is not reachable from a first page")
    since, until = _window(first.request_url)
    with pytest.raises(Exception, match=code):
        _read(spark, replay, error.entity, since, until).collect()


@pytest.mark.parametrize("last", [{"done": False}, {"done": False, "nextRecordsUrl": None}, {"done": True, "totalSize": 3}])
def test_missing_records_fail_the_read(tmp_path, last):
    # Made-up replies: two records arrive, and the last reply shows that there are more.
    since, until = "2024-01-01T00:00:00.000000+00:00", "2024-01-02T00:00:00.000000+00:00"
    first = {"totalSize": 2, "done": False, "nextRecordsUrl": "/next", "records": [{"Id": "a"}]}
    replies = {query_path(ORGANISATION, since, until): first, "/next": {"records": [{"Id": "b"}], **last}}
    replay = tmp_path / "replies.json"
    replay.write_text(json.dumps({path: [200, json.dumps(reply)] for path, reply in replies.items()}))
    source = CrmQuerySource({"entity": "organisation", "since": since, "until": until, "replay_file": str(replay)})
    reader = source.reader(source.schema())
    with pytest.raises(CrmQueryError, match="INCOMPLETE_REPLY"):
        list(reader.read(reader.partitions()[0]))


def test_requests_are_repeated_while_the_api_is_busy(monkeypatch):
    # Made-up replies: a lost connection, a busy server with a page of HTML, then the records.
    replies = [TimeoutError("timed out"), (503, "<html>busy</html>"), (200, json.dumps({"done": True, "records": [{"Id": "a"}]}))]

    class Busy:
        def get(self, path):
            reply = replies.pop(0)
            if isinstance(reply, Exception):
                raise reply
            return reply

    class Source(CrmQuerySource):
        def fetcher(self):
            return Busy()

    monkeypatch.setattr("time.sleep", lambda seconds: None)
    source = Source({"entity": "organisation", "since": "2024-01-01T00:00:00Z", "until": "2024-01-02T00:00:00Z"})
    reader = source.reader(source.schema())
    assert [row[0] for row in reader.read(reader.partitions()[0])] == ["a"]
    replies[:] = [(200, "not JSON")]
    with pytest.raises(CrmQueryError, match="NOT_JSON"):
        list(reader.read(reader.partitions()[0]))
