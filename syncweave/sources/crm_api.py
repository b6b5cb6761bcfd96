"""A Spark data source over the CRM's query API.

``spark.read.format("crm_query")`` runs one query per time slice of the
window (since, until]: each slice is an input partition, so slices are
fetched in parallel while the pages of one slice are followed in order
(``nextRecordsUrl`` until ``done``).  An error reply (a JSON array of
``errorCode`` objects) fails the read naming its code; replies that ask to try
again later, and requests without a reply, are retried with back-off first.  A
slice that ends before all its records were sent fails the read too.

``readStream`` reads the same query as a stream.  Its offset is the time up to
which changes were read, so every batch asks for the window since the last one.

The API does not send the time of a record's change; ``queried_until``, the end
of the window that found it, stands in for it.

Options: ``entity`` (``organisation`` or ``domainRelation``), ``since`` and
``until`` (ISO times; a stream without ``until`` follows the clock), ``slices`` (default 1), ``instance_url``,
``token``, ``api_version`` (default ``v59.0``), ``timeout`` (seconds,
default 20), ``retries`` (default 3), or ``replay_file`` to re-read replies
landed earlier instead of calling the API.  Subclass ``CrmQuerySource`` and
override ``fetcher`` to supply another page fetcher.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from syncweave.spec import SPECS_BY_ENTITY, EntitySpec

# Error codes that mean "try again later" rather than "the query is wrong".
RETRYABLE_CODES = (
    "REQUEST_LIMIT_EXCEEDED", "SERVER_UNAVAILABLE", "NO_REPLY", "HTTP_429", "HTTP_502", "HTTP_503", "HTTP_504"
)


class CrmQueryError(RuntimeError):
    def __init__(self, code: str, message: str):
        super().__init__(f"{code}: {message}")
        self.code = code


class HttpFetcher:
    """GET a path of the CRM instance with a bearer token."""

    def __init__(self, instance_url: str, token: str, timeout: float = 20.0):
        self.instance_url = instance_url.rstrip("/")
        self.token = token
        self.timeout = timeout

    def get(self, path: str) -> tuple[int, str]:
        request = urllib.request.Request(
            self.instance_url + path, headers={"Authorization": f"Bearer {self.token}", "Accept": "application/json"}
        )
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as reply:
                return reply.status, reply.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8")


class ReplayFetcher:
    """Serve replies landed earlier: a JSON file mapping request paths to
    ``[status, body]``, for re-reading an archived run through the reader."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as handle:
            self.replies = json.load(handle)

    def get(self, path: str) -> tuple[int, str]:
        if path not in self.replies:
            return 404, json.dumps([{"errorCode": "NOT_FOUND", "message": f"no landed reply for {path}"}])
        status, body = self.replies[path]
        return int(status), body


def soql(spec: EntitySpec, since: str, until: str) -> str:
    """The query text of one window, as the extract sends it."""
    fields = ", ".join(spec.fields)
    return (
        f"select {fields} from {spec.crm_object} where "
        f"{spec.modified_col} > {since} AND {spec.modified_col} <= {until}"
    )


def query_path(spec: EntitySpec, since: str, until: str, api_version: str = "v59.0") -> str:
    return f"/services/data/{api_version}/query?q=" + urllib.parse.quote_plus(soql(spec, since, until))


def record_schema(spec: EntitySpec) -> T.StructType:
    """Top-level fields as text, a dotted field as a nested record, and ``queried_until``."""
    fields: list[T.StructField] = []
    nested: dict[str, list[str]] = {}
    for f in spec.fields:
        if "." in f:
            parent, child = f.split(".", 1)
            if parent not in nested:
                nested[parent] = []
                fields.append(T.StructField(parent, T.StringType()))
            nested[parent].append(child)
        else:
            fields.append(T.StructField(f, T.StringType()))
    return T.StructType(
        [
            T.StructField(x.name, T.StructType([T.StructField(c, T.StringType()) for c in nested[x.name]]))
            if x.name in nested
            else x
            for x in fields
        ]
        + [T.StructField("queried_until", T.TimestampType())]
    )


def _iso(t: dt.datetime) -> str:
    return t.astimezone(dt.timezone.utc).isoformat(timespec="microseconds")


def time_slices(since: dt.datetime, until: dt.datetime, n: int) -> list[tuple[str, str]]:
    """``n`` consecutive (lo, hi] slices covering (since, until]."""
    step = (until - since) / n
    bounds = [since + step * i for i in range(n)] + [until]
    return [(_iso(bounds[i]), _iso(bounds[i + 1])) for i in range(n)]


class TimeSlice(InputPartition):
    """One slice of the window that ends at ``end``."""

    def __init__(self, since: str, until: str, end: dt.datetime):
        self.since, self.until, self.end = since, until, end


def _value(record: dict, field: T.StructField):
    value = record.get(field.name)
    if isinstance(field.dataType, T.StructType):
        if not isinstance(value, dict):
            return None
        return tuple(_text(value.get(c.name)) for c in field.dataType.fields)
    return _text(value)


def _text(value):
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (dict, list)):
        return json.dumps(value)
    return str(value)


def _reply(fetcher, path: str) -> dict:
    """One result page; anything else raises an error with its code."""
    try:
        status, body = fetcher.get(path)
    except OSError as err:
        raise CrmQueryError("NO_REPLY", str(err)) from err
    try:
        reply = json.loads(body)
    except ValueError:
        reply = None
    if isinstance(reply, list):
        first = reply[0] if reply else {}
        raise CrmQueryError(first.get("errorCode", f"HTTP_{status}"), first.get("message", ""))
    if status != 200 or reply is None:
        raise CrmQueryError(f"HTTP_{status}" if status != 200 else "NOT_JSON", body)
    return reply


def _time(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))


class _CrmQuery:
    """What reading a window at once and reading it as a stream share."""

    def __init__(self, source: "CrmQuerySource", schema: T.StructType):
        self.source = source
        self.schema = schema
        opts = source.options
        self.spec = SPECS_BY_ENTITY[opts["entity"]]
        self.since = _time(opts["since"])
        self.until = _time(opts["until"]) if "until" in opts else None
        self.slices = int(opts.get("slices", "1"))
        self.api_version = opts.get("api_version", "v59.0")
        self.retries = int(opts.get("retries", "3"))

    def window(self, since: dt.datetime, until: dt.datetime) -> list[InputPartition]:
        return [TimeSlice(lo, hi, until) for lo, hi in time_slices(since, until, self.slices)]

    def _fetch(self, fetcher, path: str) -> dict:
        for attempt in range(self.retries):
            try:
                return _reply(fetcher, path)
            except CrmQueryError as err:
                if err.code not in RETRYABLE_CODES:
                    raise
                time.sleep(2**attempt)
        return _reply(fetcher, path)

    def read(self, partition: TimeSlice) -> Iterator[tuple]:
        fetcher = self.source.fetcher()
        path = query_path(self.spec, partition.since, partition.until, self.api_version)
        count = total = 0
        while path:
            page = self._fetch(fetcher, path)
            records = page.get("records") or []
            for record in records:
                yield (*(_value(record, f) for f in self.schema.fields[:-1]), partition.end)
            count, total = count + len(records), max(total, page.get("totalSize") or 0)
            done, path = page.get("done", True), page.get("nextRecordsUrl")
            if not done and not path:
                raise CrmQueryError("INCOMPLETE_REPLY", f"more records follow the first {count}, but no page is named")
            if done:
                break
        if count < total:
            raise CrmQueryError("INCOMPLETE_REPLY", f"{count} of {total} records were sent")


class CrmQueryReader(_CrmQuery, DataSourceReader):
    def partitions(self) -> list[InputPartition]:
        return self.window(self.since, self.until)


class CrmQueryStream(_CrmQuery, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"until": _iso(self.since)}

    def latestOffset(self) -> dict:
        return {"until": _iso(self.until or dt.datetime.now(dt.timezone.utc))}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        since, until = _time(start["until"]), _time(end["until"])
        return self.window(since, until) if since < until else []


class CrmQuerySource(DataSource):
    """Records changed in a window, read from the CRM's query API."""

    @classmethod
    def name(cls) -> str:
        return "crm_query"

    def schema(self) -> T.StructType:
        return record_schema(SPECS_BY_ENTITY[self.options["entity"]])

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return CrmQueryReader(self, schema)

    def streamReader(self, schema: T.StructType) -> DataSourceStreamReader:
        return CrmQueryStream(self, schema)

    def fetcher(self):
        if "replay_file" in self.options:
            return ReplayFetcher(self.options["replay_file"])
        return HttpFetcher(
            self.options["instance_url"], self.options["token"], float(self.options.get("timeout", "20"))
        )
