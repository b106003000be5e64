"""Records of a remote store as a Spark data source.

Spark reads the store's pages in parallel.  A condition on the time of the
last change goes to the store, so that it sends only records changed since.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, Filter, GreaterThan, GreaterThanOrEqual, InputPartition


@dataclass
class Pages(InputPartition):
    names: list[str]


def typed(value, t: T.DataType):
    """A record's value as Spark takes it: times and dates come as ISO text."""
    if isinstance(value, str) and isinstance(t, T.DateType):
        return date.fromisoformat(value[:10])
    if isinstance(value, str) and isinstance(t, (T.TimestampType, T.TimestampNTZType)):
        time = datetime.fromisoformat(value)
        if isinstance(t, T.TimestampNTZType) and time.tzinfo:
            return time.astimezone(timezone.utc).replace(tzinfo=None)
        return time
    if isinstance(value, dict) and isinstance(t, T.StructType):
        return tuple(typed(value.get(f.name), f.dataType) for f in t.fields)
    return value


class RecordReader(DataSourceReader):
    """Reads one object with up to ``partitions`` clients at once."""

    def __init__(self, make_client: Callable, obj: str, modified: str, partitions: int, schema: T.StructType):
        self.make_client, self.obj, self.modified = make_client, obj, modified
        self.count, self.schema = partitions, schema
        self.since = None

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, (GreaterThan, GreaterThanOrEqual)) and f.attribute == (self.modified,):
                self.since = f.value if self.since is None else max(self.since, f.value)
            # The store may send more than was asked for, so Spark checks again.
            yield f

    def partitions(self) -> list[Pages]:
        pages = self.make_client().pages(self.obj)
        return [Pages(pages[i :: self.count]) for i in range(min(self.count, len(pages)))] or [Pages([])]

    def read(self, partition: Pages) -> Iterator[tuple]:
        if not partition.names:
            return
        client, more = self.make_client(), {} if self.since is None else {"since": self.since.isoformat()}
        for page in partition.names:
            for record in client.read(self.obj, page, **more):
                yield tuple(typed(record.get(f.name), f.dataType) for f in self.schema.fields)


def record_source(make_client: Callable, partitions: int) -> type[DataSource]:
    """A data source named ``records`` over the store that ``make_client`` reaches.

    Options: ``object``, and ``modified``, the field with the time of a
    record's last change (``LastModifiedDate`` by default).
    """

    class Records(DataSource):
        @classmethod
        def name(cls) -> str:
            return "records"

        def schema(self) -> str:
            return make_client().schema(self.options["object"])

        def reader(self, schema: T.StructType) -> RecordReader:
            modified = self.options.get("modified", "LastModifiedDate")
            return RecordReader(make_client, self.options["object"], modified, partitions, schema)

    return Records
