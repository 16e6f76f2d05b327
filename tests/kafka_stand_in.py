"""A fake data source with the Kafka connector's columns and option names.

The "bootstrap server" is a directory with one newline-delimited file per topic.
"""

import json
import sys
from datetime import UTC, datetime
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamReader,
    DataSourceStreamWriter,
    InputPartition,
    WriterCommitMessage,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeKafkaDataSource(DataSource):
    @classmethod
    def name(cls):
        return "kafka_stand_in"

    def schema(self):
        return "value binary, partition int, offset long, timestamp timestamp"

    def streamReader(self, schema):
        broker_dir = Path(self.options["kafka.bootstrap.servers"])
        group_path = broker_dir / f"{self.options['kafka.group.id']}.group"
        group_path.write_text(json.dumps(dict(self.options)))
        return TopicReader(broker_dir / self.options["subscribe"])

    def streamWriter(self, schema, overwrite):
        return TopicWriter(
            Path(self.options["kafka.bootstrap.servers"], self.options["topic"])
        )


class TopicReader(DataSourceStreamReader):
    def __init__(self, topic):
        self.topic = topic

    def values(self):
        return self.topic.read_bytes().split(b"\n")[:-1] if self.topic.exists() else []

    def initialOffset(self):
        return {"offset": 0}

    def latestOffset(self):
        return {"offset": len(self.values())}

    def partitions(self, start, end):
        return [InputPartition(range(start["offset"], end["offset"]))]

    def read(self, partition):
        for offset in partition.value:
            yield self.values()[offset], 0, offset, datetime.now(UTC)


class TopicWriter(DataSourceStreamWriter):
    def __init__(self, topic):
        self.topic = topic

    def write(self, rows):
        with self.topic.open("a") as file:
            file.write("".join(f"{row.value}\n" for row in rows))
        return WriterCommitMessage()
