"""The ingest service: four jobs, their four loaders and optional live views."""

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from questlens.sources.tables import Table
from questlens.sources.topics import Broker
from questlens.streaming.routes import EVENT_TOPIC, ROUTES, Route
from questlens.streaming.runner import Runner, StreamStatus, await_all
from questlens.streaming.views import LiveView

CHECKPOINT_INTERVAL = "60 seconds"

NamedWriters = Iterator[tuple[str, DataStreamWriter]]


@dataclass(frozen=True)
class IngestService:
    """Ingests event messages through the topics of `broker` into the tables under `tables`.

    `open_events` returns the event message stream for a given job name. Every job, loader and
    view has its own checkpoint under `checkpoints`.
    """

    spark: SparkSession
    open_events: Callable[[str], DataFrame]
    broker: Broker
    tables: str
    checkpoints: str
    routes: Sequence[Route] = ROUTES
    views: Sequence[LiveView] = ()

    @classmethod
    def on_broker(
        cls,
        spark: SparkSession,
        broker: Broker,
        tables: str,
        checkpoints: str,
        routes: Sequence[Route] = ROUTES,
        views: Sequence[LiveView] = (),
    ) -> "IngestService":
        """Create a service whose jobs subscribe independently to the broker's event topic."""
        open_events = partial(broker.subscribe, spark, EVENT_TOPIC)
        return cls(spark, open_events, broker, tables, checkpoints, routes, views)

    def only(self, jobs: Collection[str]) -> "IngestService":
        """Return a copy with only the named routes. Other routes' checkpoints are unaffected."""
        if unknown := set(jobs) - {route.name for route in self.routes}:
            raise ValueError(f"There is no job called {min(unknown)!r}.")
        return replace(
            self, routes=[route for route in self.routes if route.name in jobs]
        )

    def lag(self) -> DataFrame:
        """Return each job's consumer lag per event topic partition, based on its checkpoint."""
        is_consumed = col("consumed")
        offset = col("topic_offset")

        def compute_route_lag(route: Route) -> DataFrame:
            checkpoint = f"{self.checkpoints}/{route.job_name}"
            messages = self.broker.read_progress(self.spark, EVENT_TOPIC, checkpoint)
            return messages.groupBy(
                lit(route.name).alias("job"), "topic_partition"
            ).agg(
                count_if(is_consumed).alias("consumed_messages"),
                F.max(when(is_consumed, offset)).alias("last_offset"),
                F.max(offset).alias("end_offset"),
                count_if(~is_consumed).alias("lag_messages"),
                F.min(when(~is_consumed, col("arrived_at"))).alias("oldest_waiting_at"),
            )

        return reduce(DataFrame.union, map(compute_route_lag, self.routes))

    def catch_up(self) -> list[StreamStatus]:
        """Process the messages that have arrived since the last run, then stop.

        Returns the status of every job and loader, and raises if any of them fails.
        """
        runner = Runner(self.spark, self.checkpoints)
        with _managed_streams(runner, self._jobs()) as jobs:
            statuses = await_all(jobs)
        with _managed_streams(runner, self._loaders()) as loaders:
            return statuses + await_all(loaders)

    @contextmanager
    def live(
        self, interval: str = CHECKPOINT_INTERVAL
    ) -> Iterator[list[StreamingQuery]]:
        """Start the jobs, then the loaders, and stop them when the `with` block exits."""
        runner = Runner(self.spark, self.checkpoints, interval)
        with _managed_streams(runner, self._jobs()) as jobs, _managed_streams(
            runner, self._loaders()
        ) as loaders:
            yield jobs + loaders

    def serve(self, interval: str = CHECKPOINT_INTERVAL) -> list[StreamStatus]:
        """Run indefinitely. If any job or loader fails, stop the rest and raise."""
        with self.live(interval) as queries:
            return await_all(queries)

    def _jobs(self) -> NamedWriters:
        for route in self.routes:
            yield route.job_name, route.job(
                self.open_events(route.job_name), self.broker
            )

    def _loaders(self) -> NamedWriters:
        for route in self.routes:
            table = Table(self.spark, route.table, self.tables)
            route_messages = self.broker.subscribe(
                self.spark, route.topic, route.loader_name
            )
            yield route.loader_name, route.loader(route_messages, table)
        for view in self.views:
            if view.topic == EVENT_TOPIC:
                messages = self.open_events(view.name)
            else:
                messages = self.broker.subscribe(self.spark, view.topic, view.name)
            yield view.name, view.writer(view.decode(messages), self.tables)


@contextmanager
def _managed_streams(
    runner: Runner, writers: NamedWriters
) -> Iterator[list[StreamingQuery]]:
    """Start streaming queries and stop all that were started on exit, even after an error."""
    with ExitStack() as stack:
        queries = []
        for name, writer in writers:
            queries.append(runner.start(name, writer))
            stack.callback(queries[-1].stop)
        yield queries
