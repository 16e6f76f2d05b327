"""Archive the event history used by backfills, reports and models."""

from pyspark.sql import DataFrame

from questlens import schemas
from questlens.sources import warehouse
from questlens.streaming.views import LiveView


def archived_events(decoded: DataFrame) -> DataFrame:
    """Return every event with its arrival time.

    Invalid events are kept so that the validation rules can be changed later.
    """
    return decoded.filter("is_object").select(*schemas.EVENT_HISTORY.names)


EVENT_HISTORY = LiveView(
    table=warehouse.EVENT_HISTORY,
    reads=schemas.EVENT,
    transform=archived_events,
)
