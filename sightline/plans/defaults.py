"""Default parameters of the standard dashboard jobs."""

import datetime as dt

UTC = dt.timezone.utc

#: Whole-history report range: both ends inclusive.
REPORT_START = dt.datetime(2025, 1, 1, 0, 0, 0, tzinfo=UTC)
REPORT_END = dt.datetime(2025, 4, 30, 23, 59, 59, tzinfo=UTC)

#: One-day range of the device graph.
GRAPH_START = dt.datetime(2025, 2, 12, 0, 0, 0, tzinfo=UTC)
GRAPH_END = dt.datetime(2025, 2, 12, 23, 59, 59, tzinfo=UTC)

#: Devices the series view is asked for: the fleet beacon (twice, as a
#: browser may repeat it), a blank key and a key that never occurs.
GRAPH_DEVICES = (
    "3ce91993d71dab1143159c47947c1aab78a7faf39dd7c647ea67e39f9f8aaf0c",
    "",
    "0000000000000000000000000000000000000000000000000000000000000000",
    "3ce91993d71dab1143159c47947c1aab78a7faf39dd7c647ea67e39f9f8aaf0c",
)

#: Name search of the signal-band chart and the presence tables.
SEARCH_TERMS = ("apple",)
PRESENCE_TERM = "apple"
LOCAL_SHIFT_HOURS = 2

#: Fleet salt of the device keys.
FLEET_SALT = "k7-fleet-salt"
