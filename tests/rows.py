"""Building small log-topic tables in tests."""

from __future__ import annotations

import datetime as dt

from clickflow.schemas import LOG_TOPIC

UTC = dt.timezone.utc


def ms(text: str) -> int:
    return int(dt.datetime.fromisoformat(text).replace(tzinfo=UTC).timestamp() * 1000)


def line(uvid: str, ssid: str, sscount: int, sstime: int, cip: str, url: str = "http://www.example.com/app/a.jsp",
         title: str = "t", ref: str = "") -> str:
    """A tracker log line made up for the tests (ids, addresses and agent are invented)."""
    fields = [url, url.rsplit("/", 1)[-1], title, "UTF-8", "1280x720", "24-bit", "zh-cn", "0", "1", "", "0.25",
              ref, "Mozilla/5.0", uvid, f"{ssid}_{sscount}_{sstime}", cip]
    return "|".join(fields)


def topic(spark, values: list[str | None], arrival: list[int] | None = None):
    """Messages at offsets 0.. of partition 0; ``arrival`` gives kafka_ts in ms."""
    arrival = arrival or list(range(len(values)))
    rows = [(0, i, dt.datetime.fromtimestamp(a / 1000, UTC), "site_hits", v)
            for i, (v, a) in enumerate(zip(values, arrival))]
    return spark.createDataFrame(rows, LOG_TOPIC)
