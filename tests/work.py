"""Collect input and shuffle metrics from the Spark event log."""

import json
from collections import Counter
from contextlib import contextmanager
from types import SimpleNamespace


@contextmanager
def recorded_work(spark, folder):
    """Record metrics for the block. On exit, `read` and `shuffled` hold row counts per stage."""
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    stats = SimpleNamespace(read=Counter(), shuffled=Counter(), shuffled_bytes=0)
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield stats
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with open(folder / "events", encoding="utf-8") as event_log:
        for event in map(json.loads, event_log):
            if metrics := event.get("Task Metrics"):
                stage = event["Stage ID"]
                stats.read[stage] += metrics["Input Metrics"]["Records Read"]
                stats.shuffled[stage] += metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                stats.shuffled_bytes += metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
