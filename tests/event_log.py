"""Record a dedicated Spark event log for part of a test and inspect its plans and task metrics."""

import json
from collections import defaultdict
from contextlib import contextmanager


class EventLog:
    def __init__(self, spark, folder):
        self._context = spark.sparkContext
        self._folder = folder
        folder.mkdir(exist_ok=True)

    @contextmanager
    def recording(self):
        jvm = self._context._jvm
        context = self._context._jsc.sc()
        conf = context.getConf().set("spark.eventLog.compress", "false")
        conf.set("spark.eventLog.rolling.enabled", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(self._folder.as_uri()),
            conf,
            context.hadoopConfiguration(),
        )
        context.listenerBus().waitUntilEmpty(60_000)
        listener.start()
        context.addSparkListener(listener)
        try:
            yield self
        finally:
            context.listenerBus().waitUntilEmpty(60_000)
            context.removeSparkListener(listener)
            listener.stop()

    def operators(self):
        """Return the physical operator names from all queries, including intermediate ones."""
        operator_names = set()
        for event in self._events("SparkListenerSQLExecutionStart"):
            stack = [event["sparkPlanInfo"]]
            while stack:
                node = stack.pop()
                operator_names.add(node["nodeName"])
                stack += node["children"]
        return operator_names

    def rows_scanned(self):
        return sum(
            metrics["Input Metrics"]["Records Read"] for _, metrics in self._tasks()
        )

    def shuffled_rows_by_stage(self):
        """Return the number of shuffle records read by each task, grouped by stage."""
        counts_by_stage = defaultdict(list)
        for stage_id, metrics in self._tasks():
            counts_by_stage[stage_id].append(
                metrics["Shuffle Read Metrics"]["Total Records Read"]
            )
        return list(counts_by_stage.values())

    def _tasks(self):
        events = self._events("SparkListenerTaskEnd")
        return [
            (task["Stage ID"], task["Task Metrics"])
            for task in events
            if "Task Metrics" in task
        ]

    def _events(self, event_type):
        with open(self._folder / "events", encoding="utf-8") as log_file:
            yield from (
                json.loads(line) for line in log_file if event_type in line[:100]
            )
