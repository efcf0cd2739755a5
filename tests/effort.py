"""Measure the task count and shuffle write size of a Spark action."""

from typing import Any, NamedTuple


class ExecutionMetrics(NamedTuple):
    result: Any
    tasks: int
    shuffled_bytes: int


def measure_execution(spark, action):
    def get_executor_totals():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        executor = context.statusStore().executorList(True).head()
        return executor.totalTasks(), executor.totalShuffleWrite()

    baseline, result = get_executor_totals(), action()
    return ExecutionMetrics(
        result,
        *(
            end - start
            for end, start in zip(get_executor_totals(), baseline, strict=True)
        )
    )
