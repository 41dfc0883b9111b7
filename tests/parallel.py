"""Run test modules in parallel worker processes, since jobs on small tables spend most of their time waiting.

Tests run serially when ``TEST_PROCESSES=1`` or when only a few modules are selected.
"""

import multiprocessing
import os
from itertools import chain, groupby, pairwise
from multiprocessing.connection import Connection, wait

import pytest

NUM_PROCESSES = int(os.environ.get("TEST_PROCESSES", min(4, os.cpu_count() // 2)))


class _ReportForwarder:
    def __init__(self, config: pytest.Config, parent: Connection):
        self._config, self._parent = config, parent

    def pytest_runtest_logreport(self, report: pytest.TestReport) -> None:
        self._parent.send(
            self._config.hook.pytest_report_to_serializable(
                config=self._config, report=report
            )
        )


def _run_worker(
    config: pytest.Config, modules: list[list[pytest.Item]], tickets, parent: Connection
) -> None:
    plugin_manager = config.pluginmanager
    plugin_manager.unregister(name="terminalreporter")
    plugin_manager.register(_ReportForwarder(config, parent))
    plugin_manager.get_plugin("capturemanager").stop_global_capturing()
    plugin_manager.get_plugin("capturemanager").start_global_capturing()
    tests = (
        test
        for module_index in iter(tickets.get, None)
        for test in modules[module_index]
    )
    for test, next_test in pairwise(chain(tests, [None])):
        config.hook.pytest_runtest_protocol(item=test, nextitem=next_test)


def run_in_processes(session: pytest.Session) -> bool | None:
    """Run all tests in worker processes with normal reporting, or return None to use pytest's default loop."""
    config = session.config
    modules = [
        list(tests) for _, tests in groupby(session.items, lambda test: test.path)
    ]
    if (
        not 1 < NUM_PROCESSES < len(modules)
        or session.testsfailed
        or config.option.collectonly
        or not hasattr(os, "fork")
    ):
        return None
    context = multiprocessing.get_context("fork")
    workers = {}
    work_queue = context.SimpleQueue()
    for module_index in [*range(len(modules)), *[None] * NUM_PROCESSES]:
        work_queue.put(module_index)
    for _ in range(NUM_PROCESSES):
        receiver, sender = context.Pipe(duplex=False)
        workers[receiver] = context.Process(
            target=_run_worker, args=(config, modules, work_queue, sender), daemon=True
        )
        workers[receiver].start()
        sender.close()

    while workers and not session.shouldfail:
        for receiver in wait(workers):
            try:
                report = config.hook.pytest_report_from_serializable(
                    config=config, data=receiver.recv()
                )
            except EOFError:
                (worker := workers.pop(receiver)).join()
                if worker.exitcode:
                    raise session.Failed(
                        f"A test process ended with code {worker.exitcode}."
                    ) from None
            else:
                config.hook.pytest_runtest_logreport(report=report)
    return True
