"""Run test modules in parallel processes. On such small inputs, a single Spark session leaves most cores idle.

Each worker collects the same tests, claims modules that no other worker has claimed, and sends its test reports to
the controller (the pytest process that the user started).
"""

import json
import os
import subprocess
import sys
import tempfile
import threading
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain, groupby, pairwise
from pathlib import Path
from queue import SimpleQueue

import pytest

# Passes each worker the file descriptor of its report pipe and the lock directory used to claim modules.
WORKER_ENV_VAR = "REELWORKS_TEST_WORKER"


class ControllerPlugin:
    """Pytest plugin for the main process that starts the workers and relays their test reports."""

    def __init__(self, n_workers: int):
        self.n_workers = n_workers

    def pytest_runtestloop(self, session: pytest.Session) -> bool | None:
        config = session.config
        n_workers = min(self.n_workers, len({item.path for item in session.items}))
        if n_workers < 2 or session.testsfailed or config.option.collectonly:
            return None
        n_finished = 0
        for line in _stream_worker_reports(config, n_workers):
            report = config.hook.pytest_report_from_serializable(
                config=config, data=json.loads(line)
            )
            config.hook.pytest_runtest_logreport(report=report)
            n_finished += report.when == "teardown"
            if session.shouldfail:
                raise session.Failed(session.shouldfail)
        if n_finished < len(session.items):
            raise session.Failed(
                f"the workers finished only {n_finished} of {len(session.items)} tests"
            )
        return True


class WorkerPlugin:
    """Pytest plugin for a worker process that runs the modules it claims and reports to the controller."""

    def __init__(self, config: pytest.Config):
        write_fd, lock_dir = json.loads(os.environ.pop(WORKER_ENV_VAR))
        self.config = config
        self.reports = os.fdopen(write_fd, "w")
        self.taken = Path(lock_dir)

    def pytest_runtestloop(self, session: pytest.Session) -> bool:
        for item, next_item in pairwise(chain(self._take(session.items), [None])):
            self.config.hook.pytest_runtest_protocol(item=item, nextitem=next_item)
        return True

    def pytest_runtest_logreport(self, report: pytest.TestReport) -> None:
        data = self.config.hook.pytest_report_to_serializable(
            config=self.config, report=report
        )
        print(json.dumps(data), file=self.reports, flush=True)

    def _take(self, items: list[pytest.Item]) -> Iterator[pytest.Item]:
        for module_index, (_, module_items) in enumerate(
            groupby(items, lambda item: item.path)
        ):
            try:
                (self.taken / str(module_index)).mkdir()
            except FileExistsError:
                continue
            yield from module_items


def _stream_worker_reports(config: pytest.Config, n_workers: int) -> Iterator[str]:
    report_queue = SimpleQueue()
    invocation_params = config.invocation_params

    def forward_reports(fd: int) -> None:
        with os.fdopen(fd) as report_stream:
            for line in report_stream:
                report_queue.put(line)
        report_queue.put(None)

    with tempfile.TemporaryDirectory(
        ignore_cleanup_errors=True
    ) as temp_dir, ExitStack() as stack:
        for worker_id in range(n_workers):
            read_fd, write_fd = os.pipe()
            worker = subprocess.Popen(
                [
                    sys.executable,
                    "-m",
                    "pytest",
                    *invocation_params.args,
                    f"--basetemp={temp_dir}/worker{worker_id}",
                ],
                cwd=invocation_params.dir,
                env=os.environ | {WORKER_ENV_VAR: json.dumps([write_fd, temp_dir])},
                pass_fds=[write_fd],
                stdout=subprocess.DEVNULL,
            )
            os.close(write_fd)
            stack.enter_context(worker)
            stack.callback(worker.terminate)
            threading.Thread(
                target=forward_reports, args=[read_fd], daemon=True
            ).start()
        for _ in range(n_workers):
            yield from iter(report_queue.get, None)
