"""Measure the shuffle disk usage of a local Spark session."""

import threading
from contextlib import contextmanager, suppress
from pathlib import Path
from types import SimpleNamespace


@contextmanager
def shuffle_files(spark):
    """Monitor shuffle files created in the ``with`` block: total bytes ``written``, ``peak`` usage and bytes ``left`` on exit."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_file_sizes():
        sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    baseline_sizes = get_file_sizes()
    observed_sizes = {}
    usage = SimpleNamespace(written=0, peak=0, left=0)
    stop_event = threading.Event()

    def update_usage():
        current_sizes = {
            path: size
            for path, size in get_file_sizes().items()
            if path not in baseline_sizes
        }
        observed_sizes.update(current_sizes)
        usage.written, usage.left = sum(observed_sizes.values()), sum(
            current_sizes.values()
        )
        usage.peak = max(usage.peak, usage.left)

    def poll_usage():
        while not stop_event.wait(0.02):
            update_usage()

    monitor_thread = threading.Thread(target=poll_usage)
    monitor_thread.start()
    try:
        yield usage
    finally:
        stop_event.set()
        monitor_thread.join()
        update_usage()
