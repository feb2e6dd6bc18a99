"""Running independent Spark jobs side by side from the driver."""

from __future__ import annotations

from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait

from pyspark.sql import DataFrame


def run_in_order(steps: dict[str, tuple[tuple[str, ...], object]], workers: int = 4) -> dict[str, DataFrame]:
    """Run named steps as soon as the steps they depend on are done.

    ``steps`` maps a name to (dependencies, fn); fn receives the results so
    far and returns a DataFrame. Independent steps run in driver threads at
    the same time, so their Spark jobs share the cluster instead of queueing.
    """
    done: dict[str, DataFrame] = {}
    pending = dict(steps)
    with ThreadPoolExecutor(max_workers=workers) as pool:
        running = {}
        while pending or running:
            for name, (deps, fn) in list(pending.items()):
                if all(d in done for d in deps):
                    running[pool.submit(fn, dict(done))] = name
                    del pending[name]
            if not running:
                raise ValueError(f"unresolvable steps: {sorted(pending)}")
            finished, _ = wait(running, return_when=FIRST_COMPLETED)
            for future in finished:
                done[running.pop(future)] = future.result()
    return done
