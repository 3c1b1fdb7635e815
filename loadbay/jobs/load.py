"""The final step of every job: stage, validate and publish the rows, then record the load."""

from __future__ import annotations

import inspect
import logging
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import partial, wraps
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loadbay.errors import (
    CheckFailedError,
    NonRetryableError,
    SetupError,
    TargetExistsError,
)
from loadbay.frames import run_concurrently, create_local_df
from loadbay.operators.layouts import widen_to_schema
from loadbay.storage import new_id
from loadbay.targets import Entry, Staged, Target

log = logging.getLogger(__name__)

T = TypeVar("T")

SAVE_MODES = ("append", "overwrite", "ignore", "error")

# Retry a failed load up to three times, five minutes apart.
RETRIES = 3
RETRY_DELAY_SECONDS = 300


@dataclass(frozen=True)
class LoadResult:
    """``outcome`` is written, skipped (mode ``ignore``) or already_loaded (duplicate load ID)."""

    load_id: str
    outcome: str
    rows_written: int = 0
    seconds: float = 0.0


def with_writer_lock(
    target_param: str,
) -> Callable[[Callable[..., T]], Callable[..., T]]:
    """Hold the writer lock on the argument named by ``target_param`` for the job's duration.

    Required for any job that reads the target, or metadata about it, to decide what to write.
    """

    def decorator(job: Callable[..., T]) -> Callable[..., T]:
        @wraps(job)
        def wrapper(*args: object, **kwargs: object) -> T:
            bound = inspect.signature(job).bind(*args, **kwargs)
            with bound.arguments[target_param].writing(
                bound.arguments.get("load_id")
            ) as writer:
                bound.arguments[target_param] = writer
                return job(*bound.args, **bound.kwargs)

        return wrapper

    return decorator


def resolve_save_action(target: Target, mode: str) -> str:
    """Resolve a save mode to append, replace or skip, based on whether the target exists."""
    if mode not in SAVE_MODES:
        raise SetupError(
            f"unknown save mode {mode!r}; use one of {', '.join(SAVE_MODES)}"
        )
    if mode == "overwrite" or not target.exists():
        return "replace"
    if mode == "error":
        raise TargetExistsError(f"{target.name} already exists")
    return "append" if mode == "append" else "skip"


@dataclass(frozen=True)
class StagedLoad:
    """A load that is staged but not yet published. ``action`` is append or replace."""

    target: Target
    action: str
    staged: Staged
    began: float

    @classmethod
    def stage(
        cls,
        rows: DataFrame,
        target: Target,
        action: str,
        load_id: str,
        tag: str | None = None,
    ) -> StagedLoad:
        """Stage the rows. The ``tag`` column is staged for grouped counts but never published."""
        start_time = time.monotonic()
        tags = [tag] if tag else []
        if action == "append":
            # Without this check, missing columns would be null-filled and extra columns dropped.
            rows = rows.select(
                *widen_to_schema(target.layout(), rows.drop(*tags).schema), *tags
            )
        staged = target.stage(rows, load_id)
        schema = StructType([field for field in staged.layout if field.name != tag])
        return cls(
            target,
            action,
            replace(staged, layout=schema, lease=target.lease),
            start_time,
        )

    def publish(
        self, *, recount: bool = False, detail: str | None = None
    ) -> LoadResult:
        """Publish and record the load. ``recount`` verifies its row count in the target."""
        target = self.target
        load_id = self.staged.load_id
        n_rows = self.staged.n_rows
        (target.append if self.action == "append" else target.replace)(self.staged)
        if recount:
            check_row_count(
                target.count_load(load_id), n_rows, f"reached {target.name}"
            )
        result = LoadResult(load_id, "written", n_rows, time.monotonic() - self.began)
        target.record(Entry(load_id, self.action, n_rows, result.seconds, detail))
        log.info("load %s wrote %d rows to %s", load_id, n_rows, target.name)
        return result

    def discard(self) -> None:
        self.target.discard(self.staged)


@contextmanager
def discarded_on_error(*loads: StagedLoad) -> Iterator[None]:
    try:
        yield
    except Exception:
        for pending in loads:
            pending.discard()
        raise


def check_row_count(
    actual: int, expected: int | None, context: str = "were staged"
) -> None:
    if expected is not None and actual != expected:
        raise CheckFailedError(f"{actual} rows {context}, but {expected} were expected")


def load(
    rows: DataFrame,
    target: Target,
    mode: str = "overwrite",
    *,
    load_id: str | None = None,
    expected_rows: int | None = None,
    check: Callable[[DataFrame], None] | None = None,
) -> LoadResult:
    """Atomically load rows into a target. Every mode creates the target if it does not exist.

    Loads are idempotent per ``load_id``, so pass one if the call may be retried. Nothing is
    published unless the staged rows match ``expected_rows`` and pass ``check`` when read back.
    Appends match columns by name and losslessly widen types to the target's. Raises
    ``TargetBusyError`` if another writer is active.
    """
    checks = {target: check} if check else {}
    return load_targets(
        {target: rows},
        mode,
        load_id=load_id,
        expected_rows=expected_rows,
        checks=checks,
    )[target]


def load_targets(
    loads: Mapping[Target, DataFrame],
    mode: str = "overwrite",
    *,
    load_id: str | None = None,
    expected_rows: int | None = None,
    checks: Mapping[Target, Callable[[DataFrame], None]] | None = None,
) -> dict[Target, LoadResult]:
    """Write to multiple targets in one load. ``expected_rows`` is the total across all targets.

    All targets are staged and validated before any is published. If publishing is interrupted
    between targets, retrying with the same ``load_id`` publishes only the remaining ones.
    """
    with ExitStack() as locks:
        writers = {
            target: locks.enter_context(target.writing(load_id)) for target in loads
        }
        return _stage_and_publish(
            writers, loads, mode, load_id, expected_rows, checks or {}
        )


def _stage_and_publish(
    writers: Mapping[Target, Target],
    loads: Mapping[Target, DataFrame],
    mode: str,
    load_id: str | None,
    expected_rows: int | None,
    checks: Mapping[Target, Callable[[DataFrame], None]],
) -> dict[Target, LoadResult]:
    completed = {target for target in loads if load_id and target.has_load(load_id)}
    load_id = load_id or new_id()
    actions = {
        target: resolve_save_action(target, mode)
        for target in loads
        if target not in completed
    }
    if not actions or "skip" in actions.values():
        return dict.fromkeys(
            loads, LoadResult(load_id, "skipped" if actions else "already_loaded")
        )

    staging_tasks = (
        partial(
            StagedLoad.stage,
            rows,
            writers[target],
            actions.get(target, "append"),
            load_id,
        )
        for target, rows in loads.items()
    )
    staged_loads = dict(
        zip(loads, run_concurrently(next(iter(loads)).spark, *staging_tasks))
    )
    with discarded_on_error(*staged_loads.values()):
        check_row_count(
            sum(pending.staged.n_rows for pending in staged_loads.values()),
            expected_rows,
        )
        for target, check in checks.items():
            check(target.read_staged(staged_loads[target].staged))

    results = dict.fromkeys(loads, LoadResult(load_id, "already_loaded"))
    for target, pending in staged_loads.items():
        if target in completed:
            pending.discard()
        else:
            results[target] = pending.publish(recount=expected_rows is not None)
    return results


def ensure_target(target: Target, schema: StructType) -> bool:
    """Create the namespace and an empty table if missing. Return True if the table was created.

    An existing table is never modified; an error is raised if it cannot accept ``schema``.
    """
    if target.exists():
        widen_to_schema(target.layout(), schema)
        return False
    load(create_local_df(target.spark, [], schema.toDDL()), target, "error")
    return True


def with_retries(
    action: Callable[[], T],
    retries: int = RETRIES,
    delay_seconds: float = RETRY_DELAY_SECONDS,
) -> T:
    """Run an idempotent action, retrying on any error except ``NonRetryableError``."""
    for attempt in range(1, retries + 1):
        try:
            return action()
        except NonRetryableError:
            raise
        except Exception as error:
            log.warning(
                "attempt %d failed, next in %g s: %s", attempt, delay_seconds, error
            )
            time.sleep(delay_seconds)
    return action()
