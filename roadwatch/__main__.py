"""Run one analysis task: ``python -m roadwatch FOLDER [TASK_ID]``.

Without a task id, the setting ``roadwatch.task.id`` names the task, else the smallest id is taken.
"""

from __future__ import annotations

import sys

from roadwatch.plans.reports import run_task
from roadwatch.session import build_session


def main(args: list[str]) -> int:
    if len(args) not in (1, 2):
        print(__doc__, file=sys.stderr)
        return 2
    outcome = run_task(build_session(), *args)
    outcome.show(truncate=False)
    return 0 if outcome.first().outcome == "finished" else 1


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
